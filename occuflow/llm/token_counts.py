"""Token counts of whole texts without producing token ids.

A sentencepiece BPE vocabulary never joins characters across certain
boundaries: no piece holds a blank after another character, and none holds a
line break. A text therefore splits into pre-tokens (a run of blanks with the
word behind it, or a line break) whose piece counts add up exactly. Each
distinct pre-token of a batch is tokenized once; its count is joined to the
pre-token frequencies of the documents and summed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from occuflow.llm.texts import slices

BLANK = "▁"  # how sentencepiece writes a blank; in a text it means the same
PRE_TOKEN = re.compile(rf"\n|[ {BLANK}]+[^ {BLANK}\n]*|[^ {BLANK}\n]+")
REMEMBERED = 500_000  # pre-tokens whose counts a task keeps; past it the memory starts afresh
TOGETHER = 400_000  # characters of texts whose pre-tokens are held at once, or one longer text


class PieceCounter:
    """Counts the pieces of texts for one sentencepiece model file."""

    def __init__(self, model_file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any("\n" in p or BLANK in p.lstrip(BLANK) for p in pieces):
            raise ValueError("this vocabulary has pieces that span pre-tokens")
        self.break_size = len(self.model.encode("\n"))
        self.known: dict[str, int] = {}

    def _learn(self, distinct: set[str]) -> None:
        """Tokenize the pre-tokens not met before, each behind a line break, which nothing joins."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [p for p in distinct if p not in self.known]
        encoded = self.model.encode(["\n" + p for p in new], num_threads=1)
        self.known.update(zip(new, (len(ids) - self.break_size for ids in encoded)))

    def count(self, texts: Iterable[str | None]) -> np.ndarray:
        """The number of pieces of each text; null and empty texts have none."""
        return np.concatenate([np.empty(0, np.int64), *map(self._count, slices(texts, TOGETHER))])

    def _count(self, texts: list[str]) -> np.ndarray:
        frequencies = [Counter(PRE_TOKEN.findall(" " + t) if t else ()) for t in texts]
        self._learn(set().union(*frequencies))
        sizes = self.known
        return np.array([sum([n * sizes[p] for p, n in own.items()]) for own in frequencies], dtype=np.int64)


def n_tokens(text: Column, model_file: str) -> Column:
    """The number of tokens of each whole text, as the sentencepiece model gives them, without special tokens.

    Null and empty texts have 0 tokens; strings that look like special tokens
    count as ordinary text.
    """

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = PieceCounter(model_file)
        for batch in batches:
            yield pd.Series(counter.count(batch))

    return count(text)
