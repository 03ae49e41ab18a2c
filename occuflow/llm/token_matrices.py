"""Packed token-id matrices for training.

Documents are tokenized and packed best fit decreasing into sequences of one
length; a segment tree over free capacities finds the fullest sequence that
still takes a segment. Each output row is one row of the id matrix, with the
bounds of its segments, so every document can be put together again.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from occuflow.llm.packing import CapacityTree, split_lengths
from occuflow.llm.texts import slices

#: How byte-level BPE vocabularies of this family cut a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A run of white space on which the pattern would backtrack too far; one piece but for its last character.
LONG_BLANKS = re.compile(r"[^\S\x1c-\x1f]{10000,}")
ROUND_CHARS = 16_000_000  # texts packed together
SCHEMA = (
    "sequence_id long, tokens binary, cumulative_lengths array<int>, position_resets array<int>, "
    "doc_ids array<long>, doc_offsets array<long>"
)


def load_ranks(rank_file: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file: lines of a base64 token and its id."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The token ids of a whole text, whatever white space it holds."""
    ids, start = [], 0
    for run in LONG_BLANKS.finditer(text):
        # The last blank goes with what follows it; at the end of a text it belongs to the run.
        end = run.end() if run.end() == len(text) else run.end() - 1
        ids += encoding.encode_ordinary(text[start : run.start()]) + encoding._encode_single_piece(text[run.start() : end])
        start = end
    return ids + encoding.encode_ordinary(text[start:])


def pack_fixed(lengths: np.ndarray, size: int) -> list[list[int]]:
    """Best-fit decreasing: the indexes of the lengths in each sequence of ``size`` tokens."""
    tree, sequences = CapacityTree(size), []
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        own, room = tree.take_tightest(length) or (len(sequences), size)
        if own == len(sequences):
            sequences.append([])
        sequences[own].append(i)
        if room > length:
            tree.add(room - length, own)
    return sequences


def _matrix_rows(ids: np.ndarray, tokens: list[np.ndarray], size: int, first_id: int) -> pd.DataFrame:
    owner, offset, length = split_lengths(np.array([len(t) for t in tokens], dtype=np.int64), size)
    rows = []
    for number, segments in enumerate(pack_fixed(length, size), first_id):
        row, ends = np.zeros(size, np.uint16), np.cumsum([0, *length[segments]])
        for i, end in zip(segments, ends[1:]):
            row[end - length[i] : end] = tokens[owner[i]][offset[i] : offset[i] + length[i]]
        rows.append((number, row.tobytes(), ends, ends[:-1], ids[owner[segments]], offset[segments]))
    return pd.DataFrame(rows, columns=["sequence_id", "tokens", "cumulative_lengths", "position_resets", "doc_ids", "doc_offsets"])


def token_matrix(
    documents: DataFrame, rank_file: str, sequence_tokens: int = 4096, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Pack the tokens of all documents into rows of ``sequence_tokens`` ids.

    Per row: sequence_id; ``tokens``, the ids as little-endian 16-bit numbers,
    zeros behind the last segment; ``cumulative_lengths``, from 0 to the number
    of tokens used; ``position_resets``, where a segment starts and positions
    count from 0 again; and for each segment the document and the token of it
    that comes first. A document longer than a row is split, and its segments
    together hold every token once. Documents without text have no segment, and
    repeated ids keep their own segments.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding, next_id = load_ranks(rank_file), TaskContext.get().partitionId() << 32
        if encoding.n_vocab > 2**16:
            raise ValueError("this vocabulary does not fit 16-bit ids")
        for batch in batches:
            batch = batch.sort_values(["unnamed", "id"], ignore_index=True)
            ids, start = batch["id"].astype(object).mask(batch["unnamed"], None).to_numpy(), 0
            for texts in slices(batch["text"], ROUND_CHARS):
                tokens = [np.array(encode(encoding, t), np.uint16) for t in texts]
                rows = _matrix_rows(ids[start : start + len(texts)], tokens, sequence_tokens, next_id)
                start += len(texts)
                next_id += len(rows)
                yield rows

    # Ids without nulls, since pandas would turn numbers beside a null into floats.
    given = F.col(id_column).cast("long")
    return documents.select(F.coalesce(given, F.lit(0)).alias("id"), given.isNull().alias("unnamed"), F.col(text_column).alias("text")).mapInPandas(pack, SCHEMA)
