"""Token ids of whole texts, encoded as trees of pieces that are joined exactly.

A long text is halved until its pieces are short. All pieces are encoded side
by side, and neighbours are then joined pair by pair. Tokens next to a cut can
be wrong, so a window around it is encoded again. The window grows until its
tokens agree with those of both sides; from there on each side is right as it
is, because byte-pair encoding depends on nothing but neighbouring tokens.

Short texts need no tree. Where a tokenizer gives blanks no tokens, each of
their words is encoded once and remembered.
"""

from __future__ import annotations

import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from occuflow.llm.texts import BATCH_CHARS, slices

PIECE_CHARS = 16_384
WINDOW_CHARS = 256  # on each side of a cut, at first; a quarter of it has to agree
REMEMBERED = 1_000_000  # words whose tokens a Python worker keeps; past it the memory starts afresh
LONGEST_SPECIAL = 64  # characters; a special token across a cut lies inside the smallest window


class Piece:
    """The tokens of ``text[start:end]``, each with the characters that it stands for."""

    def __init__(self, start: int, end: int, ids: np.ndarray, spans: np.ndarray):
        self.start, self.end, self.ids, self.spans = start, end, ids, spans


def _composes(character: str) -> bool:
    """Whether normalisation can join the character to the one before it."""
    return unicodedata.category(character)[0] == "M" or "ᅠ" <= character <= "ᇿ"


def _clean(text: str, piece: Piece, token: int) -> bool:
    """Whether the text can be cut in front of a token: it begins with a character of its own."""
    start = piece.spans[token, 0]
    return (token == 0 or piece.spans[token - 1, 1] <= start) and not _composes(text[start])


class TreeEncoder:
    """Encodes texts exactly as a tokenizer file of the tokenizers library does, without added special tokens."""

    def __init__(self, tokenizer_file: str, piece_chars: int = PIECE_CHARS, window_chars: int = WINDOW_CHARS):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        longest = max((len(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()), default=0)
        if longest > LONGEST_SPECIAL or window_chars < 2 * LONGEST_SPECIAL:
            raise ValueError("special tokens must fit into half a window")
        self.piece_chars, self.window_chars = piece_chars, window_chars

        one, other, *blank = (self._ids([text])[0] for text in ("a", "b", " ", "\n", "a b", "a\nb", " b "))
        self.drops_blanks = blank == [b"", b"", one + other, one + other, other]
        self.known: dict[str, bytes] = {}

    def _encoded(self, texts: list[str]) -> list:
        return self.tokenizer.encode_batch(texts, add_special_tokens=False)

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array("i", found.ids).tobytes() for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _short(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of texts that are one piece each."""
        if not self.drops_blanks:
            return [np.frombuffer(ids, np.int32) for ids in self._ids(texts)]
        words = [text.replace("\n", " ").split(" ") for text in texts]
        distinct = set().union(*words)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(distinct - self.known.keys())
        self.known.update(zip(new, self._ids(new)))
        return [np.frombuffer(b"".join([self.known[word] for word in own]), np.int32) for own in words]

    def _pieces(self, text: str, cuts: list[int], encodings: Iterable) -> list[Piece]:
        return [
            Piece(start, end, np.array(found.ids, np.int32), np.array(found.offsets, np.int64).reshape(-1, 2) + start)
            for start, end, found in zip(cuts, cuts[1:], encodings)
        ]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        long = [i for i, text in enumerate(texts) if len(text) > self.piece_chars]
        found = dict(zip(long, self._trees([texts[i] for i in long])))
        short = iter(self._short([text for text in texts if len(text) <= self.piece_chars]))
        return [found[i] if i in found else next(short) for i in range(len(texts))]

    def _trees(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of texts of several pieces, joined two by two until one is left."""
        cuts = [self._cuts(len(text)) for text in texts]
        encodings = iter(self._encoded([text[a:b] for text, own in zip(texts, cuts) for a, b in zip(own, own[1:])]))
        trees = [self._pieces(text, own, islice(encodings, len(own) - 1)) for text, own in zip(texts, cuts)]
        while any(len(tree) > 1 for tree in trees):
            pairs = [(i, j) for i, tree in enumerate(trees) for j in range(0, len(tree) - 1, 2)]
            joined = self._joined([(texts[i], trees[i][j], trees[i][j + 1]) for i, j in pairs])
            for i, tree in enumerate(trees):
                if len(tree) > 1:
                    trees[i] = [next(joined) for _ in range(len(tree) // 2)] + tree[len(tree) // 2 * 2 :]
        return [tree[0].ids for tree in trees]

    def _cuts(self, length: int) -> list[int]:
        """Where the pieces of a text begin and end; their number is a power of two."""
        n = 1
        while n * self.piece_chars < length:
            n *= 2
        return [length * i // n for i in range(n + 1)]

    def _joined(self, pairs: list[tuple[str, Piece, Piece]]) -> Iterator[Piece]:
        """The tokens of every two neighbours together; windows of one size are encoded side by side."""
        done: dict[int, Piece] = {}
        size = self.window_chars
        while len(done) < len(pairs):
            open_ = [i for i in range(len(pairs)) if i not in done]
            windows = [self._window(*pairs[i], size) for i in open_]
            encodings = self._encoded([pairs[i][0][a:b] for i, (_, a, b) in zip(open_, windows)])
            for i, (token, a, b), found in zip(open_, windows, encodings):
                text, left, right = pairs[i]
                (middle,) = self._pieces(text, [a, b], [found])
                whole = self._spliced(text, left, token, middle, right, size)
                if whole is not None:
                    done[i] = whole
            size *= 2
        return iter([done[i] for i in range(len(pairs))])

    def _window(self, text: str, left: Piece, right: Piece, size: int) -> tuple[int, int, int]:
        """The token of ``left`` with which a window of ``size`` characters to each side begins, and its start and end."""
        token = int(np.searchsorted(left.spans[:, 0], left.end - size, "right")) - 1
        while token > 0 and not _clean(text, left, token):
            token -= 1
        start = int(left.spans[token, 0]) if token > 0 else left.start
        return max(token, 0), start, min(right.start + size, right.end)

    def _spliced(self, text: str, left: Piece, token: int, middle: Piece, right: Piece, size: int) -> Piece | None:
        """Left tokens, window tokens and right tokens in a row, or nothing if the window disagrees with a side."""
        if middle.start > left.start:
            agree = int(np.searchsorted(left.spans[:, 1], middle.start + size // 4, "right"))
            n = agree - token
            if n < 1 or not _same(left, slice(token, agree), middle, slice(0, n)):
                return None
        if middle.end == right.end:
            ids, spans = middle.ids, middle.spans
        else:
            # The window's own end is a cut too, so both have to agree between its half and its three quarters.
            first, last = np.searchsorted(right.spans[:, 0], [right.start + size // 2, right.start + size * 3 // 4])
            while first < last and not _clean(text, right, first):
                first += 1
            own = int(np.searchsorted(middle.spans[:, 0], right.spans[first, 0])) if first < last else 0
            if first >= last or not _same(right, slice(first, last), middle, slice(own, own + last - first)):
                return None
            ids, spans = (np.concatenate([m[:own], r[first:]]) for m, r in ((middle.ids, right.ids), (middle.spans, right.spans)))
        return Piece(left.start, right.end, np.concatenate([left.ids[:token], ids]), np.concatenate([left.spans[:token], spans]))

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        """The library's text for each list of ids, special tokens included."""
        return [self.tokenizer.decode(own.tolist(), skip_special_tokens=False) for own in ids]


@cache
def _encoder(tokenizer_file: str) -> TreeEncoder:
    """One encoder for all tasks of a Python worker, so that they share its remembered words."""
    return TreeEncoder(tokenizer_file)


def _same(one: Piece, some: slice, other: Piece, others: slice) -> bool:
    return np.array_equal(one.ids[some], other.ids[others]) and np.array_equal(one.spans[some], other.spans[others])


def tokenized(documents: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each row's id with ``ids``, the tokens of its whole text, and ``decoded``, what the tokenizer makes of them again.

    Null and empty texts have no tokens and decode to an empty text. Ids of any
    type, repeated or null, stay as they are; other columns are ignored; an
    empty table gives an empty result. The strings of special tokens inside a
    text count as the library takes them by default.
    """
    rows = documents.select(documents[id_column].alias("id"), documents[text_column].cast("string").alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        for batch in batches:
            start = 0
            for texts in slices(batch.column("text").to_pylist(), BATCH_CHARS // 4):
                found = encoder.encode(texts)
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                columns = [
                    batch.column("id").slice(start, len(texts)),
                    pa.ListArray.from_arrays(ends, np.concatenate(found)),
                    pa.array(encoder.decode(found), pa.string()),
                ]
                start += len(texts)
                yield pa.RecordBatch.from_arrays(columns, ["id", "ids", "decoded"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {id_type}, ids array<int>, decoded string").withColumnRenamed("id", id_column)
