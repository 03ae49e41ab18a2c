"""Helpers for working on whole texts in batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

BATCH_CHARS = 4_000_000


def slices(texts: pd.Series, chars: int = BATCH_CHARS) -> Iterator[list[str]]:
    """The texts in order, null as empty, in lists of about ``chars`` characters or one longer text."""
    held, size = [], 0
    for text in texts:
        text = text if isinstance(text, str) else ""
        if held and size + len(text) > chars:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def shingle_sets(texts: list[str], n_words: int) -> list[np.ndarray]:
    """The distinct word n-grams of each text as sorted 64-bit hashes.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case. A text with fewer than ``n_words`` words has its whole
    sequence as one shingle, and a text without words has none.
    """
    words = [t.encode().lower().split() for t in texts]
    counts = [len(w) for w in words]
    flat = np.empty(sum(counts), dtype=object)
    flat[:] = [w for own in words for w in own]
    hashes = pd.util.hash_array(flat, categorize=False)
    sets, start = [], 0
    for n in counts:
        own = hashes[start : start + n]
        start += n
        width = min(n, n_words)
        rolled = own[: n - width + 1].copy() if n else own
        for i in range(1, width):
            rolled *= np.uint64(0x9E3779B97F4A7C15)
            rolled += own[i : n - width + 1 + i]
        sets.append(np.unique(rolled))
    return sets
