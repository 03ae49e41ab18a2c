"""Best-fit packing of token lengths into training sequences.

A task packs the documents of its own partition, in rounds of bounded size, so
no document moves between machines; a partition holds thousands of documents,
enough to fill all but its last bins. Documents longer than the largest
sequence are split, and every token lands in exactly one segment.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUND = 500_000  # documents packed together


class CapacityTree:
    """Holds items by free capacity and finds the one that a length fits most tightly.

    A segment tree over the capacities 0 to ``largest``: each node counts the
    items below it, so a search follows one path up and one down.
    """

    def __init__(self, largest: int):
        self.leaves = 1 << (largest + 1).bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.items: dict[int, list[int]] = {}

    def add(self, capacity: int, item: int) -> None:
        self.items.setdefault(capacity, []).append(item)
        self._change(capacity, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return (item, capacity) with the smallest capacity of at least ``length``."""
        node = length + self.leaves
        if not self.counts[node]:
            while node > 1 and (node & 1 or not self.counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.counts[2 * node])
        capacity = node - self.leaves
        self._change(capacity, -1)
        return self.items[capacity].pop(), capacity

    def _change(self, capacity: int, by: int) -> None:
        node = capacity + self.leaves
        while node:
            self.counts[node] += by
            node >>= 1


def split_lengths(lengths: np.ndarray, largest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut lengths into segments of at most ``largest``: (index of the length, offset in it, segment length)."""
    pieces = -(-lengths // largest)
    owner = np.repeat(np.arange(len(lengths)), pieces)
    offset = (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * largest
    return owner, offset, np.minimum(lengths[owner] - offset, largest)


def sequence_cost(size: int) -> float:
    """The relative work of training on a sequence: linear in its length, with a quadratic share for attention."""
    return size * (1 + size / 32_768)


def _cheapest_size(length: int, sizes: Sequence[int], waiting: list[int], left: Counter) -> int:
    """The sequence length whose cost for each token it is likely to hold is the least.

    What will fill the room beside ``length`` is foreseen from the lengths that
    still wait, all of them no longer: ``waiting`` has them in ascending order,
    ``left`` how many of each.
    """
    best, choice = float("inf"), sizes[-1]
    for size in sizes:
        if size < length:
            continue
        room = size - length
        for _ in range(4):
            place = bisect_right(waiting, min(room, length)) - 1
            if place >= 0 and not left[waiting[place]]:
                place -= 1  # the last of this length has just been placed
            if place < 0:
                break
            room -= min(room // waiting[place], left[waiting[place]]) * waiting[place]
        cost = sequence_cost(size) / (size - room)
        if cost < best:
            best, choice = cost, size
    return choice


def pack_variable(lengths: Sequence[int], sizes: Sequence[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing with several permitted bin sizes.

    Returns for each length its bin and its start in the bin, and the size of
    each bin: the smallest permitted one that holds its contents. Every length
    is positive and at most the largest size.
    """
    sizes = sorted(sizes)
    lengths = np.asarray(lengths, dtype=np.int64)
    left = Counter(lengths.tolist())
    waiting = sorted(left)
    tree = CapacityTree(sizes[-1])
    bins, starts = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    opened: list[int] = []
    filled: list[int] = []
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        left[length] -= 1
        found = tree.take_tightest(length)
        if found is None:
            found = len(opened), _cheapest_size(length, sizes, waiting, left)
            opened.append(found[1])
            filled.append(0)
        own, room = found
        bins[i], starts[i] = own, filled[own]
        filled[own] += length
        if room > length:
            tree.add(room - length, own)
    downsized = np.asarray(sizes)[np.searchsorted(sizes, filled)] if filled else np.empty(0, np.int64)
    return bins, starts, downsized


def rounds(batches: Iterator[pd.DataFrame], size: int = ROUND) -> Iterator[pd.DataFrame]:
    """Join small batches into frames of about ``size`` rows."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += len(batch)
        if n >= size:
            yield pd.concat(held, ignore_index=True)
            held, n = [], 0
    if n:
        yield pd.concat(held, ignore_index=True)


def pack_documents(lengths: DataFrame, sizes: Sequence[int] = (512, 1024, 2048, 4096, 8192)) -> DataFrame:
    """Assign the tokens of every document to training sequences of the permitted ``sizes``.

    ``lengths`` has the columns doc_id (long) and n_tokens (long). Returns one
    row per segment: doc_id, doc_offset (first token of the document in it),
    n_tokens, sequence_id, sequence_start (where the segment begins in the
    sequence) and sequence_size. Documents with no tokens, or a null count,
    get one row with n_tokens 0 and no sequence. Repeated ids are packed each
    on its own.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, opened = TaskContext.get().partitionId() << 32, 0
        for frame in rounds(batches):
            # The order of arrival must not matter if a lost task runs again.
            frame = frame.sort_values(["unnamed", "doc_id", "n_tokens"], ignore_index=True)
            owner, offset, part = split_lengths(frame["n_tokens"].to_numpy(np.int64), max(sizes))
            bins, starts, sized = pack_variable(part, sizes)
            ids = frame["doc_id"].astype("Int64").mask(frame["unnamed"])
            yield pd.DataFrame(
                {
                    "doc_id": ids.array.take(owner), "doc_offset": offset, "n_tokens": part,
                    "sequence_id": task + opened + bins, "sequence_start": starts, "sequence_size": sized[bins],
                }
            )
            empty = ids[frame["n_tokens"] == 0]
            yield pd.DataFrame({"doc_id": empty, "doc_offset": 0, "n_tokens": 0, "sequence_id": None, "sequence_start": None, "sequence_size": None})
            opened += len(sized)

    # Whole columns without nulls, since pandas would turn numbers beside a null into floats.
    whole = lengths.select(
        F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.coalesce("n_tokens", F.lit(0)).alias("n_tokens"), F.col("doc_id").isNull().alias("unnamed")
    )
    return whole.mapInPandas(
        pack, "doc_id long, doc_offset long, n_tokens long, sequence_id long, sequence_start long, sequence_size long"
    )
