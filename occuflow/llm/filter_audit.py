"""What each of several filters removes, in every order in which they could be applied.

A filter that comes first takes what a later one would have removed too, so
counts from a single order mislead. Documents that fail the same filters share
one row of a mask matrix. Its min-plus product with the positions of the
filters in each order gives the step at which they go; their number, scattered
by that step, gives all counts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from occuflow.llm.texts import slices
from occuflow.session import materialize

CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = b"#$%&*|"
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITAL_PERCENT = 200, 50, 2
#: Filters on one text, by the bit that a failure sets: too short, repetitive, many capitals, symbols; then copies.
SHORT, REPETITIVE, CAPITALISED, SYMBOLIC, COPIED = (1 << i for i in range(5))


def text_failures(text: str) -> int:
    """The bits of the filters that a text fails on its own."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    return (
        SHORT * (len(words) < MIN_WORDS)
        | REPETITIVE * (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words))
        | CAPITALISED * (100 * (len(data) - len(data.translate(None, CAPITALS))) > MAX_CAPITAL_PERCENT * len(text))
        | SYMBOLIC * (len(data) > len(data.translate(None, SYMBOLS)))
    )


def _failures(text: Column) -> Column:
    @F.pandas_udf("int")
    def failures(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([text_failures(text) for part in slices(batch) for text in part], dtype="int32")

    return failures(text)


def failure_counts(documents: DataFrame, labels: DataFrame, part_column: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How many documents of each part fail exactly which filters: part, mask, n, good, toxic.

    ``good`` and ``toxic`` count those labelled ``quality`` = 1 and ``toxic`` =
    1. A text is a copy if a row with a smaller id has the same one; among rows
    that share id and text, and among those without an id, which come last, one
    counts as the first. Null texts count as empty, a null part as an empty
    string; of repeated labels one that says so is enough.
    """
    marks = labels.groupBy(F.col(id_column).alias("id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic")
    )
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = documents.select(
        F.col(id_column).alias("id"),
        F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("text_key"),
        _failures(text).alias("mask"),
    ).join(marks, "id", "left").fillna(0, ["good", "toxic"])
    # Copies are counted per text, not joined back to it, so a text that fills a third of the table is no hot key.
    copies = rows.groupBy("text_key", "mask", "part", "good", "toxic").agg(
        F.count("*").alias("n"), F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id")).alias("first")
    )
    copies = materialize(copies, "text_copies")
    firsts = copies.groupBy("text_key", "mask").agg(F.min(F.struct("first", "part", "good", "toxic")).alias("own")).select("mask", "own.*")
    copied = F.col("mask").bitwiseOR(F.lit(COPIED)).alias("mask")
    # All count as copies; then the first of each text is taken back.
    entries = (
        copies.select(copied, "part", "good", "toxic", "n")
        .unionByName(firsts.select(copied, "part", "good", "toxic", F.lit(-1).alias("n")))
        .unionByName(firsts.select("mask", "part", "good", "toxic", F.lit(1).alias("n")))
    )
    counts = entries.groupBy("part", "mask").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")
    )
    return counts.where("n > 0")


class OrderedRemovals:
    """The step at which each set of failed filters removes a document, for every order of the filters."""

    def __init__(self, n_filters: int):
        self.orders = np.array(list(permutations(range(n_filters))))
        self.fails = (np.arange(1 << n_filters)[:, None] >> np.arange(n_filters) & 1).astype(bool)
        positions = np.argsort(self.orders, axis=1) + 1
        never = n_filters + 1
        mask_costs = np.where(self.fails, 0, never)
        # Min-plus product of masks and positions: the first position at which a failed filter stands.
        self.step = np.minimum((mask_costs[:, None, :] + positions[None, :, :]).min(axis=2), never)

    def removed(self, weights: np.ndarray) -> np.ndarray:
        """How much of ``weights`` (one for each mask) goes at each step of each order, and in the last column never."""
        n_orders, n_filters = self.orders.shape
        total = np.zeros((n_orders, n_filters + 1), np.int64)
        np.add.at(total, (np.arange(n_orders)[None, :], self.step - 1), weights[:, None])
        return total

    def redundant(self, weights: np.ndarray) -> np.ndarray:
        """How much fails the filter of each step but went before."""
        failing = weights @ self.fails
        return failing[self.orders] - self.removed(weights)[:, :-1]

    def unique(self, weights: np.ndarray) -> np.ndarray:
        """How much fails the filter of each step and no other."""
        return weights[1 << self.orders]


def audit_orders(counts: DataFrame, filters: Sequence[str] | str) -> DataFrame:
    """All counts of ``failure_counts`` rows for each part, order of the named filters and step.

    ``filters`` names the filter behind each bit of ``mask``. For the filter of
    a step: ``removed``; ``redundant`` (fails it, but went before);
    ``unique_fails`` (fails it alone); ``good_lost`` and ``toxic_lost`` (of
    those removed here); ``shapley`` (what it removes, summed over all orders);
    and ``kept``, what is left after it. A part without rows does not occur.
    """
    names, n_filters = list(filters), len(filters)
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("masks"))

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        removals = OrderedRemovals(n_filters)
        orders = ["".join(names[i] for i in order) for order in removals.orders]
        for batch in batches:
            for row in batch.to_pylist():
                n, good, toxic = np.zeros((3, 1 << n_filters), np.int64)
                for found in row["masks"]:
                    n[found["mask"]], good[found["mask"]], toxic[found["mask"]] = found["n"], found["good"], found["toxic"]
                removed = removals.removed(n)[:, :-1]
                by_filter = np.zeros(n_filters, np.int64)
                np.add.at(by_filter, removals.orders, removed)
                columns = {
                    "kept": n.sum() - removed.cumsum(axis=1),
                    "removed": removed,
                    "redundant": removals.redundant(n),
                    "unique_fails": removals.unique(n),
                    "good_lost": removals.removed(good)[:, :-1],
                    "toxic_lost": removals.removed(toxic)[:, :-1],
                    "shapley": by_filter[removals.orders],
                }
                yield pa.RecordBatch.from_pydict(
                    {
                        "part": [row["part"]] * removed.size,
                        "filter_order": np.repeat(orders, n_filters).tolist(),
                        "step": np.tile(np.arange(1, n_filters + 1, dtype=np.int32), len(orders)),
                        **{name: values.ravel() for name, values in columns.items()},
                    }
                )

    longs = "kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley".replace(",", " long,") + " long"
    return parts.mapInArrow(audit, f"part string, filter_order string, step int, {longs}")
