"""Near-duplicate groups by circulant MinHash, confirmed on full shingle sets.

1. Every text becomes its set of word shingles and a signature. One
   permutation places the shingles in a large circle; a second, turned by one
   more position for each coordinate, gives all coordinates of the signature.
2. Texts with equal sets count as one from here on.
3. Bands of the signature put texts into buckets. Within a bucket, the
   signatures decide which texts could be similar enough.
4. Texts joined by such hints form a cluster, and within each cluster the full
   sets decide the links. A large cluster is cut into blocks, and every pair of
   blocks is one piece of work, so no task ever holds a whole large cluster.
5. Groups are the connected components of the confirmed links.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from occuflow.llm.components import connected_components
from occuflow.llm.texts import shingle_sets, slices
from occuflow.session import materialize

BAND_ROWS = 5
MISSED = 1e-6  # chance that a pair exactly at the threshold shares no bucket
LARGE_BUCKET = 1000  # texts; the members of a larger bucket go to the full comparison unseen
BLOCK_TEXTS, BLOCK_SHINGLES = 500, 1_000_000  # size of a piece of a large cluster
FILTER_BITS = 1 << 23
CHUNK = 32_768  # values permuted at a time, to stay in the processor's cache


def n_bands(percent: int) -> int:
    """Bands of the signature that keep the chance of missing a pair at the threshold under ``MISSED``."""
    return math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** BAND_ROWS))


def _permuted(x: np.ndarray) -> np.ndarray:
    """A fixed pseudo-random permutation of the 32-bit integers, applied in place."""
    x ^= x >> np.uint32(16)
    x *= np.uint32(0x85EBCA6B)
    x ^= x >> np.uint32(13)
    x *= np.uint32(0xC2B2AE35)
    return x


def signatures(sets: list[np.ndarray], size: int) -> np.ndarray:
    """The MinHash signature of each non-empty set: ``size`` coordinates from two permutations."""
    out = np.empty((len(sets), size), np.uint32)
    first = 0
    while first < len(sets):
        last, held = first, 0
        while last < len(sets) and (held == 0 or held + len(sets[last]) <= CHUNK):
            held += len(sets[last])
            last += 1
        values = np.concatenate(sets[first:last])
        places = ((values ^ (values >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(32)).astype(np.uint32)
        starts = np.cumsum([0] + [len(s) for s in sets[first : last - 1]])
        for shift in range(size):
            out[first:last, shift] = np.minimum.reduceat(_permuted(places - np.uint32(shift)), starts)
        first = last
    return out


def _band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band; the band's number is part of the key."""
    bands = signature.reshape(len(signature), -1, BAND_ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, bands.shape[1] + 1, dtype=np.uint64), bands.shape[:2]).copy()
    for row in range(BAND_ROWS):
        keys = (keys ^ bands[:, :, row]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    return keys.view(np.int64)


def _sketches(documents: DataFrame, n_words: int, percent: int) -> DataFrame:
    size = BAND_ROWS * n_bands(percent)

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            start = 0
            for texts in slices(batch["text"]):
                ids = batch["id"].to_numpy()[start : start + len(texts)]
                start += len(texts)
                sets = shingle_sets(texts, n_words)
                full = [i for i, s in enumerate(sets) if len(s)]
                found = pd.DataFrame({"id": ids, "n_shingles": [len(s) for s in sets], "set_key": None, "bands": None, "signature": None})
                if full:
                    signed = signatures([sets[i] for i in full], size)
                    columns = {
                        "set_key": [hashlib.blake2b(sets[i].tobytes(), digest_size=16).digest() for i in full],
                        "bands": list(_band_keys(signed)),
                        "signature": [row.tobytes() for row in signed.astype(np.uint8)],
                    }
                    for name, values in columns.items():
                        found[name] = pd.Series(values, index=full, dtype=object).reindex(found.index)
                yield found.where(found.notna(), None)

    return documents.mapInPandas(sketch, "id long, n_shingles long, set_key binary, bands array<long>, signature binary")


def _groups(near: np.ndarray) -> np.ndarray:
    """For a symmetric boolean matrix: the first index of each row's connected component."""
    labels = np.arange(len(near))
    while True:
        lowest = np.where(near, labels, len(near)).min(axis=1)
        lowest = np.minimum(lowest, labels)
        lowest = lowest[lowest]
        if (lowest == labels).all():
            return labels
        labels = lowest


def _forest(ids: np.ndarray, near: np.ndarray) -> pd.DataFrame:
    """Links that connect the same ids as ``near`` does, one for each id but the first of a group."""
    roots = _groups(near)
    child = roots != np.arange(len(ids))
    return pd.DataFrame({"a": ids[child], "b": ids[roots[child]]})


def _hints(percent: int):
    """Which texts of each bucket could be linked, from the share of equal signature coordinates."""
    size = BAND_ROWS * n_bands(percent)
    share = percent / 100
    least = share - 5 * math.sqrt(share * (1 - share) / size)

    def hint(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            keys = batch["key"].to_numpy()
            cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
            # The last bucket may go on in the next batch.
            done = cuts[-1] if len(cuts) else 0
            rest = batch.iloc[done:]
            yield from _bucket_links(batch.iloc[:done], cuts[:-1], least, size)
        if rest is not None:
            yield from _bucket_links(rest, [], least, size)

    return hint


def _bucket_links(rows: pd.DataFrame, cuts, least: float, size: int) -> Iterator[pd.DataFrame]:
    if not len(rows):
        return
    ids = rows["id"].to_numpy()
    signed = np.frombuffer(b"".join(rows["signature"]), np.uint8).reshape(-1, size)
    found = []
    for start, end in zip([0, *cuts], [*cuts, len(ids)]):
        own = signed[start:end]
        near = np.array([(own == row).mean(axis=1) >= least for row in own])
        found.append(_forest(ids[start:end], near))
    yield pd.concat(found, ignore_index=True)


def _intersections(sets: list[np.ndarray]) -> np.ndarray:
    """The size of the intersection of every two sets."""
    flat = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, uses = np.unique(flat, return_inverse=True, return_counts=True)
    shared = uses[column] > 1
    owner, column = owner[shared], (np.cumsum(uses > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.float64)
    width = 4096
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, [first, first + width]))
        holds = np.zeros((len(sets), width), np.float32)
        holds[owner[part], column[part] - first] = 1
        total += holds @ holds.T
    np.fill_diagonal(total, [len(s) for s in sets])
    return total


def _confirmed(n_words: int, percent: int):
    """The links among some texts of a cluster, decided on their full shingle sets."""

    def confirm(texts: pd.DataFrame) -> pd.DataFrame:
        texts = texts.sort_values("id", ignore_index=True)
        sets = [s for part in slices(texts["text"]) for s in shingle_sets(part, n_words)]
        common = _intersections(sets)
        sizes = common.diagonal()
        return _forest(texts["id"].to_numpy(), 100 * common >= percent * (sizes[:, None] + sizes - common))

    return confirm


def _candidate_links(distinct: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that put all texts which may be similar into common clusters."""
    banded = distinct.select("id", F.explode("bands").alias("key"))
    shared = banded.groupBy("key").agg(F.count("*").alias("n"), F.min("id").alias("first")).where("n > 1")
    members = materialize(banded.join(materialize(shared, "buckets"), "key"), "bucket_members")
    large = members.where(F.col("n") > LARGE_BUCKET).select(F.col("id").alias("a"), F.col("first").alias("b"))
    small = (
        members.where(F.col("n") <= LARGE_BUCKET)
        .join(distinct.select("id", "signature"), "id")
        .select("key", "id", "signature")
        .repartition("key")
        .sortWithinPartitions("key", "id")
        .mapInPandas(_hints(percent), "a long, b long")
    )
    return large.unionByName(small)


def _may_be_in(ids: DataFrame) -> Column:
    """A filter on ``id`` that passes all of ``ids`` and few others, so that few texts have to move.

    It is one bit for each hashed id, in a table of fixed size: with very many
    ids it lets more pass, and the join behind it still decides.
    """
    bit = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    words = (
        ids.select(F.shiftright(bit, 6).alias("word"), F.expr("shiftleft(1L, cast(pmod(xxhash64(id), 64) as int))").alias("bits"))
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
        .toPandas()
    )
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[words["word"].to_numpy(np.int64)] = words["bits"]

    @F.pandas_udf("boolean")
    def passes(bits: pd.Series) -> pd.Series:
        places = bits.to_numpy()
        return pd.Series((table[places >> 6] >> (places & 63) & 1) == 1)

    return passes(bit)


def _confirmed_links(texts: DataFrame, clusters: DataFrame, n_words: int, percent: int) -> DataFrame:
    """Links between the texts of each cluster (id, component, n_shingles), pair of blocks by pair of blocks."""
    sizes = clusters.groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks")
    )
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.array_remove(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), F.col("block"))
    )
    work = (
        clusters.join(materialize(sizes, "cluster_sizes"), "component")
        .withColumn("block", own)
        .withColumn("other", F.explode(others))
        .select("id", "component", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"))
    )
    return (
        work.join(texts.where(_may_be_in(clusters)), "id")
        .groupBy("component", "left", "right")
        .applyInPandas(_confirmed(n_words, percent), "a long, b long")
    )


def near_duplicate_groups(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", n_words: int = 5, percent: int = 80
) -> DataFrame:
    """Group texts whose sets of ``n_words``-word shingles have a Jaccard similarity of ``percent`` % or more.

    Returns one row per input row: the id, ``n_shingles`` (size of its set),
    ``component_id`` (smallest id that links lead to, its own included) and
    ``kept`` (whether it is that one). Ids are unique, non-null integers.
    Null texts and texts without words have an empty set and are linked with
    nothing; equal texts are always linked. Other columns are ignored, and
    an empty table gives an empty result.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    sketches = materialize(_sketches(texts, n_words, percent), "sketches")
    classes = materialize(
        sketches.where("set_key is not null").groupBy("set_key").agg(F.min("id").alias("first_id")), "equal_sets"
    )
    distinct = sketches.join(classes.select(F.col("first_id").alias("id")), "id", "left_semi")
    clusters = connected_components(_candidate_links(distinct, percent)).join(sketches.select("id", "n_shingles"), "id")
    clusters = materialize(clusters, "clusters")
    groups = connected_components(_confirmed_links(texts, clusters, n_words, percent))
    component = F.coalesce("component", "first_id", "id")
    return (
        sketches.select("id", "n_shingles", "set_key")
        .join(classes, "set_key", "left")
        .join(groups.withColumnRenamed("id", "first_id"), "first_id", "left")
        .select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"), (component == F.col("id")).alias("kept"))
    )
