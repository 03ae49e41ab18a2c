"""Numbering rows within very large groups without one task per group.

A plain ``row_number()`` over ``Window.partitionBy(group)`` sends a whole
group to one task; one busy site can hold a large share of all messages.
Instead rows are cut into chunks of a numeric ordering key, each chunk is
numbered on its own, and chunk offsets come from a prefix sum over per-chunk
counts, a table that is smaller than the data by the chunk width.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def chunked_position(
    df: DataFrame,
    group_cols: Sequence[str],
    order_key: Column,
    chunk_width: int,
    name: str = "position",
    total_name: str | None = None,
) -> DataFrame:
    """Add ``name``: the 0-based position of each row in its group, by ascending ``order_key``.

    ``order_key`` must be a non-null long; ties are broken arbitrarily (use a
    unique key). ``total_name``, if given, adds the group's row count.
    """
    group_cols = list(group_cols)
    keyed = df.withColumn("_order_key", order_key).withColumn(
        "_chunk", F.floor(F.col("_order_key") / F.lit(chunk_width)).cast("long")
    )
    # Both windows share one exchange on (group, chunk); the chunk counts are
    # read from the numbered rows, so the input is computed once.
    chunk = Window.partitionBy(*group_cols, "_chunk")
    numbered = keyed.withColumn(
        "_in_chunk", F.row_number().over(chunk.orderBy("_order_key")) - 1
    ).withColumn("_chunk_rows", F.count(F.lit(1)).over(chunk))
    counts = numbered.groupBy(*group_cols, "_chunk").agg(F.max("_chunk_rows").alias("_chunk_rows"))
    before = Window.partitionBy(*group_cols).orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    starts = counts.withColumn(
        "_chunk_start", F.coalesce(F.sum("_chunk_rows").over(before), F.lit(0)).cast("long")
    )
    if total_name:
        starts = starts.withColumn(
            total_name, F.sum("_chunk_rows").over(Window.partitionBy(*group_cols)).cast("long")
        )
    out = numbered.join(starts.drop("_chunk_rows"), [*group_cols, "_chunk"]).withColumn(
        name, (F.col("_chunk_start") + F.col("_in_chunk")).cast("long")
    )
    return out.drop("_order_key", "_chunk", "_chunk_rows", "_chunk_start", "_in_chunk")


def chunked_dense_rank_desc(
    df: DataFrame,
    group_cols: Sequence[str],
    ts_col: str,
    chunk: Column,
    name: str = "recency_rank",
) -> DataFrame:
    """1-based rank of distinct values ``ts_col`` per group, newest first.

    ``df`` must already hold distinct (group, ts) rows. ``chunk`` is a
    coarsening of ``ts_col`` that preserves its order (for example its date).
    """
    group_cols = list(group_cols)
    keyed = df.withColumn("_chunk", chunk)
    within = Window.partitionBy(*group_cols, "_chunk")
    numbered = keyed.withColumn(
        "_in_chunk", F.row_number().over(within.orderBy(F.col(ts_col).desc()))
    ).withColumn("_chunk_rows", F.count(F.lit(1)).over(within))
    counts = numbered.groupBy(*group_cols, "_chunk").agg(F.max("_chunk_rows").alias("_chunk_rows"))
    newer = Window.partitionBy(*group_cols).orderBy(F.col("_chunk").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    starts = counts.withColumn(
        "_chunk_start", F.coalesce(F.sum("_chunk_rows").over(newer), F.lit(0)).cast("long")
    ).drop("_chunk_rows")
    out = numbered.join(starts, [*group_cols, "_chunk"]).withColumn(
        name, (F.col("_chunk_start") + F.col("_in_chunk")).cast("int")
    )
    return out.drop("_chunk", "_chunk_rows", "_chunk_start", "_in_chunk")
