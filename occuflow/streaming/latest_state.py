"""The latest-state table: upserts in batch and per micro-batch.

Updates are appended as plain Parquet and merged when the table is read. The
merge keeps the greatest (timestamp, offset) per room and measure group, so it
does not matter in which order updates arrive or whether one arrives twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from occuflow.operators import history


def read_latest_state(spark: SparkSession, table: str) -> DataFrame:
    """The current per-room latest-state structs (empty when the table is new)."""
    try:
        updates = spark.read.schema(history.LATEST_STATE_SCHEMA).parquet(table)
    except AnalysisException:
        updates = spark.createDataFrame([], history.LATEST_STATE_SCHEMA)
    return history.merge_latest_state(updates)


def upsert_latest_state(updates: DataFrame, table: str) -> None:
    """Append the rooms whose latest state ``updates`` change."""
    held = read_latest_state(updates.sparkSession, table)
    merged = history.merge_latest_state(held.unionByName(updates.select(*held.columns)))
    merged.subtract(held).write.mode("append").parquet(table)
