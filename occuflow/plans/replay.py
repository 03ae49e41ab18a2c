"""Arrival-order replay jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from occuflow.operators import replay
from occuflow.operators.decode import valid_messages
from occuflow.plans.inputs import decoded_log
from occuflow.session import materialize
from occuflow.sources import tables


def _batched(spark: SparkSession, tables_dir: str, with_readings: bool) -> DataFrame:
    """Arrival-order batches of the usable messages.

    Numbering reads its input twice (chunk counts and rows), so the usable
    messages are written once first and the log is parsed once.
    """
    rooms = tables.rooms(spark, tables_dir)
    cols = ["topic", "site_id", "partition", "offset"] + (["readings"] if with_readings else [])
    valid = materialize(valid_messages(decoded_log(spark, tables_dir), rooms).select(*cols), "valid_messages")
    return replay.count_window(valid, rooms)


def count_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each site's messages per feed in full arrival-order batches (partial tails withheld)."""
    return _batched(spark, tables_dir, False).select("topic", "site_id", "partition", "offset", "batch_no")


def arrival_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate counts of the k-th batch frames, joined within each batch on (timestamp, room).

    The batches are written once, since both the reached-batch test and the
    join read them.
    """
    batched = materialize(_batched(spark, tables_dir, True), "arrival_batches")
    return replay.arrival_alignment(batched, tables.rooms(spark, tables_dir))
