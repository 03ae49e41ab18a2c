"""Shared inputs of the jobs: the decoded topic log and the feed readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from occuflow.operators.decode import decode_messages, feed_readings
from occuflow.session import materialize, use_utc
from occuflow.sources import tables


def decoded_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic-log message decoded or given a quarantine reason."""
    use_utc(spark)
    return decode_messages(tables.sensor_messages(spark, tables_dir), tables.sites(spark, tables_dir))


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four feeds' readings in one long table (kept thermostat arrays only)."""
    return feed_readings(decoded_log(spark, tables_dir), tables.rooms(spark, tables_dir))


def decoded_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decoded log without raw payloads, written once to the shared folder.

    For jobs that read the decoded log in several branches: the log is parsed
    once and the branches read the written table, which also cuts the lineage.
    """
    return materialize(decoded_log(spark, tables_dir).drop("payload"), "decoded_log")


def readings_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed readings, written once for jobs that read them in several branches."""
    return materialize(readings(spark, tables_dir), "readings")
