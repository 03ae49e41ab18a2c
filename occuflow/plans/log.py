"""Topic-log jobs: scanning a topic from offsets and publishing to a topic-log sink."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occuflow.schemas import CO2_TOPIC, LIGHT_TOPIC
from occuflow.session import run_folder
from occuflow.sources import tables, topic_log


def topic_scan(
    spark: SparkSession,
    tables_dir: str,
    topic: str = CO2_TOPIC,
    start: str | Mapping[int, int] = "earliest",
) -> DataFrame:
    """One topic of the landed topic log from given starting offsets, unchanged."""
    return topic_log.topic_scan(tables.sensor_messages(spark, tables_dir), topic, start)


def topic_sink(
    spark: SparkSession, tables_dir: str, topic: str = LIGHT_TOPIC, folder: str | None = None
) -> DataFrame:
    """Write one topic's messages to a topic-log folder and read them back.

    Rerunning into the same folder adds nothing: messages already held are
    recognised by (topic, partition, offset).
    """
    folder = folder or f"{run_folder(spark, 'topic_sink')}/log"
    msgs = topic_log.topic_scan(tables.sensor_messages(spark, tables_dir), topic)
    topic_log.write_log(msgs, folder)
    return topic_log.read_log(spark, folder).where(F.col("topic") == topic)
