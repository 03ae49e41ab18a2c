"""Light-meter poll jobs: classify responses, publish fresh readings, reconcile sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occuflow.functions.wire import is_json, json_object, parse_wire_ts
from occuflow.operators import decode, encode
from occuflow.plans.inputs import decoded_log
from occuflow.schemas import LIGHT_TOPIC
from occuflow.session import run_folder
from occuflow.sources import tables, topic_log

RESPONSE_SCHEMA = (
    "struct<room_id:string,measurements:array<struct<timestamp:string,light_level:double>>,"
    "error:string>"
)


def classify_polls(polls: DataFrame) -> DataFrame:
    """Status, last reading and luxmeter message of every light poll.

    Status, first that applies: timeout (no status or body), unparseable
    (not JSON), error (status not 200 or an ``error`` member), empty (no
    measurements), stale (the last measurement by position is not from the
    poll's minute), else fresh. Only fresh polls carry a message value.
    """
    body = F.col("body")
    obj = json_object(body)
    resp = F.from_json(body, RESPONSE_SCHEMA)
    measurements = resp.getField("measurements")
    last = F.try_element_at(measurements, F.lit(-1))
    last_ts = parse_wire_ts(last.getField("timestamp"))
    status = (
        F.when(F.col("http_status").isNull() | body.isNull(), "timeout")
        .when(~is_json(body), "unparseable")
        .when((F.col("http_status") != 200) | F.coalesce(F.map_contains_key(obj, "error"), F.lit(False)), "error")
        .when(F.coalesce(F.size(measurements), F.lit(0)) <= 0, "empty")
        .when(
            ~F.coalesce(last_ts == F.date_trunc("minute", "polled_at"), F.lit(False)), "stale"
        )
        .otherwise("fresh")
    )
    classified = polls.select(
        "poll_id",
        "polled_at",
        "site_id",
        "room_id",
        status.alias("status"),
        resp.getField("room_id").alias("body_room"),
        last_ts.alias("last_ts"),
        last.getField("light_level").alias("last_level"),
    )
    reached = F.col("status").isin("stale", "fresh")
    return classified.select(
        "poll_id",
        "polled_at",
        "site_id",
        "room_id",
        "status",
        F.when(reached, F.col("last_ts")).alias("timestamp"),
        F.when(reached, F.col("last_level")).alias("light_level"),
        # A fresh poll whose body names no room cannot be keyed; it carries no message.
        F.when(
            (F.col("status") == "fresh") & F.col("body_room").isNotNull(),
            encode.light_value(F.col("body_room"), F.col("last_ts"), F.col("last_level")),
        ).alias("value"),
    )


def lux_ingest_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Classify every poll; publish fresh readings to the luxmeter topic, keep the rest as rejects."""
    folder = folder or run_folder(spark, "lux_ingest_job")
    polls = classify_polls(tables.read_table(spark, tables_dir, "light_polls"))
    polls.write.parquet(f"{folder}/polls")
    polls = spark.read.parquet(f"{folder}/polls")
    polls.where(F.col("status") != "fresh").write.parquet(f"{folder}/rejects")
    codes = tables.sites(spark, tables_dir).select("site_id", "site_code")
    fresh = polls.where(F.col("status") == "fresh").join(codes, "site_id", "left")
    topic_log.publish(fresh, LIGHT_TOPIC, f"{folder}/log", F.col("site_code"), F.col("value"), F.col("poll_id"))
    return polls.select("poll_id", "site_id", "room_id", "status", "timestamp", "light_level", "value")


def light_poll_status_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Light polls per site, UTC day and outcome."""
    polls = classify_polls(tables.read_table(spark, tables_dir, "light_polls"))
    return polls.groupBy("site_id", F.to_date("polled_at").alias("poll_date"), "status").agg(
        F.count("*").alias("polls")
    )


def polled_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every measurement of every successful poll, not only the last of each."""
    polls = tables.read_table(spark, tables_dir, "light_polls").where(F.col("http_status") == 200)
    resp = F.from_json("body", RESPONSE_SCHEMA)
    return polls.select(
        "site_id", "polled_at", "poll_id", resp.getField("room_id").alias("room_id"),
        F.explode(resp.getField("measurements")).alias("m"),
    ).select(
        "site_id",
        "room_id",
        parse_wire_ts(F.col("m.timestamp")).alias("timestamp"),
        F.col("m.light_level").alias("light_level"),
        "polled_at",
        "poll_id",
    ).where(F.col("room_id").isNotNull() & F.col("timestamp").isNotNull())


def light_source_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Light levels that differ between API polls and the luxmeter topic, per room and minute."""
    points = polled_points(spark, tables_dir)
    poll_side = points.groupBy("site_id", "room_id", "timestamp").agg(
        F.max_by("light_level", F.struct("polled_at", "poll_id")).alias("poll_light")
    )
    topic_side = (
        decode.light_readings(decoded_log(spark, tables_dir))
        .groupBy("site_id", "room_id", "timestamp")
        .agg(F.max_by("light_level", F.struct("offset", "partition")).alias("topic_light"))
    )
    both = poll_side.join(topic_side, ["site_id", "room_id", "timestamp"])
    return both.where(~F.col("poll_light").eqNullSafe(F.col("topic_light"))).select(
        "site_id", "room_id", "timestamp", "poll_light", "topic_light"
    )
