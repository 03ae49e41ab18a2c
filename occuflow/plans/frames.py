"""Framing jobs: join, gate, rejection reports and frame messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from occuflow.operators import decode, encode, frames
from occuflow.plans.inputs import decoded_log, readings, readings_once
from occuflow.session import run_folder
from occuflow.sources import tables
from occuflow.schemas import FEED_OF_TOPIC
from occuflow.sources.tables import registered_rooms, site_frame_sizes


def sensor_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-feed inner join per (site_id, timestamp, room_id), temperature in Celsius."""
    return frames.sensor_join(readings(spark, tables_dir))


def frame_quality_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate counts and verdict of every site-minute frame."""
    return frames.frame_quality_metrics(readings(spark, tables_dir), tables.rooms(spark, tables_dir))


def rejection_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected frame with its counts and log text."""
    return frames.rejection_report(frame_quality_metrics(spark, tables_dir))


def stage_log(spark: SparkSession, tables_dir: str, folder: str) -> dict[str, DataFrame]:
    """Decode the log once and write it, partitioned by kind, under ``folder``.

    Returns the written kinds read back: ``reading``, ``quarantine`` and
    ``dropped``. Reading them back cuts the lineage, so later steps never
    re-parse the log.
    """
    staged = decode.staged_log(decoded_log(spark, tables_dir), tables.rooms(spark, tables_dir))
    path = f"{folder}/staged_log"
    staged.write.partitionBy("kind").parquet(path)
    back = spark.read.parquet(path)
    return {k: back.where(F.col("kind") == k).drop("kind") for k in ("reading", "quarantine", "dropped")}


def transform_frames(spark: SparkSession, tables_dir: str, folder: str) -> dict[str, DataFrame]:
    """Decode, join, convert and gate; write quarantine, rejection report and accepted frames.

    Every output is a table under ``folder``; the returned frames read them back.
    """
    staged = stage_log(spark, tables_dir, folder)
    decode.quarantine_columns(staged["quarantine"]).write.parquet(
        f"{folder}/quarantine"
    )
    rooms = tables.rooms(spark, tables_dir)
    # The readings are grouped and judged once; everything below reads that table.
    frames.judged_rooms(staged["reading"], site_frame_sizes(rooms)).write.parquet(f"{folder}/judged_rooms")
    judged = spark.read.parquet(f"{folder}/judged_rooms")
    judged.select(*frames.FRAME_METRIC_COLUMNS).distinct().write.parquet(f"{folder}/frame_metrics")
    metrics = spark.read.parquet(f"{folder}/frame_metrics")
    frames.rejection_report(metrics).write.parquet(f"{folder}/rejection_report")
    frames.rows_of_accepted(judged).write.parquet(f"{folder}/frames")
    return {
        "frames": spark.read.parquet(f"{folder}/frames"),
        "rejection_report": spark.read.parquet(f"{folder}/rejection_report"),
        "quarantine": spark.read.parquet(f"{folder}/quarantine"),
        "frame_metrics": metrics,
    }


def frame_transform_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Validated frame rows; quarantine and rejection report are written beside them."""
    folder = folder or run_folder(spark, "frame_transform_job")
    return transform_frames(spark, tables_dir, folder)["frames"]


def accepted_frame_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted frame rows computed lazily, without writing side tables."""
    return frames.accepted_rows(readings(spark, tables_dir), tables.rooms(spark, tables_dir))


def frame_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One JSON array message per accepted frame, as published downstream."""
    return encode.frame_encode(accepted_frame_rows(spark, tables_dir))


def frame_acceptance_by_site_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames, accepted and rejected per site and UTC day."""
    m = frame_quality_metrics(spark, tables_dir)
    return (
        m.groupBy("site_id", F.to_date("timestamp").alias("reading_date"))
        .agg(
            F.count("*").alias("frames"),
            F.count_if("accepted").alias("accepted"),
            F.count_if(~F.col("accepted")).alias("rejected"),
        )
    )


def rejection_causes_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected frames per UTC day by their first failing cause."""
    m = frame_quality_metrics(spark, tables_dir).where(~F.col("accepted"))
    return m.groupBy(
        F.to_date("timestamp").alias("reading_date"), frames.rejection_cause(m).alias("cause")
    ).agg(F.count("*").alias("frames"))


def top_rejecting_sites(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` sites with the most rejected frames (ties by site id)."""
    per_site = frame_quality_metrics(spark, tables_dir).groupBy("site_id").agg(
        F.count_if(~F.col("accepted")).alias("rejected"), F.count("*").alias("frames")
    )
    ranked = per_site.orderBy(F.col("rejected").desc(), F.col("site_id").asc()).limit(top)
    # At most ``top`` rows reach this window; it numbers the final report.
    return ranked.select(
        F.row_number()
        .over(Window.orderBy(F.col("rejected").desc(), F.col("site_id").asc()))
        .cast("int")
        .alias("rank"),
        "site_id",
        "rejected",
        "frames",
    )


def room_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed room names not registered for their site, with the error text."""
    r = readings(spark, tables_dir)
    unknown = r.join(
        registered_rooms(tables.rooms(spark, tables_dir)), ["site_id", "room_id"], "left_anti"
    )
    return unknown.groupBy("site_id", "room_id").agg(F.count("*").alias("readings")).withColumn(
        "message", F.format_string("Room %s not exists!", F.col("room_id"))
    )


def feed_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of expected room readings that arrived usable, per site, feed and hour.

    expected = n x the frame minutes of the hour; received = distinct
    (minute, registered room) readings of the feed in that hour.
    """
    r = readings_once(spark, tables_dir)
    rooms = tables.rooms(spark, tables_dir)
    hour = F.date_trunc("hour", "timestamp")
    minutes = (
        r.select("site_id", "timestamp")
        .distinct()
        .groupBy("site_id", hour.alias("hour"))
        .agg(F.count("*").alias("frame_minutes"))
        .join(site_frame_sizes(rooms), "site_id", "left")
        .fillna(0, ["n"])
    )
    feed = F.create_map(*[x for t, f in FEED_OF_TOPIC.items() for x in (F.lit(t), F.lit(f))])
    received = (
        r.join(registered_rooms(rooms), ["site_id", "room_id"], "left_semi")
        .select("site_id", feed[F.col("topic")].alias("feed"), hour.alias("hour"), "timestamp", "room_id")
        .distinct()
        .groupBy("site_id", "feed", "hour")
        .agg(F.count("*").alias("received"))
    )
    feeds = minutes.withColumn("feed", F.explode(F.array(*[F.lit(f) for f in FEED_OF_TOPIC.values()])))
    out = feeds.join(received, ["site_id", "feed", "hour"], "left").fillna(0, ["received"])
    expected = (F.col("n") * F.col("frame_minutes")).cast("long")
    return out.select(
        "site_id",
        "feed",
        "hour",
        expected.alias("expected"),
        F.col("received").cast("long").alias("received"),
        F.try_divide(F.col("received"), expected).alias("completeness"),
    )
