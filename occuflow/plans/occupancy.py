"""Occupancy jobs: scoring, the prediction store and the reports built on predictions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occuflow.operators import encode, history, scoring
from occuflow.operators import frames as frames_ops
from occuflow.operators.decode import feed_readings
from occuflow.plans.frames import accepted_frame_rows, frame_encode, transform_frames
from occuflow.plans.inputs import decoded_once, readings, readings_once
from occuflow.sources.tables import site_frame_sizes
from occuflow.schemas import PREDICTION_COLUMNS, PREDICTION_TOPIC
from occuflow.session import materialize, run_folder
from occuflow.sources import store, tables, topic_log

FRAME_ELEMENT = (
    "array<struct<timestamp:string,room_id:string,temperature:double,humidity:double,"
    "light_level:double,co2:double,humidity_ratio:double>>"
)


# A model in the form the jobs take it: rows with the features in, the same rows with ``occupancy`` out.
Score = Callable[[DataFrame], DataFrame]


def predictions(spark: SparkSession, tables_dir: str, score: Score = scoring.score_standin) -> DataFrame:
    """Accepted frame rows scored by a model (by default the stand-in rule), computed lazily."""
    return score(accepted_frame_rows(spark, tables_dir)).select(*PREDICTION_COLUMNS)


def occupancy_batch_job(
    spark: SparkSession,
    tables_dir: str,
    store_path: str | None = None,
    folder: str | None = None,
    score: Score = scoring.score_standin,
) -> DataFrame:
    """Decode, join, convert, gate and score the topic log; store the predictions.

    Quarantine, frame metrics and the rejection report are written under
    ``folder``; new predictions are added to ``store_path``, and a rerun over
    the same input adds nothing. Returns the store's rows.
    """
    folder = folder or run_folder(spark, "occupancy_batch_job")
    store_path = store_path or f"{folder}/predictions"
    out = transform_frames(spark, tables_dir, folder)
    store.append_new(score(out["frames"]), store_path)
    return store.read_store(spark, store_path).select(*PREDICTION_COLUMNS)


def prediction_backfill_job(
    spark: SparkSession,
    tables_dir: str,
    dates: Iterable[str] | None = None,
    store_path: str | None = None,
    score: Score = scoring.score_standin,
) -> DataFrame:
    """Recompute predictions of the chosen UTC dates and replace only those partitions.

    ``dates`` defaults to every date with readings. A chosen date without
    predictions becomes empty. Other partitions of the store are left as they
    are; running twice gives the same store.
    """
    store_path = store_path or f"{run_folder(spark, 'prediction_backfill_job')}/predictions"
    # Finding the dates and scoring both read the readings, so the log behind them is decoded once.
    logged = readings_once(spark, tables_dir) if dates is None else readings(spark, tables_dir)
    if dates is None:
        dates = [r[0] for r in logged.select(F.to_date("timestamp")).distinct().collect()]
    chosen = [str(d) for d in dates]
    scored = score(frames_ops.accepted_rows(logged, tables.rooms(spark, tables_dir))).select(*PREDICTION_COLUMNS)
    fresh = scored.where(F.to_date("timestamp").cast("string").isin(chosen))
    store.replace_dates(fresh, store_path, chosen)
    return store.read_store(spark, store_path)


def prediction_export_job(
    spark: SparkSession,
    tables_dir: str,
    location: str | None = None,
    format: str = "json",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write every prediction as a document to a store of the chosen format; returns what this run wrote."""
    location = location or f"{run_folder(spark, 'prediction_export_job')}/documents"
    documents = predictions(spark, tables_dir).select("site_id", *encode.prediction_fields())
    return store.export(documents, location, format, options or {})


def daily_occupancy_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored and occupied minutes per room and UTC day."""
    p = predictions(spark, tables_dir)
    return p.groupBy("site_id", "room_id", F.to_date("timestamp").alias("reading_date")).agg(
        F.count("*").alias("scored_minutes"),
        F.count_if(F.col("occupancy") == 1).alias("occupied_minutes"),
    )


def hourly_room_climate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly means of each room's climate over validated, scored rows."""
    p = predictions(spark, tables_dir)
    return p.groupBy("site_id", "room_id", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.count("*").alias("readings"),
        F.avg("temperature").alias("avg_temperature"),
        F.avg("humidity").alias("avg_humidity"),
        F.avg("co2").alias("avg_co2"),
        F.avg("light_level").alias("avg_light_level"),
        F.avg("occupancy").alias("occupied_share"),
    )


def occupancy_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximal runs of consecutive occupied minutes per room."""
    return history.occupancy_sessions(predictions(spark, tables_dir))


def _with_room_type(p: DataFrame, rooms: DataFrame) -> DataFrame:
    types = rooms.select("site_id", "room_id", "room_type").dropDuplicates(["site_id", "room_id"])
    return p.join(types, ["site_id", "room_id"])


def site_occupancy_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored and occupied rows by site kind and room type, with kind subtotals and a total."""
    p = _with_room_type(predictions(spark, tables_dir), tables.rooms(spark, tables_dir))
    kinds = tables.sites(spark, tables_dir).select("site_id", "kind")
    rolled = (
        p.join(kinds, "site_id")
        .rollup("kind", "room_type")
        .agg(
            F.count("*").alias("scored"),
            F.count_if(F.col("occupancy") == 1).alias("occupied"),
            F.grouping_id().alias("_gid"),
        )
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    return rolled.select(level.cast("int").alias("level"), "kind", "room_type", "scored", "occupied")


def hourly_occupancy_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of occupied predictions by room type and UTC hour of day."""
    p = _with_room_type(predictions(spark, tables_dir), tables.rooms(spark, tables_dir))
    return (
        p.groupBy("room_type", F.hour("timestamp").cast("int").alias("hour_of_day"))
        .agg(F.count("*").alias("scored"), F.count_if(F.col("occupancy") == 1).alias("occupied"))
        .withColumn("share", F.col("occupied") / F.col("scored"))
    )


def audit_matches(audits: DataFrame, predicted: DataFrame) -> DataFrame:
    """Recorded audits with the prediction of their room and minute (null when unmatched)."""
    recorded = audits.where(F.col("occupied").isNotNull()).select(
        "audit_id", "site_id", "room_id", "method", "occupied",
        F.date_trunc("minute", "observed_at").alias("timestamp"),
    )
    return recorded.join(
        predicted.select("site_id", "room_id", "timestamp", "occupancy"),
        ["site_id", "room_id", "timestamp"],
        "left",
    )


def confusion_by_method(matched: DataFrame) -> DataFrame:
    """Per audit method: audits, unmatched and the confusion counts."""
    pred, seen = F.col("occupancy"), F.col("occupied")
    return matched.groupBy("method").agg(
        F.count("*").alias("audits"),
        F.count_if(pred.isNull()).alias("unmatched"),
        F.count_if((pred == 1) & (seen == 1)).alias("tp"),
        F.count_if((pred == 1) & (seen == 0)).alias("fp"),
        F.count_if((pred == 0) & (seen == 0)).alias("tn"),
        F.count_if((pred == 0) & (seen == 1)).alias("fn"),
    )


def audit_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted occupancy against observed audits, per audit method."""
    audits = tables.read_table(spark, tables_dir, "occupancy_audits")
    return confusion_by_method(audit_matches(audits, predictions(spark, tables_dir)))


def live_view_job(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """The live dashboard table: each site's latest accepted frame with an occupied flag.

    Each refresh adds the new rows to the snapshot table at ``snapshot`` and
    takes back those of earlier frames.
    """
    snapshot = snapshot or f"{run_folder(spark, 'live_view_job')}/snapshot"
    store.refresh_view(history.latest_frame_rows(predictions(spark, tables_dir)), snapshot)
    return history.latest_frame_rows(store.read_store(spark, snapshot).drop("reading_date"))


def prediction_messages(spark: SparkSession, tables_dir: str, score: Score = scoring.score_standin) -> DataFrame:
    """Score the published frame messages and build one prediction message per row.

    The frame messages are decoded again from their JSON, as a separate
    scoring service would receive them; key_text is the site's gateway code.
    """
    frames_msgs = frame_encode(spark, tables_dir)
    rows = frames_msgs.select("site_id", F.inline(F.from_json("value", FRAME_ELEMENT))).withColumn(
        "timestamp", F.to_timestamp("timestamp", "yyyy-MM-dd'T'HH:mm:ss")
    )
    scored = score(rows)
    codes = tables.sites(spark, tables_dir).select("site_id", F.col("site_code").alias("key_text"))
    return scored.join(codes, "site_id", "left").select(
        "site_id",
        "timestamp",
        "room_id",
        "key_text",
        F.col("occupancy").cast("int").alias("occupancy"),
        encode.prediction_value(scored).alias("value"),
    )


def occupancy_scoring_job(
    spark: SparkSession, tables_dir: str, log_folder: str | None = None, score: Score = scoring.score_standin
) -> DataFrame:
    """Prediction messages for every frame row, published to the prediction topic once for each site, minute and room."""
    log_folder = log_folder or f"{run_folder(spark, 'occupancy_scoring_job')}/log"
    msgs = materialize(prediction_messages(spark, tables_dir, score), "prediction_messages")
    scored = F.concat_ws("/", "site_id", "timestamp", "room_id")
    topic_log.publish(msgs, PREDICTION_TOPIC, log_folder, F.col("key_text"), F.col("value"), scored)
    return msgs


def latest_messages(spark: SparkSession, tables_dir: str, n: int = 4) -> DataFrame:
    """The last ``n`` prediction messages of each site, as the dashboard buffer keeps them.

    Arrival order is publication order: frame by frame in time, and within a
    frame in element (room id) order. A room can appear twice when a frame
    holds fewer rows than ``n``.
    """
    msgs = prediction_messages(spark, tables_dir).withColumn(
        "arrival", F.struct("timestamp", "room_id")
    )
    return history.latest_messages(msgs, n).select(
        "site_id", "position", "timestamp", "room_id", "key_text", "occupancy", "value"
    )


def site_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per site and day: frames, acceptance, occupancy, CO2 and quarantined messages.

    Quarantined messages count on the UTC date of their arrival in the log,
    for the site whose gateway code is their key. The log is decoded once and
    checkpointed; frames, predictions and quarantine counts read it.
    """
    decoded = decoded_once(spark, tables_dir)
    rooms = tables.rooms(spark, tables_dir)
    r = feed_readings(decoded, rooms)
    judged = frames_ops.judged_rooms(r, site_frame_sizes(rooms))
    frame_rows = judged.select("site_id", "timestamp", "accepted").distinct()
    acc = frame_rows.groupBy("site_id", F.to_date("timestamp").alias("reading_date")).agg(
        F.count("*").alias("frames"), F.count_if("accepted").alias("accepted")
    )
    scored = scoring.score_standin(frames_ops.rows_of_accepted(judged))
    occ = scored.groupBy("site_id", F.to_date("timestamp").alias("reading_date")).agg(
        F.count("*").alias("scored_rows"),
        F.count_if(F.col("occupancy") == 1).alias("occupied_rows"),
        F.avg("co2").alias("avg_co2"),
    )
    quarantined = (
        decoded.where(F.col("reason").isNotNull() & F.col("site_id").isNotNull())
        .groupBy("site_id", F.to_date("msg_ts").alias("reading_date"))
        .agg(F.count("*").alias("quarantined"))
    )
    return (
        acc.join(occ, ["site_id", "reading_date"], "left")
        .join(quarantined, ["site_id", "reading_date"], "left")
        .select(
            "site_id",
            "reading_date",
            "frames",
            "accepted",
            F.coalesce("scored_rows", F.lit(0)).alias("scored_rows"),
            F.coalesce("occupied_rows", F.lit(0)).alias("occupied_rows"),
            "avg_co2",
            F.coalesce("quarantined", F.lit(0)).alias("quarantined"),
        )
    )
