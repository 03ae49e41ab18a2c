"""Corrections of the prediction history: late readings and frames rebuilt from other landings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from occuflow.operators import recovery, scoring
from occuflow.operators.frames import FRAME_KEY, frame_quality_metrics
from occuflow.plans.inputs import readings_once
from occuflow.plans.occupancy import Score, predictions
from occuflow.plans.polls import polled_points
from occuflow.plans.push import pushed_messages
from occuflow.schemas import LIGHT_TOPIC, PREDICTION_COLUMNS, THERMO_TOPIC
from occuflow.session import materialize, run_folder
from occuflow.sources import store, tables, thermo_files


def late_revisions(published: DataFrame, final: DataFrame) -> DataFrame:
    """What turns ``published`` predictions into the ``final`` ones, as rows with an action.

    Frames that only became complete with late readings are added. Those that
    looked complete in time, but no longer are, are retracted as published.
    """
    key = list(FRAME_KEY)
    added = final.join(published.select(*key).distinct(), key, "left_anti").withColumn("action", F.lit(store.ADD))
    gone = published.join(final.select(*key).distinct(), key, "left_anti").withColumn("action", F.lit(store.RETRACT))
    columns = [*PREDICTION_COLUMNS, "action"]
    return added.select(*columns).unionByName(gone.select(*columns))


def late_revision_job(
    spark: SparkSession,
    tables_dir: str,
    published: DataFrame,
    store_path: str | None = None,
    score: Score = scoring.score_standin,
) -> DataFrame:
    """Correct a history of predictions ``published`` in time, now that late readings are in.

    The history at ``store_path`` gets the published predictions that it has
    never had, and then the revisions, which are returned. A rerun over the same
    input changes nothing.
    """
    folder = run_folder(spark, "late_revision_job")
    store_path = store_path or f"{folder}/predictions"
    final = materialize(predictions(spark, tables_dir, score), "final_predictions")
    late_revisions(published, final).write.parquet(f"{folder}/revisions")
    revisions = spark.read.parquet(f"{folder}/revisions")
    store.append_new(published, store_path)
    store.apply_revisions(revisions, store_path)
    return revisions


def landed_readings(spark: SparkSession, tables_dir: str) -> list[tuple[DataFrame, str | Column, str]]:
    """Readings that were landed outside the topic log, with their topic and the column that says when they arrived."""
    codes = tables.sites(spark, tables_dir).select("site_id", "site_code")
    files = tables.read_table(spark, tables_dir, "thermo_files").select("path", "body", "landed_at").dropDuplicates(["path"])
    thermo = (
        thermo_files.thermo_rows(files.select("path", "body"))
        .join(files.select("path", "landed_at"), "path")
        .join(codes, "site_code")
        .withColumnRenamed("temperature", "temperature_f")
    )
    pushed = pushed_messages(spark, tables_dir).where("reason IS NULL").select("topic", "site_id", "msg_ts", F.inline("readings"))
    return [(thermo, THERMO_TOPIC, "landed_at"), (polled_points(spark, tables_dir), LIGHT_TOPIC, "polled_at"), (pushed, F.col("topic"), "msg_ts")]


def frame_recovery_job(
    spark: SparkSession,
    tables_dir: str,
    store_path: str | None = None,
    folder: str | None = None,
    score: Score = scoring.score_standin,
) -> DataFrame:
    """Rebuild rejected frames with readings that were landed outside the topic log, and score them.

    Recovered predictions are added to the history at ``store_path``; a rerun
    adds nothing. Frames that stay incomplete are listed in ``unrecovered``
    under ``folder``, with the counts for which they were rejected.
    """
    folder = folder or run_folder(spark, "frame_recovery_job")
    store_path = store_path or f"{folder}/predictions"
    rooms = tables.rooms(spark, tables_dir)
    logged = readings_once(spark, tables_dir)
    rejected = materialize(frame_quality_metrics(logged, rooms).where("NOT accepted"), "rejected_frames")
    offered = recovery.candidates(recovery.readings_of(rejected, rooms, logged), F.col("topic"), recovery.LOGGED, F.col("offset"))
    for landed, topic, arrived in landed_readings(spark, tables_dir):
        known = recovery.readings_of(rejected, rooms, landed)
        offered = offered.unionByName(recovery.candidates(known, topic, recovery.LANDED, F.unix_micros(arrived)))
    score(recovery.recovered_rows(offered, rooms)).write.parquet(f"{folder}/recovered")
    recovered = spark.read.parquet(f"{folder}/recovered")
    rejected.join(recovered.select(*FRAME_KEY).distinct(), list(FRAME_KEY), "left_anti").write.parquet(f"{folder}/unrecovered")
    store.apply_revisions(recovered.withColumn("action", F.lit(store.ADD)), store_path)
    return recovered.select(*PREDICTION_COLUMNS, "filled")
