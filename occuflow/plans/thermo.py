"""Thermostat file jobs: reading landed files, ingesting them and checking them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from occuflow.operators import decode, encode
from occuflow.plans.inputs import decoded_log
from occuflow.schemas import CO2_TOPIC, HUMIDITY_TOPIC, LIGHT_TOPIC, THERMO_TOPIC
from occuflow.session import materialize, run_folder
from occuflow.sources import tables, thermo_files, topic_log

# The thermostat poller gives a file 11 tries, one second apart.
ON_TIME_SECONDS = 11


def thermo_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of every thermostat CSV file under ``folder``."""
    return thermo_files.thermo_rows(thermo_files.read_files(spark, folder)).select(
        *thermo_files.ROW_COLUMNS
    )


def thermo_minute_scan(spark: SparkSession, folder: str, minute: datetime | str) -> DataFrame:
    """Typed rows of only the files named after ``minute``; other files are not opened."""
    files = thermo_files.read_files(spark, folder, thermo_files.minute_glob(minute))
    return thermo_files.thermo_rows(files).select(*thermo_files.ROW_COLUMNS)


def landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed-file listing (path, body, landed_at), one row per distinct path."""
    return (
        tables.read_table(spark, tables_dir, "thermo_files")
        .select("path", "body", "landed_at")
        .dropDuplicates(["path"])
    )


def thermo_messages(files: DataFrame) -> DataFrame:
    """One thermostat message per file: a JSON array of its lines, or ``null`` when late.

    A file is on time when it landed at most 11 seconds after its minute, the
    poller's retry window. Array elements keep the file's line order and
    text timestamps; an empty temperature becomes NaN.
    """
    site_code, controller, minute = thermo_files.path_parts(F.col("path"))
    on_time = F.coalesce(
        F.col("landed_at") <= minute + F.expr(f"INTERVAL {ON_TIME_SECONDS} SECONDS"), F.lit(False)
    )
    lines = thermo_files.body_lines(files.select("path", "body"))
    temp = F.when(F.trim("temp_text") == "", F.lit(float("nan"))).otherwise(
        F.col("temp_text").try_cast("double")
    )
    elements = lines.groupBy("path").agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    F.col("line_no"),
                    F.struct(
                        F.col("ts_text").alias("timestamp"),
                        F.col("room_id").alias("room_id"),
                        temp.alias("temperature"),
                    ).alias("e"),
                )
            )
        ).alias("lines")
    )
    body = encode.bare_non_finite(
        F.to_json(F.transform(F.coalesce("lines", F.array()), lambda x: x.getField("e"))), ("temperature",)
    )
    return (
        files.join(elements, "path", "left")
        .select(
            "path",
            site_code.alias("site_code"),
            controller.alias("controller"),
            minute.alias("file_minute"),
            on_time.alias("on_time"),
            F.when(on_time, F.coalesce(body, F.lit("[]"))).otherwise(F.lit("null")).alias("value"),
        )
    )


def thermo_ingest_job(spark: SparkSession, tables_dir: str, log_folder: str | None = None) -> DataFrame:
    """One thermostat message per landed file, published to the thermostat topic.

    Messages are keyed by the site code, so each site's thermostat messages
    share a topic partition.
    """
    msgs = materialize(thermo_messages(landed_files(spark, tables_dir)), "thermo_messages")
    log_folder = log_folder or f"{run_folder(spark, 'thermo_ingest_job')}/log"
    topic_log.publish(msgs, THERMO_TOPIC, log_folder, F.col("site_code"), F.col("value"), F.col("path"))
    return msgs


def missing_thermo_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Controller-minutes the other feeds reported but whose file was absent or late."""
    decoded = decoded_log(spark, tables_dir)
    minutes = (
        decoded.where(F.col("reason").isNull() & F.col("topic").isin(CO2_TOPIC, HUMIDITY_TOPIC, LIGHT_TOPIC))
        .select("site_id", F.inline("readings"))
        .select("site_id", "timestamp")
        .distinct()
    )
    controllers = tables.rooms(spark, tables_dir).select("site_id", "controller").distinct()
    codes = tables.sites(spark, tables_dir).select("site_id", "site_code")
    files = thermo_messages(landed_files(spark, tables_dir)).groupBy(
        "site_code", "controller", F.col("file_minute").alias("timestamp")
    ).agg(F.max(F.col("on_time").cast("int")).alias("any_on_time"))
    pairs = minutes.join(controllers, "site_id").join(codes, "site_id")
    matched = pairs.join(files, ["site_code", "controller", "timestamp"], "left")
    reason = F.when(F.col("any_on_time").isNull(), "absent").when(F.col("any_on_time") == 0, "late")
    return matched.select("site_id", "controller", "timestamp", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def _normalised(temp: str) -> Column:
    """Temperature with NaN folded into null: both mean the value is missing."""
    return F.when(~F.isnan(F.col(temp)), F.col(temp))


def thermo_file_topic_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each controller-minute's landed file with the thermostat messages of the log."""
    file_rows = thermo_files.thermo_rows(landed_files(spark, tables_dir).select("path", "body"))
    file_side = file_rows.groupBy(
        "site_code", "controller", F.col("file_minute").alias("minute")
    ).agg(
        F.count("*").alias("file_rows"),
        F.sort_array(F.collect_list(F.struct("room_id", _normalised("temperature").alias("t")))).alias("fm"),
    )
    arrays = decode.thermo_arrays(decoded_log(spark, tables_dir), tables.rooms(spark, tables_dir))
    elements = (
        arrays.where(F.col("controller").isNotNull())
        .select("key_text", "controller", F.inline("readings"))
    )
    topic_side = elements.groupBy(
        F.col("key_text").alias("site_code"), "controller", F.col("timestamp").alias("minute")
    ).agg(
        F.count("*").alias("topic_rows"),
        F.sort_array(F.collect_list(F.struct("room_id", _normalised("temperature_f").alias("t")))).alias("tm"),
    )
    both = file_side.join(topic_side, ["site_code", "controller", "minute"], "full")
    return both.select(
        "site_code",
        "controller",
        "minute",
        "file_rows",
        "topic_rows",
        F.coalesce(F.col("fm") == F.col("tm"), F.lit(False)).alias("matched"),
    )
