"""Feed monitoring: resends, latency, dropped arrays, approximate counts, registry checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from occuflow.functions.wire import is_usable
from occuflow.operators import decode
from occuflow.operators.decode import valid_messages
from occuflow.plans.inputs import decoded_log, readings
from occuflow.sources import tables

# Relative standard deviation of the distinct-room sketch (HyperLogLog++).
ROOMS_RSD = 0.01
# percentile_approx accuracy: rank error is at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def resend_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated deliveries of byte-identical payloads per topic and gateway key.

    Payload groups are aggregated map-side first, so a busy gateway's
    messages are combined in every task before the shuffle.
    """
    log = tables.sensor_messages(spark, tables_dir).where(
        F.col("key").isNotNull() & F.col("value").isNotNull()
    )
    groups = log.groupBy("topic", "key", "value").agg(F.count("*").alias("copies")).where(
        F.col("copies") > 1
    )
    return groups.groupBy("topic", F.col("key").cast("string").alias("key_text")).agg(
        F.count("*").alias("repeated_payloads"), F.sum(F.col("copies") - 1).alias("extra_copies")
    )


def feed_latency_report(spark: SparkSession, tables_dir: str, late_seconds: int = 60) -> DataFrame:
    """Arrival lag of usable messages behind their reading minute, per topic and site."""
    msgs = valid_messages(decoded_log(spark, tables_dir), tables.rooms(spark, tables_dir))
    first = F.try_element_at("readings", F.lit(1)).getField("timestamp")
    lag = (F.unix_micros("msg_ts") - F.unix_micros(first)) / F.lit(1_000_000.0)
    return msgs.select("topic", "site_id", lag.alias("lag")).groupBy("topic", "site_id").agg(
        F.count("*").alias("messages"),
        F.avg("lag").alias("avg_lag"),
        F.max("lag").alias("max_lag"),
        F.count_if(F.col("lag") > late_seconds).alias("late"),
    )


def thermo_cardinality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thermostat messages dropped because their size differs from their controller's rooms."""
    arrays = decode.thermo_arrays(decoded_log(spark, tables_dir), tables.rooms(spark, tables_dir))
    dropped = arrays.where(F.col("controller").isNotNull() & (F.col("array_size") != F.col("n")))
    return dropped.groupBy("site_id", "controller", F.col("array_size").cast("int").alias("array_size")).agg(
        F.first("n").cast("int").alias("n"),
        F.count("*").alias("messages"),
        F.min("offset").alias("first_offset"),
    ).select("site_id", "controller", "array_size", "n", "messages", "first_offset")


def active_rooms_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct (site, room) reporting per hour, by a HyperLogLog++ sketch."""
    r = readings(spark, tables_dir)
    return r.groupBy(F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.approx_count_distinct(F.struct("site_id", "room_id"), ROOMS_RSD).alias("rooms_approx")
    )


def co2_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th CO2 percentiles per site and UTC day."""
    co2 = decode.co2_readings(decoded_log(spark, tables_dir)).where(is_usable(F.col("co2")))
    q = F.percentile_approx("co2", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        co2.groupBy("site_id", F.to_date("timestamp").alias("reading_date"))
        .agg(F.count("*").alias("readings"), q.alias("q"))
        .select(
            "site_id",
            "reading_date",
            "readings",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def room_registry_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rooms registered more than once, whether the copies disagree, and whether the site exists."""
    rooms = tables.rooms(spark, tables_dir)
    others = [c for c in rooms.columns if c not in ("site_id", "room_id")]
    groups = rooms.groupBy("site_id", "room_id").agg(
        F.count("*").alias("copies"),
        F.count_distinct(F.struct(*others)).alias("variants"),
    ).where(F.col("copies") > 1)
    known = tables.sites(spark, tables_dir).select("site_id", F.lit(True).alias("known"))
    return groups.join(known, "site_id", "left").select(
        "site_id",
        "room_id",
        "copies",
        (F.col("variants") > 1).alias("conflicting"),
        F.coalesce("known", F.lit(False)).alias("site_known"),
    )


def gateway_outages(spark: SparkSession, tables_dir: str, late_seconds: int = 60) -> DataFrame:
    """When each site's gateway was offline, what was lost and when the backlog arrived.

    A minute between a site's first and last reading is offline when none of
    its readings arrived within ``late_seconds``; an outage is a run of such
    minutes. A site has one row for each minute in here, so its size does not
    follow its number of rooms.
    """
    minute = F.date_trunc("minute", "timestamp")
    lag = F.unix_micros("msg_ts") - F.unix_micros("timestamp")
    seen = (
        readings(spark, tables_dir)
        .groupBy("site_id", minute.alias("minute"))
        .agg(F.min(lag).alias("lag"), F.count("*").alias("arrived"), F.max("msg_ts").alias("delivered_at"))
    )
    span = seen.groupBy("site_id").agg(F.min("minute").alias("first"), F.max("minute").alias("last"))
    every = span.select("site_id", F.explode(F.expr("sequence(first, last, interval 1 minute)")).alias("minute"))
    offline = every.join(seen, ["site_id", "minute"], "left").where(
        F.col("lag").isNull() | (F.col("lag") > late_seconds * 1_000_000)
    )
    number = F.row_number().over(Window.partitionBy("site_id").orderBy("minute"))
    run = F.unix_seconds("minute") - 60 * number
    return (
        offline.withColumn("run", run)
        .groupBy("site_id", "run")
        .agg(
            F.min("minute").alias("outage_start"),
            F.max("minute").alias("outage_end"),
            F.count("*").alias("minutes"),
            F.count_if(F.col("arrived").isNull()).alias("lost_minutes"),
            F.coalesce(F.sum("arrived"), F.lit(0)).alias("late_readings"),
            F.max("delivered_at").alias("delivered_at"),
        )
        .drop("run")
    )
