"""HTTP push ingestion: unwrap envelopes into topic messages and reconcile with the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occuflow.functions.wire import is_object, json_object, json_values, only
from occuflow.operators import decode, encode
from occuflow.plans.inputs import decoded_log
from occuflow.schemas import CO2_TOPIC, HUMIDITY_TOPIC, PUSH_CONTENT_TYPE
from occuflow.session import run_folder
from occuflow.sources import tables, topic_log


# Numeric members of the sensor payloads.
MEASURE_FIELDS = ("co2", "humidity", "humidity_ratio", "light_level", "temperature")


def unwrap_requests(requests: DataFrame) -> DataFrame:
    """Push requests with their verdict and, when accepted, their records.

    Accepted: the push content type, a path ``/topics/<name>``, and a body
    whose ``records`` is a non-empty array of objects, each with a non-null
    object ``value``. Output: request_id, topic, reason (null when accepted)
    and records (array of (key, value) JSON texts).
    """
    topic = F.regexp_extract("path", r"^/topics/([^/]+)$", 1)
    body_obj = json_object(F.col("body"))
    records = only(json_values(F.col("body"), "struct<records:array<struct<key:string,value:string>>>")).getField("records")
    # The same values with their JSON types; one with repeated members has none, and is judged by its text.
    typed = only(json_values(F.col("body"), "struct<records:array<struct<value:variant>>>")).getField("records")

    def value_ok(text, value):
        return F.coalesce(is_object(value), json_object(text).isNotNull())

    reason = (
        F.when(F.col("content_type") != PUSH_CONTENT_TYPE, "content_type")
        .when(topic == "", "path")
        .when(body_obj.isNull(), "body")
        .when(records.isNull() | (F.size(records) <= 0), "records")
        .when(
            ~F.forall(
                F.zip_with(records, typed, lambda r, t: F.coalesce(value_ok(r.getField("value"), t.getField("value")), F.lit(False))),
                lambda ok: ok,
            ),
            "record_value",
        )
    )
    return requests.select(
        "request_id",
        "received_at",
        topic.alias("topic"),
        reason.alias("reason"),
        records.alias("records"),
    )


def push_records(unwrapped: DataFrame) -> DataFrame:
    """One row per record of the accepted requests."""
    return unwrapped.where(F.col("reason").isNull()).select(
        "request_id", "received_at", "topic", F.posexplode("records").alias("record_no", "r")
    ).select(
        "request_id",
        F.col("record_no").cast("int").alias("record_no"),
        "received_at",
        "topic",
        F.col("r.key").alias("key"),
        # Re-serialising the record quotes NaN measures; they stay bare numbers on the wire.
        encode.bare_non_finite(F.col("r.value"), MEASURE_FIELDS).alias("value"),
    )


def push_ingest_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Accepted push records as topic messages; rejected requests go to a reject table."""
    folder = folder or run_folder(spark, "push_ingest_job")
    unwrapped = unwrap_requests(tables.read_table(spark, tables_dir, "push_requests"))
    unwrapped.write.parquet(f"{folder}/requests")
    unwrapped = spark.read.parquet(f"{folder}/requests")
    unwrapped.where(F.col("reason").isNotNull()).select("request_id", "reason").write.parquet(f"{folder}/rejects")
    recs = push_records(unwrapped)
    topic_log.publish(recs, F.col("topic"), f"{folder}/log", F.col("key"), F.col("value"), F.col("request_id"))
    return recs.select("request_id", "record_no", "topic", "key", "value")


def pushed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted CO2 and humidity records decoded as topic messages; the offset is the request's id, ``msg_ts`` its arrival."""
    recs = push_records(unwrap_requests(tables.read_table(spark, tables_dir, "push_requests")))
    as_messages = recs.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        "topic",
        F.lit(None).cast("int").alias("partition"),
        F.col("request_id").alias("offset"),
        F.col("received_at").alias("timestamp"),
    ).where(F.col("topic").isin(CO2_TOPIC, HUMIDITY_TOPIC))
    return decode.decode_messages(as_messages, tables.sites(spark, tables_dir))


def push_topic_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pushed readings that the topic log holds a different number of times."""

    def identities(decoded: DataFrame, side: str) -> DataFrame:
        rows = decoded.where(
            F.col("reason").isNull() & F.col("topic").isin(CO2_TOPIC, HUMIDITY_TOPIC)
        ).select("topic", "site_id", F.inline("readings"))
        return rows.groupBy("topic", "site_id", "timestamp", "room_id").agg(F.count("*").alias(side))

    pushed = identities(pushed_messages(spark, tables_dir), "pushed")
    logged = identities(decoded_log(spark, tables_dir), "logged")
    pushing_sites = pushed.select("site_id").distinct()
    logged = logged.join(pushing_sites, "site_id", "left_semi")
    both = pushed.join(logged, ["topic", "site_id", "timestamp", "room_id"], "full").fillna(
        0, ["pushed", "logged"]
    )
    return both.where(F.col("pushed") != F.col("logged")).select(
        "topic", "site_id", "timestamp", "room_id", "pushed", "logged"
    )
