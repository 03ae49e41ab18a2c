"""Arrival-order replay: count windows and batch framing.

The original consumers framed data by arrival: each feed's consumer took the
next n messages as a batch and the k-th batches of the four feeds were joined.
Replaying that from the topic log needs each site's messages in offset order;
positions are computed with chunked numbering, so a busy site is spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from occuflow.operators import frames
from occuflow.operators.ranking import chunked_position
from occuflow.schemas import THERMO_TOPIC
from occuflow.sources.tables import site_frame_sizes

# Offsets per numbering chunk; chunks are the unit of work for positions.
OFFSET_CHUNK = 1 << 16
# Room for the partition number behind the offset in the ordering key.
PARTITIONS = 1 << 16


def count_window(valid_messages: DataFrame, rooms: DataFrame) -> DataFrame:
    """Arrival-order batches per (topic, site_id), keeping only full batches.

    ``valid_messages`` has one row per decodable message (thermostat arrays
    only when kept) with topic, site_id, partition and offset. Batch size is
    the site's n for the flat feeds and 1 for thermostat messages; the
    partial tail batch is withheld.
    """
    sized = valid_messages.join(site_frame_sizes(rooms), "site_id", "left").withColumn(
        "size",
        F.when(F.col("topic") == THERMO_TOPIC, F.lit(1)).otherwise(F.coalesce("n", F.lit(0))),
    )
    order_key = F.col("offset") * F.lit(PARTITIONS) + F.col("partition")
    pos = chunked_position(
        sized, ["topic", "site_id"], order_key, OFFSET_CHUNK * PARTITIONS, "position", "group_rows"
    )
    full = pos.where(F.col("size") > 0).withColumn(
        "batch_no", F.floor(F.col("position") / F.col("size")).cast("long")
    )
    return full.where(
        F.col("batch_no") < F.floor(F.col("group_rows") / F.col("size"))
    ).drop("position", "group_rows", "size", "n")


def arrival_alignment(batched: DataFrame, rooms: DataFrame) -> DataFrame:
    """Gate counts of each (site_id, batch_no) frame reached by all four feeds.

    ``batched`` is the output of ``count_window`` carrying the messages'
    ``readings``. Within a batch the feeds are joined on (timestamp, room_id).
    """
    reached = (
        batched.groupBy("site_id", "batch_no")
        .agg(F.countDistinct("topic").alias("topics"))
        .where(F.col("topics") == 4)
        .drop("topics")
    )
    readings = batched.join(reached, ["site_id", "batch_no"], "left_semi").select(
        "topic", "site_id", "batch_no", F.inline("readings")
    )
    cells = frames.room_metrics(
        frames.room_cells(readings, frame_key=("site_id", "batch_no"))
    )
    counted = cells.groupBy("site_id", "batch_no").agg(
        F.sum("room_joined").alias("joined_rows"),
        F.countDistinct(F.when(F.col("room_joined") > 0, F.col("timestamp"))).alias(
            "timestamp_count"
        ),
        F.countDistinct(F.when(F.col("room_joined") > 0, F.col("room_id"))).alias("room_count"),
        F.sum("room_null").alias("null_rows"),
    )
    # A batch whose readings all fail to match still is a reached batch.
    counted = reached.join(counted, ["site_id", "batch_no"], "left").fillna(
        0, ["joined_rows", "timestamp_count", "room_count", "null_rows"]
    )
    return counted.join(site_frame_sizes(rooms), "site_id", "left").select(
        "site_id",
        "batch_no",
        "joined_rows",
        "timestamp_count",
        "room_count",
        "null_rows",
        (
            (F.col("timestamp_count") == 1)
            & (F.col("room_count") == F.coalesce("n", F.lit(0)))
            & (F.col("joined_rows") == F.coalesce("n", F.lit(0)))
            & (F.col("null_rows") == 0)
        ).alias("accepted"),
    )
