"""History views: recent light points, retained minutes, sessions and latest state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from occuflow.functions.units import fahrenheit_to_celsius
from occuflow.functions.wire import is_usable
from occuflow.operators.ranking import chunked_dense_rank_desc
from occuflow.schemas import CO2_TOPIC, HUMIDITY_TOPIC, LIGHT_TOPIC, THERMO_TOPIC
from occuflow.sources.tables import registered_rooms


def lux_history(light: DataFrame, rooms: DataFrame, n: int = 15) -> DataFrame:
    """Each registered room's ``n`` most recent light points, oldest first.

    Resends of one timestamp collapse to the reading with the highest offset.
    The n newest distinct timestamps are picked with ``dense_rank`` first, so
    Spark keeps only those rows in every task before the single shuffle by
    room (window group limit); the resend collapse and the list then run on
    that partitioning without another exchange.
    """
    by_room = ["site_id", "room_id"]
    newest = Window.partitionBy(*by_room).orderBy(F.col("timestamp").desc())
    recent = (
        light.join(registered_rooms(rooms), by_room, "left_semi")
        .withColumn("_rank", F.dense_rank().over(newest))
        .where(F.col("_rank") <= n)
    )
    points = recent.groupBy(*by_room, "timestamp").agg(
        F.max_by("light_level", F.struct("offset", "partition")).alias("light_level")
    )
    return points.groupBy(*by_room).agg(
        F.sort_array(F.collect_list(F.struct("timestamp", "light_level"))).alias("measurements")
    )


def retain_recent_minutes(readings: DataFrame, n: int = 15) -> DataFrame:
    """Each site's distinct recorded minutes ranked newest first; the top ``n`` are kept.

    These are the last n recorded minutes, not an n-minute interval, when
    minutes are missing. Ranks are computed per (site, day) chunk with a
    prefix sum over days, so a long history is not ranked in one task.
    """
    minutes = readings.select("site_id", "timestamp").distinct()
    ranked = chunked_dense_rank_desc(
        minutes, ["site_id"], "timestamp", F.to_date("timestamp"), "recency_rank"
    )
    return ranked.select(
        "site_id", "timestamp", "recency_rank", (F.col("recency_rank") <= n).alias("kept")
    )


def occupancy_sessions(predictions: DataFrame) -> DataFrame:
    """Maximal runs of consecutive occupied minutes per room.

    Occupied minutes of one room that are exactly one minute apart share
    ``minute - row_number``; a missing minute or an unoccupied minute breaks
    the run. The window holds one room's occupied minutes, bounded by the
    length of the history, not by the size of the site.
    """
    occupied = predictions.where(F.col("occupancy") == 1).select("site_id", "room_id", "timestamp")
    by_time = Window.partitionBy("site_id", "room_id").orderBy("timestamp")
    minute_index = F.floor(F.unix_seconds("timestamp") / 60).cast("long")
    islands = occupied.withColumn(
        "_island", minute_index - F.row_number().over(by_time)
    )
    return islands.groupBy("site_id", "room_id", "_island").agg(
        F.min("timestamp").alias("session_start"),
        F.max("timestamp").alias("session_end"),
        F.count("*").alias("minutes"),
    ).drop("_island")


def _latest(cond: Column, *values: Column) -> Column:
    """The values of the reading with the greatest (timestamp, offset) among those meeting ``cond``."""
    return F.max(F.when(cond, F.struct(F.col("timestamp"), F.col("offset"), *values)))


def latest_state_structs(readings: DataFrame, rooms: DataFrame) -> DataFrame:
    """Per registered room, the latest usable reading of each measure group as structs.

    Columns c, h, l, t hold (timestamp, offset, v[, r]) of the newest usable
    CO2, humidity (with its ratio), light and Celsius temperature readings.
    ``max`` over these structs is associative and commutative, so states
    computed from any split of the input merge into the same table.
    """
    topic = F.col("topic")
    return (
        readings.join(registered_rooms(rooms), ["site_id", "room_id"], "left_semi")
        .groupBy("site_id", "room_id")
        .agg(
            _latest((topic == CO2_TOPIC) & is_usable(F.col("co2")), F.col("co2").alias("v")).alias("c"),
            _latest(
                (topic == HUMIDITY_TOPIC) & is_usable(F.col("humidity")),
                F.col("humidity").alias("v"),
                F.col("humidity_ratio").alias("r"),
            ).alias("h"),
            _latest(
                (topic == LIGHT_TOPIC) & is_usable(F.col("light_level")),
                F.col("light_level").alias("v"),
            ).alias("l"),
            _latest(
                (topic == THERMO_TOPIC) & is_usable(F.col("temperature_f")),
                fahrenheit_to_celsius(F.col("temperature_f")).alias("v"),
            ).alias("t"),
        )
    )


def room_latest_readings(readings: DataFrame, rooms: DataFrame) -> DataFrame:
    """Per registered room, the newest usable value of each measure group.

    Groups: co2; humidity with humidity_ratio of the same message; light;
    temperature in Celsius. A reading counts when its main measure is neither
    null nor NaN; ties on timestamp go to the greatest offset.
    """
    return latest_state_columns(latest_state_structs(readings, rooms))


LATEST_STATE_SCHEMA = (
    "site_id bigint, room_id string, "
    "c struct<timestamp:timestamp,offset:bigint,v:double>, "
    "h struct<timestamp:timestamp,offset:bigint,v:double,r:double>, "
    "l struct<timestamp:timestamp,offset:bigint,v:double>, "
    "t struct<timestamp:timestamp,offset:bigint,v:double>"
)


def merge_latest_state(state: DataFrame) -> DataFrame:
    """Merge partial latest-state rows (same struct columns) into one row per room."""
    return state.groupBy("site_id", "room_id").agg(
        F.max("c").alias("c"), F.max("h").alias("h"), F.max("l").alias("l"), F.max("t").alias("t")
    )


def latest_state_columns(state: DataFrame) -> DataFrame:
    """Flatten latest-state structs into the published columns; rooms with nothing usable drop out."""
    return state.where(
        F.col("c").isNotNull() | F.col("h").isNotNull() | F.col("l").isNotNull() | F.col("t").isNotNull()
    ).select(
        "site_id",
        "room_id",
        F.col("c.v").alias("co2"),
        F.col("c.timestamp").alias("co2_at"),
        F.col("h.v").alias("humidity"),
        F.col("h.r").alias("humidity_ratio"),
        F.col("h.timestamp").alias("humidity_at"),
        F.col("l.v").alias("light_level"),
        F.col("l.timestamp").alias("light_at"),
        F.col("t.v").alias("temperature"),
        F.col("t.timestamp").alias("temperature_at"),
    )


def silent_rooms(latest: DataFrame, readings: DataFrame, rooms: DataFrame, quiet_minutes: int = 15) -> DataFrame:
    """Registered rooms of reporting sites that have gone quiet.

    last_seen is the room's newest usable reading of any measure; site_last
    the site's newest frame minute (its newest reading in any feed). A room
    is silent when it has no usable reading or its last one is more than
    ``quiet_minutes`` before site_last.
    """
    site_last = readings.groupBy("site_id").agg(F.max("timestamp").alias("site_last"))
    seen = latest.select(
        "site_id",
        "room_id",
        F.greatest("co2_at", "humidity_at", "light_at", "temperature_at").alias("last_seen"),
    )
    rows = (
        registered_rooms(rooms)
        .join(site_last, "site_id")
        .join(seen, ["site_id", "room_id"], "left")
    )
    silent = F.col("last_seen").isNull() | (
        F.col("last_seen") < F.col("site_last") - F.expr(f"INTERVAL {quiet_minutes} MINUTES")
    )
    return rows.where(silent).select(
        "site_id",
        "room_id",
        "last_seen",
        "site_last",
        F.floor(
            (F.unix_micros("site_last") - F.unix_micros("last_seen")) / F.lit(60_000_000)
        ).cast("long").alias("minutes_silent"),
    )


def latest_frame_rows(predictions: DataFrame) -> DataFrame:
    """Per site, the rows of its latest frame, with an occupied flag (the live view)."""
    last = predictions.groupBy("site_id").agg(F.max("timestamp").alias("timestamp"))
    return predictions.join(last, ["site_id", "timestamp"], "left_semi").withColumn(
        "is_occupied", F.coalesce(F.col("occupancy") != 0, F.lit(False))
    )


def latest_messages(messages: DataFrame, n: int = 4) -> DataFrame:
    """The last ``n`` messages of each site by arrival order (``arrival`` column, larger is later).

    One room may appear more than once. Uses a top-n filter on ``row_number``,
    which Spark applies per task before the shuffle.
    """
    newest = Window.partitionBy("site_id").orderBy(F.col("arrival").desc())
    return (
        messages.withColumn("position", F.row_number().over(newest))
        .where(F.col("position") <= n)
    )
