"""Framing: the four-feed join, the quality gate and its reports.

A frame is all rows of one site for one minute. The four feeds are joined on
(site_id, timestamp, room_id); the gate accepts a frame only when it holds
exactly n rows (n = the site's registered rooms), n distinct rooms and no
null or NaN measure. Room names are not checked by the gate.

The join and the gate share one shuffle: readings are hash-partitioned by
(site_id, timestamp), which satisfies both the per-room grouping and the
per-frame aggregation, so the frame metrics need no second exchange of the
readings. The inner
join's rows for one (site, minute, room) are the cross product of that key's
per-feed readings, generated from the grouped arrays; a room key holds a
handful of readings (one per feed plus resends), never a whole site.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from occuflow.functions.units import fahrenheit_to_celsius
from occuflow.functions.wire import is_usable
from occuflow.schemas import CO2_TOPIC, HUMIDITY_TOPIC, LIGHT_TOPIC, THERMO_TOPIC
from occuflow.sources.tables import site_frame_sizes

FRAME_KEY = ("site_id", "timestamp")
ROOM_KEY = ("site_id", "timestamp", "room_id")


def _collect(topic: str, *fields: str) -> Column:
    """The key's readings of one feed, as an array of measure structs."""
    value = F.struct(*[F.col(f) for f in fields])
    return F.collect_list(F.when(F.col("topic") == topic, value)).alias(f"{topic}_rows")


def room_cells(readings: DataFrame, frame_key: tuple[str, ...] = FRAME_KEY) -> DataFrame:
    """Per room key (frame key, timestamp, room_id): each feed's readings.

    Output is hash-partitioned on the frame key, by default (site_id,
    timestamp), so the frame-level steps that follow reuse the partitioning.
    """
    room_key = list(dict.fromkeys([*frame_key, "timestamp", "room_id"]))
    return (
        readings.repartition(*frame_key)
        .groupBy(*room_key)
        .agg(
            _collect(CO2_TOPIC, "co2"),
            _collect(HUMIDITY_TOPIC, "humidity", "humidity_ratio"),
            _collect(LIGHT_TOPIC, "light_level"),
            _collect(THERMO_TOPIC, "temperature_f"),
        )
    )


def _usable_count(rows: str, *fields: str) -> Column:
    def ok(r: Column) -> Column:
        cond = F.lit(True)
        for f in fields:
            cond = cond & is_usable(r.getField(f))
        return cond

    return F.size(F.filter(F.col(rows), ok)).cast("long")


def room_metrics(cells: DataFrame) -> DataFrame:
    """Joined and null row counts of each room key, without materialising the join.

    joined = product of the four feeds' reading counts; complete = the same
    product over usable readings only; null rows = joined - complete.
    """
    counts = [F.size(F.col(f"{t}_rows")).cast("long") for t in (CO2_TOPIC, HUMIDITY_TOPIC, LIGHT_TOPIC, THERMO_TOPIC)]
    usable = [
        _usable_count(f"{CO2_TOPIC}_rows", "co2"),
        _usable_count(f"{HUMIDITY_TOPIC}_rows", "humidity", "humidity_ratio"),
        _usable_count(f"{LIGHT_TOPIC}_rows", "light_level"),
        _usable_count(f"{THERMO_TOPIC}_rows", "temperature_f"),
    ]
    joined = counts[0] * counts[1] * counts[2] * counts[3]
    complete = usable[0] * usable[1] * usable[2] * usable[3]
    return cells.withColumn("room_joined", joined).withColumn("room_null", joined - complete)


FEED_MEASURES = {
    CO2_TOPIC: ("co2",),
    HUMIDITY_TOPIC: ("humidity", "humidity_ratio"),
    LIGHT_TOPIC: ("light_level",),
    THERMO_TOPIC: ("temperature_f",),
}


def _room_counts() -> tuple[Column, Column]:
    """The joined and null row counts of a room key's readings."""
    joined, complete = F.lit(1), F.lit(1)
    for topic, measures in FEED_MEASURES.items():
        of_feed = F.col("topic") == topic
        usable = reduce(lambda a, b: a & b, [is_usable(F.col(m)) for m in measures])
        joined, complete = joined * F.count_if(of_feed), complete * F.count_if(of_feed & usable)
    return joined.alias("room_joined"), (joined - complete).alias("room_null")


def room_counts(readings: DataFrame) -> DataFrame:
    """What ``room_metrics`` says of each room key, from counts alone.

    Nothing but the verdict is needed here, so no reading is collected, and
    Spark adds the counts up before the shuffle.
    """
    return readings.groupBy(*ROOM_KEY).agg(*_room_counts())


FRAME_METRIC_COLUMNS = (
    "site_id",
    "timestamp",
    "n",
    "joined_rows",
    "room_count",
    "missing_rooms",
    "null_rows",
    "accepted",
)


def frame_metrics(room_level: DataFrame, sizes: DataFrame) -> DataFrame:
    """One row per frame with the gate's counts and verdict, from its rooms' joined and null row counts.

    The frame-size lookup joins the frames, which are far fewer than the
    readings, so even a shuffle join there stays small.
    """
    m = (
        room_level.groupBy(*FRAME_KEY)
        .agg(
            F.sum("room_joined").alias("joined_rows"),
            F.count(F.when(F.col("room_joined") > 0, True)).alias("room_count"),
            F.sum("room_null").alias("null_rows"),
        )
        .join(sizes, "site_id", "left")
        .withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("int"))
    )
    return m.withColumn("missing_rooms", F.col("n").cast("long") - F.col("room_count")).withColumn(
        "accepted",
        (F.col("n") > 0)
        & (F.col("joined_rows") == F.col("n"))
        & (F.col("room_count") == F.col("n"))
        & (F.col("null_rows") == 0),
    ).select(*FRAME_METRIC_COLUMNS)


def frame_quality_metrics(readings: DataFrame, rooms: DataFrame) -> DataFrame:
    """One row per site-minute frame with the gate's counts and verdict.

    Frames are every (site_id, timestamp) with a reading in any feed; a frame
    with no joined rows has zero counts and is rejected.
    """
    return frame_metrics(room_counts(readings), site_frame_sizes(rooms))


def joined_rows(cells: DataFrame) -> DataFrame:
    """The inner join's rows of each room cell: the cross product of its feeds' readings.

    Temperature is converted to Celsius; other measures are copied.
    """
    return (
        cells.withColumn("c", F.explode(f"{CO2_TOPIC}_rows"))
        .withColumn("h", F.explode(f"{HUMIDITY_TOPIC}_rows"))
        .withColumn("l", F.explode(f"{LIGHT_TOPIC}_rows"))
        .withColumn("t", F.explode(f"{THERMO_TOPIC}_rows"))
        .select(
            *FRAME_KEY,
            "room_id",
            fahrenheit_to_celsius(F.col("t.temperature_f")).alias("temperature"),
            F.col("h.humidity").alias("humidity"),
            F.col("l.light_level").alias("light_level"),
            F.col("c.co2").alias("co2"),
            F.col("h.humidity_ratio").alias("humidity_ratio"),
        )
    )


def sensor_join(readings: DataFrame) -> DataFrame:
    """Inner equi-join of the four feeds on (site_id, timestamp, room_id)."""
    return joined_rows(room_cells(readings)).select(
        "site_id", "timestamp", "room_id", "temperature", "humidity", "light_level", "co2", "humidity_ratio"
    )


def judged_rooms(readings: DataFrame, sizes: DataFrame) -> DataFrame:
    """Room keys with a value of each measure, their row counts, and their frame's gate counts and verdict.

    The frame-level sums run as a window on the (site_id, timestamp)
    partitioning that the readings already have, so no second exchange or
    second scan is needed to filter rooms by their frame's verdict.

    In an accepted frame every joined room has exactly one reading of each
    feed, so its values are that reading's and no list has to be collected.
    """
    values = [F.max(m).alias(m) for measures in FEED_MEASURES.values() for m in measures]
    rooms = readings.repartition(*FRAME_KEY).groupBy(*ROOM_KEY).agg(*_room_counts(), *values)
    frame = Window.partitionBy(*FRAME_KEY)
    m = (
        rooms.withColumn("joined_rows", F.sum("room_joined").over(frame))
        .withColumn("room_count", F.count(F.when(F.col("room_joined") > 0, True)).over(frame))
        .withColumn("null_rows", F.sum("room_null").over(frame))
        .join(sizes, "site_id", "left")
        .withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("int"))
    )
    return m.withColumn("missing_rooms", F.col("n").cast("long") - F.col("room_count")).withColumn(
        "accepted",
        (F.col("n") > 0)
        & (F.col("joined_rows") == F.col("n"))
        & (F.col("room_count") == F.col("n"))
        & (F.col("null_rows") == 0),
    )


def rows_of_accepted(rooms: DataFrame) -> DataFrame:
    """The joined rows of the accepted frames among ``judged_rooms``, in frame-row column order."""
    return rooms.where(F.col("accepted") & (F.col("room_joined") > 0)).select(
        *ROOM_KEY, fahrenheit_to_celsius(F.col("temperature_f")).alias("temperature"), "humidity", "light_level", "co2", "humidity_ratio"
    )


def accepted_rows(readings: DataFrame, rooms: DataFrame) -> DataFrame:
    """The joined rows of every accepted frame, in frame-row column order."""
    return rows_of_accepted(judged_rooms(readings, site_frame_sizes(rooms)))


def rejection_report(metrics: DataFrame) -> DataFrame:
    """Rejected frames with their counts and the transformation log line."""
    timestamps = F.when(F.col("joined_rows") > 0, F.lit(1)).otherwise(F.lit(0))
    return (
        metrics.where(~F.col("accepted"))
        .withColumn("timestamps", timestamps)
        .select(
            "site_id",
            "timestamp",
            "joined_rows",
            "null_rows",
            "timestamps",
            "missing_rooms",
            F.format_string(
                "%d null values, %d timestamps found,%d duplicate room ID's in the dataframe.",
                F.col("null_rows"),
                F.col("timestamps"),
                F.col("missing_rooms"),
            ).alias("error_info"),
        )
    )


def rejection_cause(metrics: DataFrame) -> Column:
    """The first failing cause of a rejected frame."""
    return (
        F.when(F.col("n") == 0, "no_rooms_registered")
        .when(F.col("joined_rows") == 0, "no_rows")
        .when(F.col("null_rows") > 0, "null_rows")
        .when(F.col("room_count") < F.col("n"), "missing_rooms")
        .when(F.col("room_count") > F.col("n"), "extra_rooms")
        .otherwise("duplicate_rows")
    )
