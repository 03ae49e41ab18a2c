"""Rebuilding incomplete frames from several sources of the same readings.

Each source offers candidates for the value of a feed in a room and minute. The
source of the highest priority wins, whatever the others say; within it the
candidate that arrived last, and then the greater value. The choice is one
maximum over (priority, arrival, value), so Spark merges candidates before the
shuffle and never gathers a room's, a site's or a source's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from occuflow.functions.units import fahrenheit_to_celsius
from occuflow.functions.wire import is_usable
from occuflow.operators.frames import FEED_MEASURES, FRAME_KEY, ROOM_KEY
from occuflow.schemas import CO2_TOPIC, HUMIDITY_TOPIC, LIGHT_TOPIC, THERMO_TOPIC
from occuflow.sources.tables import registered_rooms, site_frame_sizes

LOGGED, LANDED = 1, 0  # priorities: what the topic log has counts before what was landed elsewhere


def readings_of(frames: DataFrame, rooms: DataFrame, readings: DataFrame) -> DataFrame:
    """The readings of registered rooms in ``frames`` (one row each)."""
    # Inner joins keep the parsing of landed readings below them, so it runs once for each reading.
    return readings.join(frames.select(*FRAME_KEY), list(FRAME_KEY)).join(registered_rooms(rooms), ["site_id", "room_id"])


def candidates(readings: DataFrame, topic: Column | str, priority: int, arrival: Column) -> DataFrame:
    """The usable readings as candidates: room key, topic and ``choice`` (priority, arrival, first and second measure).

    A reading without all measures of its topic is not usable. ``arrival`` is a
    whole number; readings may lack the measures of other topics.
    """
    topic = F.lit(topic) if isinstance(topic, str) else topic
    pair = F.lit(None)
    for feed, names in FEED_MEASURES.items():
        if names[0] not in readings.columns:
            continue
        first, second = F.col(names[0]), F.col(names[-1])
        usable = (topic == feed) & is_usable(first) & is_usable(second)
        pair = F.when(usable, F.struct(first.alias("first"), second.alias("second"))).otherwise(pair)
    offered = readings.select(*ROOM_KEY, topic.alias("topic"), arrival.cast("long").alias("arrival"), pair.alias("pair"))
    choice = F.struct(F.lit(priority).alias("priority"), "arrival", "pair.*").alias("choice")
    return offered.where("pair IS NOT NULL").select(*ROOM_KEY, "topic", choice)


def recovered_rows(offered: DataFrame, rooms: DataFrame) -> DataFrame:
    """Rows of the frames for which every registered room is offered all four feeds.

    ``filled`` counts the feeds of a row that did not come from the topic log.
    """
    best = offered.groupBy(*ROOM_KEY, "topic").agg(F.max("choice").alias("choice"))
    # At most one choice for each feed is left of a room.
    merged = best.groupBy(*ROOM_KEY).agg(F.map_from_entries(F.collect_list(F.struct("topic", "choice"))).alias("feeds"))
    complete = merged.where(F.size("feeds") == len(FEED_MEASURES))
    sizes = site_frame_sizes(rooms)
    whole = complete.groupBy(*FRAME_KEY).agg(F.count("*").alias("found")).join(sizes, "site_id").where("found = n")
    filled = F.size(F.filter(F.map_values("feeds"), lambda choice: choice["priority"] == LANDED))
    first, second = (lambda topic: F.col("feeds")[topic]["first"]), (lambda topic: F.col("feeds")[topic]["second"])
    return complete.join(whole.select(*FRAME_KEY), list(FRAME_KEY), "left_semi").select(
        *ROOM_KEY,
        fahrenheit_to_celsius(first(THERMO_TOPIC)).alias("temperature"),
        first(HUMIDITY_TOPIC).alias("humidity"),
        first(LIGHT_TOPIC).alias("light_level"),
        first(CO2_TOPIC).alias("co2"),
        second(HUMIDITY_TOPIC).alias("humidity_ratio"),
        filled.alias("filled"),
    )
