"""Encoding rows back into the JSON wire messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from occuflow.functions.wire import format_wire_ts


def bare_non_finite(text: Column, fields: tuple[str, ...]) -> Column:
    """Write NaN and infinities of numeric ``fields`` as bare JSON tokens.

    Spark's JSON writer quotes non-finite doubles (``"NaN"``); the sensor
    wire format carries them as bare ``NaN``, as Python's JSON writer does.
    """
    names = "|".join(fields)
    return F.regexp_replace(text, f'"({names})":"(NaN|Infinity|-Infinity)"', '"$1":$2')


def frame_encode(rows: DataFrame) -> DataFrame:
    """One JSON array message per frame (site_id, timestamp), elements ordered by room_id.

    Each element has the keys timestamp (wire text), room_id, temperature,
    humidity, light_level, co2 and humidity_ratio. A frame holds at most its
    site's registered rooms, so the collected array is bounded by the
    registry, not by the data volume.
    """
    element = F.struct(
        F.col("room_id").alias("_order"),
        F.struct(
            format_wire_ts(F.col("timestamp")).alias("timestamp"),
            F.col("room_id").alias("room_id"),
            "temperature",
            "humidity",
            "light_level",
            "co2",
            "humidity_ratio",
        ).alias("row"),
    )
    packed = rows.groupBy("site_id", "timestamp").agg(
        F.sort_array(F.collect_list(element)).alias("elements")
    )
    body = F.transform("elements", lambda e: e.getField("row"))
    return packed.select(
        "site_id",
        "timestamp",
        F.size("elements").alias("n_rows"),
        F.to_json(body, {"ignoreNullFields": "false"}).alias("value"),
    )


def _round10(c: Column) -> Column:
    """Half-to-even rounding to 10 decimals, as the prediction service's JSON writer does."""
    return F.bround(c, 10)


def prediction_fields() -> list[Column]:
    """The fields of a prediction message: wire time, room, measures rounded to 10 decimals, occupancy."""
    return [
        format_wire_ts(F.col("timestamp")).alias("timestamp"),
        F.col("room_id").alias("room_id"),
        _round10(F.col("temperature")).alias("temperature"),
        _round10(F.col("humidity")).alias("humidity"),
        _round10(F.col("light_level")).alias("light_level"),
        _round10(F.col("co2")).alias("co2"),
        _round10(F.col("humidity_ratio")).alias("humidity_ratio"),
        F.col("occupancy").cast("int").alias("occupancy"),
    ]


def prediction_value(rows: DataFrame) -> Column:
    """A one-element JSON array holding a prediction row."""
    return F.to_json(F.array(F.struct(*prediction_fields())), {"ignoreNullFields": "false"})


def light_value(room_id: Column, ts: Column, light_level: Column) -> Column:
    """A luxmeter message ``{room: {"timestamp": text, "light_level": number}}``."""
    text = F.to_json(
        F.create_map(
            room_id,
            F.struct(format_wire_ts(ts).alias("timestamp"), light_level.alias("light_level")),
        ),
        {"ignoreNullFields": "false"},
    )
    return bare_non_finite(text, ("light_level",))
