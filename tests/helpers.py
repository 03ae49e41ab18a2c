"""Builders of small made-up inputs for the tests."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from occuflow.schemas import TOPIC_LOG_SCHEMA

SITE = 1
CODE = "gw-0000000000000001"
HOME_ROOMS = ["kitchen", "bedroom", "bathroom", "living_room"]


def sites(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(SITE, CODE, "home")], "site_id bigint, site_code string, kind string")


def rooms(spark: SparkSession, names=HOME_ROOMS, site=SITE, controller="tc-main") -> DataFrame:
    return spark.createDataFrame(
        [(site, r, r, controller) for r in names], "site_id bigint, room_id string, room_type string, controller string"
    )


def log(spark: SparkSession, messages: list[tuple[str, str | None, str | None]]) -> DataFrame:
    """Topic-log rows from (topic, key, value text); offsets follow list order per topic."""
    from datetime import datetime

    rows, next_offset = [], {}
    for topic, key, value in messages:
        off = next_offset.get(topic, 0)
        next_offset[topic] = off + 1
        rows.append(
            (
                key.encode() if key is not None else None,
                value.encode() if value is not None else None,
                topic,
                0,
                off,
                datetime(2024, 1, 1, 0, 0, 5),
            )
        )
    return spark.createDataFrame(rows, TOPIC_LOG_SCHEMA)


def co2(ts, room, value):
    return ("carbonsense", CODE, json.dumps({"timestamp": ts, "room_id": room, "co2": value}))


def humidity(ts, room, value, ratio=0.0048):
    return ("moisturemate", CODE, json.dumps({"timestamp": ts, "room_id": room, "humidity": value, "humidity_ratio": ratio}))


def light(ts, room, value):
    return ("luxmeter", CODE, json.dumps({room: {"timestamp": ts, "light_level": value}}))


def thermo(ts, temps: dict):
    return (
        "smart_thermo",
        CODE,
        json.dumps([{"timestamp": ts, "room_id": r, "temperature": t} for r, t in temps.items()]),
    )


def complete_minute(ts="2024-01-01T00:00:00", names=HOME_ROOMS):
    """One complete minute of all four feeds (values chosen by hand)."""
    msgs = []
    for i, r in enumerate(names):
        msgs.append(co2(ts, r, 420.0 + 100 * i))
        msgs.append(humidity(ts, r, 27.25 + i))
        msgs.append(light(ts, r, 430.0 - 100 * i))
    msgs.append(thermo(ts, {r: 70.0 + i for i, r in enumerate(names)}))
    return msgs
