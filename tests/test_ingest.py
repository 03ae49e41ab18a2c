"""Thermostat files, light polls, push requests and topic-log folders on made-up inputs."""

import datetime as dt
import json
import math
import os

from pyspark.sql import functions as F

from occuflow.plans import polls, push, thermo

HEADER = ",timestamp,room_id,temperature\n"


def _files(spark):
    rows = [
        ("smart_thermo/gw-a/tc-main/2024-01-01T00:00:00.csv",
         HEADER + "0,2024-01-01T00:00:00,kitchen,70.0\n1,2024-01-01T00:00:00,bedroom,\n",
         dt.datetime(2024, 1, 1, 0, 0, 5)),
        ("smart_thermo/gw-a/tc-main/2024-01-01T00:01:00.csv", HEADER, dt.datetime(2024, 1, 1, 0, 1, 30)),
    ]
    return spark.createDataFrame(rows, "path string, body string, landed_at timestamp")


def test_thermo_messages_on_time_and_late(spark):
    msgs = {r["path"]: r for r in thermo.thermo_messages(_files(spark)).collect()}
    first = msgs["smart_thermo/gw-a/tc-main/2024-01-01T00:00:00.csv"]
    assert first["on_time"] is True
    elements = json.loads(first["value"])
    assert [e["room_id"] for e in elements] == ["kitchen", "bedroom"] and math.isnan(elements[1]["temperature"])
    late = msgs["smart_thermo/gw-a/tc-main/2024-01-01T00:01:00.csv"]
    assert late["on_time"] is False and late["value"] == "null"


def test_reading_landed_files_with_colons(spark, tmp_path):
    for r in _files(spark).collect():
        target = tmp_path / r["path"]
        os.makedirs(target.parent, exist_ok=True)
        target.write_text(r["body"])
    rows = thermo.thermo_csv_scan(spark, str(tmp_path)).collect()
    assert sorted((r["path"], r["line_no"]) for r in rows) == [
        ("smart_thermo/gw-a/tc-main/2024-01-01T00:00:00.csv", 1),
        ("smart_thermo/gw-a/tc-main/2024-01-01T00:00:00.csv", 2),
    ]
    minute = thermo.thermo_minute_scan(spark, str(tmp_path), "2024-01-01T00:01:00").count()
    assert minute == 0


def test_light_poll_statuses(spark):
    at = dt.datetime(2024, 1, 1, 0, 15, 30)
    fresh = json.dumps({"room_id": "kitchen", "measurements": [{"timestamp": "2024-01-01T00:14:00", "light_level": 1.0},
                                                              {"timestamp": "2024-01-01T00:15:00", "light_level": 2.0}]})
    stale = json.dumps({"room_id": "kitchen", "measurements": [{"timestamp": "2024-01-01T00:15:00", "light_level": 1.0},
                                                              {"timestamp": "2024-01-01T00:14:00", "light_level": 2.0}]})
    rows = [
        (1, at, 1, "kitchen", None, None),
        (2, at, 1, "kitchen", 200, '{"room_id": "kit'),
        (3, at, 1, "garage", 404, '{"error": "Room garage not exists!"}'),
        (4, at, 1, "kitchen", 200, '{"room_id": "kitchen", "measurements": []}'),
        (5, at, 1, "kitchen", 200, stale),
        (6, at, 1, "kitchen", 200, fresh),
    ]
    df = spark.createDataFrame(rows, "poll_id long, polled_at timestamp, site_id long, room_id string, http_status int, body string")
    got = {r["poll_id"]: r for r in polls.classify_polls(df).collect()}
    assert [got[i]["status"] for i in range(1, 7)] == ["timeout", "unparseable", "error", "empty", "stale", "fresh"]
    assert got[5]["light_level"] == 2.0 and got[5]["value"] is None
    assert json.loads(got[6]["value"]) == {"kitchen": {"timestamp": "2024-01-01T00:15:00", "light_level": 2.0}}


def test_push_requests_unwrapped_or_rejected(spark):
    ok = json.dumps({"records": [{"key": "gw-a", "value": {"timestamp": "2024-01-01T00:00:00", "room_id": "kitchen", "co2": 1.0}},
                                 {"value": {"timestamp": "2024-01-01T00:00:00", "room_id": "bedroom", "co2": 2.0}}]})
    kafka = "application/vnd.kafka.json.v2+json"
    rows = [
        (1, "/topics/carbonsense", kafka, ok),
        (2, "/topics/carbonsense", "application/json", ok),
        (3, "/topics/carbonsense", kafka, '{"test_key": "test_value"}'),
        (4, "/topics/carbonsense", kafka, '{"records": []}'),
        (5, "/topics/carbonsense", kafka, '{"records": [{"key": "gw-a", "value": null}]}'),
        (6, "/topics/carbonsense", kafka, '{"records": [{"ke'),
        (7, "/other", kafka, ok),
    ]
    df = spark.createDataFrame(rows, "request_id long, path string, content_type string, body string").withColumn(
        "received_at", F.current_timestamp()
    )
    unwrapped = push.unwrap_requests(df)
    reasons = {r["request_id"]: r["reason"] for r in unwrapped.collect()}
    assert reasons[1] is None and all(reasons[i] is not None for i in range(2, 8))
    recs = push.push_records(unwrapped).orderBy("record_no").collect()
    assert [(r["record_no"], r["key"], r["topic"]) for r in recs] == [(0, "gw-a", "carbonsense"), (1, None, "carbonsense")]
    assert json.loads(recs[1]["value"])["co2"] == 2.0


def test_push_records_are_judged_by_their_own_value(spark):
    """Made-up requests: only the type of a record's value counts, not the members inside it."""
    bodies = {
        '{"records":[{"value":{"unit":{"value":"ppm"},"co2":4}}],"value":"x"}': None,
        '{"records":[{"key":"a","value":{"a":1,"a":2}}]}': None,
        '{"records":[{"value":"{}"}]}': "record_value",
        '{"records":[{"value":{}},{"value":null}]}': "record_value",
        '{"records":[{"value":{}},{}]}': "record_value",
        '{"records":[{"value":{}},5]}': "records",
        '{"records":[]}': "records",
        '{"records":[{"value":{}}]} x': "body",
    }
    rows = [(i, "application/vnd.kafka.json.v2+json", "/topics/carbonsense", b, None) for i, b in enumerate(bodies)]
    requests = spark.createDataFrame(rows, "request_id long, content_type string, path string, body string, received_at timestamp")
    found = {r.request_id: r.reason for r in push.unwrap_requests(requests).collect()}
    assert found == dict(enumerate(bodies.values()))
