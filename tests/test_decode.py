import math

from pyspark.sql import functions as F

from occuflow.operators import decode
from tests import helpers as h


def _decoded(spark, msgs):
    return decode.decode_messages(h.log(spark, msgs), h.sites(spark))


def test_flat_messages_and_reasons(spark):
    msgs = [
        h.co2("2024-01-01T00:00:00", "kitchen", 720.5),
        ("carbonsense", h.CODE, '{"timestamp":"2024-01-01T00:00:00","room_id":"kitchen","co2":720}'),
        ("carbonsense", h.CODE, '{"timestamp":"2024-01-01T00:00:00","room_id":"kitchen","co2":NaN}'),
        ("carbonsense", h.CODE, '{"timestamp":"2024-01-01T00:00:00","room_id":"kitchen","co2":null,"x":1}'),
        ("carbonsense", h.CODE, '{"timestamp":"2024-01-01T00:00:00","room_id":"kitchen"}'),
        ("carbonsense", h.CODE, '{"timestamp":"2024-01-0'),
        ("carbonsense", h.CODE, "null"),
        ("carbonsense", h.CODE, ""),
        ("carbonsense", h.CODE, None),
        # The test payload of the original push endpoint: valid JSON, wrong fields.
        ("carbonsense", h.CODE, '{"test_key": "test_value"}'),
        ("carbonsense", "gw-unknown", '{"timestamp":"2024-01-01T00:00:00","room_id":"kitchen","co2":1}'),
        ("carbonsense", None, '{"timestamp":"2024-01-01T00:00:00","room_id":"kitchen","co2":1}'),
        ("carbonsense", h.CODE, '{"timestamp":"2024-01-01 00:00:00","room_id":"kitchen","co2":1}'),
        ("carbonsense", h.CODE, '{"timestamp":"2024-01-01T00:00:00","room_id":"kitchen","co2":"abc"}'),
        ("carbonsense", h.CODE, "[1, 2]"),
    ]
    d = _decoded(spark, msgs).orderBy("offset").collect()
    reasons = [r["reason"] for r in d]
    assert reasons == [
        None, None, None, None, "bad_shape", "bad_json", "null_value", "null_value", "null_value",
        "bad_shape", "unknown_key", "unknown_key", "bad_shape", "bad_shape", "bad_shape",
    ]
    values = [r["readings"][0]["co2"] for r in d[:4]]
    assert values[0] == 720.5 and values[1] == 720.0 and math.isnan(values[2]) and values[3] is None
    assert all(r["readings"] is None for r in d[4:])


def test_light_first_key_and_shapes(spark):
    msgs = [
        ("luxmeter", h.CODE, '{"kitchen": {"timestamp": "2024-01-01T00:00:00", "light_level": 430.0}, "bedroom": {"timestamp": "2024-01-01T00:00:00", "light_level": 1.0}}'),
        ("luxmeter", h.CODE, '{" Kitchen": {"timestamp": "2024-01-01T00:00:00"}}'),
        ("luxmeter", h.CODE, "{}"),
        ("luxmeter", h.CODE, "null"),
        ("luxmeter", h.CODE, '{"kitchen": 5}'),
    ]
    d = _decoded(spark, msgs).orderBy("offset").collect()
    assert [r["reason"] for r in d] == [None, None, "bad_shape", "null_value", "bad_shape"]
    first = d[0]["readings"][0]
    assert first["room_id"] == "kitchen" and first["light_level"] == 430.0
    second = d[1]["readings"][0]
    assert second["room_id"] == " Kitchen" and second["light_level"] is None


def test_thermo_arrays_kept_by_registered_size(spark):
    ts = "2024-01-01T00:00:00"
    three = {r: 70.0 for r in h.HOME_ROOMS[:3]}
    four = {r: 70.0 for r in h.HOME_ROOMS}
    five = dict(four, garage=70.0)
    msgs = [h.thermo(ts, three), h.thermo(ts, four), h.thermo(ts, five), ("smart_thermo", h.CODE, "null")]
    decoded = _decoded(spark, msgs)
    arrays = decode.thermo_arrays(decoded, h.rooms(spark)).orderBy("offset").collect()
    assert [(a["array_size"], a["n"], a["kept"]) for a in arrays] == [(3, 4, False), (4, 4, True), (5, 4, False)]
    rows = decode.thermo_readings(decode.thermo_arrays(decoded, h.rooms(spark)))
    assert rows.count() == 4
    assert sorted(r["element_no"] for r in rows.collect()) == [0, 1, 2, 3]
    assert decode.quarantine(decoded).select("reason").collect()[0][0] == "null_value"


def test_decoded_rows_equal_brute_force(spark):
    # Made-up readings with repeats and odd values; compare the decoder with a Python parse.
    import json

    msgs = [h.co2(f"2024-01-01T00:0{i % 10}:00", h.HOME_ROOMS[i % 4], float(400 + i)) for i in range(40)]
    msgs += [h.co2("2024-01-01T00:00:00", "kitchen", 400.0)] * 3
    got = sorted(
        (r["room_id"], r["timestamp"].isoformat(), r["co2"])
        for r in decode.co2_readings(_decoded(spark, msgs)).collect()
    )
    want = sorted(
        (json.loads(v)["room_id"], json.loads(v)["timestamp"], float(json.loads(v)["co2"]))
        for _, _, v in msgs
    )
    assert got == want


def test_values_of_another_json_type_are_quarantined(spark):
    """Made-up messages: each has one value of the wrong type, or is not quite JSON."""
    at = '"timestamp":"2024-01-01T00:00:00"'
    wrong = {
        ("carbonsense", '{%s,"room_id":"kitchen","co2":"412.5"}' % at): "bad_shape",
        ("carbonsense", '{%s,"room_id":"kitchen","co2":"1d"}' % at): "bad_shape",
        ("carbonsense", '{%s,"room_id":7,"co2":412.5}' % at): "bad_shape",
        ("carbonsense", '{%s,"room_id":{"a":1},"co2":412.5}' % at): "bad_shape",
        ("carbonsense", "{'timestamp':'2024-01-01T00:00:00','room_id':'kitchen','co2':1}"): "bad_json",
        ("carbonsense", '{%s,"room_id":"kitchen","co2":412.5} and more' % at): "bad_json",
        ("luxmeter", '{"kitchen":"{\\"timestamp\\":\\"2024-01-01T00:00:00\\",\\"light_level\\":1}"}'): "bad_shape",
        ("smart_thermo", '[{%s,"room_id":"kitchen","temperature":"70"}]' % at): "bad_shape",
    }
    right = [("carbonsense", '{%s,"room_id":"kitchen","co2":%s}' % (at, v)) for v in ("NaN", "null", "412", "4.125e2")]
    messages = [(topic, h.CODE, text) for topic, text in [*wrong, *right]]
    found = {(r.topic, r.payload): r.reason for r in _decoded(spark, messages).collect()}
    assert found == {**wrong, **dict.fromkeys(right)}


def test_only_the_members_of_the_shape_are_judged(spark):
    """Made-up messages whose other members, escapes and texts look like wrong types."""
    at = '"timestamp":"2024-01-01T00:00:00"'
    right = [
        ("carbonsense", '{%s,"room_id":"kitchen","co2":412,"meta":{"co2":"x","room_id":7}}' % at),
        ("carbonsense", '{%s,"room_id":"\\"co2\\":\\"x\\"","co2":412}' % at),
        ("carbonsense", '{%s,"room_id":"kitchen","co2":1,"meta":{"a":1,"a":2}}' % at),
        ("moisturemate", '{%s,"room_id":"kitchen","humidity":NaN,"humidity_ratio":null,"x":[]}' % at),
        ("luxmeter", '{"kitchen":{%s,"light_level":NaN},"hall":{"light_level":"x"}}' % at),
        ("luxmeter", '{"kitchen":{%s,"light_level":3},"version":5}' % at),
        ("luxmeter", '{"kitchen":{%s}}' % at),
        ("luxmeter", '{"%s":{%s}}' % ("k" * 10_000, at)),
        ("smart_thermo", '[{%s,"room_id":"kitchen","temperature":70,"was":{"temperature":"x"}}]' % at),
    ]
    wrong = [
        ("carbonsense", '{%s,"room_id":"kitchen","\\u0063o2":"412"}' % at),
        ("carbonsense", '{%s,"room_id":"kitchen"}' % at),
        ("carbonsense", '{%s,"room_id":"kitchen","co2":"NaN"}' % at),
        ("moisturemate", '{%s,"room_id":"kitchen","humidity":1}' % at),
        ("luxmeter", '{"version":5,"kitchen":{%s,"light_level":3}}' % at),
        ("luxmeter", '{"kitchen":{%s,"light_level":"NaN"}}' % at),
        ("luxmeter", "{}"),
        ("smart_thermo", '[{%s,"room_id":"kitchen","temperature":70},5]' % at),
        ("smart_thermo", '[{%s,"room_id":"kitchen"}]' % at),
    ]
    decoded = _decoded(spark, [(topic, h.CODE, text) for topic, text in right + wrong]).collect()
    found = {(r.topic, r.payload): r.reason for r in decoded}
    assert found == dict.fromkeys(right) | dict.fromkeys(wrong, "bad_shape")


def test_plain_texts_need_no_json_parser_and_read_the_same(spark):
    ts = "2024-01-01T00:00:00"
    plain = [h.co2(ts, "kitchen", -3.5), h.humidity(ts, "room 2", 27, None), h.light(ts, "a, b", 0), h.thermo(ts, {"kitchen": 70.25, "bedroom": float("nan")})]
    # The same values in texts that only a JSON parser can read: an escape stands for the first letter of each timestamp's name.
    escaped = [(topic, key, text.replace('"timestamp"', '"\\u0074imestamp"')) for topic, key, text in plain]
    log = h.log(spark, [*plain, *escaped])
    parts = decode.plain_parts(F.col("topic"), F.col("value").cast("string")).isNotNull()
    assert sorted((r[0], r[1]) for r in log.select("offset", parts).collect()) == [(0, True)] * 4 + [(1, False)] * 4
    found = {(r["topic"], r["offset"]): (r["reason"], str(r["readings"])) for r in _decoded(spark, [*plain, *escaped]).collect()}
    for topic, _, _ in plain:
        assert found[topic, 0] == found[topic, 1] and found[topic, 0][0] is None


def test_numbers_and_texts_outside_the_plain_form(spark):
    ts = "2024-01-01T00:00:00"
    texts = [f'{{"timestamp":"{ts}","room_id":"kitchen","co2":{x}}}' for x in ("1e3", "-0.5", "01", '5,"co2":"x"', '"5"')]
    d = _decoded(spark, [("carbonsense", h.CODE, text) for text in texts]).orderBy("offset").collect()
    assert [r["readings"] and r["readings"][0]["co2"] for r in d[:2]] == [1000.0, -0.5]
    assert [r["reason"] for r in d[2:]] == ["bad_json", "bad_shape", "bad_shape"]
