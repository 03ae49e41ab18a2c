import pytest

from occuflow.operators import decode, frames
from occuflow.sources.tables import site_frame_sizes
from tests import helpers as h

TS = "2024-01-01T00:00:00"


def _metrics(spark, msgs, room_names=h.HOME_ROOMS):
    rooms = h.rooms(spark, room_names)
    readings = decode.feed_readings(decode.decode_messages(h.log(spark, msgs), h.sites(spark)), rooms)
    return frames.frame_quality_metrics(readings, rooms).collect()


def _drop(msgs, topic, room):
    return [m for m in msgs if not (m[0] == topic and f'"{room}"' in m[2])]


def _case(name):
    base = h.complete_minute(TS)
    if name == "none":
        return base, (4, 4, 0, 0, True)
    if name == "renamed":
        # Room names are not checked by the gate (the thermostat array keeps a
        # registered first room, so it is not dropped).
        renamed = [(t, k, v.replace('"bathroom"', '"garage"')) for t, k, v in base]
        return renamed, (4, 4, 0, 0, True)
    if name == "missing_co2":
        return _drop(base, "carbonsense", "kitchen"), (3, 3, 1, 0, False)
    if name == "two_nulls":
        msgs = [m for m in base if not (m[0] == "moisturemate" and '"bedroom"' in m[2])]
        msgs.append(h.humidity(TS, "bedroom", None, None))
        return msgs, (4, 4, 0, 1, False)
    if name == "nan_temperature":
        msgs = [m for m in base if m[0] != "smart_thermo"]
        msgs.append(h.thermo(TS, {"kitchen": float("nan"), "bedroom": 70.0, "bathroom": 71.0, "living_room": 72.0}))
        return msgs, (4, 4, 0, 1, False)
    if name == "duplicate_light":
        return base + [h.light(TS, "bathroom", 5.0)], (5, 4, 0, 0, False)
    if name == "no_thermostat":
        return [m for m in base if m[0] != "smart_thermo"], (0, 0, 4, 0, False)
    raise KeyError(name)


@pytest.mark.parametrize(
    "name",
    ["none", "renamed", "missing_co2", "two_nulls", "nan_temperature", "duplicate_light", "no_thermostat"],
)
def test_quality_gate_cases(spark, name):
    msgs, (joined, rooms_seen, missing, nulls, accepted) = _case(name)
    (m,) = _metrics(spark, msgs)
    assert (m["joined_rows"], m["room_count"], m["missing_rooms"], m["null_rows"], m["accepted"]) == (
        joined, rooms_seen, missing, nulls, accepted,
    )


def test_rejection_report_text(spark):
    msgs, _ = _case("no_thermostat")
    rooms = h.rooms(spark)
    readings = decode.feed_readings(decode.decode_messages(h.log(spark, msgs), h.sites(spark)), rooms)
    (r,) = frames.rejection_report(frames.frame_quality_metrics(readings, rooms)).collect()
    assert r["error_info"] == "0 null values, 0 timestamps found,4 duplicate room ID's in the dataframe."
    assert r["timestamps"] == 0


def test_accepted_rows_equal_brute_force_join(spark):
    # Two minutes: one complete, one with a duplicated CO2 reading (rejected).
    msgs = h.complete_minute(TS) + h.complete_minute("2024-01-01T00:01:00")
    msgs.append(h.co2("2024-01-01T00:01:00", "kitchen", 999.0))
    rooms = h.rooms(spark)
    readings = decode.feed_readings(decode.decode_messages(h.log(spark, msgs), h.sites(spark)), rooms)
    joined = frames.sensor_join(readings).collect()
    assert len(joined) == 4 + 5
    accepted = frames.accepted_rows(readings, rooms).collect()
    assert len(accepted) == 4 and {r["timestamp"].minute for r in accepted} == {0}
    kitchen = [r for r in accepted if r["room_id"] == "kitchen"][0]
    assert kitchen["temperature"] == (70.0 - 32) * (5 / 9) and kitchen["co2"] == 420.0


def test_frame_sizes_count_distinct_rooms(spark):
    rooms = h.rooms(spark).unionByName(h.rooms(spark))
    assert site_frame_sizes(rooms).collect()[0]["n"] == 4


def test_accepted_rows_collect_no_readings(spark):
    # A room without a match in a complete frame neither counts nor gives a row.
    msgs = h.complete_minute(TS) + [h.co2(TS, "attic", float("nan"))]
    rooms = h.rooms(spark)
    readings = decode.feed_readings(decode.decode_messages(h.log(spark, msgs), h.sites(spark)), rooms)
    accepted = frames.accepted_rows(readings, rooms)
    assert "collect_list" not in accepted._jdf.queryExecution().toString()
    assert {r["room_id"] for r in accepted.collect()} == set(h.HOME_ROOMS)
