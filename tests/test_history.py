from datetime import datetime, timedelta


from occuflow.operators import history
from tests import helpers as h


def test_lux_history_last_fifteen_oldest_first(spark):
    base = datetime(2024, 1, 1)
    rows = [(0, i, h.SITE, base + timedelta(minutes=i), "kitchen", float(i)) for i in range(20)]
    # A resend of minute 19 with a higher offset wins; an unregistered room is ignored.
    rows.append((0, 100, h.SITE, base + timedelta(minutes=19), "kitchen", 99.0))
    rows.append((0, 101, h.SITE, base, "garage", 1.0))
    light = spark.createDataFrame(rows, "partition int, offset long, site_id long, timestamp timestamp, room_id string, light_level double")
    (r,) = history.lux_history(light, h.rooms(spark)).collect()
    pts = r["measurements"]
    assert [p["timestamp"] for p in pts] == [base + timedelta(minutes=i) for i in range(5, 20)]
    assert pts[-1]["light_level"] == 99.0


def test_retain_recent_minutes_with_gaps(spark):
    base = datetime(2024, 1, 1)
    rows = [(h.SITE, base + timedelta(minutes=5 * i)) for i in range(20)]
    got = history.retain_recent_minutes(spark.createDataFrame(rows, "site_id long, timestamp timestamp"))
    kept = sorted(r["timestamp"] for r in got.where("kept").collect())
    assert kept == [base + timedelta(minutes=5 * i) for i in range(5, 20)]


def test_latest_messages_can_repeat_a_room(spark):
    arrivals = ["kitchen", "bedroom", "bathroom", "living_room", "bedroom"]
    msgs = spark.createDataFrame([(h.SITE, i, r) for i, r in enumerate(arrivals)], "site_id long, arrival long, room_id string")
    got = [r["room_id"] for r in history.latest_messages(msgs, 4).orderBy("arrival").collect()]
    assert got == ["bedroom", "bathroom", "living_room", "bedroom"]


def test_occupancy_sessions_brute_force(spark):
    base = datetime(2024, 1, 1)
    pattern = [1, 1, 0, 1, None, 1, 1, 1, 0, 0, 1]
    rows = [(h.SITE, "kitchen", base + timedelta(minutes=i), o) for i, o in enumerate(pattern) if o is not None]
    got = sorted(
        (r["session_start"], r["minutes"])
        for r in history.occupancy_sessions(spark.createDataFrame(rows, "site_id long, room_id string, timestamp timestamp, occupancy int")).collect()
    )
    want, run_start, run_len = [], None, 0
    for i, o in enumerate(pattern + [0]):
        if o == 1:
            run_start = i if run_len == 0 else run_start
            run_len += 1
        elif run_len:
            want.append((base + timedelta(minutes=run_start), run_len))
            run_len = 0
    assert got == want


def test_latest_state_merge_is_order_free(spark):
    base = datetime(2024, 1, 1)
    cols = "topic string, offset long, site_id long, timestamp timestamp, room_id string, co2 double, humidity double, humidity_ratio double, light_level double, temperature_f double"
    rows = [
        ("carbonsense", 1, h.SITE, base + timedelta(minutes=2), "kitchen", 500.0, None, None, None, None),
        ("carbonsense", 2, h.SITE, base + timedelta(minutes=3), "kitchen", float("nan"), None, None, None, None),
        ("carbonsense", 3, h.SITE, base + timedelta(minutes=1), "kitchen", 400.0, None, None, None, None),
        ("smart_thermo", 4, h.SITE, base, "kitchen", None, None, None, None, 212.0),
    ]
    df = spark.createDataFrame(rows, cols)
    rooms = h.rooms(spark)
    whole = history.room_latest_readings(df, rooms).collect()[0]
    parts = [history.latest_state_structs(spark.createDataFrame([r], cols), rooms) for r in rows]
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p)
    split = history.latest_state_columns(history.merge_latest_state(merged)).collect()[0]
    assert whole == split
    assert whole["co2"] == 500.0 and abs(whole["temperature"] - 100.0) < 1e-9 and whole["humidity"] is None
