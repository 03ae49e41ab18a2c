import datetime as dt
import json


from occuflow.operators import encode


def test_prediction_message_rounds_half_to_even(spark):
    row = (1, dt.datetime(2024, 1, 1), "kitchen", 21.11111111111111, 27.25, 430.0, 720.5, 0.00480000000005, 1)
    df = spark.createDataFrame(
        [row],
        "site_id long, timestamp timestamp, room_id string, temperature double, humidity double, "
        "light_level double, co2 double, humidity_ratio double, occupancy int",
    )
    (value,) = df.select(encode.prediction_value(df)).first()
    (element,) = json.loads(value)
    assert element["timestamp"] == "2024-01-01T00:00:00" and element["occupancy"] == 1
    assert element["temperature"] == 21.1111111111
    assert element["humidity_ratio"] == 0.0048
    assert set(element) == {"timestamp", "room_id", "temperature", "humidity", "light_level", "co2", "humidity_ratio", "occupancy"}


def test_frame_message_orders_rooms_by_code_point(spark):
    rows = [(1, dt.datetime(2024, 1, 1), r, 20.0, 30.0, 1.0, 400.0, 0.004) for r in ["kitchen", "Bedroom", "bathroom"]]
    df = spark.createDataFrame(
        rows,
        "site_id long, timestamp timestamp, room_id string, temperature double, humidity double, "
        "light_level double, co2 double, humidity_ratio double",
    )
    out = encode.frame_encode(df).first()
    assert out["n_rows"] == 3
    assert [e["room_id"] for e in json.loads(out["value"])] == ["Bedroom", "bathroom", "kitchen"]
