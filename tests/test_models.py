from datetime import datetime, timedelta

from occuflow.operators import scoring
from occuflow.plans import profiles

FRAME_ROWS = "site_id long, timestamp timestamp, room_id string, temperature double, humidity double, light_level double, co2 double, humidity_ratio double"


def frame_rows(spark, values):
    """Rows of one room, a minute apart, from (temperature, co2) pairs."""
    start = datetime(2024, 1, 1)
    rows = [(1, start + timedelta(minutes=i), "kitchen", t, 30.0 + i % 3, 100.0 + i % 5, c, 0.004) for i, (t, c) in enumerate(values)]
    return spark.createDataFrame(rows, FRAME_ROWS)


def test_fit_survives_missing_and_infinite_features(spark):
    """Made-up samples: light separates the classes, and three samples are damaged."""
    rows = [(20.0, 30.0, 400.0 * (i % 2) + i % 7, 500.0 + i, 0.004, i % 2) for i in range(60)]
    rows += [(float("nan"), 30.0, 400.0, 500.0, 0.004, 1), (None, 30.0, 400.0, 500.0, 0.004, 1), (20.0, 30.0, float("inf"), 500.0, 0.004, 0)]
    table = spark.createDataFrame(rows, "temperature double, humidity double, light_level double, co2 double, humidity_ratio double, occupancy int")
    scored = scoring.score_model(table.withColumnRenamed("occupancy", "seen"), scoring.fit_classifier(table))
    assert scored.count() == 63 and scored.where("occupancy is null").count() == 0
    assert scored.where("light_level < 1e9 and occupancy <> seen").count() == 0


def test_a_faulty_reading_stands_out(spark, monkeypatch):
    values = [(20.0 + i % 4 / 10, 500.0 + i % 9) for i in range(200)]
    values[77] = (20.1, 5000.0)
    monkeypatch.setattr(profiles, "accepted_frame_rows", lambda *_: frame_rows(spark, values))
    odd = profiles.sensor_anomaly_scores(spark, "").where("is_anomaly").collect()
    assert [r.timestamp for r in odd] == [datetime(2024, 1, 1, 1, 17)]


def test_hours_of_two_climates_fall_into_two_clusters(spark, monkeypatch):
    values = [(15.0, 400.0)] * 180 + [(25.0, 1200.0)] * 180
    monkeypatch.setattr(profiles, "accepted_frame_rows", lambda *_: frame_rows(spark, values))
    found = profiles.room_climate_clusters(spark, "", k=2).orderBy("hour").collect()
    clusters = [r.cluster for r in found]
    assert len(clusters) == 6 and len(set(clusters[:3])) == len(set(clusters[3:])) == 1 and clusters[0] != clusters[3]


def test_profiles_decode_the_log_once(spark, small_tables):
    for job in (profiles.room_climate_clusters, profiles.sensor_anomaly_scores):
        assert not [f for f in job(spark, small_tables).inputFiles() if "sensor_messages" in f]
