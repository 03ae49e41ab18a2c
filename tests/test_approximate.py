"""Approximate aggregates stay within their stated error against exact answers."""

import bisect
import math
import os

from pyspark.sql import functions as F

from occuflow.plans import inputs, monitoring


def test_active_rooms_within_relative_error(spark, data_dir):
    tables_dir = os.path.join(data_dir, "sf0.01")
    exact = (
        inputs.readings(spark, tables_dir)
        .groupBy(F.date_trunc("hour", "timestamp").alias("hour"))
        .agg(F.countDistinct("site_id", "room_id").alias("exact"))
    )
    got = monitoring.active_rooms_approx(spark, tables_dir).join(exact, "hour").collect()
    assert got
    for r in got:
        allowed = 2 if r["exact"] < 40 else 0.05 * r["exact"]
        assert abs(r["rooms_approx"] - r["exact"]) <= allowed
