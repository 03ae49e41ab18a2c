import math

import pytest
from pyspark.sql import functions as F

from occuflow.functions.units import fahrenheit_to_celsius, standin_occupancy
from occuflow.functions.wire import number, parse_wire_ts, string


def test_fahrenheit_to_celsius_exact_values(spark):
    df = spark.createDataFrame([(70.0,), (68.0,), (71.6,), (77.0,), (32.0,), (212.0,), (None,), (float("nan"),)], "f double")
    got = [r[0] for r in df.select(fahrenheit_to_celsius(F.col("f"))).collect()]
    assert got[:4] == [21.11111111111111, 20.0, 21.999999999999996, 25.0]
    assert got[4] == 0.0 and abs(got[5] - 100.0) < 1e-9
    assert got[6] is None and math.isnan(got[7])


def test_fahrenheit_to_celsius_matches_python(spark):
    values = [i / 7.0 - 40 for i in range(2000)]
    df = spark.createDataFrame([(v,) for v in values], "f double")
    got = [r[0] for r in df.select(fahrenheit_to_celsius(F.col("f"))).collect()]
    assert got == [(v - 32) * (5 / 9) for v in values]
    assert got == sorted(got)


@pytest.mark.parametrize(
    "text,ok",
    [
        ("2024-01-01T00:00:00", True),
        ("2024-01-01 00:00:00", False),
        ("2024-1-01T00:00:00", False),
        ("2024-02-30T00:00:00", False),
        ("2024-01-01T00:00:00Z", False),
        ("", False),
    ],
)
def test_wire_timestamp(spark, text, ok):
    got = spark.createDataFrame([(text,)], "t string").select(parse_wire_ts(F.col("t"))).first()[0]
    assert (got is not None) == ok


def test_json_types_are_kept_apart(spark):
    texts = ["720", "720.5", "NaN", '"720"', '"NaN"', "true", "null", "[1]"]
    df = spark.createDataFrame([(i, f'[{{"v":{t}}}]') for i, t in enumerate(texts)], "i int, t string")
    value = F.from_json("t", "array<struct<v:variant>>")[0]["v"]
    got = df.orderBy("i").select(number(value), string(value)).collect()
    assert [r[0] for r in got[:2]] == [720.0, 720.5] and math.isnan(got[2][0])
    assert [r[0] for r in got[3:]] == [None] * 5
    assert [r[1] for r in got] == [None, None, None, "720", "NaN", None, None, None]


def test_standin_rule(spark):
    df = spark.createDataFrame([(300.0, 400.0), (299.0, 400.0), (0.0, 1600.0)], "l double, c double")
    got = [r[0] for r in df.select(standin_occupancy(F.col("l"), F.col("c"))).collect()]
    assert got == [1, 0, 1]


def test_wire_timestamp_computes_its_text_once(spark):
    assert str(parse_wire_ts(F.col("wire_text"))).count("wire_text") == 1
    got = spark.createDataFrame([("2024-01-01T00:00:00\n",), ("0000-01-01T00:00:00",), ("2024-02-30T00:00:00",)], "t string")
    assert got.where(parse_wire_ts(F.col("t")).isNotNull()).count() == 0
