import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from occuflow.operators.ranking import chunked_dense_rank_desc, chunked_position


def test_chunked_position_equals_row_number_with_hot_group(spark):
    rng = random.Random(7)
    # One hot group holds most rows; offsets are unique per group.
    rows = [("hot", i) for i in rng.sample(range(100000), 3000)]
    rows += [(f"g{g}", i) for g in range(20) for i in rng.sample(range(5000), 30)]
    df = spark.createDataFrame(rows, "g string, off long")
    got = chunked_position(df, ["g"], F.col("off"), 997, "pos", "total")
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy("off")) - 1)
    a = sorted((r["g"], r["off"], r["pos"]) for r in got.collect())
    b = sorted((r["g"], r["off"], r["pos"]) for r in want.collect())
    assert a == b
    totals = {r["g"]: r["total"] for r in got.select("g", "total").distinct().collect()}
    assert totals["hot"] == 3000 and totals["g0"] == 30


def test_chunked_dense_rank_desc(spark):
    from datetime import datetime, timedelta

    base = datetime(2024, 1, 1)
    rows = [(1, base + timedelta(minutes=5 * i)) for i in range(800)] + [(2, base)]
    df = spark.createDataFrame(rows, "s long, ts timestamp")
    got = chunked_dense_rank_desc(df, ["s"], "ts", F.to_date("ts"), "rank")
    ranks = {(r["s"], r["ts"]): r["rank"] for r in got.collect()}
    assert ranks[(1, base + timedelta(minutes=5 * 799))] == 1
    assert ranks[(1, base)] == 800 and ranks[(2, base)] == 1
