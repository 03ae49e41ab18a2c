import random

from pyspark.sql import functions as F

from occuflow.llm import vector_search


def brute_force(vectors, k, queries):
    rows = set()
    for q in queries:
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        rows |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return rows


def test_equals_brute_force_over_several_blocks_with_ties(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", 60)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 10)
    monkeypatch.setattr(vector_search, "STEP", 8)
    rng = random.Random(3)
    vectors = {i: [rng.randrange(-3, 4) for _ in range(6)] for i in range(300)}
    vectors |= {300: [0] * 6, 301: [1, 2], 302: [50] * 6, 303: [50] * 6}
    rows = [(i, v) for i, v in vectors.items()] + [(400, None), (401, [1, None])]
    found = vector_search.top_inner_products(spark.createDataFrame(rows, "id long, vector array<long>"), F.col("id") % 10 == 0, k=5)
    assert {tuple(r) for r in found.collect()} == brute_force(vectors, 5, [i for i in vectors if i % 10 == 0])


def test_fewer_candidates_than_asked_for(spark):
    rows = spark.createDataFrame([(1, [1]), (2, [2])], "id long, vector array<long>")
    assert [tuple(r) for r in vector_search.top_inner_products(rows, F.col("id") == 1).collect()] == [(1, 1, 2, 2)]
    assert vector_search.top_inner_products(rows.limit(0), F.col("id") == 1).count() == 0
