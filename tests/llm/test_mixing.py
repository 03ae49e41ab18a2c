import pytest
from pyspark.sql import functions as F

from occuflow.llm import mixing

LEVELS = {"lang": "lang", "source": "source"}


def documents(spark, leaves):
    rows, i = [], 0
    for (lang, source), n in leaves.items():
        for _ in range(n):
            rows.append((i, lang, source, 10, "kept"))
            i += 1
    return spark.createDataFrame(rows, "doc_id long, lang string, source string, size long, tokens string")


def used(mixed):
    return {(r.lang, r.source): r.n for r in mixed.groupBy("lang", "source").agg(F.sum("size").alias("n")).collect()}


def test_shortage_goes_to_siblings_before_the_rest(spark):
    leaves = spark.createDataFrame([("a", "x", 10.0), ("a", "y", 1000.0), ("b", "x", 1000.0), ("c", None, 50.0)], "lang string, source string, capacity double")
    leaves = leaves.na.fill("(none)")
    found = {(r.lang, r.source): r.target for r in mixing.allocate(leaves, ["lang", "source"], {"lang": {"b": 2.0}}, 850).collect()}
    # c fills up at 50; a and b share 800 one to two; y takes what x lacks.
    assert found == pytest.approx({("a", "x"): 10, ("a", "y"): 800 / 3 - 10, ("b", "x"): 1600 / 3, ("c", "(none)"): 50})


def test_leaves_reach_their_targets_and_never_exceed_the_epochs(spark):
    table = documents(spark, {("en", "big"): 600, ("en", "small"): 30, ("de", "big"): 200, (None, "x"): 10})
    mixed = mixing.mix(table, LEVELS, F.col("size"), {}, budget_share=0.5, max_epochs=2, seed=7).cache()
    # 4,200 tokens: the third language has 200 at most, so the others get 2,000 each.
    assert used(mixed) == {("en", "big"): 1400, ("en", "small"): 600, ("de", "big"): 2000, (None, "x"): 200}
    assert mixed.columns == [*table.columns, "epoch"]
    assert mixed.groupBy("doc_id", "epoch").count().where("count > 1").count() == 0
    again = mixing.mix(table.repartition(5), LEVELS, F.col("size"), {}, budget_share=0.5, max_epochs=2, seed=7)
    assert again.exceptAll(mixed).count() == 0


def test_whole_corpus_when_all_epochs_are_needed(spark):
    table = documents(spark, {("en", "a"): 5, ("de", "b"): 3})
    assert mixing.mix(table, LEVELS, F.col("size"), {}, budget_share=3, max_epochs=3).count() == 24


def test_empty_table_and_texts_without_tokens(spark):
    table = documents(spark, {("en", "a"): 2})
    assert mixing.mix(table.limit(0), LEVELS, F.col("size"), {}).count() == 0
    assert mixing.mix(table, LEVELS, F.lit(None).cast("long"), {}).count() == 0
