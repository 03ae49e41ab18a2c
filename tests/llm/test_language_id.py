import random

from pyspark.sql import functions as F

from occuflow.llm import language_id

SYLLABLES = {"aa": ["the", "ing", "wh", "ou"], "bb": ["sch", "ein", "ung", "ü"], "cc": ["ción", "que", "os", "ñ"]}
SCHEMA = "id long, text string, lang string"


def texts(rng, lang, n):
    word = lambda: "".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4)))
    return [" ".join(word() for _ in range(rng.randrange(3, 60))) for _ in range(n)]


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(9)
    rows = [(lang, t) for lang in SYLLABLES for t in texts(rng, lang, 80)] + [(None, "the"), ("aa", None)]
    model = language_id.train_language_model(spark.createDataFrame([(i, t, lang) for i, (lang, t) in enumerate(rows)], SCHEMA))
    assert model.languages == ["aa", "bb", "cc"]
    assert (model.weights == 0).mean() > 0.5
    new = [(lang, t) for lang in SYLLABLES for t in texts(rng, lang, 40)]
    odd = [("und", None), ("und", ""), ("und", "12 34 !"), ("aa", "THEING " * 50_000)]
    table = spark.createDataFrame([(i, t, lang) for i, (lang, t) in enumerate(new + odd)], SCHEMA)
    found = language_id.with_language(table, F.col("text"), model).collect()
    assert sum(r.lang == r.lang_pred for r in found[: len(new)]) >= 0.97 * len(new)
    assert all(r.lang == r.lang_pred for r in found[len(new) :])
    assert all(0 <= r.score <= 1 for r in found)


def test_nothing_to_learn_from(spark):
    table = spark.createDataFrame([(1, "text", None)], SCHEMA)
    assert language_id.train_language_model(table) is None
    assert [(r.lang_pred, r.score) for r in language_id.with_language(table, F.col("text"), None).collect()] == [("und", 0.0)]
