import corpus_pipeline
from occuflow.llm import row_filter

GOOD = "one two three four five six seven eight nine ten eleven twelve"
OTHER = "red orange yellow green blue violet black white grey brown pink teal"
# A made-up credential.
SECRET = 'token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0deadbeef"'


def test_repeated_and_null_ids_pass_the_stages(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([("plain words",)], "text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(1, GOOD), (1, GOOD), (1, "too short"), (2, GOOD), (None, f"{OTHER} {SECRET}"), (None, "short")]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    texts = lambda found: sorted(((r.doc_id, r.text) for r in found.collect()), key=str)
    good = corpus_pipeline.keep_good_texts(spark, docs, str(tmp_path))
    assert texts(good) == sorted([rows[0], rows[1], rows[3], rows[4]], key=str)
    single = corpus_pipeline.keep_one_of_each(spark, good, str(tmp_path))
    assert texts(single) == sorted([rows[0], rows[4]], key=str)
    clean = corpus_pipeline.redact_secrets(spark, single, str(tmp_path))
    assert texts(clean) == sorted([rows[0], (None, f'{OTHER} token = "[secret]"')], key=str) and clean.columns == docs.columns


def test_columns_with_clashing_names_and_empty_tables_pass(spark, tmp_path):
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([("plain words",)], "text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    names = ["row", "content", "secret_id", "secret_values", "n_words", "kept", "rule", "document", "word", "bits", "id"]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{n} string" for n in names)
    rows = [(1, f"{GOOD} {SECRET}", "en", "web", 9, *names), (2, OTHER, None, None, None, *names), (3, OTHER, "en", "web", 9, *names)]
    for given, left in ((rows, [1, 2]), ([], [])):
        docs = spark.createDataFrame(given, schema)
        for _, stage in corpus_pipeline.STAGES[:3]:
            docs = stage(spark, docs, str(tmp_path))
            assert docs.columns == [c.strip().split(" ")[0] for c in schema.split(",")]
        found = sorted(docs.collect())
        assert [r.doc_id for r in found] == left and all([r[n] for n in names] == names for r in found)
        assert all("9f8e" not in r.text for r in found)


def test_split_by_keys_is_exact_even_when_the_bit_table_is_full(spark, monkeypatch):
    rows = spark.range(1000).selectExpr("if(id % 10 = 0, null, id) AS key", "id AS bits", "'x' AS word")
    keys = spark.range(0, 1000, 7).selectExpr("id AS k")
    for size in (1 << 26, 64):
        monkeypatch.setattr(row_filter, "BITS", size)
        certain, others = row_filter.split_by_keys(rows, "key", keys)
        assert certain.count() + others.count() == 1000
        assert certain.join(keys, certain["key"] == keys["k"]).count() == 0
        assert others.where("key is null").count() == 0


def test_counting_and_packing_are_not_in_one_task(spark):
    docs = spark.createDataFrame([(1, GOOD), (None, OTHER), (2, None)], "doc_id long, text string")
    packed = corpus_pipeline.pack_sequences(spark, docs, "")
    plan = packed._jdf.queryExecution().executedPlan().toString()
    assert "MapInPandas" in plan and "EvalPython" not in plan
    assert sorted((r.doc_id or 0, r.n_tokens > 0) for r in packed.collect()) == [(0, True), (1, True), (2, False)]
