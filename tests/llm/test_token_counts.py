import os
import random
import tracemalloc

import pandas as pd
import sentencepiece
from pyspark.sql import functions as F

from occuflow.llm import token_counts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_counts_equal_the_tokenizer_on_random_texts():
    rng = random.Random(1)
    parts = [" ", "  ", "\n", "a", "the", "▁", "é", "\t", "　", "日本", "<s>", "</s>", "1", "😀", "\x00", "\r", "ﬁ", "."]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(5000)]
    direct = sentencepiece.SentencePieceProcessor(model_file=MODEL).encode(texts, num_threads=1)
    assert token_counts.PieceCounter(MODEL).count(texts).tolist() == list(map(len, direct))


def test_column_on_null_empty_and_very_long_texts(spark):
    texts = [None, "", "word " * 200_000]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.n for r in rows.select("doc_id", token_counts.n_tokens(F.col("text"), MODEL).alias("n")).collect()}
    assert found == {0: 0, 1: 0, 2: 200_001}


def test_pre_tokens_of_few_texts_are_held_at_once():
    counter = token_counts.PieceCounter(MODEL)
    texts = [" ".join(f"word{i}" for i in range(3000))] * 300
    tracemalloc.start()
    counts = counter.count(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(counts) == 300 and len(set(counts.tolist())) == 1
    assert peak < 30_000_000
