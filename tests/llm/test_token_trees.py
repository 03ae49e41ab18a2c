import os
import random

import pytest

from occuflow.llm import token_trees

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PARTS = ["ab", "é́̀", " ", "<|endoftext|>", "'s", "각", "가", "\n\t ", "12", "?!", "日本", "😀", "İ", "the", "ization"]


@pytest.fixture(scope="module")
def encoder():
    return token_trees.TreeEncoder(WORDS, piece_chars=300, window_chars=128)


def test_joined_pieces_equal_the_tokenizer_on_random_texts(encoder, monkeypatch):
    monkeypatch.setattr(token_trees, "REMEMBERED", 100)
    rng = random.Random(7)
    texts = ["".join(rng.choices(rng.sample(PARTS, rng.randint(1, 5)), k=rng.randint(0, 1500))) for _ in range(300)]
    direct = [found.ids for found in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for i in range(0, 300, 50) for ids in encoder.encode(texts[i : i + 50])] == direct


def test_window_grows_over_one_word_without_end(encoder):
    text = "a" * 3001 + "b" + "ab" * 2000
    assert encoder.encode([text])[0].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_small_windows_are_refused():
    with pytest.raises(ValueError):
        token_trees.TreeEncoder(WORDS, window_chars=16)


def test_null_empty_long_and_repeated_rows(spark):
    long = "Long words " * 20_000
    rows = [(1, None), (2, ""), (3, "Two words"), (3, "Two words"), (None, long), (5, " " * 50_000)]
    documents = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, ids int, decoded string")
    found = sorted(((r.doc_id, len(r.ids), r.decoded) for r in token_trees.tokenized(documents, WORDS).collect()), key=str)
    two = (3, 2, "two</w> words</w>")  # this tokenizer file has no decoder: its tokens come back side by side
    assert found == sorted([(1, 0, ""), (2, 0, ""), two, two, (None, 40_000, " ".join(["long</w>", "words</w>"] * 20_000)), (5, 0, "")], key=str)


def test_no_documents(spark):
    assert token_trees.tokenized(spark.createDataFrame([], "doc_id string, text string"), WORDS).collect() == []
