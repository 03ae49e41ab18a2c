import random

import pytest
from pyspark.sql import functions as F

from occuflow.llm import secret_scan

# All credentials in this file are made up for the tests.
FAKE = "9f8e7d6c5b4a39281706f5e4d3c2b1a0deadbeef"


@pytest.fixture(scope="module")
def words(spark):
    return secret_scan.dictionary(spark.createDataFrame([("plain words of prose and mail example",)], "text string"))


def table(spark, texts):
    return spark.createDataFrame([(i, t, "src/app", 1) for i, t in enumerate(texts)], "doc_id long, text string, path string, value int")


def test_candidates_with_their_neighbours(spark):
    texts = [f'see token = "{FAKE}" now', f"key={FAKE},{FAKE}x", "short1 words only", None, "", "x" * 50_000 + "1"]
    found = secret_scan.secret_candidates(table(spark, texts), F.col("path")).collect()
    assert {(r.id, r.place, r.value, r.before, r.after) for r in found if r.id < 5} == {
        (0, 3, FAKE, 'token = "', '" now'), (1, 0, FAKE, "  key=", "x "), (1, 0, FAKE + "x", f"  key={FAKE},", " "),
    }
    assert [len(r.value) for r in found if r.id == 5] == [50_001]


def test_every_value_of_a_secret_name_is_a_candidate(spark):
    # Made-up passwords.
    texts = [
        'set password = "hunter2pass" now', "a db_password: correct,\nb", 'PWD="correct horse  battery" end', "x passwd=p@ss!w$rd; token='a'",
        "the author: Jane", 'password = ""', f'token = "{FAKE}"', 'secret =\n"two"',
    ]
    found = secret_scan.secret_candidates(table(spark, texts), F.col("path")).collect()
    assert sorted((r.id, r.place, r.value, r.before, r.after) for r in found) == [
        (0, 3, "hunter2pass", 'password = "', '" now'), (1, 2, "correct", "a db_password: ", ", b"), (2, 0, "correct horse  battery", '  PWD="', '" end'),
        (3, 1, "p@ss!w$rd", " x passwd=", "; token='a'"), (3, 2, "a", "x passwd=p@ss!w$rd; token='", "' "), (6, 2, FAKE, 'token = "', '" '),
        (7, 2, "two", 'secret = "', '" '),
    ]


def test_short_secrets_leave_other_words_whole(spark):
    findings = spark.createDataFrame([(0, "art", True), (0, r"a\Eb$", True)], "doc_id long, value string, is_secret boolean")
    found = secret_scan.redact(table(spark, [r"password='art' starts a\Eb$ party"]), findings)
    assert found.first().text == "password='[secret]' starts [secret] party"


def test_forest_removes_false_positives_on_held_out_texts(spark, words):
    rng = random.Random(8)
    key = lambda: "".join(rng.choices("0123456789abcdef", k=40))
    secrets = [key() for _ in range(60)]
    texts = [f'set token = "{s}" here' for s in secrets] + [f"write to {i}@mail{i}.example.com soon" for i in range(60)] + [f"call {10**17 + i} now" for i in range(60)]
    unseen = [key() for _ in range(10)]
    texts += [f'the secret_key="{s}";' for s in unseen]
    unseen += ["AKIA" + "".join(rng.choices("ABCDEFGHIJKLMNOP234567", k=16)) for _ in range(20)] + ["AKIA" + "ABCDEFGHIJKLMNOP"]
    texts += [f"with {s} in it" for s in unseen[10:]]
    found = secret_scan.scan_secrets(table(spark, texts), F.col("path"), words).where("is_secret").collect()
    assert {r.value for r in found} == {*secrets, *unseen}


def test_words_beside_a_secret_do_not_make_it_an_example(spark, words):
    aws = "AKIA" + "ABCDEFGHIJKLMNOP"
    texts = [
        f'token = "{FAKE}" a.92@mail2.example.com', f'latest token = "{FAKE}" contest', f"for example {aws} test",
        f'test_token = "{FAKE}"', f'exampleToken: "{FAKE}"', f'latest_token = "{FAKE}"',
    ]
    candidates = secret_scan.secret_candidates(table(spark, texts), F.col("path")).where(F.col("value").isin(FAKE, aws))
    found = secret_scan.describe(candidates, words).select("id", secret_scan.conventional_label()).collect()
    assert dict(map(tuple, found)) == {0: True, 1: True, 2: True, 3: False, 4: False, 5: True}


def test_reviews_overrule_convention(spark, words):
    texts = [f'token = "{FAKE[:-1]}{i}"' for i in range(9)]
    reviewed = spark.createDataFrame([(f"{FAKE[:-1]}{i}", False) for i in range(9)], "value string, is_secret boolean")
    assert secret_scan.scan_secrets(table(spark, texts), F.col("path"), words, reviewed).where("is_secret").count() == 0


def test_redaction_changes_only_texts_with_secrets(spark):
    texts = ["a 123 b 1234 123", None, "no 123"]
    findings = spark.createDataFrame([(0, "123", True), (0, "1234", True), (2, "123", False)], "doc_id long, value string, is_secret boolean")
    found = secret_scan.redact(table(spark, texts), findings)
    assert {r.doc_id: r.text for r in found.collect()} == {0: "a [secret] b [secret] [secret]", 1: None, 2: "no 123"}
    assert found.columns == ["doc_id", "text", "path", "value"]


def test_no_documents(spark, words):
    assert secret_scan.scan_secrets(table(spark, ["x"]).limit(0), F.col("path"), words).count() == 0
