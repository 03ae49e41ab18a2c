import random
import re
from collections import Counter

from occuflow.llm import decision_list, quality_rules
from occuflow.llm.text_statistics import with_text_statistics

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def statistics(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (
        len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)), len(covered),
        len(lines), len(re.findall("[A-Z]", text)), text.count("!"),
    )


def test_statistics_equal_a_plain_count(spark):
    rng = random.Random(4)
    parts = ["a", "b", "Ça", "\n", " ", "\t", "\x0b", "\r", " ", "#", "|!", "日本", "😀", "\n\n"]
    texts = [None, "", " ", "\n", "a b c d e a b c d e", "a " * 5000]
    texts += [" ".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(300)]
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    found = {r[0]: tuple(r)[1:] for r in with_text_statistics(rows).collect()}
    assert found == {i: statistics(t) for i, t in enumerate(texts)}


def test_list_finds_the_rules_that_made_the_labels(spark):
    rng = random.Random(6)
    rows = []
    for _ in range(3000):
        a, b = rng.random(), rng.random()
        rows.append((a, b, (a > 0.8 and b <= 0.5) or b > 0.95))
    table = spark.createDataFrame(rows, "a double, b double, reject boolean")
    learned = decision_list.learn_decision_list(table, ["a", "b"])
    assert 1 <= len(learned.rules) <= 4 and str(learned).endswith("else keep")
    right = table.where(learned.keeps() != table["reject"]).count()
    assert right >= 0.97 * len(rows)


def test_few_labels_of_several_kinds_give_rules(spark):
    rng = random.Random(2)
    rows = [(rng.random(), rng.random(), rng.random(), False) for _ in range(340)]
    rows += [(2 + rng.random(), rng.random(), rng.random(), True) for _ in range(18)]
    rows += [(rng.random(), 2 + rng.random(), rng.random(), True) for _ in range(9)]
    # Nothing sets these apart from the rows to keep.
    rows += [(rng.random(), rng.random(), rng.random(), True) for _ in range(3)]
    table = spark.createDataFrame(rows, "a double, b double, c double, reject boolean")
    learned = decision_list.learn_decision_list(table, ["a", "b", "c"])
    rejected = table.where(~learned.keeps())
    assert rejected.where("a > 1.5 or b > 1.5").count() == 27 and rejected.count() == 27


def test_as_many_rules_as_kinds_of_junk(spark):
    rng, kinds = random.Random(5), 14
    normal = lambda: [rng.random() for _ in range(kinds)]
    rows = [(*normal(), False) for _ in range(300)]
    for kind in range(kinds):
        for _ in range(15):
            values = normal()
            values[kind] += 2
            rows.append((*values, True))
    columns = [f"c{i}" for i in range(kinds)]
    table = spark.createDataFrame(rows, [*columns, "reject"])
    learned = decision_list.learn_decision_list(table, columns, max_conditions=1)
    assert len(learned.rules) == kinds
    assert table.where(learned.keeps() == table["reject"]).count() == 0


def test_labels_without_a_pattern_give_no_rule(spark):
    rng = random.Random(3)
    rows = [(rng.random(), rng.random(), rng.random() < 0.1) for _ in range(400)]
    table = spark.createDataFrame(rows, "a double, b double, reject boolean")
    assert decision_list.learn_decision_list(table, ["a", "b"]).rules == []


def test_nothing_to_learn_keeps_everything(spark):
    table = spark.createDataFrame([(1.0, None), (2.0, False), (None, False)], "a double, reject boolean")
    for rows in (table, table.limit(0)):
        learned = decision_list.learn_decision_list(rows, ["a"])
        assert learned.rules == [] and rows.where(learned.keeps()).count() == rows.count()


def test_fixed_limits_hold_without_labels(spark):
    texts = {1: None, 2: "too short", 3: "one two three four five six seven eight nine ten", 4: "a b c d e f " * 4}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    found = {r.doc_id: (r.base_failed, r.kept) for r in quality_rules.judged_documents(documents, labels).collect()}
    assert found == {1: (True, False), 2: (True, False), 3: (False, True), 4: (True, False)}
