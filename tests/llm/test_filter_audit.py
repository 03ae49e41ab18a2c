import re
from collections import Counter
from itertools import permutations

import numpy as np

from occuflow.llm import filter_audit

LABELS = "doc_id long, quality int, toxic int"
DOCUMENTS = "doc_id long, text string, source string, mask int, part string"


def failed(text: str, copy: bool) -> str:
    """The letters of the failed filters, counted plainly."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    fails = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": re.search(r"[#$%&*|]", text) is not None,
        "E": copy,
    }
    return "".join(name for name, fail in fails.items() if fail)


def audited(spark, rows, labels):
    documents = spark.createDataFrame([(i, t, s, 9, "x") for i, t, s in rows], DOCUMENTS).repartition(3)
    counts = filter_audit.failure_counts(documents, spark.createDataFrame(labels, LABELS), "source")
    return {(r.part, r.filter_order, r.step): r.asDict() for r in filter_audit.audit_orders(counts, "ABCDE").collect()}


def test_all_orders_equal_filters_applied_one_by_one(spark):
    fine = " ".join(f"word{i}" for i in range(200))
    texts = [fine, fine, fine.upper(), fine + " #", "x " * 300, "short", None, "", "É" * 50 + "A", fine + " $ A"]
    rows = [(i, texts[i % len(texts)], ["web", None, "", "book"][i % 4]) for i in range(37)]
    labels = [(i, i % 2, i % 3 % 2) for i in range(0, 37, 2)] + [(99, 1, 1), (4, None, None)]
    found = audited(spark, rows, labels)

    marks = {i: (quality == 1, toxic == 1) for i, quality, toxic in labels if quality is not None}
    seen, parts = set(), {}
    for i, text, source in rows:
        parts.setdefault(source or "", []).append((failed(text or "", (text or "") in seen), *marks.get(i, (False, False))))
        seen.add(text or "")
    assert len(found) == len(parts) * 120 * 5
    for part, documents in parts.items():
        shares = Counter()
        for order in permutations("ABCDE"):
            left, gone = documents, []
            for step, name in enumerate(order, 1):
                out = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                row = found[part, "".join(order), step]
                assert (row["kept"], row["removed"]) == (len(left), len(out))
                assert row["redundant"] == sum(name in d[0] for d in gone)
                assert row["unique_fails"] == sum(d[0] == name for d in documents)
                assert (row["good_lost"], row["toxic_lost"]) == (sum(d[1] for d in out), sum(d[2] for d in out))
                gone += out
                shares[name] += len(out)
        assert {(row["filter_order"][row["step"] - 1], row["shapley"]) for key, row in found.items() if key[0] == part} == {
            (name, shares[name]) for name in "ABCDE"
        }


def test_one_row_of_equal_ones_is_no_copy(spark):
    found = audited(spark, [(1, "same", "a"), (1, "same", "a"), (None, "same", "b"), (None, "other", "b")], [])
    assert {part: found[part, "EABCD", 1]["removed"] for part in "ab"} == {"a": 1, "b": 1}


def test_no_documents(spark):
    assert audited(spark, [], [(1, 1, 1)]) == {}


def test_removal_step_is_the_first_failed_filter():
    removals = filter_audit.OrderedRemovals(3)
    for order, steps in zip(removals.orders, removals.step.T):
        for mask, step in enumerate(steps):
            places = [place for place, name in enumerate(order, 1) if mask >> name & 1]
            assert step == min(places, default=4)
    assert (removals.removed(np.ones(8, np.int64)).sum(axis=1) == 8).all()
