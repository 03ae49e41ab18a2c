import math
import random
import re
from collections import Counter

import pytest

from occuflow.llm import lexical_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_terms(text):
    return TERM.findall((text or "").translate(LOWER))


def expected(documents, queries, k):
    """Every document scored for every query."""
    counts = [(i, Counter(plain_terms(text))) for i, text in documents]
    n, length = sum(bool(own) for _, own in counts), sum(own.total() for _, own in counts)
    rows = []
    for item, text in queries:
        scores = Counter()
        for term in set(plain_terms(text)):
            uses = sum(term in own for _, own in counts)
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * uses + 1)))
            for i, own in counts:
                if own[term] and i is not None:
                    relative = 50 + (50 * own.total() * n) // length
                    scores[i] += weight * ((1_000_000_000 * own[term]) // (1000 * own[term] + 20 * relative))
        best = sorted((-score, i) for i, score in scores.items() if score > 0)[:k]
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    return sorted(rows)


def answers(spark, documents, queries, k):
    table = spark.createDataFrame([(i, t, 1, 2) for i, t in documents], "doc_id long, text string, length int, score int")
    asked = spark.createDataFrame([(i, t, 1) for i, t in queries], "item_id long, text string, doc_id int")
    return sorted(tuple(r) for r in lexical_search.search(table.repartition(3), asked, k).collect())


@pytest.mark.parametrize("k", [1, 5, 40])
def test_ranking_equals_scoring_every_document(spark, monkeypatch, k):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCUMENTS", 50)
    monkeypatch.setattr(lexical_search, "QUERY_CHARS", 100)
    rng = random.Random(k)
    vocabulary = [f"w{int(rng.paretovariate(0.7)) % 60}" for _ in range(500)] + ["Éa", "éa", "x_Y", "日本", "ABC", "abc"]
    text = lambda n: rng.choice([" ", "-", "\n"]).join(rng.choices(vocabulary, k=n))
    documents = [(i, text(rng.choice([0, 1, 3, 20, 200]))) for i in range(300)] + [(1000, None), (1001, "!?"), (None, "w1 w2")]
    documents += [(2000 + i, "w1 w2 w3") for i in range(60)]  # ties, more than fit
    queries = [(i, text(rng.choice([1, 4, 12]))) for i in range(12)] + [(50, None), (51, ""), (52, "unknownterm"), (53, "w1 W1 w1")]
    assert answers(spark, documents, queries, k) == expected(documents, queries, k)


def test_scan_stops_before_the_lists_end():
    import numpy as np

    rng = np.random.default_rng(3)
    n = 20_000
    term = np.repeat([0, 1], n)
    document = np.tile(np.arange(n), 2)
    impact = np.concatenate([own := rng.permutation(n) + 1, own + rng.integers(0, 5, n)])
    lists = lexical_search.ImpactLists(term, document, impact, 2, n)
    looked_up = []
    find = lists.find
    lists.find = lambda own_terms, documents: looked_up.append(len(documents)) or find(own_terms, documents)
    found, scores = lists.best(np.array([0, 1]), 10)
    total = np.bincount(document, impact).astype(int)
    assert sorted(scores)[-10:] == sorted(total)[-10:] and sum(looked_up) < n / 100
    assert (total[found] == scores).all()


def test_no_documents_and_no_queries(spark):
    assert answers(spark, [], [(1, "a")], 5) == []
    assert answers(spark, [(1, "a")], [], 5) == []
