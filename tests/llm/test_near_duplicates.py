import itertools
import random
import re

from occuflow.llm import near_duplicates
from occuflow.llm.components import connected_components


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def brute_force(texts, n, percent):
    sets = {i: shingles(t, n) for i, t in texts.items()}
    group = {i: i for i in texts}
    for a, b in itertools.combinations(sorted(texts), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {(i, len(sets[i]), group[i], group[i] == i) for i in texts}


def edited(words, n_edits, rng):
    words = list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


def test_equals_brute_force_on_copies_chains_and_odd_texts(spark, monkeypatch):
    # Small blocks, so that the larger groups are compared block by block.
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 10)
    rng = random.Random(5)
    texts = [None, "", " \t\n", "One", "one", "ONE two", "É é", "é É", "a b c", "A  b\nc"]
    base = [f"w{i}" for i in range(120)]
    texts += [edited(base, rng.randrange(5), rng) for _ in range(40)]
    chain = [f"c{i}" for i in range(200)]
    texts += [" ".join(chain[8 * i : 8 * i + 120]) for i in range(8)]
    texts += [" ".join(f"u{rng.randrange(50)}" for _ in range(rng.randrange(1, 80))) for _ in range(40)]
    rows = dict(enumerate(texts, 100))
    documents = spark.createDataFrame([(i, t, "x", 0) for i, t in rows.items()], "doc_id long, text string, signature string, component_id int")
    for n, percent in ((3, 85), (5, 80)):
        found = near_duplicates.near_duplicate_groups(documents, n_words=n, percent=percent).collect()
        assert {tuple(r) for r in found} == brute_force(rows, n, percent)


def test_no_documents(spark):
    assert near_duplicates.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_path_and_repeated_links(spark):
    links = [(i, i + 1) for i in range(60)] + [(5, 4), (7, 7), (100, 90), (90, 100), (300, 300)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(61)}, 90: 90, 100: 90}
