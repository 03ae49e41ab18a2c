import os
import random

import numpy as np
import pytest

from occuflow.llm import packing, token_matrices

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_capacity_tree_finds_the_tightest_fit():
    rng, tree, held = random.Random(2), packing.CapacityTree(100), []
    for item in range(2000):
        if rng.random() < 0.6:
            held.append(capacity := rng.randrange(101))
            tree.add(capacity, item)
        else:
            length = rng.randrange(101)
            fitting = [c for c in held if c >= length]
            found = tree.take_tightest(length)
            assert (found and found[1]) == (min(fitting) if fitting else None)
            if fitting:
                held.remove(min(fitting))


@pytest.mark.parametrize("lengths", [[], [1], [8] * 9, [7, 7, 1, 1, 3, 5, 2, 2], list(range(1, 9)) * 20])
def test_bins_hold_their_contents_without_overlap(lengths):
    sizes = (2, 4, 8)
    bins, starts, sized = packing.pack_variable(lengths, sizes)
    for number, size in enumerate(sized):
        inside = sorted((starts[i], lengths[i]) for i in range(len(lengths)) if bins[i] == number)
        assert [s for s, _ in inside] == np.cumsum([0, *[n for _, n in inside]])[:-1].tolist()
        filled = sum(n for _, n in inside)
        assert size == min(s for s in sizes if s >= filled)


def test_documents_are_split_without_loss(spark):
    rows = [(1, 20_000), (1, 20_000), (2, 0), (3, None), (4, 1), (5, 8192)]
    found = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, n_tokens long")).collect()
    total = {}
    for r in found:
        total[r.doc_id] = total.get(r.doc_id, 0) + r.n_tokens
    assert total == {1: 40_000, 2: 0, 3: 0, 4: 1, 5: 8192}
    assert {r.doc_id for r in found if r.sequence_id is None} == {2, 3}


def test_matrix_gives_back_every_document(spark):
    texts = {1: "Hello, wörld! " * 40, 2: None, 3: "", 4: "a", 5: "日本語 text\n" * 10, 6: "a"}
    documents = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, tokens int").repartition(2)
    rows = token_matrices.token_matrix(documents, RANKS, sequence_tokens=64).collect()
    parts = {}
    for row in rows:
        ids, ends = np.frombuffer(row.tokens, "<u2"), row.cumulative_lengths
        assert len(ids) == 64 and row.position_resets == ends[:-1] and not ids[ends[-1] :].any()
        for i, (doc, offset) in enumerate(zip(row.doc_ids, row.doc_offsets)):
            parts.setdefault(doc, {})[offset] = ids[ends[i] : ends[i + 1]]
    decode = token_matrices.load_ranks(RANKS).decode
    whole = {doc: decode(np.concatenate([own[o] for o in sorted(own)]).tolist()) for doc, own in parts.items()}
    assert whole == {i: t for i, t in texts.items() if t}
    assert len({r.sequence_id for r in rows}) == len(rows)


def test_large_ids_beside_a_null_id_stay_exact(spark):
    large = 1152921504606846977
    found = packing.pack_documents(spark.createDataFrame([(large, 5), (None, 6), (large + 1, 0)], "doc_id long, n_tokens long").coalesce(1))
    assert {(r.doc_id, r.n_tokens) for r in found.collect()} == {(large, 5), (None, 6), (large + 1, 0)}
    documents = spark.createDataFrame([(large, "a b"), (None, "c"), (large + 1, "d")], "doc_id long, text string").coalesce(1)
    (row,) = token_matrices.token_matrix(documents, RANKS, sequence_tokens=64).collect()
    assert set(row.doc_ids) == {large, None, large + 1}


def test_long_runs_of_white_space(monkeypatch):
    encoding = token_matrices.load_ranks(RANKS)
    assert encoding.decode(token_matrices.encode(encoding, text := "a" + " " * 1_000_000 + "b")) == text
    monkeypatch.setattr(token_matrices, "LONG_BLANKS", token_matrices.re.compile(token_matrices.LONG_BLANKS.pattern.replace("10000", "3")))
    rng = random.Random(5)
    for _ in range(3000):
        text = "".join(rng.choices([" ", "  ", "\n", "\t", "\x1c", "\u3000", "\x85", "a", "don't", "1", ".", "é"], weights=[9, 5, 3, 2, 1, 1, 1, 2, 1, 1, 1, 1], k=30))
        assert token_matrices.encode(encoding, text) == encoding.encode_ordinary(text)
