"""Near duplicates against a comparison of all pairs of shingle sets."""

import random

import numpy as np
import pytest

from ledgerloom.llm.setsketch import REGISTERS, estimate, keep_one_of_each, near_duplicates, sketch


def plain(docs, size, percent):
    sets = {}
    for i, text in docs:
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
        sets[i] = {tuple(words[k:k + size]) for k in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: (len(sets[i]), root(i), root(i) == i) for i in sets}


def test_equals_all_pairs(spark):
    rng = random.Random(12)
    docs = [(0, None), (1, " "), (2, "one"), (3, "One"), (4, "one two"), (5, "one two three four"), (6, "x " * 5000)]
    for _ in range(40):
        base = [rng.choice("abcdefghijklmnop") * rng.randint(1, 3) for _ in range(rng.randint(20, 200))]
        for _ in range(rng.choice([1, 1, 2, 3, 12])):
            own = list(base)
            for _ in range(rng.randint(0, 4)):
                own[rng.randrange(len(own))] = rng.choice(["new", "word", "q"])
            docs.append((len(docs) + 10, rng.choice([" ", "\n"]).join(own).title()))
    rng.shuffle(docs)
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    for size, percent in ((3, 85), (5, 80)):
        expected = plain(docs, size, percent)
        assert {r.doc_id: tuple(r)[1:] for r in near_duplicates(df, size, percent).collect()} == expected
    assert {r.doc_id for r in keep_one_of_each(df).collect()} == {i for i, x in expected.items() if x[2]}


def test_chains_of_small_changes_are_one_component(spark):
    words = [str(i) for i in range(200)]
    docs = [(k, " ".join(words[2 * k:2 * k + 120])) for k in range(40)]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    assert {r.component_id for r in near_duplicates(df, 5, 80).collect()} == {0}


def test_large_families_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("ledgerloom.llm.setsketch.BLOCK_SHINGLES", 300)
    monkeypatch.setattr("ledgerloom.llm.setsketch.MEMBERS_PER_SLICE", 5)
    rng = random.Random(14)
    base = [str(i) for i in range(100)]
    docs = []
    for k in range(90):
        own = list(base)
        for _ in range(rng.randint(2, 9)):
            own[rng.randrange(100)] = "x"
        docs.append((k, " ".join(own)))
    df = spark.createDataFrame(docs, "doc_id long, text string")
    assert {r.doc_id: tuple(r)[1:] for r in near_duplicates(df, 3, 85).collect()} == plain(docs, 3, 85)


def test_near_copies_among_texts_of_common_passages(spark, monkeypatch):
    # Shorter bands fill the buckets of a small table with as many unlike texts as those of a large one.
    monkeypatch.setattr("ledgerloom.llm.setsketch.ROWS", 2)
    monkeypatch.setattr("ledgerloom.llm.setsketch.BLOCK_SETS", 16)
    rng = random.Random(16)
    passages = [[f"{p}.{k}" for k in range(12)] for p in range(40)]
    docs = []
    for k in range(300):
        own = [word for p in sorted(rng.sample(range(40), 16)) for word in passages[p]]
        docs.append((len(docs), " ".join(own)))
        if k % 3 == 0:
            at = rng.randrange(len(own) - 5)
            docs.append((len(docs), " ".join([*own[:at], *(f"{k}:{i}" for i in range(5)), *own[at + 5:]])))
    df = spark.createDataFrame(docs, "doc_id long, text string")
    expected = plain(docs, 3, 85)
    assert sum(not kept for *_, kept in expected.values()) == 100
    assert {r.doc_id: tuple(r)[1:] for r in near_duplicates(df, 3, 85).collect()} == expected


def test_sketches_merge_and_estimate_similarity():
    rng = np.random.default_rng(13)
    for shared, own_a, own_b in ((900, 50, 50), (500, 250, 250), (800, 0, 400), (0, 500, 500)):
        x = rng.integers(0, 2**64, shared + own_a + own_b, dtype=np.uint64)
        a, b = x[:shared + own_a], np.concatenate([x[:shared], x[shared + own_a:]])
        sa, sb = sketch(a), sketch(b)
        assert (np.maximum(sa, sb) == sketch(x)).all()
        found = estimate(np.array([(sa > sb).sum()]), np.array([(sa < sb).sum()]), np.array([len(a)]), np.array([len(b)]))[0]
        assert found == pytest.approx(shared / len(x), abs=4 * 0.5 / REGISTERS**0.5)


def test_missing_ids_repeated_rows_clashing_columns_and_no_rows(spark):
    schema = "doc_id long, text string, n long, content string, component_id int"
    text = "a b c d e f g"
    df = spark.createDataFrame([(None, text, 1, "x", 1), (3, text, 1, "x", 1), (3, text, 1, "x", 1), (2, text, 1, "x", 1), (None, None, None, None, None)], schema)
    found = sorted(((r.doc_id, r.component_id, r.kept) for r in near_duplicates(df).collect()), key=str)
    assert found == sorted([(None, None, True), (3, 2, False), (3, 2, False), (2, 2, True), (None, None, True)], key=str)
    assert keep_one_of_each(df).count() == 3
    assert near_duplicates(df.limit(0)).count() == 0
