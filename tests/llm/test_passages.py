"""Repeated passages against a plain search over every window."""

import random

from ledgerloom.llm.passages import remove_repeated_passages


def plain(docs, size):
    """The same result from a table of every window's smallest document."""
    words = {i: (text or "").encode().split() for i, text in docs}
    smallest = {}
    for i in sorted(words):
        for k in range(len(words[i]) - size + 1):
            smallest.setdefault(tuple(words[i][k:k + size]), i)
    out = {}
    for i, own in words.items():
        gone = set()
        for k in range(len(own) - size + 1):
            if smallest[tuple(own[k:k + size])] < i:
                gone.update(range(k, k + size))
        out[i] = (len(own), len(gone), b" ".join(w for k, w in enumerate(own) if k not in gone).decode())
    return out


def run(spark, docs, size):
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    return {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeated_passages(df, size).collect()}


def test_equals_plain_search(spark):
    rng = random.Random(5)
    passage = [f"p{i}" for i in range(40)]
    docs = [(0, None), (1, ""), (2, " \t\n"), (3, "too short"), (4, "same " * 60), (5, "same " * 20)]
    for i in range(6, 120):
        words = [rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(rng.randint(0, 120))]
        if i % 3 == 0:
            at = rng.randint(0, len(words))
            words[at:at] = passage[rng.randint(0, 20):]
        docs.append((i, rng.choice([" ", "\n", " \t "]).join(words)))
    docs += [(i, docs[50][1]) for i in range(200, 260)]
    for size in (5, 13):
        assert run(spark, docs, size) == plain(docs, size)


def test_single_word_windows(spark):
    docs = [(1, "a b c"), (2, "b d"), (3, "d e a")]
    assert run(spark, docs, 1) == plain(docs, 1)


def test_no_rows_and_missing_ids(spark):
    assert run(spark, [], 13) == {}
    text = " ".join(map(str, range(30)))
    df = spark.createDataFrame([(None, text), (1, text), (2, text)], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in remove_repeated_passages(df).collect()} == {None: 0, 1: 0, 2: 30}


def test_columns_named_like_its_own(spark):
    text = " ".join(map(str, range(30)))
    df = spark.createDataFrame([(1, text, 5, "x"), (2, text + " end", 6, "y")], "doc_id long, text string, id int, spans string")
    assert {r.doc_id: r.text for r in remove_repeated_passages(df).collect()} == {1: text, 2: "end"}


def test_rows_with_one_id_are_documents_of_their_own(spark):
    text, other = " ".join(map(str, range(30))), " ".join(f"w{i}" for i in range(5))
    docs = [(1, text), (2, text), (2, other), (2, f"{other} {text}"), (None, text), (None, other)]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    found = sorted(((r.doc_id or 0, r.text) for r in remove_repeated_passages(df, 13).collect()))
    assert found == sorted([(1, text), (2, ""), (2, other), (2, other), (0, text), (0, other)])
