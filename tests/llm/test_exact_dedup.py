"""Exact copies against plain grouping of normalised texts."""

import hashlib
import random
import re

from ledgerloom.llm.exact_dedup import _bucket, find_copies, keep_first_copies, normalised


def test_normalised_equals_the_pattern():
    rng = random.Random(1)
    texts = ["", " ", "\n\n", "a", " a", "a\t", "  x  ", "\x1cq"] + ["".join(rng.choice("ab \t\n\r\v\f") for _ in range(rng.randint(0, 12))) for _ in range(2000)]
    for text in texts:
        assert normalised(text) == re.sub(r"[\x20\x09-\x0D]+", " ", text).encode()
    assert normalised(None) == b""


def test_groups_equal_plain_grouping(spark):
    rng = random.Random(2)
    docs = [(i, rng.choice(["same text", "same\n text", "", None, " ", f"own {i}", f"pair {i // 2}"])) for i in range(400)]
    groups = {}
    for i, text in docs:
        groups.setdefault(normalised(text), []).append(i)
    expected = {i: (min(own), len(own), i == min(own), hashlib.sha256(text).hexdigest()) for text, own in groups.items() for i in own}
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    assert {r.doc_id: tuple(r)[1:] for r in find_copies(df).collect()} == expected
    assert {r.doc_id for r in keep_first_copies(df).collect()} == {i for i, x in expected.items() if x[2]}


def test_tiny_tables_spill_and_give_the_same_groups():
    rng = random.Random(3)
    texts = [b"t%d" % rng.randint(0, 300) * rng.randint(1, 3) for _ in range(3000)]
    records = [(hashlib.sha256(t).digest(), t, i, 1) for i, t in enumerate(texts)]
    whole = sorted(_bucket(iter(records), 0, 1 << 30))
    assert sorted(_bucket(iter(records), 0, 2000)) == whole
    assert sum(x[2] for x in whole) == 3000


def test_missing_ids_clashing_columns_and_no_rows(spark):
    schema = "doc_id long, text string, digest string, keep_id int"
    df = spark.createDataFrame([(None, "a", "x", 1), (7, "a", "y", 2), (None, "b", "z", 3), (8, None, None, None), (9, "", "w", 4)], schema)
    found = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in find_copies(df).collect()}
    assert found == {(None, 7, 2, False), (7, 7, 2, True), (None, None, 1, True), (8, 8, 2, True), (9, 8, 2, False)}
    assert find_copies(spark.createDataFrame([], schema)).count() == 0


def test_rows_are_judged_one_by_one_where_ids_repeat(spark):
    docs = [(1, "x"), (2, "x"), (2, "only here"), (3, "y"), (3, "y"), (None, "x"), (None, "unnamed")]
    df = spark.createDataFrame([(*d, "extra") for d in docs], "doc_id long, text string, _row string").repartition(3)
    found = keep_first_copies(df)
    assert found.columns == df.columns
    assert sorted((r.doc_id or 0, r.text) for r in found.collect()) == [(0, "unnamed"), (1, "x"), (2, "only here"), (3, "y")]
