"""Common lines against a plain count."""

import random

from ledgerloom.llm.lines import LineRuns, drop_common_lines


def plain(docs, least):
    strip = " \t\n\r\v\f"
    lower = lambda s: "".join(c.lower() if "A" <= c <= "Z" else c for c in s.strip(strip))
    counts = {}
    for _, text in docs:
        for key in {lower(line) for line in (text or "").split("\n")}:
            counts[key] = counts.get(key, 0) + 1
    out = {}
    for i, text in docs:
        lines = (text or "").split("\n")
        left = [line for line in lines if not lower(line) or counts[lower(line)] < least]
        out[i] = (len(lines), len(lines) - len(left), "\n".join(left))
    return out


def test_equals_plain_count(spark):
    rng = random.Random(4)
    pool = ["Share this", "share THIS ", "\tÉtat", "état", "", "  ", "\r", "a b"] + [f"line {i}" for i in range(60)]
    docs = [(i, "\n".join(rng.choice(pool) for _ in range(rng.randint(0, 9)))) for i in range(150)] + [(900, None), (901, "Share this\n" * 50)]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    for least in (2, 10):
        assert {r.doc_id: tuple(r)[1:] for r in drop_common_lines(df, least).collect()} == plain(docs, least)


def test_runs_are_compacted_and_keep_their_counts(spark):
    runs = LineRuns(spark, common_at=5, fanout=2)
    batch = spark.createDataFrame([(1, 1), (1, 2), (2, 2)], "high long, low long")
    for _ in range(5):
        runs.add(batch)
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert {tuple(r) for r in runs.common().collect()} == {(1, 1), (1, 2), (2, 2)}


def test_missing_ids_clashing_columns_and_no_rows(spark):
    schema = "doc_id long, text string, row int, high string, gone int"
    df = spark.createDataFrame([(None, "x\ny", 1, "a", 1), (1, "x", 2, None, 2), (2, "X ", 3, "c", 3)], schema)
    assert {(r.doc_id, r.text) for r in drop_common_lines(df, 2).collect()} == {(None, "y"), (1, ""), (2, "")}
    assert drop_common_lines(spark.createDataFrame([], schema)).count() == 0
