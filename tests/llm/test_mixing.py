"""Mixing: weights against a direct search, budgets and passes against plain sums."""

import math
from collections import Counter, defaultdict

import pytest

from ledgerloom.llm.mixing import find_exponent, mix_sources


def shares_of(spark, totals):
    return spark.createDataFrame([(x / sum(totals),) for x in totals], "share double")


def test_exponent_meets_the_limits(spark):
    totals = [1000, 300, 20, 5]
    for limit in (1.5, 4.0, 50.0):
        exponent = find_exponent(shares_of(spark, totals), max_repeats=limit)
        assert (1000 / 5) ** (1 - exponent) == pytest.approx(limit, rel=1e-4)
    exponent = find_exponent(shares_of(spark, totals), entropy=1.1)
    weights = [x**exponent for x in totals]
    assert -sum(w / sum(weights) * math.log(w / sum(weights)) for w in weights) == pytest.approx(1.1, abs=1e-4)
    assert find_exponent(shares_of(spark, totals), max_repeats=500.0) == pytest.approx(0, abs=1e-6)
    with pytest.raises(ValueError):
        find_exponent(shares_of(spark, totals))


def documents(spark):
    rows = [(i, "w " * (i % 7 + 1), "big") for i in range(3000)] + [(i, "w " * 3, "mid") for i in range(3000, 3400)]
    rows += [(i, "w", None) for i in range(3400, 3480)] + [(4000, None, "tiny"), (4001, "", "tiny")]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)


def test_every_document_once_and_small_sources_up_to_the_limit(spark):
    rows, df = documents(spark)
    copies = Counter(r.doc_id for r in mix_sources(df, max_repeats=3.0).collect())
    assert set(copies) == {i for i, _, _ in rows}
    assert all(copies[i] == 1 for i in range(3000)) and all(copies[i] == 3 for i in (4000, 4001))
    by_source = defaultdict(int)
    sizes = defaultdict(int)
    for i, text, source in rows:
        size = len((text or "").split()) + 1
        by_source[source] += copies[i] * size
        sizes[source] += size
    exponent = 1 - math.log(3) / math.log(sizes["big"] / sizes["tiny"])
    for source in sizes:
        expected = sizes["big"] * (sizes[source] / sizes["big"]) ** exponent
        assert abs(by_source[source] - expected) <= 10, source


def test_budget_is_met_and_passes_are_permuted(spark):
    rows, df = documents(spark)
    found = mix_sources(df, entropy=0.7, budget=6000).collect()
    size = {i: len((text or "").split()) + 1 for i, text, _ in rows}
    assert abs(sum(size[r.doc_id] for r in found) - 6000) <= 40
    assert all(0 <= r.position < 1 for r in found)
    assert len({(r.doc_id, r["pass"]) for r in found}) == len(found)


def test_clashing_columns_repeated_rows_and_no_rows(spark):
    schema = "doc_id long, text string, source string, tokens int, share string, budget int"
    df = spark.createDataFrame([(1, "a", "s", 1, "x", 2)] * 3 + [(None, "b", None, None, None, None)], schema)
    assert mix_sources(df, max_repeats=1.0).count() == 4
    assert mix_sources(df.limit(0), max_repeats=2.0).count() == 0
