"""Nearest neighbours against a comparison with every vector."""

import numpy as np

from ledgerloom.llm import vantage
from ledgerloom.llm.vantage import nearest

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def plain(rows, asked, count):
    """Rank all rows for each query by (score, id), scores in double precision."""
    ids = np.array([i for i, _ in rows])
    vectors = np.array([v for _, v in rows], np.float32).astype(float)
    out = {}
    for at in np.flatnonzero([i in asked for i in ids]):
        scores = (vectors * vectors[at]).sum(axis=1)
        order = [k for k in np.lexsort((ids, -scores.round(12))) if ids[k] != ids[at]][:count]
        out[int(ids[at])] = [(int(ids[k]), round(float(scores[k]), 9)) for k in order]
    return out


def run(spark, rows, asked, count, **relax):
    df = spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], 0, "x") for i, v in rows], SCHEMA).repartition(3)
    out = {}
    for r in sorted(nearest(df, df.where(df.vec_id.isin(asked)), count, **relax).collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 9)))
        assert r.rank == len(out[r.query_id])
    return out


def test_exact_search_equals_comparison_with_all(spark, monkeypatch):
    monkeypatch.setattr("ledgerloom.llm.vantage.SHARD_ROWS", 400)
    rng = np.random.default_rng(15)
    centres = rng.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + rng.normal(size=8) * 0.2) * rng.uniform(0.2, 3)) for i in range(1000)]
    rows += [(i, rows[3][1]) for i in range(1000, 1300)]
    asked = [*range(0, 1000, 50), 3, 1100]
    expected = plain(rows, set(asked), 20)
    assert run(spark, rows, asked, 20, relax=1.0) == expected
    close = run(spark, rows, asked, 20, relax=1.5)
    assert np.mean([len(set(close[i]) & set(expected[i])) / 20 for i in expected]) >= 0.9


def test_default_search_finds_neighbours_among_mixed_lengths(spark):
    rng = np.random.default_rng(17)
    directions = rng.normal(size=(2000, 64))
    directions /= np.linalg.norm(directions, axis=1)[:, None]
    rows = [(i, v * (2 if i == 7 else 1)) for i, v in enumerate(directions)]
    asked = list(range(0, 2000, 50))
    expected, found = plain(rows, set(asked), 20), run(spark, rows, asked, 20)
    assert np.mean([len({k for k, _ in found[i]} & {k for k, _ in expected[i]}) / 20 for i in expected]) >= 0.9


def test_few_rows_and_unusable_vectors(spark):
    rows = [(1, [1, 0]), (2, [0.5, 1]), (3, [0, 0]), (4, None), (5, [1, None]), (6, [float("nan"), 1]), (7, [float("inf"), 1]), (8, [1, 2, 3]), (None, [1, 1]), (9, [-1, 0])]
    assert run(spark, rows, [1, 3, 4, 5, 6, 7, 8], 20, relax=1.0) == {1: [(2, 0.5), (9, -1.0)]}
    assert run(spark, [], [1], 20, relax=1.0) == {}


def test_a_search_compares_in_large_blocks_and_keeps_the_smallest_ids_of_ties(monkeypatch):
    rng, compared, inner = np.random.default_rng(19), [], vantage.inner
    vectors = rng.normal(size=(4096, 32))
    vectors[rng.permutation(4096)[:1000]] = vectors[7]
    ids, asked = np.arange(4096) * 3, np.arange(0, 4096, 9)
    monkeypatch.setattr(vantage, "inner", lambda q, v: compared.append(len(q) * len(v)) or inner(q, v))
    found, scores = vantage.Tree(ids, vectors, np.linalg.norm(vectors, axis=1).max()).search(ids[asked], vectors[asked], 20, 1.0)
    assert np.mean(compared) > 60_000
    expected = inner(vectors[asked], vectors)
    expected[np.arange(len(asked)), asked] = -np.inf
    order = np.lexsort((np.broadcast_to(ids, expected.shape), -expected), axis=1)[:, :20]
    assert (found == ids[order]).all() and (scores == np.take_along_axis(expected, order, 1)).all()
