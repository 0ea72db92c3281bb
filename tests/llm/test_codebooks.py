"""Vector compression against a plain Lloyd iteration in Python integers."""

import math
import random

import numpy as np

from ledgerloom.llm.codebooks import Members, _assigned, _migrated, _owner, compress_vectors


def plain(vectors, positions, entries, rounds, scale):
    """vectors in order of id -> (codes, error) of each, and the codebooks."""
    width = len(vectors[0]) // positions
    parts = [[[math.floor(scale * x) for x in v[p * width:(p + 1) * width]] for v in vectors] for p in range(positions)]
    books = [own[:entries] for own in parts]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    best = lambda part, book: min((distance(part, e), i) for i, e in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for part in parts[p]:
                members.setdefault(best(part, book)[1], []).append(part)
            books[p] = [[sum(x) // len(members[i]) for x in zip(*members[i])] if i in members else e for i, e in enumerate(book)]
    found = [[best(parts[p][k], books[p]) for p in range(positions)] for k in range(len(vectors))]
    return [([i for _, i in f], sum(d for d, _ in f)) for f in found], books


def test_codes_and_codebooks_equal_a_plain_iteration(spark):
    rng = random.Random(13)
    for size, spread in ((400, 1.0), (5, 1.0), (120, 90_000.0)):
        rows = [(i, [rng.gauss(0, spread) for _ in range(8)]) for i in range(size)]
        rows = [(i, rows[0][1] if i % 3 == 0 else v) for i, v in rows]
        odd = [(-1, None), (-2, []), (-3, [1.0] * 7 + [None]), (-4, [float("nan")] * 8), (-5, [float("inf")] * 8), (-6, [1.0] * 4), (-7, [1e30] * 8)]
        df = spark.createDataFrame([(*x, "extra", 1) for x in rng.sample(rows + odd, len(rows) + 7)], "vec_id long, embedding array<double>, label string, codes int")
        found = compress_vectors(df.repartition(5), positions=2, entries=16, rounds=3)
        expected, books = plain([v for _, v in rows], 2, 16, 3, 1024)
        assert found.codebooks.tolist() == books
        assert [(r.vec_id, r.codes, r.error) for r in found.codes.orderBy("vec_id").collect()] == [(i, *e) for i, e in enumerate(expected)]
        assert found.codes.columns == ["vec_id", "label", "codes", "error"]


def test_repeated_and_missing_ids_and_no_rows(spark):
    df = spark.createDataFrame([(1, [0.5, 1.0])] * 3 + [(None, [2.0, 2.0])], "vec_id long, embedding array<float>")
    found = compress_vectors(df, positions=2, entries=2)
    assert sorted((r.vec_id or 0, r.error) for r in found.codes.collect())[0][0] == 0 and found.codes.count() == 4
    assert compress_vectors(df.limit(0)).codes.count() == 0


def test_only_parts_with_a_new_entry_are_sent(spark):
    codebooks = np.array([[[0], [10]]])
    groups = [((0, 0, salt), Members(np.array([salt, 10 + salt]), np.array([[1], [salt * 5]]))) for salt in range(3)]
    members = spark.sparkContext.parallelize(groups, 2).partitionBy(4, _owner)
    moved = _migrated(_assigned(members, codebooks), 4)
    assert moved.getNumPartitions() == 4
    for number, partition in enumerate(moved.glom().collect()):
        assert all(_owner(key) % 4 == number for key, _ in partition)
    found = sorted((key, row) for key, group in moved.collect() for row in group.rows.tolist())
    assert found == [((0, 0, 0), 0), ((0, 0, 0), 10), ((0, 0, 1), 1), ((0, 0, 1), 11), ((0, 0, 2), 2), ((0, 1, 2), 12)]
