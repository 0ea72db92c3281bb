"""Periodic runs against a plain search over all starts and periods."""

import random
import re

import numpy as np
import pytest

from ledgerloom.llm import periodic


def plain_runs(words, min_words=12):
    """Every stretch with a period, extended as far as it goes; the smallest period of each stretch counts."""
    best = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(min_words, 2 * q):
                best.setdefault((i, j + q), q)
            i = max(j, i + 1)
    return sorted((a, b - a, q) for (a, b), q in best.items())


def looping_text(rng):
    """Invented words in which some passages loop."""
    words = []
    while rng.random() < 0.8:
        kinds = rng.choice([1, 2, 3, 50])
        part = [f"w{rng.randrange(kinds)}" for _ in range(rng.randint(1, 40))]
        words += (part * 5)[:rng.randint(1, 5 * len(part))]
    return words


def test_runs_and_kept_words_equal_a_plain_search(spark):
    rng = random.Random(12)
    docs = [(i, rng.choice([" ", "\n ", "\t"]).join(looping_text(rng))) for i in range(300)]
    docs += [(1000, None), (1001, ""), (1002, " \n"), (None, "a " * 12), (1003, "a " * 11), (1003, "b " * 5000), (1004, "a  b " * 6 + "a"),
             (1005, "x y " * 13), (1006, "one two three " * 700 + "four " + "one two three " * 700)]
    found = periodic.collapse_runs(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, runs int").coalesce(1)).collect()
    assert len(found) == len(docs)
    for (i, text), row in zip(docs, found):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words)
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert (row.doc_id, row.n_words, [tuple(r) for r in row.runs]) == (i, len(words), runs)
        assert row.text == " ".join(w for k, w in enumerate(words) if k not in dropped)
    assert sum(len(r.runs) for r in found) > 300


@pytest.mark.parametrize("words, runs", [
    (np.zeros(200_000, np.int64), [(0, 200_000, 1)]),
    (np.tile(np.arange(30_000), 7), [(0, 210_000, 30_000)]),
    (np.random.default_rng(1).integers(0, 500, 200_000), []),
])
def test_very_long_texts(words, runs):
    found = periodic.find_runs(words, np.array([0, len(words)]))
    assert [(a, b, p) for a, b, p in zip(*(x.tolist() for x in found))] == runs


def test_no_rows(spark):
    assert periodic.collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
