"""The classifier: accuracy on documents it has not seen, and scores against a direct sum over features."""

import random

import numpy as np
import pyarrow as pa

from ledgerloom.llm.quality import PRIOR, Model, _score_column, features, fit, keep_good, score


def made_up(rng, good):
    """Texts made up for the test: plain words, or the same with shouting, signs or stuttering."""
    words = ["".join(rng.choices("aeinrst", k=rng.randint(2, 7))) for _ in range(rng.randint(15, 80))]
    if good:
        return " ".join(words)
    return rng.choice([" ".join(w.upper() + "!!" for w in words), " ".join(w + "$$$" for w in words), " ".join(w for w in words for _ in range(9))])


def test_unseen_documents_are_told_apart(spark):
    rng = random.Random(11)
    rows = [(i, made_up(rng, i % 4 > 0), int(i % 4 > 0)) for i in range(900)]
    docs = spark.createDataFrame([(i, text) for i, text, _ in rows], "doc_id long, text string").repartition(3)
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i < 600] + [(2000, None), (None, 1)], "doc_id long, quality int")
    model = fit(docs, labels)
    found = {r.doc_id: r.score for r in score(docs, model).collect()}
    assert all(0 <= s <= 1 for s in found.values()) and len(found) == 900
    assert np.mean([(found[i] >= 0.5) == q for i, _, q in rows if i >= 600]) > 0.97
    again = {r.doc_id: r.score for r in score(docs, fit(docs.repartition(5), labels)).collect()}
    assert again == found
    assert {r.doc_id for r in keep_good(docs, model).collect()} == {i for i, s in found.items() if s >= 0.5}


def test_scores_are_sums_over_the_features_of_each_text():
    rng = np.random.default_rng(3)
    texts = ["", "a", "ab cd ab", None, "é " * 50, "word", " "]
    weights = rng.normal(size=4 * 65536)
    scores = _score_column(pa.array(texts), Model(weights, 0.25))
    for text, found in zip(texts, scores):
        buckets = np.concatenate(features(pa.array([text or ""]))[0])
        expected = 1 / (1 + np.exp(-(weights[buckets].sum() / (len(buckets) + PRIOR) + 0.25)))
        assert abs(found - expected) < 1e-12


def test_one_label_no_labels_and_clashing_columns(spark):
    schema = "doc_id long, text string, id string, label int, score string"
    docs = spark.createDataFrame([(1, "a b", "x", 1, "s"), (None, None, None, None, None)], schema)
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in score(docs, fit(docs, none)).collect()] == [0.5, 0.5]
    ones = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert all(r.score > 0.99 for r in score(docs, fit(docs, ones)).collect())
    assert keep_good(docs, fit(docs, ones)).columns == docs.columns
    assert score(docs.limit(0), fit(docs, ones)).count() == 0
