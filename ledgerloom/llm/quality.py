"""A text quality classifier with learned subword embeddings.

Words and runs of three and four bytes are hashed to buckets, each with a
learned vector; so has a word's distance to its last repetition, as words alone
don't show stuttering text. A document's vector is the mean over all its features, and a
softmax layer turns it into a probability for each label. Training is
stochastic gradient descent in numpy on a bounded sample of labelled rows;
scoring reads whole texts. As the output layer is linear up to the softmax, each
bucket's part in the score is worked out once, and scoring only adds them up.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.text import find_words, row_slices, text_bytes

BITS = 16
BUCKETS = 1 << BITS
# A word may repeat one up to this many places before it.
DISTANCE = 3
ALL_BUCKETS = 3 * BUCKETS + DISTANCE + 1
# Means count so many features of no weight, so that a few words don't decide alone.
PRIOR = 50
SLICE_BYTES = 1 << 20
DIMENSIONS = 16


class Model(NamedTuple):
    """What each bucket (words, three bytes, four bytes, distances) and the bias add to the log-odds of label 1."""

    weights: np.ndarray
    bias: float


def features(texts: pa.Array) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Buckets of all words, three-byte and four-byte runs and repetitions of a text column, and where each row's begin and end.

    The second list has, for each kind, a (rows, 2) array of bounds.
    """
    data, bounds = text_bytes(texts)
    words = find_words(texts)
    part = data[bounds[0]:bounds[-1]].astype(np.uint32)
    bounds = bounds - bounds[0]
    found = [(words.hashes >> np.uint64(64 - BITS)).astype(np.int64)]
    places = [np.stack([words.first[:-1], words.first[1:]], axis=1)]
    for kind, size in enumerate((3, 4), 1):
        run = part[:max(0, len(part) - size + 1)].copy()
        for k in range(1, size):
            run |= part[k:k + len(run)] << np.uint32(8 * k)
        found.append(((run * np.uint32(2654435761)) >> np.uint32(32 - BITS)).astype(np.int64) + kind * BUCKETS)
        places.append(np.minimum(len(run), np.stack([bounds[:-1], np.maximum(bounds[:-1], bounds[1:] - size + 1)], axis=1)))
    distance = np.zeros(len(words.hashes), np.int64)
    row = np.repeat(np.arange(len(texts)), np.diff(words.first))
    for k in range(DISTANCE, 0, -1):
        distance[k:][(words.hashes[k:] == words.hashes[:-k]) & (row[k:] == row[:-k])] = k
    found.append(distance + 3 * BUCKETS)
    places.append(places[0])
    return found, places


def train(samples: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = 12, rate: float = 1.0, seed: int = 1) -> Model:
    """Fit the vectors and the output layer to (buckets, shares, label) samples by stochastic gradient descent.

    Without samples of both labels the model has no weights and gives every text the share of label 1 (0.5 without any).
    """
    labels = np.array([label for *_, label in samples])
    if len(set(labels.tolist())) < 2:
        return Model(np.zeros(ALL_BUCKETS), 0.0 if not len(labels) else 30.0 * (2 * int(labels[0]) - 1))
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (ALL_BUCKETS, DIMENSIONS)).astype(np.float32)
    output, bias = np.zeros((2, DIMENSIONS), np.float32), np.zeros(2, np.float32)
    steps, step = epochs * len(samples), 0
    for _ in range(epochs):
        for at in rng.permutation(len(samples)):
            buckets, shares, label = samples[at]
            now = rate * (1 - step / steps)
            own = vectors[buckets]
            mean = shares @ own
            logits = output @ mean + bias
            chance = np.exp(logits - logits.max())
            error = -chance / chance.sum()
            error[label] += 1
            # Shares are scaled to length 1, so long texts with many features learn as fast as short ones.
            vectors[buckets] = own + (now / np.sqrt(shares @ shares) * shares)[:, None] * (error @ output)
            output += now * error[:, None] * mean
            bias += now * 0.1 * error
            step += 1
    return Model((vectors @ (output[1] - output[0])).astype(np.float64), float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 4000, max_bytes: int = 200 << 20, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "quality") -> Model:
    """Train on at most `max_rows` labelled documents, chosen by a hash of their ids, and `max_bytes` of their features.

    Rows whose label is not 0 or 1 are left out. Ids only join the tables and choose the sample.
    """
    chosen = (
        labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("id"), "id").limit(max_rows)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = texts.join(F.broadcast(chosen), "id").select("id", "label", "text").mapInArrow(_samples, "id string, label int, buckets binary, shares binary")
    samples, held = [], 0
    for row in rows.toLocalIterator():
        held += len(row["buckets"]) + len(row["shares"])
        if held > max_bytes:
            break
        samples.append((row["id"], np.frombuffer(row["buckets"], np.int32), np.frombuffer(row["shares"], np.float32), row["label"]))
    # The order of partitions must not change the model.
    return train([sample for _, *sample in sorted(samples, key=lambda x: x[0])])


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score): the probability of label 1 for every row's whole text. Null and empty texts get the model's bias alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, score double"
    return texts.mapInArrow(lambda batches: _scores(batches, shared.value), schema).withColumnRenamed("id", id_col)


def keep_good(docs: DataFrame, model: Model, least: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows whose text scores at least `least`, all columns kept."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_score_column(batch.column(text_col), shared.value) >= least))

    return docs.mapInArrow(kept, docs.schema)


def _samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            one = batch.slice(row, 1)
            buckets, counts = np.unique(np.concatenate(features(one.column("text"))[0]), return_counts=True)
            shares = (counts / (counts.sum() + PRIOR)).astype(np.float32)
            if len(buckets):
                yield pa.RecordBatch.from_arrays(
                    [one.column("id").cast(pa.string()), one.column("label"), pa.array([buckets.astype(np.int32).tobytes()]), pa.array([shares.tobytes()])],
                    ["id", "label", "buckets", "shares"])


def _score_column(texts: pa.Array, model: Model) -> np.ndarray:
    out = [np.zeros(0)]
    for part in row_slices(texts, SLICE_BYTES):
        total, count = np.zeros(len(part)), np.zeros(len(part), np.int64)
        for buckets, places in zip(*features(part)):
            sums = np.concatenate([[0.0], np.cumsum(model.weights[buckets])])
            total += sums[places[:, 1]] - sums[places[:, 0]]
            count += places[:, 1] - places[:, 0]
        out.append(1 / (1 + np.exp(-np.clip(total / (count + PRIOR) + model.bias, -500, 500))))
    return np.concatenate(out)


def _scores(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(_score_column(batch.column("text"), model))], ["id", "score"])
