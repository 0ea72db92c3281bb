"""Removing passages that another document already holds.

A window is a run of consecutive words. Consecutive windows that share a
minimiser (the smallest hash among their word pairs) travel together, as one
packed string, to the minimiser's bucket. Equal windows have equal minimisers,
so each bucket can sort its windows and find every repeat by itself, and no
window is sent on its own.

Within a task, a string that several documents share is sent once: the other
documents are known to repeat it. So a passage found in a third of all
documents costs its bucket one string per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.tables import with_unique_ids
from ledgerloom.llm.text import BASE, find_words, powers, row_slices, shingle_hashes

SLICE_BYTES = 8 << 20
BUCKETS_PER_PARTITION = 8
CODEC = pa.Codec("zstd", compression_level=5)
HEAD = np.dtype([("doc", "<i8"), ("first", "<i4"), ("windows", "<i4"), ("bytes", "<i4")])


def remove_repeated_passages(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop every word covered by a window that also starts in a document with a smaller id.

    Returns (id, n_words, n_removed, text): words before, words removed, and the
    words kept, joined by one space. Windows are judged on the input, not on
    what is left of it. Null text counts as empty. A document of fewer than
    `window` words has no window and keeps all its words. A row without an id
    neither removes nor loses words. Rows repeated under one id are documents of
    their own: of two with the same passage, one keeps it.
    """
    rows, key = with_unique_ids(docs, id_col, text_col)
    texts = rows.select(F.col(key).cast("long").alias("id"), F.col(id_col).cast("long").alias("shown"), F.col(text_col).alias("text"))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed = texts.where("shown is not null").select("id", "text").mapInArrow(
        lambda batches: _pack(batches, window, partitions * BUCKETS_PER_PARTITION), "bucket int, n_heads int, heads binary, size int, strings binary")
    spans = (
        packed.repartition(partitions, "bucket").sortWithinPartitions("bucket")
        .mapInArrow(lambda batches: _repeats(batches, window), "id long, start int, stop int")
        .groupBy("id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    )
    kept = texts.join(spans, "id", "left").mapInArrow(_keep, "id long, n_words long, n_removed long, text string")
    return kept.withColumnRenamed("id", id_col)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every `width` consecutive values, by doubling."""
    span, least = 1, values
    while span * 2 <= width:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    return np.minimum(least[:len(values) - width + 1], least[width - span:]) if span < width else least


def _pack(batches: Iterator[pa.RecordBatch], window: int, buckets: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for part in row_slices(batch.column("text"), SLICE_BYTES):
            ids = batch.column("id").slice(at, len(part)).to_numpy()
            at += len(part)
            yield from _pack_slice(part, ids, window, buckets)


def _pack_slice(texts: pa.Array, ids: np.ndarray, window: int, buckets: int) -> Iterator[pa.RecordBatch]:
    words = find_words(texts)
    if len(words.hashes) < window:
        return
    row = np.repeat(np.arange(len(ids), dtype=np.int32), np.diff(words.first))
    pair = min(2, window)
    least = sliding_min(shingle_hashes(words.hashes, pair), window - pair + 1)
    at = np.flatnonzero(row[:len(least)] == row[window - 1:])
    if not len(at):
        return
    least, row_of = least[at], row[at]
    cut = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1] + 1) | (least[1:] != least[:-1]) | (row_of[1:] != row_of[:-1])]))
    first, windows = at[cut], np.diff(np.append(cut, len(at)))
    last = first + windows + window - 2
    docs = ids[row[first]]
    # Two hashes of each string's words: a string that a smaller document has too needs no text.
    up, down = powers(1 << max(18, len(words.hashes).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hashes * up[:len(words.hashes)])])
    plain = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hashes)])
    content, check = (sums[last + 1] - sums[first]) * down[first], plain[last + 1] - plain[first]
    order = np.lexsort((docs, check, content))
    fresh = np.concatenate([[True], (np.diff(content[order]) != 0) | (np.diff(check[order]) != 0)])
    leader = docs[order][np.flatnonzero(fresh)][np.cumsum(fresh) - 1]
    follows = np.zeros(len(first), bool)
    follows[order] = docs[order] > leader
    heads = np.zeros(len(first), HEAD)
    heads["doc"], heads["first"], heads["windows"] = docs, first - words.first[row[first]], windows
    begin, size = words.starts[first], np.where(follows, 0, words.ends[last] - words.starts[first])
    heads["bytes"] = size
    bucket = (least[cut] % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    bucket, heads, begin, size = bucket[order], heads[order], begin[order], size[order]
    ends = np.cumsum(size)
    edges = np.append(np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]])), len(bucket))
    out: list[list] = [[], [], [], [], []]
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        total = int(ends[b - 1] - ends[a] + size[a])
        places = np.arange(total) + np.repeat(begin[a:b] - (ends[a:b] - size[a:b] - (ends[a] - size[a])), size[a:b])
        for column, value in zip(out, (bucket[a], b - a, _squeeze(heads[a:b]), total, CODEC.compress(words.data[places], asbytes=True))):
            column.append(value)
    kinds = [pa.int32(), pa.int32(), pa.binary(), pa.int32(), pa.binary()]
    yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(out, kinds)], ["bucket", "n_heads", "heads", "size", "strings"])


def _squeeze(heads: np.ndarray) -> bytes:
    """Heads byte by byte, as columns, which compress far better than rows."""
    return CODEC.compress(np.ascontiguousarray(heads.view(np.uint8).reshape(len(heads), HEAD.itemsize).T), asbytes=True)


def _unsqueeze(data: bytes, count: int) -> np.ndarray:
    flat = np.frombuffer(CODEC.decompress(data, count * HEAD.itemsize, asbytes=True), np.uint8)
    return np.ascontiguousarray(flat.reshape(HEAD.itemsize, count).T).view(HEAD)[:, 0]


def _repeats(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Spans of words that a smaller document holds too; the rows come sorted by bucket."""
    bucket, rows = None, []
    for batch in batches:
        for row in batch.to_pylist():
            if row["bucket"] != bucket and rows:
                yield _bucket_repeats(rows, window)
                rows = []
            bucket = row["bucket"]
            rows.append(row)
    if rows:
        yield _bucket_repeats(rows, window)


def _bucket_repeats(rows: list[dict], window: int) -> pa.RecordBatch:
    heads = np.concatenate([_unsqueeze(r["heads"], r["n_heads"]) for r in rows])
    data = b"".join(CODEC.decompress(r["strings"], r["size"], asbytes=True) for r in rows if r["size"])
    known, heads = heads[heads["bytes"] == 0], heads[heads["bytes"] > 0]
    bounds = np.concatenate([[0], np.cumsum(heads["bytes"], dtype=np.int64)])
    strings = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(heads), [None, pa.py_buffer(bounds.tobytes()), pa.py_buffer(data)])
    words = find_words(strings)
    counts = heads["windows"].astype(np.int64)
    begins = np.cumsum(counts) - counts
    place = np.arange(int(counts.sum())) - np.repeat(begins, counts)
    at = place + np.repeat(words.first[:-1], counts)
    doc = np.repeat(heads["doc"], counts)
    if len(at):
        one, two = shingle_hashes(words.hashes, window)[at], shingle_hashes(~words.hashes, window)[at]
        order = np.lexsort((two, one))
        fresh = np.concatenate([[True], (np.diff(one[order]) != 0) | (np.diff(two[order]) != 0)])
        smallest = np.minimum.reduceat(doc[order], np.flatnonzero(fresh))[np.cumsum(fresh) - 1]
        repeated = np.zeros(len(at), bool)
        repeated[order] = doc[order] > smallest
    else:
        repeated = np.zeros(0, bool)
    # Runs of repeated windows of one string make one span.
    joined = np.concatenate([[False], repeated[1:] & repeated[:-1] & (place[1:] > 0)]) if len(at) else repeated
    begin = np.flatnonzero(repeated & ~joined)
    finish = np.flatnonzero(repeated & ~np.append(joined[1:], False))
    word = np.repeat(heads["first"].astype(np.int64), counts) + place
    starts = np.concatenate([known["first"], word[begin]])
    stops = np.concatenate([known["first"] + known["windows"] + window - 1, word[finish] + window])
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([known["doc"], doc[begin]]), pa.int64()), pa.array(starts.astype(np.int32)), pa.array(stops.astype(np.int32))],
        ["id", "start", "stop"])


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = batch.column("spans")
        bounds = np.concatenate([[0], np.cumsum(pa.compute.list_value_length(spans).fill_null(0).to_numpy())]).tolist()
        flat = spans.flatten()
        starts, stops = flat.field("start").to_numpy(), flat.field("stop").to_numpy()
        at = 0
        for texts in row_slices(batch.column("text"), SLICE_BYTES):
            totals, removed, kept = [], [], []
            for row, text in enumerate(texts, at):
                words = (text.as_py() or "").encode().split()
                totals.append(len(words))
                if bounds[row + 1] > bounds[row]:
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, starts[bounds[row]:bounds[row + 1]], 1)
                    np.add.at(change, stops[bounds[row]:bounds[row + 1]], -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
                removed.append(totals[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("shown").slice(at, len(texts)), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["id", "n_words", "n_removed", "text"])
            at += len(texts)
