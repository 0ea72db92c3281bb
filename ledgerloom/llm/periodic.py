"""Finding stretches of text that repeat with a fixed period, such as looping output or stuttering boilerplate.

A run is a stretch of words in which every word equals the one a period later,
and which holds its period at least twice. So each of its words occurs at least
twice in it. That splits texts quickly: a word found only once in a segment is
in no run there, so the segment ends at it; the parts have rarer words of their
own, and so on until nothing changes. In plain prose little is left. The
surviving segments are scanned lag by lag.

All segments of a slice of documents are split and scanned together, in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.text import mix, row_slices, split_words

SLICE_BYTES = 1 << 22
# Shorter lags are compared word by word, longer ones at sampled places first.
SAMPLED_LAG = 16
BLOCK_CHECKS = 1 << 20
# An odd number, so that its powers can be divided out modulo 2^64.
BASE = np.uint64(0x9E3779B97F4A7C15)


def collapse_runs(docs: DataFrame, min_words: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the periodic runs of each document, and keep only the first period of each.

    Returns one row per row of `docs`: (id, n_words, runs, text). `runs` lists
    (start, length, period) in words, by start and then period: every stretch
    of at least `min_words` words and two periods that no neighbouring word
    extends, with its smallest period. `text` holds the kept words, joined by
    one blank. Null counts as empty: no words, no runs, empty text. Ids may
    repeat or be null; further columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = (f"id {texts.schema['id'].dataType.simpleString()}, n_words long, "
              "runs array<struct<start: long, length: long, period: long>>, text string")
    return texts.mapInArrow(lambda batches: _collapse(batches, min_words), schema).withColumnRenamed("id", id_col)


def _collapse(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row = 0
        for texts in row_slices(batch.column("text"), SLICE_BYTES):
            words, codes, first = split_words(texts)
            start, end, period = find_runs(codes, first, min_words)
            repeated = np.zeros(len(codes) + 1, np.int64)
            np.add.at(repeated, start + period, 1)
            np.add.at(repeated, end, -1)
            kept = np.cumsum(repeated[:-1]) == 0
            bounds = np.concatenate([[0], np.cumsum(kept)])[first]
            left = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), words.take(pa.array(codes[kept])))
            at = np.searchsorted(first, start, "right") - 1
            runs = pa.StructArray.from_arrays([pa.array(start - first[at]), pa.array(end - start), pa.array(period)], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").slice(row, len(texts)), pa.array(np.diff(first)),
                 pa.ListArray.from_arrays(pa.array(np.searchsorted(start, first), pa.int32()), runs), pc.binary_join(left, " ")],
                ["id", "n_words", "runs", "text"])
            row += len(texts)


def find_runs(codes: np.ndarray, first: np.ndarray, min_words: int = 12) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, period) of all runs in texts whose words are numbered by `codes`; text i begins at first[i]."""
    at, segment = split_at_rare_words(codes, first, min_words)
    if not len(at):
        return (np.zeros(0, np.int64),) * 3
    # Longest segments first: those long enough for a lag are then a prefix. A separator, equal to nothing, ends each.
    sizes = np.bincount(segment)
    order = np.argsort(-sizes, kind="stable")
    begins = np.cumsum(sizes[order] + 1) - sizes[order] - 1
    place = np.empty_like(begins)
    place[order] = begins
    to = np.arange(len(at)) - (np.cumsum(sizes) - sizes)[segment] + place[segment]
    words = -1 - np.arange(len(at) + len(sizes))
    words[to] = codes[at]
    origin = np.zeros(len(words), np.int64)
    origin[to] = at
    start, end, period = _scan(words, begins, sizes[order], min_words)
    start, length = origin[start], end - start
    by_place = np.lexsort((period, start))
    return start[by_place], (start + length)[by_place], period[by_place]


def split_at_rare_words(codes: np.ndarray, first: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Words that may be in runs, and the segment of each, numbered from 0.

    Splitting ends when nothing changes, or when a pass over all segments drops
    less than a hundredth of the words: the scan is exact on any segments, and
    texts made so that each pass drops one word can't hold up the task.
    """
    at = np.arange(len(codes))
    segment = np.repeat(np.arange(len(first) - 1), np.diff(first))
    kinds = int(codes.max(initial=0)) + 1
    while True:
        long = np.bincount(segment)[segment] >= min_words if len(at) else np.zeros(0, bool)
        at, segment = at[long], segment[long]
        _, which, times = np.unique(segment * kinds + codes[at], return_inverse=True, return_counts=True)
        often = times[which] > 1
        before, at, segment = len(at), at[often], segment[often]
        cut = np.ones(len(at), bool)
        cut[1:] = (np.diff(at) > 1) | (np.diff(segment) > 0)
        segment = np.cumsum(cut) - 1
        if before - len(at) <= before // 100:
            return at, segment


def _scan(words: np.ndarray, begins: np.ndarray, sizes: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs in segments sorted by falling size, each followed by a separator."""
    longest = int(sizes[0]) // 2

    def reach(lags: np.ndarray) -> np.ndarray:
        """Where the segments end that hold a lag twice."""
        held = np.searchsorted(-sizes, -2 * lags, "right")
        return np.where(held > 0, (begins + sizes)[held - 1], 0)

    found = []
    for lag in range(1, min(longest, SAMPLED_LAG - 1) + 1):
        found.append(_stretches(words[:reach(np.array([lag]))[0]], lag, min_words))
    if longest >= SAMPLED_LAG:
        inside = _longest_run_at(len(words), found)
        hashes = _PrefixHashes(words)
        lags = np.arange(SAMPLED_LAG, longest + 1)
        checks = np.cumsum(reach(lags) // (lags - lags // 2 + 1) + 1)
        for part in np.split(lags, np.flatnonzero(np.diff(checks // BLOCK_CHECKS)) + 1):
            for start, end, lag in _sampled(hashes, part, reach(part), inside):
                # The hashes only say where to look.
                a, b, period = _stretches(words[start:end], lag, min_words)
                found.append((a + start, b + start, period))
    start, end, period = map(np.concatenate, zip(*found))
    # A run is also found at the multiples of its period.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (np.diff(start) > 0) | (np.diff(end) > 0)
    return start[new], end[new], period[new]


def _stretches(words: np.ndarray, lag: int, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of one lag, by comparing each word with the one a lag later."""
    same = np.zeros(max(len(words) - lag, 0) + 2, np.int8)
    same[1:-1] = words[:-lag] == words[lag:]
    edges = np.flatnonzero(np.diff(same))
    start, end = edges[::2], edges[1::2] + lag
    enough = end - start >= max(min_words, 2 * lag)
    return start[enough], end[enough], np.full(int(enough.sum()), lag)


def _longest_run_at(size: int, found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """For each word the number of the longest run around it, 0 for none, and the period of each number."""
    start, end, period = map(np.concatenate, zip(*found))
    order = np.lexsort((-period, end - start))
    number = np.zeros(size, np.int64)
    for i, run in enumerate(order.tolist(), 1):
        number[start[run]:end[run]] = i
    return number, np.concatenate([[1], period[order]])


class _PrefixHashes:
    """Compares stretches of any length in constant time."""

    def __init__(self, words: np.ndarray):
        self.size = len(words)
        self.powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(self.size, BASE)]), dtype=np.uint64)
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(words.astype(np.uint64)) * self.powers[:-1], dtype=np.uint64)])

    def equal(self, start: np.ndarray, end: np.ndarray, lag: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.powers[lag] == self.sums[end + lag] - self.sums[start + lag]


def _sampled(hashes: _PrefixHashes, lags: np.ndarray, reach: np.ndarray, inside: tuple[np.ndarray, np.ndarray]) -> Iterator[tuple[int, int, int]]:
    """(start, end, lag) of stretches, two lags long at least, that seem to repeat with a lag.

    Their words equal those a lag later for at least one lag. Such a stretch
    covers a window of half a lag at one of the sampled places, whichever way it lies.
    """
    window = lags // 2
    step = lags - window + 1
    many = np.maximum(reach - lags - window, -1) // step + 1
    lag, window, step = (np.repeat(x, many) for x in (lags, window, step))
    at = (np.arange(len(lag)) - np.repeat(np.cumsum(many) - many, many)) * step
    same = hashes.equal(at, at + window, lag)
    at, lag = at[same], lag[same]
    # Within a run, multiples of its period find nothing but the run itself.
    number, period = inside
    known = (number[at] > 0) & (number[at] == number[at + lag]) & (lag % period[number[at]] == 0)
    at, lag = at[~known], lag[~known]
    low, high = np.zeros_like(at), at.copy()
    while (low < high).any():
        middle = (low + high) // 2
        same = hashes.equal(middle, at, lag)
        low, high = np.where(same, low, middle + 1), np.where(same, middle, high)
    start = low
    low, high = at.copy(), hashes.size - lag
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = hashes.equal(at, middle, lag)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    spans = np.stack([start, low + lag, lag], axis=1)[low - start >= lag]
    yield from map(tuple, np.unique(spans, axis=0).tolist())
