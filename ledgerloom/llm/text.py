"""Words and their hashes for whole Arrow text columns, without a Python loop over words.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. `bytes.split()` cuts at the same six bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = np.zeros(256, dtype=bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True

# A random 64-bit value per byte; a word's hash is a polynomial in them modulo 2^64.
BYTE_VALUES = np.random.default_rng(20240101).integers(1, 2**63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
LOWERED_VALUES = BYTE_VALUES.copy()
LOWERED_VALUES[65:91] = BYTE_VALUES[97:123]
BASE = 0x9E3779B97F4A7C15
WINDOW_BYTES = 1 << 18


class Words(NamedTuple):
    """Words of a text column: byte ranges in `data`, hashes, and each row's first word (one more entry than rows)."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offsets of its rows; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    width = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), bounds


def split_words(column: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The different words of a text column, each word's place among them, and each row's first word (one more entry than rows)."""
    lists = pc.ascii_split_whitespace(column.fill_null(""))
    words, bounds = lists.flatten(), lists.offsets.to_numpy().astype(np.int64)
    # White space at either end of a text leaves an empty string there.
    solid = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    first = np.concatenate([[0], np.cumsum(solid)])[bounds - bounds[0]]
    encoded = words.filter(pa.array(solid)).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), first


@cache
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE^i and BASE^-i modulo 2^64 for i < size."""
    return tuple(
        np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, base, np.uint64)]), dtype=np.uint64)
        for base in (BASE, pow(BASE, -1, 2**64))
    )


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def find_words(column: pa.Array, lower: bool = False) -> Words:
    """All words of a text column; `lower` hashes A-Z like a-z."""
    data, bounds = text_bytes(column)
    values = LOWERED_VALUES if lower else BYTE_VALUES
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    at, end = int(bounds[0]), int(bounds[-1])
    while at < end:
        to = _word_break(data, bounds, at + WINDOW_BYTES, end)
        part = data[at:to]
        solid = ~SPACES[part]
        begins, ends = solid.copy(), solid.copy()
        begins[1:] &= ~solid[:-1]
        ends[:-1] &= ~solid[1:]
        rows = bounds[np.searchsorted(bounds, at, "right"):np.searchsorted(bounds, to)] - at
        begins[rows] = solid[rows]
        ends[rows - 1] = solid[rows - 1]
        starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        size = 1 << max(18, (to - at).bit_length())
        up, down = powers(size)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(values[part] * up[:len(part)], out=sums[1:])
        found.append((starts + at, stops + at, mix((sums[stops] - sums[starts]) * down[starts])))
        at = to
    starts, stops, hashes = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
    return Words(data, starts, stops, hashes, np.searchsorted(starts, bounds))


def _word_break(data: np.ndarray, bounds: np.ndarray, at: int, end: int) -> int:
    """The first place from `at` on where no word is cut: white space or the start of a row."""
    if at >= end:
        return end
    row = int(bounds[np.searchsorted(bounds, at)])
    step = 1 << 12
    while at < row:
        spaces = np.flatnonzero(SPACES[data[at:min(at + step, row)]])
        if len(spaces):
            return at + int(spaces[0])
        at, step = at + step, step * 2
    return row


def row_slices(column: pa.Array, limit: int) -> Iterator[pa.Array]:
    """Cut a text column into slices of about `limit` bytes, each of one row at least."""
    _, bounds = text_bytes(column)
    row = 0
    while row < len(column):
        to = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, "right")) - 1)
        yield column.slice(row, to - row)
        row = to


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of `size` consecutive word hashes."""
    n = len(words) - size + 1
    total = words[:n].copy()
    for k in range(1, size):
        total = total * np.uint64(BASE) + words[k:k + n]
    return mix(total)
