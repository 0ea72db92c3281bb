"""Harmonic packing: training sequences without padding, filled by every task on its own.

A sequence's capacity is divided into classes of 1/1, 1/2, 1/4, ... of it. Each
document is cut into pieces that have exactly the lengths of these classes, at
most one of each below the capacity, and a class fills its sequences with a
fixed number of pieces: two halves, four quarters, and so on. So a piece's place
depends only on how many of its class the task has placed before, tasks need no
knowledge of each other, and no row is shuffled.

The pieces that a class has left when a task ends, fewer than fill a sequence,
go to shorter sequences whose lengths are powers of two.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm.tables import staged
from ledgerloom.llm.text import row_slices, split_words
from ledgerloom.llm.tokens import shared_bytes

TOKENIZER_FILE = "word_bpe_49k.json"
SLICE_BYTES = 1 << 22
WORD_END = "</w>"
JOINED_WORDS = 1000
# Sequence numbers of one task follow each other; tasks are this far apart.
TASK_SEQUENCES = 1 << 40


def pack_harmonic(docs: DataFrame, size: int = 4096, end_id: int = 2, tokenizer_dir: str | None = None,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise documents, end each with `end_id`, and place them in sequences of `size` tokens, a power of two.

    Returns one row per piece: (id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset). All sequences are full but for a few per task, whose
    lengths are smaller powers of two. Null text counts as empty, so every row
    has a piece. Rows repeated under one id, or without an id, are packed like
    others; further columns are ignored.
    """
    if size < 1 or size & (size - 1):
        raise ValueError(f"a sequence's size must be a power of two, not {size}")
    tokenizer = shared_bytes(docs.sparkSession, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = (f"id {texts.schema['id'].dataType.simpleString()}, start long, length long, ids_crc32 long, doc_tokens long, "
              "sequence_id long, offset long")
    placed = texts.mapInArrow(lambda batches: _place(_pieces(batches, tokenizer.value, size, end_id), size), schema)
    # Written once: a task that runs again must not deal its rows to other sequences than before.
    return staged(placed, "harmonic").withColumnRenamed("id", id_col)


class WordIds:
    """The ids of words. Those seen before, up to `limit` different ones, are not tokenised again."""

    def __init__(self, tokenizer: Tokenizer, limit: int = 500_000):
        self.tokenizer = tokenizer
        self.limit = limit
        self.last = np.zeros(tokenizer.get_vocab_size(), bool)
        self.last[[i for piece, i in tokenizer.get_vocab().items() if piece.endswith(WORD_END)]] = True
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.starts = np.zeros(1, np.int64)
        self.ids = np.zeros(0, "<u4")

    def find(self, words: list[str]) -> np.ndarray:
        """The place of each word: its ids are `ids` from `starts[place]` to `starts[place + 1]`."""
        if len(self.places) > self.limit:
            self.forget()
        new = [word for word in words if word not in self.places]
        new.sort(key=str.isalpha, reverse=True)
        letters = sum(map(str.isalpha, new))
        groups = [new[at:min(at + JOINED_WORDS, letters)] for at in range(0, letters, JOINED_WORDS)]
        found = [self._joined(group) for group in groups]
        found += [self._separate(new[at:at + JOINED_WORDS]) for at in range(letters, len(new), JOINED_WORDS)]
        sizes, ids = zip(*found) if found else ([], [])
        self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
        if new:
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(np.concatenate(sizes))])
            self.ids = np.concatenate([self.ids, *ids])
        return np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))

    def _joined(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Sizes and ids of words of letters. Each has one last piece as a rule, so they can be tokenised as one text, in half the time."""
        ids = np.array(self.tokenizer.encode(" ".join(words), add_special_tokens=False).ids, "<u4")
        ends = np.flatnonzero(self.last[ids])
        # A few letters turn into a letter and a mark, which is a word of its own.
        return (np.diff(ends, prepend=-1), ids) if len(ends) == len(words) else self._separate(words)

    def _separate(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.array([len(ids) for ids in encoded]), np.fromiter(chain.from_iterable(encoded), "<u4")


@cache
def _word_ids(file: bytes) -> WordIds:
    return WordIds(Tokenizer.from_buffer(file))


def token_ids(texts: pa.Array, known: WordIds, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts, each followed by `end_id`, and where each text begins (one more entry than texts).

    The vocabulary drops white space and no piece crosses it, so each different
    word is tokenised once and its ids are copied to wherever it stands.
    """
    # After these letters, these signs begin a word of their own anyway. Apart from them, there are fewer different words.
    words, codes, first = split_words(pc.replace_substring_regex(texts.fill_null(""), r"([A-Za-zÀ-ÖØ-öø-ÿ])([.,;:!?])", r"\1 \2"))
    places = known.find(words.to_pylist())[codes]
    starts = known.starts[places]
    counts = known.starts[places + 1] - starts
    ends = np.concatenate([[0], np.cumsum(counts)])
    copied = known.ids[np.repeat(starts - ends[:-1], counts) + np.arange(ends[-1])]
    bounds = ends[first] + np.arange(len(first))
    ids = np.full(bounds[-1], end_id, "<u4")
    inner = np.ones(len(ids), bool)
    inner[bounds[1:] - 1] = False
    ids[inner] = copied
    return ids, bounds


def _pieces(batches: Iterator[pa.RecordBatch], file: bytes, size: int, end_id: int) -> Iterator[pa.Table]:
    """Cut documents into pieces: as many of `size` as they hold, then one for each power of two in the rest."""
    for batch in batches:
        row = 0
        for texts in row_slices(batch.column("text"), SLICE_BYTES):
            ids, bounds = token_ids(texts, _word_ids(file), end_id)
            tokens = np.diff(bounds)
            whole = tokens // size
            rows = [np.repeat(np.arange(len(texts)), whole)]
            starts = [(np.arange(len(rows[0])) - np.repeat(np.cumsum(whole) - whole, whole)) * size]
            lengths = [np.full(len(rows[0]), size)]
            length = size // 2
            while length:
                rows.append(np.flatnonzero(tokens & length))
                starts.append(tokens[rows[-1]] // (2 * length) * (2 * length))
                lengths.append(np.full(len(rows[-1]), length))
                length //= 2
            at, start, length = map(np.concatenate, (rows, starts, lengths))
            begin = bounds[at] + start
            sums = np.fromiter((zlib.crc32(ids[a:b]) for a, b in zip(begin.tolist(), (begin + length).tolist())), np.int64, len(at))
            yield pa.table({"id": batch.column("id").slice(row, len(texts)).take(pa.array(at)), "start": start, "length": length,
                            "ids_crc32": sums, "doc_tokens": tokens[at]})
            row += len(texts)


def _place(pieces: Iterator[pa.Table], size: int) -> Iterator[pa.RecordBatch]:
    """Fill each class's sequences with `size` / length pieces, in the order in which they come."""
    sequence = TaskContext.get().partitionId() * TASK_SEQUENCES
    waiting: dict[int, pa.Table] = {}

    def filled(rows: pa.Table, length: int, each: int) -> Iterator[pa.RecordBatch]:
        nonlocal sequence
        at = np.arange(len(rows))
        yield from rows.append_column("sequence_id", pa.array(sequence + at // each)).append_column(
            "offset", pa.array(at % each * length)).combine_chunks().to_batches()
        sequence += len(rows) // each

    for table in pieces:
        lengths = table.column("length").to_numpy()
        for length in np.unique(lengths).tolist():
            rows = table.filter(pa.array(lengths == length))
            if length in waiting:
                rows = pa.concat_tables([waiting[length], rows])
            full = len(rows) - len(rows) % (size // length)
            yield from filled(rows.slice(0, full), length, size // length)
            waiting[length] = rows.slice(full).combine_chunks()
    for length, rows in waiting.items():
        while len(rows):
            each = 1 << (len(rows).bit_length() - 1)
            yield from filled(rows.slice(0, each), length, each)
            rows = rows.slice(each)
