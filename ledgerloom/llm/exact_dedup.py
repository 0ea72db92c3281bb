"""Exact deduplication by Grace hashing.

Spark deals the distinct texts of each task out by digest. Within a partition,
records go on to spill files by further bits of the digest, again and again,
until a bucket fits a hash table (Python's dict: open addressing, comparing
complete content on every hit). Copies met in one task are merged before the
shuffle, so a text that a third of all documents share costs one row per task.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import quoted
from ledgerloom.llm.tables import with_unique_ids

TABLE_BYTES = 32 << 20
FANOUT = 16
FLUSH_BYTES = 8 << 20
# What a record costs in memory besides its text.
RECORD_BYTES = 200


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Group documents whose texts are equal once every run of white space is one space.

    Returns (id, keep_id, group_size, kept, text_sha256) for every row. The
    smallest id of a group is kept; null texts count as empty. Rows that repeat
    an id count in `group_size` and share its decision. A row without an id is
    kept only if its whole group has none.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    digests = texts.mapInArrow(_digests, f"id {texts.schema['id'].dataType.simpleString()}, digest binary")
    numbered = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    groups = (
        numbered.mapInArrow(_first_copies, "digest binary, content binary, keep_id long, copies long")
        .repartition("digest")
        .mapInArrow(lambda batches: _grace(batches, table_bytes), "digest binary, keep_id long, copies long")
    )
    return digests.join(groups, "digest").select(
        F.col("id").alias(id_col), "keep_id", F.col("copies").alias("group_size"),
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def keep_first_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of copies, that with the smallest id, all columns kept. Rows are judged one by one, also where ids repeat."""
    rows, key = with_unique_ids(docs, id_col, text_col)
    dropped = find_copies(rows, key, text_col).where("not kept").select(F.col(key).alias("_dropped_id"))
    return rows.join(dropped, rows[key].eqNullSafe(dropped["_dropped_id"]), "left_anti").select(*(rows[quoted(c)] for c in docs.columns))


def normalised(text: str | None) -> bytes:
    """UTF-8 text with every run of white space replaced by one space."""
    raw = (text or "").encode()
    words = raw.split()
    if not words:
        return b" " if raw else b""
    head, tail = b" " if raw[:1].isspace() else b"", b" " if raw[-1:].isspace() else b""
    return head + b" ".join(words) + tail


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [hashlib.sha256(normalised(x.as_py())).digest() for x in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.binary())], ["id", "digest"])


def _rows(rows: list[tuple], kinds: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds.values())], list(kinds))


def _smaller(a: int | None, b: int | None) -> int | None:
    return b if a is None else a if b is None else min(a, b)


def _first_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the copies met within about FLUSH_BYTES of text."""
    kinds = {"digest": pa.binary(), "content": pa.binary(), "keep_id": pa.int64(), "copies": pa.int64()}
    table: dict[bytes, tuple] = {}
    held = 0
    flush = lambda: _rows([(hashlib.sha256(text).digest(), text, *found) for text, found in table.items()], kinds)
    for batch in batches:
        for i, text in zip(batch.column("id").to_pylist(), batch.column("text")):
            content = normalised(text.as_py())
            if content in table:
                keep, copies = table[content]
                table[content] = _smaller(keep, i), copies + 1
            else:
                table[content] = i, 1
                held += len(content) + RECORD_BYTES
            if held >= FLUSH_BYTES:
                yield flush()
                table, held = {}, 0
    yield flush()


def _grace(batches: Iterator[pa.RecordBatch], table_bytes: int) -> Iterator[pa.RecordBatch]:
    kinds = {"digest": pa.binary(), "keep_id": pa.int64(), "copies": pa.int64()}
    records = (tuple(row.values()) for batch in batches for part in _parts(batch) for row in part.to_pylist())
    out: list[tuple] = []
    for found in _bucket(records, 0, table_bytes):
        out.append(found)
        if len(out) == 10_000:
            yield _rows(out, kinds)
            out = []
    yield _rows(out, kinds)


def _parts(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


def _bucket(records: Iterator[tuple], level: int, table_bytes: int) -> Iterator[tuple]:
    """Groups of equal content among records of one bucket: (digest, smallest id, copies).

    Once the table outgrows `table_bytes`, it and the records still to come are
    spilled to FANOUT files by the digest's next four bits. The files have no
    name and are private to the task, like Spark's own spills; a task that runs
    again reads its shuffle input again.
    """
    table: dict[bytes, tuple] = {}
    held = 0
    for digest, content, keep, copies in records:
        if content in table:
            _, other, more = table[content]
            table[content] = digest, _smaller(keep, other), copies + more
            continue
        table[content] = digest, keep, copies
        held += len(content) + RECORD_BYTES
        if held > table_bytes and len(table) > 1 and level < 64:
            break
    else:
        yield from table.values()
        return
    files = [tempfile.TemporaryFile() for _ in range(FANOUT)]
    try:
        def spill(digest: bytes, content: bytes, keep: int | None, copies: int) -> None:
            nibble = digest[level // 2] >> 4 if level % 2 == 0 else digest[level // 2] & 15
            pickle.dump((digest, content, keep, copies), files[nibble], protocol=5)

        while table:
            content, (digest, keep, copies) = table.popitem()
            spill(digest, content, keep, copies)
        for record in records:
            spill(*record)
        for file in files:
            file.seek(0)
            yield from _bucket(_read(file), level + 1, table_bytes)
            file.close()
    finally:
        for file in files:
            file.close()


def _read(file) -> Iterator[tuple]:
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return
