"""Dropping lines that many documents repeat.

Line counts live in levelled sorted runs: Parquet tables of (line hash, number
of documents), sorted by hash. Each batch of documents is merge-anti-joined
with the runs, leaving out lines already known to be common, and its counts
become a new run. When a level holds `fanout` runs, they are merged into one
run of the next level. So a growing corpus is counted batch by batch, and no
batch rereads earlier documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.tables import scratch_path, staged

KEY = ["high", "low"]


class LineRuns:
    """How many documents hold each line, in levelled sorted runs under the shared folder."""

    def __init__(self, spark: SparkSession, common_at: int, fanout: int = 3):
        self.spark, self.common_at, self.fanout = spark, common_at, fanout
        self.levels: list[list[DataFrame]] = [[]]

    def add(self, lines: DataFrame) -> None:
        """Count a batch: rows (high, low), one for each document and different line."""
        counts = lines.groupBy(KEY).agg(F.count("*").alias("documents"))
        if any(self.levels):
            counts = counts.join(self.common(), KEY, "left_anti")
        self._put(counts, 0)

    def _put(self, counts: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        path = scratch_path(self.spark, f"line-run-{level}")
        counts.sortWithinPartitions(KEY).write.parquet(path)
        self.levels[level].append(self.spark.read.schema(counts.schema).parquet(path))
        if len(self.levels[level]) >= self.fanout:
            runs, self.levels[level] = self.levels[level], []
            self._put(self._merged(runs), level + 1)

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionAll, runs).groupBy(KEY).agg(F.sum("documents").alias("documents"))

    def common(self) -> DataFrame:
        """Hashes of the lines that at least `common_at` documents hold."""
        return self._merged([run for level in self.levels for run in level]).where(F.col("documents") >= self.common_at).select(KEY)


def drop_common_lines(docs: DataFrame, min_documents: int = 10, id_col: str = "doc_id", text_col: str = "text",
                      batches: int = 4) -> DataFrame:
    """Drop, in every document, the lines that at least `min_documents` documents hold.

    Lines are compared without white space at their ends and with A-Z in lower
    case; lines that are empty then always stay. Returns (id, n_lines,
    n_dropped, text). Null text counts as one empty line. Every row counts as a
    document, also one without an id or with the id of another.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # Texts are looked up by a key of their own, as ids may be null.
    texts = texts.withColumn("row", F.coalesce(F.xxhash64("id"), F.lit(0)))
    lines = staged(
        texts.mapInArrow(_line_hashes, "row long, high long, low long")
        .withColumn("batch", F.pmod("row", F.lit(batches)).cast("int")),
        "lines", partition_by="batch")
    runs = LineRuns(docs.sparkSession, min_documents)
    for batch in range(batches):
        runs.add(lines.where(F.col("batch") == batch))
    common = staged(runs.common(), "common-lines")
    gone = lines.join(common, KEY).groupBy("row").agg(F.collect_set(F.struct(KEY)).alias("gone"))
    return (texts.join(gone, "row", "left").select("id", "text", "gone")
            .mapInArrow(_without, f"id {texts.schema['id'].dataType.simpleString()}, n_lines long, n_dropped long, text string")
            .withColumnRenamed("id", id_col))


def _keys(text: str | None) -> tuple[list[bytes], list[bytes]]:
    lines = (text or "").encode().split(b"\n")
    return lines, [line.strip().lower() for line in lines]


def _line_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, hashes = [], bytearray()
        for text in batch.column("text"):
            found = set(_keys(text.as_py())[1])
            found.discard(b"")
            hashes += b"".join(map(xxhash.xxh3_128_digest, found))
            sizes.append(len(found))
        parts = np.frombuffer(hashes, ">i8").astype(np.int64).reshape(-1, 2)
        rows = np.repeat(batch.column("row").to_numpy(), np.array(sizes, np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(parts[:, 0].copy()), pa.array(parts[:, 1].copy())], ["row", "high", "low"])


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        totals, dropped, kept = [], [], []
        for text, gone in zip(batch.column("text"), batch.column("gone")):
            lines, keys = _keys(text.as_py())
            if gone.is_valid:
                drop = {(x["high"] % 2**64 << 64 | x["low"] % 2**64).to_bytes(16, "big") for x in gone.as_py()}
                left = [line for line, key in zip(lines, keys) if not key or xxhash.xxh3_128_digest(key) not in drop]
            else:
                left = lines
            totals.append(len(lines))
            dropped.append(len(lines) - len(left))
            kept.append(b"\n".join(left))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(totals, pa.int64()), pa.array(dropped, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            ["id", "n_lines", "n_dropped", "text"])
