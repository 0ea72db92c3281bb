"""Compressing vectors to short codes by product quantisation, with members that stay where they are.

Vectors are cut into parts, and each part position has a codebook of entries
that Lloyd's algorithm moves to the mean of their members. A part lives in the
partition of (position, entry, salt) that it belongs to. In each round the
partitions sum up their resident members for the new entries, and reassign them;
only parts that change their entry are sent on, to join the members of the new
one. The salt spreads the members of an entry over many partitions, so an entry
that a large share of all vectors belongs to is no hot spot.

All arithmetic is in integers, so results don't depend on the order of rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.tables import staged

# Distances are worked out for this many members at a time.
BLOCK_ROWS = 4096


class Compressed(NamedTuple):
    """Codes per vector, and the entries (position, entry, component) that they stand for."""

    codes: DataFrame
    codebooks: np.ndarray


class Members(NamedTuple):
    """Parts that belong to one entry of one position: the rows they come from, and their components."""

    rows: np.ndarray
    parts: np.ndarray


def compress_vectors(vectors: DataFrame, positions: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024,
                     id_col: str = "vec_id", vector_col: str = "embedding") -> Compressed:
    """Learn codebooks from all vectors and give each vector its entries' numbers and squared error.

    Components count as floor(scale * x). Codebooks start as the vectors with
    the smallest ids; each round assigns every part to its nearest entry (ties:
    the lower number) and moves entries to floor(sum / count) of their members;
    entries without members stay. `codes` holds the columns of `vectors` but
    the vector itself, with `codes` (array of int, one per position) and `error`
    (long); columns that have these names are replaced.

    Vectors that are null or empty or hold null or non-finite components take no
    part, nor do those of another length than most (the smaller length if two
    are equally frequent) or with components too large for exact distances (370,000
    for 16 components a part). Ids may repeat or be null (null ids come last);
    each row is a vector of its own. The common length must be divisible by `positions`.
    """
    spark = vectors.sparkSession
    width = vectors.groupBy(F.size(vector_col).alias("size")).count().where("size > 0").orderBy(F.desc("count"), "size").first()
    width = width["size"] if width else positions
    if width % positions:
        raise ValueError(f"vectors of {width} components can't be cut into {positions} equal parts")
    limit = isqrt(2**63 // (width // positions)) // (2 * scale)
    usable = (F.size(vector_col) == width) & F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < limit) & ~F.isnan(x))
    kept = staged(vectors.where(F.coalesce(usable, F.lit(False))).withColumn("_row", F.monotonically_increasing_id()), "vectors")

    first = kept.orderBy(F.col(id_col).asc_nulls_last(), "_row").limit(entries).select(vector_col).collect()
    start = np.array([r[0] for r in first], np.float64).reshape(len(first), positions, width // positions)
    codebooks = np.floor(start * scale).astype(np.int64).transpose(1, 0, 2)
    rest = kept.drop(vector_col, "codes", "error")
    if not first:
        return Compressed(rest.drop("_row").select("*", F.lit(None).cast("array<int>").alias("codes"), F.lit(None).cast("long").alias("error")), codebooks)

    packed = kept.select("_row", F.col(vector_col).cast("array<double>").alias("vector")).mapInArrow(
        lambda batches: _packed(batches, positions, scale), "rows binary, parts binary").rdd
    count = packed.getNumPartitions()
    members = packed.mapPartitions(_unpacker(codebooks)).partitionBy(count, _owner)
    cached = None
    for _ in range(rounds - 1):
        codebooks = _moved_entries(members, codebooks)
        assigned = _assigned(members, codebooks).persist(StorageLevel.MEMORY_AND_DISK)
        members = _migrated(assigned, count)
        assigned.count()
        if cached:
            cached.unpersist()
        cached = assigned
    codebooks = _moved_entries(members, codebooks)
    codes = _codes(members, codebooks, rest)
    if cached:
        cached.unpersist()
    return Compressed(codes, codebooks)


def _packed(batches: Iterator[pa.RecordBatch], positions: int, scale: int) -> Iterator[pa.RecordBatch]:
    """One row per batch: the numbers of its rows, and their components as integers."""
    for batch in batches:
        if len(batch):
            values = np.floor(batch.column("vector").flatten().to_numpy() * scale).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array([batch.column("_row").to_numpy().tobytes()]), pa.array([values.tobytes()])], ["rows", "parts"])


def _unpacker(codebooks: np.ndarray):
    """Cut vectors into parts and group these by position, nearest entry and a salt per task."""
    def unpack(packed):
        salt = TaskContext.get().partitionId()
        for row in packed:
            rows = np.frombuffer(row.rows, np.int64)
            parts = np.frombuffer(row.parts, np.int32).reshape(len(rows), len(codebooks), -1)
            for position, codebook in enumerate(codebooks):
                own = Members(rows, parts[:, position])
                for entry, group in _by_entry(own, nearest(own.parts, codebook)[0]):
                    yield (position, entry, salt), group
    return unpack


def _owner(key: tuple[int, int, int]) -> int:
    """The partition of (position, entry, salt), modulo their number."""
    position, entry, salt = key
    return position * 1_000_003 + entry * 1_009 + salt


def nearest(parts: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each part's nearest entry, the lower number in ties, and its squared distance."""
    found = [np.zeros((2, 0), np.int64)]
    for at in range(0, len(parts), BLOCK_ROWS):
        block = parts[at:at + BLOCK_ROWS].astype(np.int64)
        largest = int(max(np.abs(block).max(), np.abs(codebook).max()))
        if block.shape[1] * (2 * largest) ** 2 < 2**53:
            # Whole numbers of this size are exact as floats, and matrix products of floats are fast.
            a, b = block.astype(np.float64), codebook.astype(np.float64)
            distances = (a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)
        else:
            distances = np.stack([((block - entry) ** 2).sum(1) for entry in codebook], axis=1)
        best = distances.argmin(1)
        found.append(np.stack([best, distances[np.arange(len(block)), best].astype(np.int64)]))
    return tuple(np.concatenate(found, axis=1))


def _by_entry(members: Members, entries: np.ndarray) -> Iterator[tuple[int, Members]]:
    order = np.argsort(entries, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(entries[order])) + 1):
        if len(part):
            yield int(entries[part[0]]), Members(members.rows[part], members.parts[part])


def _moved_entries(members: RDD, codebooks: np.ndarray) -> np.ndarray:
    """The mean of each entry's members. Partitions send one sum per entry, and the driver gets one for each."""
    def sums(groups):
        total = defaultdict(lambda: np.zeros(codebooks.shape[2] + 1, np.int64))
        for (position, entry, _), group in groups:
            total[position, entry] += np.append(group.parts.sum(0, dtype=np.int64), len(group.rows))
        return total.items()

    moved = codebooks.copy()
    for (position, entry), total in members.mapPartitions(sums).reduceByKey(np.add).collect():
        moved[position, entry] = total[:-1] // total[-1]
    return moved


def _assigned(members: RDD, codebooks: np.ndarray) -> RDD:
    """Members, still where they are, with their new entries and whether these are the old ones."""
    def assign(groups):
        for (position, entry, salt), group in groups:
            for new, part in _by_entry(group, nearest(group.parts, codebooks[position])[0]):
                yield (position, new, salt), (new == entry, part)

    return members.mapPartitions(assign, preservesPartitioning=True)


def _migrated(assigned: RDD, count: int) -> RDD:
    """Members in the partitions of their new entries: those that keep theirs stay, the others are sent on."""
    stay = assigned.filter(lambda group: group[1][0]).mapValues(lambda value: value[1])
    # map(), unlike mapValues(), forgets the old partitioning, which no longer fits these keys.
    sent = assigned.filter(lambda group: not group[1][0]).map(lambda group: (group[0], group[1][1])).partitionBy(count, _owner)
    # Both sides are partitioned alike, so this union moves nothing.
    return stay.union(sent)


def _codes(members: RDD, codebooks: np.ndarray, rest: DataFrame) -> DataFrame:
    """Assign all parts once more and bring those of each vector together."""
    def assign(groups):
        for (position, _, _), group in groups:
            entries, errors = nearest(group.parts, codebooks[position])
            yield position, bytearray(group.rows.tobytes()), bytearray(entries.tobytes()), bytearray(errors.tobytes())

    def unpack(batches):
        for batch in batches:
            for position, *columns in zip(*(column.to_pylist() for column in batch.columns)):
                rows, entries, errors = (np.frombuffer(column, np.int64) for column in columns)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows), pa.array(np.full(len(rows), position, np.int32)), pa.array(entries.astype(np.int32)), pa.array(errors)],
                    ["_row", "position", "entry", "error"])

    spark = rest.sparkSession
    found = spark.createDataFrame(members.mapPartitions(assign), "position int, rows binary, entries binary, errors binary")
    found = found.mapInArrow(unpack, "_row long, position int, entry int, error long")
    coded = found.groupBy("_row").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "entry"))), lambda x: x["entry"]).alias("codes"), F.sum("error").alias("error"))
    return staged(rest.join(coded, "_row").drop("_row"), "codes")
