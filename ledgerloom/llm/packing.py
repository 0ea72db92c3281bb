"""Packing tokenised documents into as few fixed-size sequences as possible.

Only the lengths matter for packing, and there are at most `size` different
ones. So Spark counts pieces by length, the packing is planned on those counts
alone (a table of `size` rows, however large the corpus), and each piece then
finds its place by its rank among the pieces of its length.

The plan first fixes sets of lengths that provably dominate every other way to
fill a sequence with its longest piece (Martello and Toth's reduction), for all
their copies at once, and packs what remains by best fit, longest first.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.tables import staged
from ledgerloom.llm.tokens import encoder, shared_bytes

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
# Pieces of one length are ranked in chunks of about this many.
CHUNK_ROWS = 100_000


def pack_documents(docs: DataFrame, size: int = 1024, end_id: int = 2, tokenizer_dir: str | None = None,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise documents, end each with `end_id`, and place them in sequences of at most `size` tokens.

    Returns one row per piece: (id, piece, start, length, ids_crc32,
    sequence_id, offset). Only documents longer than `size` are cut; their
    first piece may be shorter. Null text counts as empty, so every row has a
    piece. Rows repeated under one id, or without an id, are packed like others.
    """
    spark = docs.sparkSession
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks, tokenizer = (shared_bytes(spark, os.path.join(folder, name)) for name in (RANK_FILE, TOKENIZER_FILE))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    pieces = staged(texts.mapInArrow(lambda batches: _pieces(batches, ranks.value, tokenizer.value, size, end_id), schema), "pieces")
    return place_pieces(pieces, size).withColumnRenamed("id", id_col)


def place_pieces(pieces: DataFrame, size: int) -> DataFrame:
    """Add (sequence_id, offset) to rows (id, piece, length, ...) with lengths from 1 to `size`."""
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    chunks = sum(counts.values()) // CHUNK_ROWS + 1
    rows = pieces.withColumn("_chunk", F.pmod(F.xxhash64("id", "piece"), F.lit(chunks)))
    earlier = Window.partitionBy("length").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("length", "_chunk").count().select(
        "length", "_chunk", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    own = Window.partitionBy("length", "_chunk").orderBy("id", "piece")
    ranked = rows.withColumn("_rank", F.row_number().over(own) - 1).join(offsets, ["length", "_chunk"])
    ranked = ranked.withColumn("_rank", F.col("_rank") + F.col("_before"))
    # The plan's size depends on `size` alone, so it can always be broadcast.
    plan = spark.createDataFrame(slots(plan_sequences(counts, size)), "_length long, _from long, _to long, _sequence long, offset long")
    return ranked.join(
        F.broadcast(plan), (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))
    ).select(*pieces.columns, (F.col("_sequence") + F.col("_rank") - F.col("_from")).alias("sequence_id"), "offset")


def _pieces(batches: Iterator[pa.RecordBatch], ranks: bytes, tokenizer: bytes, size: int, end_id: int) -> Iterator[pa.RecordBatch]:
    encode = encoder(ranks, tokenizer)
    for batch in batches:
        at, out = [], []
        for row, text in enumerate(batch.column("text")):
            ids = np.array([*encode(text.as_py() or ""), end_id], "<u4")
            start = 0
            for piece, stop in enumerate(range((len(ids) - 1) % size + 1, len(ids) + 1, size)):
                at.append(row)
                out.append((piece, start, stop - start, zlib.crc32(ids[start:stop])))
                start = stop
        columns = list(zip(*out)) or [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(pa.array(at, pa.int64())), pa.array(columns[0], pa.int32()), *(pa.array(x, pa.int64()) for x in columns[1:])],
            ["id", "piece", "start", "length", "ids_crc32"])


def plan_sequences(counts: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Sets of lengths and how many sequences hold each set, covering all pieces counted by length."""
    left = Counter({length: n for length, n in counts.items() if n})
    return fix_dominating(left, size) + best_fit(left, size)


def fix_dominating(left: Counter, size: int) -> list[tuple[tuple[int, ...], int]]:
    """Take out sets that dominate every other set with the same longest piece.

    A set dominates if any set that fits could be exchanged for it without
    using more sequences: a piece that nothing fits beside; the longest partner
    if only one piece fits beside, if the two fill the sequence, or if it is no
    shorter than the best two pieces that fit. Fixing sets can make others
    dominating, so this goes on until nothing changes.
    """
    fixed: list[tuple[tuple[int, ...], int]] = []
    lengths = sorted(left)
    changed = True
    while changed:
        changed = False
        for longest in reversed(lengths.copy()):
            while left[longest]:
                left[longest] -= 1
                partner = _dominating_partner(left, lengths, size - longest)
                left[longest] += 1
                if partner is None:
                    break
                if partner == 0:
                    chosen, n = (longest,), left[longest]
                elif partner == longest:
                    chosen, n = (longest, longest), left[longest] // 2
                else:
                    chosen, n = (longest, partner), min(left[longest], left[partner])
                fixed.append((chosen, n))
                for length in chosen:
                    left[length] -= n
                lengths = [x for x in lengths if left[x]]
                changed = True
    return fixed


def _dominating_partner(left: Counter, lengths: list[int], room: int) -> int | None:
    """The length that surely goes beside a piece leaving `room`; 0 for none at all, None if nothing is sure."""
    fitting = [x for x in lengths[:bisect_right(lengths, room)] if left[x]]
    if not fitting:
        return 0
    best = fitting[-1]
    least = [x for x in fitting[:3] for _ in range(min(left[x], 3))][:3]
    if best == room or len(least) < 2 or least[0] + least[1] > room:
        return best
    if len(least) == 3 and sum(least) <= room:
        return None
    pair, low, high = 0, 0, len(fitting) - 1
    while low <= high:
        total = fitting[low] + fitting[high]
        if total > room:
            high -= 1
        else:
            if low < high or left[fitting[low]] > 1:
                pair = max(pair, total)
            low += 1
    return best if best >= pair else None


def best_fit(left: Counter, size: int) -> list[tuple[tuple[int, ...], int]]:
    """Longest first, each piece goes where the least room is left; equal pieces and sequences move together."""
    open_sets: defaultdict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    rooms: list[int] = []

    def keep(chosen: tuple[int, ...], n: int, room: int) -> None:
        if not open_sets[room]:
            insort(rooms, room)
        open_sets[room].append((chosen, n))

    for length in sorted(left, reverse=True):
        n = left[length]
        while n:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                each = min(n, size // length)
                keep((length,) * each, n // each, size - length * each)
                n %= each
                continue
            room = rooms[at]
            chosen, many = open_sets[room].pop()
            if not open_sets[room]:
                rooms.pop(at)
            used = min(n, many)
            if many > used:
                keep(chosen, many - used, room)
            keep((*chosen, length), used, room - length)
            n -= used
    return [found for sets in open_sets.values() for found in sets]


def slots(plan: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """(length, first rank, rank after the last, first sequence, offset): where the pieces of each length go, by rank."""
    out, ranks, sequence = [], Counter(), 0
    for chosen, n in plan:
        offset = 0
        for length in chosen:
            out.append((length, ranks[length], ranks[length] + n, sequence, offset))
            ranks[length] += n
            offset += length
        sequence += n
    return out
