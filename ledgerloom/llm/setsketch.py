"""Near-duplicate documents by SetSketch registers.

A document is its set of word shingles. A sketch keeps, for each of many hash
functions, the smallest hash of the set on an exponentially spaced scale. Such
registers merge by taking the larger one, and two sets agree in a register with
a probability close to their similarity. So:

1. documents with the same set are one from here on;
2. sets that agree in all registers of a band share a bucket. Each set is
   compared with the hub of each of its buckets, the set that shares most
   buckets with others, as edited copies of one text are nearest to the original;
3. the similarity of such a pair is first estimated by maximum likelihood from
   how many registers are equal, larger and smaller; pairs that are surely
   unlike go;
4. sets that are unlike the hub of a bucket are compared in the same way with all
   others in it, in blocks of bounded size, as texts made of common passages share
   buckets with many unlike ones. All pairs left make families of sets;
5. these pairs are confirmed on the full sets, read again from the texts;
6. where a family is not linked completely, the sets outside its largest
   component are compared with all sets of the family through an index of their
   shingles, in blocks of bounded size.

So no bucket is ever cut off, each pair in it is compared or in one family, and a
large group of like texts costs one pair per text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import quoted
from ledgerloom.llm.tables import staged, with_unique_ids
from ledgerloom.llm.text import find_words, mix, row_slices, shingle_hashes
from ledgerloom.operators.components import min_labels

BANDS, ROWS = 32, 5
REGISTERS = BANDS * ROWS
# The scale: register = floor(1 - log_BASE(smallest / RATE)), cut to 16 bits.
BASE, RATE, TOP = 1.001, 20.0, 65535
SLICE_BYTES = 1 << 20
# Estimates this many standard deviations under the threshold rule a pair out.
MARGIN = 5.0
MEMBERS_PER_SLICE = 512
BLOCK_SHINGLES = 1 << 20
BLOCK_SETS = 512
ASKERS_AT_ONCE = 16
_rng = np.random.default_rng(7)
FLIPS = _rng.integers(0, 2**32, REGISTERS, dtype=np.uint32)
FACTORS = _rng.integers(0, 2**31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Link documents whose sets of `size`-word shingles are alike: 100 * shared >= percent * all.

    Returns (id, n_shingles, component_id, kept). A component holds all
    documents that links connect and is named by its smallest id, which is the
    one kept. Words are lower-cased (A-Z). A document of fewer than `size` words
    has them all as its one shingle; one without words is linked with nothing.
    Rows without an id are left out of the comparison and kept. Rows repeated
    under one id are one document and share its component.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketched = staged(texts.mapInArrow(lambda b: _sketches(b, size), "id long, n long, content binary, registers binary"), "sketches")
    sets = staged(
        sketched.where("n > 0 and id is not null").groupBy("content")
        .agg(F.min("id").alias("set_id"), F.first("n").alias("n"), F.first("registers").alias("registers")), "shingle-sets")
    labels = _link(texts, sets, size, percent)
    named = sets.select("content", "set_id").join(labels.withColumnsRenamed({"node": "set_id"}), "set_id", "left").select(
        "content", F.coalesce("component", "set_id").alias("component"))
    component = F.when((F.col("n") > 0) & F.col("id").isNotNull(), F.col("component")).otherwise(F.col("id"))
    return sketched.drop("registers").join(named, "content", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stand for their group of near duplicates, all columns kept.

    Rows are judged one by one, also where ids repeat. Rows without an id are kept.
    """
    rows, key = with_unique_ids(docs, id_col, text_col)
    rows = rows.withColumn(key, F.when(F.col(id_col).isNotNull(), F.col(key)))
    dropped = near_duplicates(rows, size, percent, key, text_col).where("not kept").select(F.col(key).alias("_dropped_id"))
    return rows.join(dropped, rows[key] == dropped["_dropped_id"], "left_anti").select(*(rows[quoted(c)] for c in docs.columns))


def _link(texts: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """(node, component) for all linked sets."""
    band = F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band")
    keys = sets.select("set_id", "registers", band).select(
        "set_id", F.xxhash64("band", F.expr(f"substring(registers, band * {2 * ROWS} + 1, {2 * ROWS})")).alias("bucket"))
    shared = keys.groupBy("bucket").agg(F.count("*").alias("sets")).where("sets > 1")
    members = staged(keys.join(shared, "bucket"), "buckets")
    neighbours = members.groupBy("set_id").agg(F.sum("sets").alias("neighbours"))
    hubs = members.join(neighbours, "set_id").groupBy("bucket").agg(F.max_by("set_id", F.struct("neighbours", -F.col("set_id"))).alias("hub"))
    others = staged(members.join(hubs, "bucket").where("set_id != hub"), "hubs")
    pairs = others.select(F.col("hub").alias("a"), F.col("set_id").alias("b")).distinct()
    near_hubs = staged(_likely(pairs, sets, percent / 100), "near-hubs")
    likely = staged(near_hubs.unionAll(_likely_in_buckets(others, near_hubs, sets, percent / 100)), "likely-pairs")
    links = staged(_confirmed(likely, texts, size, percent), "links")
    families = min_labels(likely.select(F.col("a").alias("src"), F.col("b").alias("dst"))).withColumnRenamed("component", "family")
    first = min_labels(links)
    linked = families.join(first, "node", "left").select("family", F.col("node").alias("set_id"), F.coalesce("component", "node").alias("component"))
    more = staged(_confirmed_in_families(staged(linked, "families"), sets, texts, size, percent), "more-links")
    return min_labels(first.select(F.col("node").alias("src"), F.col("component").alias("dst")).unionAll(more))


def _likely_in_buckets(others: DataFrame, near_hubs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Likely pairs (a, b) of each set that is unlike its bucket's hub with the others there; `others` holds all sets but the hubs."""
    near = near_hubs.select(F.col("a").alias("hub"), F.col("b").alias("set_id"), F.lit(True).alias("near"))
    parts = others.where("sets > 2").join(near, ["hub", "set_id"], "left").select(
        "bucket", "set_id", F.when(F.col("near"), F.col("hub")).otherwise(F.col("set_id")).alias("component"), F.col("near").isNull().alias("asks"))
    blocks = lambda n: F.ceil(n / BLOCK_SETS).cast("int")
    open_buckets = parts.groupBy("bucket").agg(blocks(F.count_if("asks")).alias("askers"), blocks(F.count("*")).alias("blocks")).where("askers > 0")
    return (
        _roles(parts.join(open_buckets, "bucket"), "bucket", "component")
        .withColumn("asker", F.explode("asker")).withColumn("block", F.explode("block"))
        .join(sets.select("set_id", "n", "registers"), "set_id").withColumnRenamed("set_id", "id")
        .repartition("bucket", "asker", "block").sortWithinPartitions("bucket", "asker", "block")
        .mapInArrow(lambda b: _link_block(b, ("bucket", "asker", "block"), ("component", "n", "registers"), lambda rows: _linked_sketches(rows, threshold)),
                    "src long, dst long")
        .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    )


def _roles(members: DataFrame, *keys: str) -> DataFrame:
    """Deal the members of groups to blocks: (set_id, keys, asks, asker, block), the last two as arrays.

    Each set is looked up in one block for every block of askers, and asks in every block if `asks` is true.
    """
    every = lambda count: F.sequence(F.lit(0), F.col(count) - 1)
    own = lambda count: F.array(F.pmod(F.xxhash64("set_id"), F.col(count)).cast("int"))
    return members.select("set_id", *keys, F.lit(False).alias("asks"), every("askers").alias("asker"), own("blocks").alias("block")).unionAll(
        members.where("asks").select("set_id", *keys, "asks", own("askers").alias("asker"), every("blocks").alias("block")))


def _confirmed_in_families(linked: DataFrame, sets: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (src, dst) between different components of one family; rows of `linked` are (family, set_id, component)."""
    parts = linked.join(sets.select("set_id", "n"), "set_id")
    totals = parts.groupBy("family", "component").agg(F.count("*").alias("sets"), F.sum("n").alias("n"))
    open_families = totals.groupBy("family").agg(
        F.max_by("component", F.struct("sets", "component")).alias("largest"), F.max_by("n", F.struct("sets", "component")).alias("n_largest"),
        F.sum("n").alias("n_all"), F.count("*").alias("components")).where("components > 1")
    blocks = lambda n: F.ceil(n / BLOCK_SHINGLES).cast("int")
    dealt = parts.join(open_families, "family").select(
        "set_id", "family", "component", (F.col("component") != F.col("largest")).alias("asks"),
        blocks(F.col("n_all") - F.col("n_largest")).alias("askers"), blocks(F.col("n_all")).alias("blocks"))
    needed = staged(_roles(dealt, "family", "component").groupBy("set_id").agg(F.collect_list(F.struct("family", "component", "asks", "asker", "block")).alias("groups")), "needed-sets")
    group = "struct<family:long,component:long,asks:boolean,asker:array<int>,block:array<int>>"
    return (
        texts.join(needed.withColumnRenamed("set_id", "id"), "id")
        .mapInArrow(lambda b: _full_sets(b, size), f"id long, shingles binary, groups array<{group}>")
        .select("id", "shingles", F.explode("groups").alias("group")).select("id", "shingles", "group.*")
        .withColumn("asker", F.explode("asker")).withColumn("block", F.explode("block"))
        .repartition("family", "asker", "block").sortWithinPartitions("family", "asker", "block")
        .mapInArrow(lambda b: _link_block(b, ("family", "asker", "block"), ("component", "shingles"), lambda rows: _linked(rows, percent)), "src long, dst long")
    )


def _link_block(batches: Iterator[pa.RecordBatch], keys: tuple[str, ...], columns: tuple[str, ...], linked: Callable[[list[tuple]], list[tuple[int, int]]]) -> Iterator[pa.RecordBatch]:
    """Links that `linked` finds among the rows (asks, id, columns) of each block; rows come sorted by the block's keys."""
    now, rows = None, []
    for batch in batches:
        for key, row in zip(*(zip(*(batch.column(x).to_pylist() for x in names)) for names in (keys, ("asks", "id", *columns)))):
            if key != now and rows:
                yield _links(linked(rows))
                rows = []
            now = key
            rows.append(row)
    if rows:
        yield _links(linked(rows))


def _linked_sketches(rows: list[tuple[bool, int, int, int, bytes]], threshold: float) -> list[tuple[int, int]]:
    """Enough likely pairs of askers and others to join all components that any likely pair joins."""
    asks, ids, component, n = (np.array(x) for x in list(zip(*rows))[:4])
    registers = np.frombuffer(b"".join(row[4] for row in rows), "<u2").reshape(-1, REGISTERS)
    askers, found = np.flatnonzero(asks), np.flatnonzero(~asks)
    # With fewer equal registers, no sets of sizes that can be alike reach the least estimate.
    fewest = int(REGISTERS * _least_estimate(threshold) * threshold) - 1
    theirs, links = registers[found], []
    for at in range(0, len(askers), ASKERS_AT_ONCE):
        some = askers[at:at + ASKERS_AT_ONCE]
        equal = (registers[some][:, None] == theirs).view(np.uint8).sum(axis=2, dtype=np.uint8)
        a, b = np.nonzero((equal >= fewest) & (component[some][:, None] != component[found]))
        a, b = some[a], found[b]
        sized = np.minimum(n[a], n[b]) >= threshold * np.maximum(n[a], n[b]) - 1e-6 * n[a]
        a, b = a[sized], b[sized]
        if not len(a):
            continue
        likely = _estimates(registers[a], registers[b], n[a], n[b]) >= _least_estimate(threshold)
        for x, y in zip(a[likely].tolist(), b[likely].tolist()):
            if component[x] != component[y]:
                component[component == component[y]] = component[x]
                links.append((int(ids[x]), int(ids[y])))
    return links


def _linked(rows: list[tuple[bool, int, int, bytes]], percent: int) -> list[tuple[int, int]]:
    """Enough links to join all components that any link joins."""
    rows = [(*row, np.frombuffer(data, np.uint64)) for *row, data in rows]
    found = [row for row in rows if not row[0]]
    if not found:
        return []
    sizes = np.array([len(x) for *_, x in found])
    shingles, owners = np.concatenate([x for *_, x in found]), np.repeat(np.arange(len(found)), sizes)
    order = np.argsort(shingles, kind="stable")
    shingles, owners = shingles[order], owners[order]
    joined: dict[int, int] = {}

    def root(component: int) -> int:
        while component in joined:
            component = joined[component]
        return component

    links = []
    for _, i, component, own in (row for row in rows if row[0]):
        low, high = np.searchsorted(shingles, own), np.searchsorted(shingles, own, "right")
        counts = high - low
        places = np.arange(int(counts.sum())) + np.repeat(low - (np.cumsum(counts) - counts), counts)
        common = np.bincount(owners[places], minlength=len(found))
        for at in np.flatnonzero(100 * common >= percent * (len(own) + sizes - common)).tolist():
            a, b = root(component), root(found[at][2])
            if a != b:
                joined[max(a, b)] = min(a, b)
                links.append((i, found[at][1]))
    return links


def _links(links: list[tuple[int, int]]) -> pa.RecordBatch:
    columns = zip(*links) if links else ([], [])
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["src", "dst"])


def _sketches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for part in row_slices(batch.column("text"), SLICE_BYTES):
            counts, contents, registers = [], [], []
            for shingles in _shingle_sets(part, size):
                counts.append(len(shingles))
                contents.append(_content(shingles))
                registers.append(sketch(shingles).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").slice(at, len(part)), pa.array(counts, pa.int64()), pa.array(contents, pa.binary()), pa.array(registers, pa.binary())],
                ["id", "n", "content", "registers"])
            at += len(part)


def _shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each row's different shingles as sorted 64-bit hashes."""
    words = find_words(texts, lower=True)
    shingles = shingle_hashes(words.hashes, size) if len(words.hashes) >= size else None
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= size:
            yield np.unique(shingles[a:b - size + 1])
        else:
            yield shingle_hashes(words.hashes[a:b], b - a) if b > a else np.zeros(0, np.uint64)


def _content(shingles: np.ndarray) -> bytes:
    """128 bits that tell sets apart."""
    return np.array([mix(shingles).sum(dtype=np.uint64), mix(~shingles).sum(dtype=np.uint64)], "<u8").tobytes() if len(shingles) else b""


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The registers of a set of hashes. The sketch of a union is the maximum of the sketches."""
    least = np.full(REGISTERS, 2**32 - 1, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 512):
        np.minimum(least, ((short[at:at + 512, None] ^ FLIPS) * FACTORS).min(axis=0), out=least)
    exponential = -np.log1p(-(least + 0.5) / 2**32) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, TOP).astype("<u2")


def estimate(larger: np.ndarray, smaller: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """The most likely similarity of pairs of sets, from how many registers are larger in a, and smaller in a.

    The chance of each outcome depends on the similarity and on the sets' sizes
    only; the likelihood has one peak, which a search by thirds closes in on.
    """
    share_a, share_b = n_a / (n_a + n_b), n_b / (n_a + n_b)
    equal = REGISTERS - larger - smaller
    chance = lambda x: -np.log(np.maximum(1e-300, 1 - np.maximum(x, 0) * (BASE - 1) / BASE)) / np.log(BASE)

    def likelihood(similarity: np.ndarray) -> np.ndarray:
        up, down = chance(share_a - share_b * similarity), chance(share_b - share_a * similarity)
        log = lambda p: np.log(np.maximum(p, 1e-12))
        return larger * log(up) + smaller * log(down) + equal * log(1 - up - down)

    low, high = np.zeros(len(n_a)), np.minimum(share_a / share_b, share_b / share_a)
    for _ in range(30):
        left, right = low + (high - low) / 3, high - (high - low) / 3
        better = likelihood(left) < likelihood(right)
        low, high = np.where(better, left, low), np.where(better, high, right)
    return (low + high) / 2


def _estimates(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    return estimate((a > b).sum(axis=1), (a < b).sum(axis=1), n_a, n_b)


def _least_estimate(threshold: float) -> float:
    return threshold - MARGIN * (threshold * (1 - threshold) / REGISTERS) ** 0.5


def _likely(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose estimated similarity does not rule them out."""
    of = lambda side: sets.select(F.col("set_id").alias(side), F.col("n").alias(f"n_{side}"), F.col("registers").alias(f"registers_{side}"))

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(f"registers_{x}").to_pylist()), "<u2").reshape(-1, REGISTERS) for x in "ab")
            likely = _estimates(a, b, batch.column("n_a").to_numpy(), batch.column("n_b").to_numpy()) >= _least_estimate(threshold)
            yield batch.select(["a", "b"]).filter(pa.array(likely))

    # Sets of too different sizes can't be alike.
    sized = pairs.join(of("a"), "a").join(of("b"), "b").where(f"least(n_a, n_b) >= {threshold} * greatest(n_a, n_b) - 1e-6 * n_a")
    return sized.select("a", "b", "n_a", "n_b", "registers_a", "registers_b").mapInArrow(kept, "a long, b long")


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (src, dst) whose full sets are alike.

    Each set b travels to its partner a once. A set with many partners is
    copied to several slices, so that no task has to compare them all.
    """
    slices = pairs.groupBy("a").agg(F.count("*").alias("partners")).select("a", F.ceil(F.col("partners") / MEMBERS_PER_SLICE).alias("slices"))
    dealt = staged(pairs.join(slices, "a").select("a", "b", F.pmod(F.xxhash64("b"), "slices").cast("int").alias("slice")), "dealt-pairs")
    roles = dealt.select("a", "slice", F.col("b").alias("id")).unionAll(dealt.select("a", "slice", F.col("a").alias("id")).distinct())
    needed = staged(roles.groupBy("id").agg(F.collect_list(F.struct("a", "slice")).alias("groups")), "needed-sets")
    return (
        texts.join(needed, "id").mapInArrow(lambda b: _full_sets(b, size), "id long, shingles binary, groups array<struct<a:long,slice:int>>")
        .select("id", "shingles", F.explode("groups").alias("group")).select("group.*", "id", "shingles")
        .repartition("a", "slice").sortWithinPartitions("a", "slice", F.col("id") != F.col("a"))
        .mapInArrow(lambda b: _alike(b, percent), "src long, dst long")
    )


def _full_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for part in row_slices(batch.column("text"), SLICE_BYTES):
            found = pa.array([x.tobytes() for x in _shingle_sets(part, size)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id").slice(at, len(part)), found, batch.column("groups").slice(at, len(part))], ["id", "shingles", "groups"])
            at += len(part)


def _alike(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links of each set a with its partners; a itself comes first."""
    hub, own = None, np.zeros(0, np.uint64)
    for batch in batches:
        links = []
        for a, i, data in zip(batch.column("a").to_pylist(), batch.column("id").to_pylist(), batch.column("shingles")):
            shingles = np.frombuffer(data.as_buffer(), np.uint64)
            if i == a:
                hub, own = a, shingles
            elif a == hub:
                places = np.minimum(np.searchsorted(own, shingles), len(own) - 1)
                common = int((own[places] == shingles).sum())
                if 100 * common >= percent * (len(own) + len(shingles) - common):
                    links.append((a, i))
        yield _links(links)
