"""Nearest neighbours by inner product, with a vantage-point tree per shard.

Vectors get one more coordinate that gives them all the same length, which
turns the largest inner product into the smallest distance; for distances the
triangle inequality holds. A tree node splits its vectors at the median distance
from a vantage point. A search enters the side its query lies on first, and the
other side only if the ball around the query that holds the best found so far
reaches over the border. `relax` shrinks that ball: 1 is exact search, and
larger values skip more sides at some loss of recall. That loss is large where
lengths differ, as the added coordinate then moves all queries far from the borders.

Shards have a bounded size, so each tree fits its task. Queries go to every
shard in blocks, and the best of all shards are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.tables import staged

SHARD_ROWS = 20_000
# A block's queries part ways at every node, so leaves must be large enough that comparing their rows outweighs each visit.
LEAF_ROWS = 512
QUERY_BLOCK = 500


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 20, relax: float = 1.0, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The `count` rows of `vectors` with the largest inner product for each row of `queries`, except the query's own id.

    Returns (query_id, rank, <id>, score), nearest first, ties by the smaller
    id. Scores are in double precision. Rows without an id take no part, nor do
    vectors that are null, zero, or hold null or non-finite components, nor those
    whose length differs from the most common one. Rows repeated under one id
    are each a candidate.
    """
    usable = staged(_usable(vectors, id_col, vector_col), "vectors")
    sizes = usable.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("rows"), F.max("norm").alias("norm")).orderBy(F.desc("rows"), "size").first()
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], f"query_id long, rank int, {id_col} long, score double")
    shards = -(-sizes["rows"] // SHARD_ROWS)
    same = lambda df: df.where(F.size("vector") == sizes["size"]).select("id", "vector")
    rows = same(usable).select(F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("asks"), "id", "vector")
    asked = same(_usable(queries, id_col, vector_col)).select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("asks"), "id", "vector")
    found = (
        rows.unionAll(asked).repartition(shards, "shard").sortWithinPartitions("shard", "asks", "id")
        .mapInArrow(lambda b: _search(b, count, relax, sizes["norm"]), "query_id long, id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select("query_id", "rank", F.col("id").alias(id_col), "score")


def _usable(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    return (df.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
            .where(F.col("id").isNotNull() & F.col("vector").isNotNull()).where(finite).withColumn("norm", F.sqrt(square)).where("norm > 0"))


def inner(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """All inner products, each summed in the same order, so that equal vectors get equal scores."""
    return np.einsum("qd,vd->qv", queries, vectors)


class Tree:
    """A vantage-point tree over vectors of one shard."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, norm: float, seed: int = 5):
        lift = np.sqrt(np.maximum(0, norm * norm - np.einsum("vd,vd->v", vectors, vectors)))
        self.ids, self.vectors, self.norm = ids, vectors, norm
        self.points = np.column_stack([vectors, lift])
        self.rng = np.random.default_rng(seed)
        self.root = self._node(np.arange(len(ids)))

    def _node(self, rows: np.ndarray):
        if len(rows) <= LEAF_ROWS:
            return np.sort(rows)
        point = self.points[self.rng.choice(rows)]
        distance = np.linalg.norm(self.points[rows] - point, axis=1)
        order = np.argsort(distance, kind="stable")
        half = len(rows) // 2
        border = (distance[order[half - 1]] + distance[order[half]]) / 2
        return point, border, self._node(rows[order[:half]]), self._node(rows[order[half:]])

    def search(self, query_ids: np.ndarray, queries: np.ndarray, count: int, relax: float) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of the best `count` rows for each query; missing ones have a score of minus infinity."""
        self.query_ids, self.queries, self.relax = query_ids, queries, relax
        self.lifted = np.column_stack([queries, np.zeros(len(queries))])
        self.squares = np.einsum("qd,qd->q", queries, queries) + self.norm**2
        self.best = np.full((len(queries), count), -np.inf)
        self.best_ids = np.full((len(queries), count), np.iinfo(np.int64).max)
        self._visit(self.root, np.arange(len(queries)))
        return self.best_ids, self.best

    def _visit(self, node, asked: np.ndarray) -> None:
        if not len(asked):
            return
        if isinstance(node, np.ndarray):
            self._scan(node, asked)
            return
        point, border, inside, outside = node
        gap = np.linalg.norm(self.lifted[asked] - point, axis=1) - border
        for first, second, side in ((inside, outside, gap <= 0), (outside, inside, gap > 0)):
            self._visit(first, asked[side])
            # Rounding must not rule out a row that is exactly as far as the last one found.
            reach = np.sqrt(np.maximum(0, self.squares[asked[side]] - 2 * self.best[asked[side], -1])) / self.relax
            self._visit(second, asked[side][np.abs(gap[side]) <= reach + 1e-9 * self.norm])

    def _scan(self, rows: np.ndarray, asked: np.ndarray) -> None:
        scores = inner(self.queries[asked], self.vectors[rows])
        scores[self.query_ids[asked][:, None] == self.ids[rows]] = -np.inf
        reaching = (scores >= self.best[asked, -1:]).sum(axis=1)
        most = reaching.max()
        if not most:
            return
        asked, scores = asked[reaching > 0], scores[reaching > 0]
        # Only the nearest rows are sorted into the lists: as many as reach the last place of any query, ties included.
        top = np.argpartition(-scores, most - 1, axis=1)[:, :most]
        scores = np.hstack([self.best[asked], np.take_along_axis(scores, top, 1)])
        ids = np.hstack([self.best_ids[asked], self.ids[rows][top]])
        order = np.lexsort((ids, -scores), axis=1)[:, :self.best.shape[1]]
        self.best[asked], self.best_ids[asked] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def _search(batches: Iterator[pa.RecordBatch], count: int, relax: float, norm: float) -> Iterator[pa.RecordBatch]:
    """Each shard's vectors come first, then the queries."""
    shard, tree, held = None, None, []
    for batch in batches:
        for at in range(0, batch.num_rows, QUERY_BLOCK):
            part = batch.slice(at, QUERY_BLOCK)
            shards, asks, ids = part.column("shard").to_numpy(), part.column("asks").to_numpy(zero_copy_only=False), part.column("id").to_numpy()
            vectors = part.column("vector").flatten().to_numpy().reshape(len(ids), -1)
            for now in np.unique(shards):
                if now != shard:
                    shard, tree, held = now, None, []
                own = (shards == now) & ~asks
                if own.any():
                    held.append((ids[own], vectors[own]))
                asked = (shards == now) & asks
                if asked.any() and held:
                    tree = tree or Tree(*(np.concatenate(x) for x in zip(*held)), norm)
                    found, scores = tree.search(ids[asked], vectors[asked], count, relax)
                    real = np.isfinite(scores)
                    yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids[asked], real.sum(axis=1))), pa.array(found[real]), pa.array(scores[real])],
                                                     ["query_id", "id", "score"])
