"""Connected components of a graph given as a table of edges.

Each round points every node at the smallest node it knows, and its larger
neighbours at that node too. Trees of such pointers halve in depth with every
round, so rounds grow with the logarithm of the longest chain, and the loop
ends when nothing changes. Each round is checkpointed to the shared checkpoint
folder, which keeps the plan small and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import ensure_checkpoint_dir


def connected_components(nodes: DataFrame, edges: DataFrame, group: str = "bcCompanyId") -> DataFrame:
    """nodes(group, node), edges(group, src, dst) -> (group, node, component), component = min node."""
    key = lambda name: F.struct(F.col(group).alias("group"), F.col(name).alias("node"))
    labels = min_labels(edges.select(key("src").alias("src"), key("dst").alias("dst"))).select(
        F.col("node.group").alias(group), F.col("node.node").alias("node"), F.col("component.node").alias("component"))
    return nodes.select(group, "node").distinct().join(labels, [group, "node"], "left").withColumn("component", F.coalesce("component", "node"))


def min_labels(edges: DataFrame) -> DataFrame:
    """edges(src, dst) -> (node, component): the smallest node that each node of an edge is connected with."""
    ensure_checkpoint_dir(edges.sparkSession)
    links = _pointers(edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))).checkpoint()
    before = _state(links)
    while True:
        # Every node's larger neighbours move to the smallest of its neighbours and itself ...
        links = _pointers(_moved(links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), F.col("b") > F.col("a")))
        # ... and then all its smaller neighbours and the node itself do.
        links = _pointers(_moved(links, F.lit(True), itself=True)).checkpoint()
        state = _state(links)
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _state(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _pointers(pairs: DataFrame) -> DataFrame:
    """Different pairs with the larger node first, without loops."""
    return pairs.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _moved(links: DataFrame, which: Column, itself: bool = False) -> DataFrame:
    """For each node a, connect the neighbours b that `which` selects (and a itself) with the smallest of a and its neighbours."""
    smallest = links.groupBy("a").agg(F.min("b").alias("_b")).select("a", F.least("a", "_b").alias("_least"))
    moved = links.where(which).join(smallest, "a").select(F.col("b").alias("a"), F.col("_least").alias("b"))
    return moved.unionAll(smallest.select("a", F.col("_least").alias("b"))) if itself else moved
