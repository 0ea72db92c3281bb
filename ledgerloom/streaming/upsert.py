"""Keeping a merged table from micro-batches, by appending changes.

Each batch's changes, merged by the table's own rule, go to a folder named after
the batch; a replayed batch writes its folder anew. From time to time everything
so far is merged into a new base, which counts once it is recorded as complete.
Nothing that a reader may need is ever replaced, so a crash at any point loses
no rows. Merge rules are idempotent (newest version, highest sequence), so
reading a change twice leaves the same table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class MergedTable:
    def __init__(self, spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame], compact_every: int = 20,
                 files_per_batch: int | None = None):
        self.spark = spark
        self.path = path
        self.merge = merge
        self.compact_every = compact_every
        self.files_per_batch = files_per_batch

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Add a batch's changes; every `compact_every` batches, write a new base."""
        self.append(batch, batch_id)
        self.compact_if_due(batch_id)

    def append(self, batch: DataFrame, batch_id: int) -> None:
        changes = self.merge(batch)
        if self.files_per_batch:
            changes = changes.repartition(self.files_per_batch)
        changes.write.mode("overwrite").parquet(f"{self.path}/changes/batch={batch_id}")

    def compact_if_due(self, batch_id: int) -> None:
        if (batch_id + 1) % self.compact_every == 0 and self._base() != batch_id:
            self.read().write.mode("overwrite").parquet(f"{self.path}/bases/batch={batch_id}")
            self.spark.range(1).select(F.lit(batch_id).alias("base")).write.mode("append").parquet(f"{self.path}/complete")

    def read(self, upto: int | None = None) -> DataFrame:
        """The table as of the last batch, or as of batch `upto`: the newest complete base and all later changes."""
        return self.merge(self.unmerged(upto))

    def unmerged(self, upto: int | None = None) -> DataFrame:
        """The stored rows that make up the table; a record may have several.

        Give `upto` where batches count only once something else is complete; bases are written after that.
        """
        base = self._base()
        rows = self.spark.read.parquet(f"{self.path}/changes").where(F.col("batch") > base)
        rows = (rows if upto is None else rows.where(F.col("batch") <= upto)).drop("batch")
        if base >= 0:
            rows = rows.unionByName(self.spark.read.parquet(f"{self.path}/bases/batch={base}"), allowMissingColumns=True)
        return rows

    def _base(self) -> int:
        try:
            return self.spark.read.parquet(f"{self.path}/complete").agg(F.max("base")).first()[0]
        except AnalysisException:
            return -1


def stream_source(spark: SparkSession, root: str, table: str, layout: str = "{root}/{table}.parquet",
                  files_per_trigger: int = 1) -> DataFrame:
    """A landing table read as a file stream (new files are new micro-batches)."""
    from ..sources import catalog

    path = layout.format(root=root, table=table)
    # A glob keeps a single-file table readable as a stream source.
    pattern = path[:-1] + "[" + path[-1] + "]"
    return (
        spark.readStream.schema(catalog.schema(table))
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(pattern)
    )


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
