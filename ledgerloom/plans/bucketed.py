"""Current tables stored in buckets by record, so that a night's new rows are merged without shuffling what is stored."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import quoted
from ..operators.current import ENV_KEY, resolve_latest
from ..sources.landing import Landing
from .refresh import FIRST_MARK

KEY = [ENV_KEY, "id"]


def write_buckets(current: DataFrame, table: str, buckets: int) -> DataFrame:
    """Store current rows as a catalog table with a fixed number of buckets by environment and id."""
    keyed = current if ENV_KEY in current.columns else current.withColumn(ENV_KEY, F.coalesce("_environment", F.lit("")))
    keyed.repartition(buckets, *KEY).write.bucketBy(buckets, *KEY).sortBy(*KEY).saveAsTable(table)
    return current.sparkSession.table(table)


def merged_with(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The stored current rows with a batch of new versions taken in.

    The batch is reduced to its newest version of each record and meets the stored rows in one join on the bucket key, so
    only the batch is shuffled. A record's newer version is taken whole; its first load time is the earlier of both.
    """
    newest = resolve_latest(batch).withColumn(ENV_KEY, F.coalesce("_environment", F.lit("")))
    pack = lambda df, name: df.select(*KEY, F.struct(*[quoted(c) for c in df.columns if c not in KEY]).alias(name))
    both = pack(stored, "old").join(pack(newest, "new"), KEY, "full_outer")
    age = lambda row: F.struct(F.coalesce(row["lastModifiedDateTime"], F.lit(dt.datetime(1900, 1, 1)).cast("timestamp_ntz")), row["_loadedAt"])
    take_new = F.col("old").isNull() | (F.col("new").isNotNull() & (age(F.col("new")) > age(F.col("old"))))
    both = both.withColumn("row", F.when(take_new, F.col("new")).otherwise(F.col("old"))).withColumn(
        "first", F.least("old._firstLoadedAt", "new._firstLoadedAt"))
    return both.select(*[F.col(c) if c in KEY else F.col("first").alias(c) if c == "_firstLoadedAt" else F.col("row")[c].alias(c) for c in stored.columns])


def bucketed_current_state(spark: SparkSession, root: str, table: str = "cust_ledger_entries", mark: dt.datetime = FIRST_MARK,
                           buckets: int | None = None) -> DataFrame:
    """Current rows of a landing table: the state up to `mark` in buckets, then merged with what landed since, in buckets again.

    Take so many buckets that one holds a few hundred megabytes; by default there are as many as shuffle partitions.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows, late = Landing(spark, root).raw(table), F.col("_loadedAt") > F.lit(mark).cast("timestamp_ntz")
    name = f"{table}_{uuid.uuid4().hex}"
    before = write_buckets(resolve_latest(rows.where(~late), from_files=True), f"{name}_0", buckets)
    return write_buckets(merged_with(before, rows.where(late)), f"{name}_1", buckets).drop(ENV_KEY)
