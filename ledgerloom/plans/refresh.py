"""Keeping stored current-state tables up to date from what has landed since the last run."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import NULL_CLOCK, env_key, norm_id, source_clock
from ..operators.current import resolve_latest, with_active_state
from ..operators.exits import exit_candidates, newest_exit, with_derived_state
from ..session import work_path
from ..sources.catalog import LANDING_TABLES, PURCHASING_TABLES
from ..sources.landing import Landing
from ..sources.loads import MarkStore
from ..streaming.upsert import MergedTable

TABLES = LANDING_TABLES + PURCHASING_TABLES
FIRST_MARK = dt.datetime(2026, 6, 1)


class CurrentStore:
    """Current-state tables under one folder, with the load time up to which each is complete.

    A run appends its changes to each table, and counts once its marks are stored; a run that failed before is
    done again under the same number and replaces its own changes. No landing history is read again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.marks = MarkStore(spark, f"{path}/marks")

    def merged(self, table: str) -> MergedTable:
        return MergedTable(self.spark, f"{self.path}/tables/{table}", resolve_latest)

    def exits(self) -> MergedTable:
        return MergedTable(self.spark, f"{self.path}/exits", newest_exit)

    def table(self, name: str) -> DataFrame:
        """The current rows of a table as of the last complete run; sales orders carry their state."""
        if name == "sales_orders":
            return self.spark.read.parquet(f"{self.path}/order_states/run={self.marks.latest_version()}")
        return with_active_state(self.merged(name).read(self.marks.latest_version()))

    def add(self, batches: dict[str, DataFrame], marks: DataFrame) -> None:
        """Merge one batch per table, renew the order states, then store the new marks."""
        run = self.marks.latest_version() + 1
        for table, batch in batches.items():
            self.merged(table).append(batch, run)
        self.exits().append(exit_candidates(batches["document_events"], ["salesOrders"]), run)
        orders = with_derived_state(self.merged("sales_orders").read(), self.exits().read(), "salesOrders")
        orders.write.mode("overwrite").parquet(f"{self.path}/order_states/run={run}")
        self.marks.store(marks)
        for stored in [*map(self.merged, batches), self.exits()]:
            stored.compact_if_due(run)


def batch_report(table: str, stored: DataFrame, batch: DataFrame, mark: dt.datetime | None) -> DataFrame:
    """One row on what a batch does to a table: records that are new, updated or unchanged."""
    def versions(rows: DataFrame, new: bool) -> DataFrame:
        return rows.select(env_key().alias("_env"), norm_id("id").alias("_id"), source_clock().alias("_clock"), "_loadedAt", F.lit(new).alias("_new"))

    old, new = ~F.col("_new"), F.col("_new")
    # Only the versions of records in the batch are grouped with it.
    known = versions(stored, False).join(versions(batch, True).select("_env", "_id"), ["_env", "_id"], "left_semi")
    records = known.unionByName(versions(batch, True)).groupBy("_env", "_id").agg(
        F.max(F.when(old, F.col("_clock"))).alias("_before"), F.max(F.when(new, F.col("_clock"))).alias("_after"),
        F.count_if(new).alias("_rows"), F.max(F.when(new, F.col("_loadedAt"))).alias("_last")).where("_rows > 0")
    return records.agg(
        F.lit(table).alias("tableName"), F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("batchRows"),
        F.count_if(F.col("_before").isNull()).alias("newRecords"), F.count_if(F.col("_after") > F.col("_before")).alias("updatedRecords"),
        F.count_if(F.col("_after") <= F.col("_before")).alias("unchangedRecords"),
        F.coalesce(F.max("_last"), F.lit(mark).cast("timestamp_ntz")).alias("markAfter"))


def nightly_refresh(spark: SparkSession, root: str, path: str | None = None, mark: dt.datetime = FIRST_MARK) -> DataFrame:
    """Bring all stored current-state tables up to date, and report per table what the run did.

    `path` holds the tables and their marks between runs. Where it holds none yet, the state up to `mark` is stored
    first. Read the tables with `CurrentStore(spark, path).table(name)`.
    """
    lake = Landing(spark, root)
    store = CurrentStore(spark, path or work_path(spark, "current_tables"))
    if store.marks.marks() is None:
        earlier = {t: lake.raw(t).where(F.col("_loadedAt") <= F.lit(mark).cast("timestamp_ntz")) for t in TABLES}
        store.add(earlier, reduce(DataFrame.unionByName, [
            rows.agg(F.max("_loadedAt").alias("mark")).select(F.lit(t).alias("tableName"), "mark") for t, rows in earlier.items()]))
    marks = {row.tableName: row.mark for row in store.marks.marks().collect()}
    # A table without a mark has held no rows so far.
    batches = {t: lake.raw(t).where(F.col("_loadedAt") > F.lit(marks[t] or NULL_CLOCK).cast("timestamp_ntz")) for t in TABLES}
    # Rows of a run that failed before its marks were stored are not known yet.
    complete = store.marks.latest_version()
    report = reduce(DataFrame.unionByName, [batch_report(t, store.merged(t).unmerged(complete), batches[t], marks[t]) for t in TABLES])
    target = f"{store.path}/reports/run={complete + 1}"
    report.write.mode("overwrite").parquet(target)
    report = spark.read.schema(report.schema).parquet(target)
    store.add(batches, report.select("tableName", F.col("markAfter").alias("mark")))
    return report
