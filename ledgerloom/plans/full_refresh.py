"""What changes from one full refresh of a feed to the next: the applications of payments to customer entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import MONEY
from ..operators.current import current_state_sql
from ..session import stored, work_path
from ..sources.landing import Landing

ENTRY = ["bcCompanyId", "custLedgerEntryNumber"]


def undone_applications(postings: DataFrame) -> DataFrame:
    """Applications that a later entry undid, with the day on which that entry was posted."""
    undoing = postings.groupBy("bcCompanyId", F.col("entryNumber").alias("unappliedByEntryNumber")).agg(F.min("postingDate").alias("undoneOn"))
    return postings.where("entryType = 'Application' AND unappliedByEntryNumber <> 0").join(undoing, ["bcCompanyId", "unappliedByEntryNumber"])


def refresh_days(postings: DataFrame) -> DataFrame:
    """For each posting date of a company, the first refresh that knows of it: the next day on which applications were posted."""
    days = postings.groupBy("bcCompanyId", F.col("postingDate").alias("day")).agg(F.max(F.coalesce(F.col("entryType") == "Application", F.lit(False))).alias("_refresh"))
    onwards = Window.partitionBy("bcCompanyId").orderBy("day").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return days.withColumn("refreshDate", F.min(F.when(F.col("_refresh"), F.col("day"))).over(onwards)).where("refreshDate is not null").drop("_refresh")


def refresh_changes(postings: DataFrame, undone: DataFrame, days: DataFrame) -> DataFrame:
    """Per refresh: how many applications it holds, and how many were added, removed or changed since the one before.

    No refresh is built. Per customer entry, the applications it holds are a running count of those added and removed, and all of
    them change on the days that move the entry's balance.
    """
    number = lambda c: c.cast("bigint")
    late = F.col("undoneOn") > F.col("postingDate")
    events = postings.select(*ENTRY, F.col("postingDate").alias("day"), "amount", number(F.coalesce(F.col("entryType") == "Application", F.lit(False))).alias("added"),
                             F.lit(0).cast("bigint").alias("removed"))
    # What was undone by the day it was posted was never in a refresh.
    events = events.unionByName(undone.select(*ENTRY, F.greatest("undoneOn", "postingDate").alias("day"), F.lit(None).cast(MONEY).alias("amount"),
                                              (number(late) - 1).alias("added"), number(late).alias("removed")))
    moves = events.join(days, ["bcCompanyId", "day"]).groupBy(*ENTRY, "refreshDate").agg(*[F.sum(c).alias(c) for c in ("amount", "added", "removed")])
    before = Window.partitionBy(*ENTRY).orderBy("refreshDate").rowsBetween(Window.unboundedPreceding, -1)
    stayed = F.coalesce(F.sum(F.col("added") - F.col("removed")).over(before), F.lit(0)) - F.col("removed")
    # Applications without an entry number have no balance that could change.
    moved = F.col("custLedgerEntryNumber").isNotNull() & (F.col("amount") != 0)
    totals = moves.withColumn("changed", F.when(moved, stayed).otherwise(0)).groupBy("bcCompanyId", "refreshDate").agg(
        *[F.sum(c).alias(c) for c in ("added", "removed", "changed")])
    so_far = Window.partitionBy("bcCompanyId").orderBy("refreshDate").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return totals.select("bcCompanyId", "refreshDate", F.sum(F.col("added") - F.col("removed")).over(so_far).alias("applications"), "added", "removed", "changed")


def full_refresh_changes(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Compare each full refresh of the application feed with the one before.

    A company's feed is refreshed on every day on which it posts applications, and leaves out what was undone by then. The removed
    applications are stored under `path`/removed, with the refresh that first lacked them.
    """
    postings = Landing(spark, root).resolved("detailed_cust_ledger_entries").where("postingDate is not null")
    undone, days = undone_applications(postings), refresh_days(postings)
    removed = undone.where("undoneOn > postingDate").withColumn("day", F.col("undoneOn")).join(days, ["bcCompanyId", "day"])
    stored(removed.select("refreshDate", "bcCompanyId", "_environment", "id", "entryNumber", "custLedgerEntryNumber", "customerNumber", "postingDate",
                          "amount", "unappliedByEntryNumber", "undoneOn"), "removed_applications", f"{path or work_path(spark, 'full_refreshes')}/removed")
    return refresh_changes(postings, undone, days)


# SQL (DuckDB dialect) stating what the job above returns, by building every refresh.
FULL_REFRESH_CHANGES_SQL = f"""WITH d AS (SELECT * FROM ({current_state_sql("detailed_cust_ledger_entries")}) WHERE postingDate IS NOT NULL),
r AS (SELECT *, lead(day) OVER (PARTITION BY bcCompanyId ORDER BY day) AS next FROM (
  SELECT DISTINCT bcCompanyId, postingDate AS day FROM d WHERE entryType = 'Application')),
u AS (SELECT bcCompanyId, entryNumber, min(postingDate) AS day FROM d GROUP BY ALL),
a AS (SELECT d.*, u.day AS undone FROM d LEFT JOIN u ON u.bcCompanyId = d.bcCompanyId AND u.entryNumber = d.unappliedByEntryNumber AND u.entryNumber <> 0
  WHERE entryType = 'Application'),
h AS (SELECT r.bcCompanyId AS co, r.day, r.next, a.id, coalesce(a._environment, '') AS env, coalesce((SELECT sum(x.amount) FROM d x
    WHERE x.bcCompanyId = r.bcCompanyId AND x.custLedgerEntryNumber = a.custLedgerEntryNumber AND x.postingDate <= r.day), 0) AS remaining
  FROM r JOIN a ON a.bcCompanyId = r.bcCompanyId AND a.postingDate <= r.day AND (a.undone IS NULL OR a.undone > r.day)),
c AS (SELECT co, day, id, env, max(now) AS now, max(before) AS before FROM (
    SELECT co, day, id, env, remaining AS now, NULL AS before FROM h UNION ALL SELECT co, next, id, env, NULL, remaining FROM h WHERE next IS NOT NULL)
  GROUP BY ALL)
SELECT r.bcCompanyId, r.day AS refreshDate, count(now) AS applications, count(*) FILTER (now IS NOT NULL AND before IS NULL) AS added,
  count(*) FILTER (now IS NULL AND before IS NOT NULL) AS removed, count(*) FILTER (now <> before) AS changed
FROM r LEFT JOIN c ON c.co = r.bcCompanyId AND c.day = r.day GROUP BY ALL"""
