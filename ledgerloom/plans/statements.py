"""Financial statements, and ledger months restated after they were reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import MONEY, OPEN_END, code, env_key, month_start
from ..operators.current import ENV_KEY, current_state_sql, keyed_versions
from ..session import stored
from ..sources.landing import Landing

LINE = ["bcCompanyId", "statement", "category", "subCategory"]
PERIOD = ["fiscalYear", "periodNumber", "periodStart"]


def periods_of_days(days: DataFrame, periods: DataFrame) -> DataFrame:
    """For each (bcCompanyId, postingDate) the one fiscal period that holds it: the latest started of several."""
    p = periods.select(
        F.col("bcCompanyId").alias("_co"), F.col("startingDate").alias("_start"), F.coalesce("endingDate", F.lit(OPEN_END)).alias("_end"),
        F.struct("startingDate", "fiscalYear", "periodNumber").alias("_period"), F.col("id").alias("_id"), env_key().alias("_env"))
    held = days.join(p, (F.col("bcCompanyId") == F.col("_co")) & F.col("postingDate").between(F.col("_start"), F.col("_end")))
    first = Window.partitionBy("bcCompanyId", "postingDate").orderBy(F.col("_start").desc(), "_id", "_env")
    return held.withColumn("_n", F.row_number().over(first)).where("_n = 1").select("bcCompanyId", "postingDate", "_period")


def financial_statements(spark, root: str, path: str | None = None) -> DataFrame:
    """Income statement and balance sheet lines per company and fiscal period, with balance and prior year.

    Income lines start anew each fiscal year; all others run on. Days outside every fiscal period count in their
    calendar month. The table is written to `path`, or to a new place in the shared folder.
    """
    lake = Landing(spark, root)
    # Summed first: the joins read one row per account and day.
    sums = lake.resolved("gl_entries").groupBy("bcCompanyId", code("accountNumber").alias("accountNumber"), "postingDate").agg(
        F.sum("amount").alias("amount"))
    accounts = lake.resolved("gl_accounts").groupBy("bcCompanyId", code("number").alias("accountNumber")).agg(
        F.min_by(F.struct(F.col("incomeBalance").alias("statement"), "category", "subCategory"), F.struct("id", env_key())).alias("_account"))
    days = lake.raw("gl_entries").select("bcCompanyId", "postingDate").distinct()
    rows = sums.join(accounts, ["bcCompanyId", "accountNumber"], "left").join(
        periods_of_days(days, lake.resolved("fiscal_periods")), ["bcCompanyId", "postingDate"], "left")
    found = F.col("_period").isNotNull()
    lines = rows.select(
        "bcCompanyId", "_account.*", "amount",
        F.when(found, F.col("_period.fiscalYear").cast("int")).otherwise(F.year("postingDate")).alias("fiscalYear"),
        F.when(found, F.col("_period.periodNumber")).otherwise(F.month("postingDate")).alias("periodNumber"),
        F.when(found, F.col("_period.startingDate")).otherwise(month_start("postingDate")).alias("periodStart"),
    ).groupBy(*LINE, *PERIOD).agg(F.sum("amount").cast(MONEY).alias("netChange"))
    restart = F.when(F.col("statement") == "Income Statement", F.col("fiscalYear"))
    running = Window.partitionBy(*LINE, restart).orderBy("periodStart", "fiscalYear", "periodNumber").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    year_before = Window.partitionBy(*LINE, "periodNumber").orderBy("fiscalYear").rangeBetween(-1, -1)
    prior = F.when(F.col("fiscalYear").isNotNull() & F.col("periodNumber").isNotNull(), F.sum("netChange").over(year_before)).cast(MONEY)
    return stored(lines.select(
        "bcCompanyId", *PERIOD, "statement", "category", "subCategory", "netChange",
        F.sum("netChange").over(running).cast(MONEY).alias("balance"), prior.alias("priorYearNetChange")), "financial_statements", path)


def restatements(entries: DataFrame, grace_days: int, from_files: bool = False) -> DataFrame:
    """Compare each ledger month as known `grace_days` after its end with what is known now.

    A record counts in the months that any of its versions was posted in, mostly one. For each of them its newest
    version by then and its newest version of all are found in one pass.
    """
    keyed, order, _ = keyed_versions(entries, from_files=from_files)
    record = Window.partitionBy(ENV_KEY, "id")
    months = keyed.withColumn("_posted", month_start("postingDate")).withColumn("_months", F.collect_set("_posted").over(record))
    months = months.withColumn("periodStart", F.explode("_months"))
    in_time = F.to_date("_loadedAt") < F.date_add(F.add_months("periodStart", 1), grace_days)
    by_month = Window.partitionBy(ENV_KEY, "id", "periodStart")
    picked = months.withColumn("_inTime", in_time).withColumns({
        "_latest": F.row_number().over(by_month.orderBy(*order)) == 1,
        "_reported": F.col("_inTime") & (F.row_number().over(by_month.orderBy(F.col("_inTime").desc(), *order)) == 1),
    }).where((F.col("_posted") == F.col("periodStart")) & (F.col("_latest") | F.col("_reported")))

    def total(flag: str):
        return F.coalesce(F.sum(F.when(F.col(flag), F.col("amount"))), F.lit(0)).cast(MONEY)

    sums = picked.groupBy("bcCompanyId", code("accountNumber").alias("accountNumber"), "periodStart").agg(
        total("_reported").alias("reportedAmount"), total("_latest").alias("latestAmount"),
        F.count_if("_reported").alias("reportedEntries"), F.count_if("_latest").alias("latestEntries"))
    return sums.where("reportedAmount <> latestAmount OR reportedEntries <> latestEntries").select(
        "bcCompanyId", "accountNumber", "periodStart", "reportedAmount", "latestAmount",
        (F.col("latestAmount") - F.col("reportedAmount")).cast(MONEY).alias("difference"), "reportedEntries", "latestEntries")


def gl_restatements(spark, root: str, grace_days: int = 5) -> DataFrame:
    """Ledger months that changed after they were reported, per company and account."""
    return restatements(Landing(spark, root).raw("gl_entries"), grace_days, from_files=True)


# SQL (DuckDB dialect) stating what the jobs above return.
FINANCIAL_STATEMENTS_SQL = f"""WITH a AS (SELECT * FROM ({current_state_sql("gl_accounts")}) x
  QUALIFY row_number() OVER (PARTITION BY bcCompanyId, rtrim(number) ORDER BY id, coalesce(_environment, '')) = 1),
p AS (SELECT * FROM ({current_state_sql("fiscal_periods")}) x),
g AS (SELECT row_number() OVER () AS n, * FROM ({current_state_sql("gl_entries")}) x),
e AS (SELECT g.n, g.bcCompanyId, g.amount, g.postingDate, a.incomeBalance AS statement, a.category, a.subCategory, p.id AS pid,
    p.fiscalYear AS fy, p.periodNumber AS pn, p.startingDate AS ps
  FROM g LEFT JOIN a ON a.bcCompanyId = g.bcCompanyId AND rtrim(a.number) = rtrim(g.accountNumber)
  LEFT JOIN p ON p.bcCompanyId = g.bcCompanyId AND g.postingDate >= p.startingDate AND (p.endingDate IS NULL OR g.postingDate <= p.endingDate)
  QUALIFY row_number() OVER (PARTITION BY g.n ORDER BY p.startingDate DESC NULLS LAST, p.id, coalesce(p._environment, '')) = 1),
l AS (SELECT bcCompanyId, CASE WHEN pid IS NULL THEN year(postingDate) ELSE CAST(fy AS INTEGER) END AS fiscalYear,
    CASE WHEN pid IS NULL THEN month(postingDate) ELSE pn END AS periodNumber,
    CASE WHEN pid IS NULL THEN date_trunc('month', postingDate)::DATE ELSE ps END AS periodStart,
    statement, category, subCategory, sum(amount) AS netChange FROM e GROUP BY ALL)
SELECT l.*, sum(netChange) OVER (PARTITION BY bcCompanyId, statement, category, subCategory,
    CASE WHEN statement = 'Income Statement' THEN fiscalYear END
    ORDER BY periodStart NULLS FIRST, fiscalYear NULLS FIRST, periodNumber NULLS FIRST ROWS UNBOUNDED PRECEDING) AS balance,
  (SELECT sum(o.netChange) FROM l o WHERE o.bcCompanyId = l.bcCompanyId AND o.statement IS NOT DISTINCT FROM l.statement
    AND o.category IS NOT DISTINCT FROM l.category AND o.subCategory IS NOT DISTINCT FROM l.subCategory
    AND o.fiscalYear = l.fiscalYear - 1 AND o.periodNumber = l.periodNumber) AS priorYearNetChange
FROM l"""

GL_RESTATEMENTS_SQL = """WITH v AS (SELECT *, coalesce(_environment, '') AS env, lower(id) AS rid,
    coalesce(lastModifiedDateTime, TIMESTAMP '1900-01-01') AS clock FROM gl_entries),
m AS (SELECT DISTINCT date_trunc('month', postingDate)::DATE AS periodStart FROM v WHERE postingDate IS NOT NULL),
reported AS (SELECT m.periodStart, v.* FROM m JOIN v ON v._loadedAt < m.periodStart + INTERVAL 1 MONTH + INTERVAL 5 DAY
  QUALIFY row_number() OVER (PARTITION BY m.periodStart, env, rid ORDER BY clock DESC, _loadedAt DESC) = 1),
latest AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY env, rid ORDER BY clock DESC, _loadedAt DESC) = 1),
u AS (SELECT bcCompanyId, rtrim(accountNumber) AS accountNumber, periodStart, amount AS r, 0 AS l, 1 AS rn, 0 AS ln
  FROM reported WHERE date_trunc('month', postingDate)::DATE = periodStart
  UNION ALL SELECT bcCompanyId, rtrim(accountNumber), date_trunc('month', postingDate)::DATE, 0, amount, 0, 1
  FROM latest WHERE postingDate IS NOT NULL)
SELECT bcCompanyId, accountNumber, periodStart, coalesce(sum(r), 0) AS reportedAmount, coalesce(sum(l), 0) AS latestAmount,
  coalesce(sum(l), 0) - coalesce(sum(r), 0) AS difference, sum(rn) AS reportedEntries, sum(ln) AS latestEntries
FROM u GROUP BY 1, 2, 3 HAVING coalesce(sum(r), 0) <> coalesce(sum(l), 0) OR sum(rn) <> sum(ln)"""
