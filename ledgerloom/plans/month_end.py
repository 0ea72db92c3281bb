"""Closing a month of the general ledger."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import MONEY, as_date, code, env_key, month_start
from ..operators.current import current_state_sql
from ..session import stored, work_path
from ..sources.landing import Landing
from .ledger import GL_TRANSACTION_BALANCE_CHECK_SQL

BALANCE_KEY = ["bcCompanyId", "periodStart"]


def month_end_close(spark, root: str, month=None, path: str | None = None) -> DataFrame:
    """Check each company's postings of a month (default: the latest), and freeze the account balances of those without errors.

    Balances go to `path`; read them with `closed_balances`. Those of a month that a company closed before stay as they are,
    whatever has been posted since.
    """
    path = path or work_path(spark, "month_end")
    lake = Landing(spark, root)
    entries = lake.resolved("gl_entries").select(
        "bcCompanyId", env_key().alias("_environment"), "transactionNumber", code("accountNumber").alias("accountNumber"), "postingDate",
        "amount", "debitAmount", "creditAmount")
    start = F.lit(as_date(month) if month is not None else entries.agg(F.max("postingDate")).first()[0]).cast("date")
    entries = entries.withColumn("_in", F.coalesce(month_start("postingDate") == month_start(start), F.lit(False)))

    # One pass per account for sums, unknown accounts and balances; one per transaction for those that don't balance.
    accounts = stored(entries.groupBy("bcCompanyId", "accountNumber").agg(
        F.count_if("_in").alias("entryCount"), F.sum(F.when(F.col("_in"), F.col("debitAmount"))).alias("debitAmount"),
        F.sum(F.when(F.col("_in"), F.col("creditAmount"))).alias("creditAmount"),
        F.sum(F.when(F.col("postingDate") <= F.last_day(start), F.col("amount"))).alias("balance")), "month_accounts")
    known = lake.resolved("gl_accounts").select("bcCompanyId", code("number").alias("accountNumber"), F.lit(True).alias("_known")).distinct()
    unbalanced = entries.groupBy("bcCompanyId", "_environment", "transactionNumber").agg(
        F.sum("amount").alias("amount"), F.sum("debitAmount").alias("debit"), F.sum("creditAmount").alias("credit"), F.max("_in").alias("_in")).where(
        "_in and (amount <> 0 or debit <> credit)").groupBy("bcCompanyId").agg(F.count(F.lit(1)).alias("unbalancedTransactions"))
    checked = accounts.join(known, ["bcCompanyId", "accountNumber"], "left").groupBy("bcCompanyId").agg(
        F.sum("entryCount").alias("entryCount"), *[F.coalesce(F.sum(c), F.lit(0)).cast(MONEY).alias(c) for c in ("debitAmount", "creditAmount")],
        F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("entryCount"))), F.lit(0)).alias("unknownAccountEntries")).where("entryCount > 0")
    checked = checked.join(unbalanced, "bcCompanyId", "left").withColumn("unbalancedTransactions", F.coalesce("unbalancedTransactions", F.lit(0)))
    report = stored(checked.select(
        "bcCompanyId", month_start(start).alias("periodStart"), "entryCount", "debitAmount", "creditAmount", "unbalancedTransactions", "unknownAccountEntries",
        F.when(F.col("unbalancedTransactions") + F.col("unknownAccountEntries") == 0, "Closed").otherwise("Refused").alias("status")), "month_end", f"{path}/reports")

    balances = accounts.where("balance is not null").join(report.where("status = 'Closed'").select(*BALANCE_KEY), "bcCompanyId").select(
        *BALANCE_KEY, "accountNumber", F.col("balance").cast(MONEY).alias("balance"))
    before = closed_balances(spark, path)
    if before is not None:
        balances = stored(balances.join(before.select(*BALANCE_KEY).distinct(), BALANCE_KEY, "left_anti"), "new_balances")
    balances.write.mode("append").parquet(f"{path}/balances")
    return report


def closed_balances(spark, path: str) -> DataFrame | None:
    """(company, month, account, balance) of all closed months, or None before the first close."""
    try:
        return spark.read.parquet(f"{path}/balances")
    except AnalysisException:
        return None


# SQL (DuckDB dialect) stating what the job above returns for the latest month.

MONTH_END_CLOSE_SQL = f"""WITH e AS (SELECT * FROM ({current_state_sql("gl_entries")})),
m AS (SELECT *, a.number IS NULL AS unknown FROM e LEFT JOIN (
    SELECT DISTINCT bcCompanyId AS co, rtrim(number) AS number FROM ({current_state_sql("gl_accounts")})) a
    ON a.co = e.bcCompanyId AND a.number = rtrim(e.accountNumber)
  WHERE date_trunc('month', postingDate) = (SELECT date_trunc('month', max(postingDate)) FROM e)),
b AS (SELECT c.bcCompanyId, count(*) AS n FROM ({GL_TRANSACTION_BALANCE_CHECK_SQL}) c WHERE EXISTS (SELECT 1 FROM m
    WHERE m.bcCompanyId = c.bcCompanyId AND coalesce(m._environment, '') = c._environment AND m.transactionNumber IS NOT DISTINCT FROM c.transactionNumber)
  GROUP BY ALL)
SELECT m.bcCompanyId, CAST(date_trunc('month', min(postingDate)) AS DATE) AS periodStart, count(*) AS entryCount, coalesce(sum(debitAmount), 0) AS debitAmount,
  coalesce(sum(creditAmount), 0) AS creditAmount, coalesce(any_value(b.n), 0) AS unbalancedTransactions, sum(unknown::INT) AS unknownAccountEntries,
  CASE WHEN coalesce(any_value(b.n), 0) + sum(unknown::INT) = 0 THEN 'Closed' ELSE 'Refused' END AS status
FROM m LEFT JOIN b USING (bcCompanyId) GROUP BY m.bcCompanyId"""
