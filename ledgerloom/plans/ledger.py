"""General ledger: detail, trial balance, daily balances, department view,
balance checks, the receivables control reconciliation and the calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import MONEY, OPEN_END, as_date, code, env_key, month_name, month_start
from ..operators.dimensions import pivot_columns, value_code_columns, with_dimensions
from ..session import alerted, stored
from ..sources.landing import Landing
from .tables import CURRENT_SQL, DIMENSION_SET_PIVOT_SQL


def _accounts(lake: Landing) -> DataFrame:
    acc = lake.current("gl_accounts")
    return acc.select(
        F.col("bcCompanyId").alias("_aCo"),
        code("number").alias("_aNum"),
        F.col("displayName").alias("accountName"),
        F.col("category").alias("accountCategory"),
    )


def _entries(lake: Landing) -> DataFrame:
    return lake.current("gl_entries").withColumn("accountNumber", code("accountNumber"))


def _with_account(df: DataFrame, accounts: DataFrame) -> DataFrame:
    return df.join(
        accounts, (df.bcCompanyId == accounts._aCo) & (df.accountNumber == accounts._aNum), "left"
    ).drop("_aCo", "_aNum")


GL_DETAIL_COLUMNS = [
    "id", "bcCompanyId", "bcCompanyName", "entryNumber", "postingDate", "documentNumber", "documentType",
    "externalDocumentNumber", "transactionNumber", "sourceCode", "sourceType", "sourceNumber", "accountId",
    "accountNumber", "description", "debitAmount", "creditAmount", "amount", "additionalCurrencyDebitAmount",
    "additionalCurrencyCreditAmount", "integrationId", "dimensionSetId", "accountName", "accountCategory",
    "periodStart", "_environment", *value_code_columns(),
]


def general_ledger_detail(spark, root: str) -> DataFrame:
    """Every current G/L entry with its account name, month start and dimension values."""
    lake = Landing(spark, root)
    gl = _with_account(_entries(lake), _accounts(lake)).withColumn("periodStart", month_start("postingDate"))
    return with_dimensions(gl, lake.dimension_pivot(), value_code_columns()).select(*GL_DETAIL_COLUMNS)


GL_ENTRY_DIMENSION_COLUMNS = [
    "id", "_environment", "bcCompanyId", "entryNumber", "postingDate", "documentNumber", "accountNumber", "amount",
    "dimensionSetId", *pivot_columns(),
]


def gl_entry_dimensions(spark, root: str) -> DataFrame:
    """Every current G/L entry with code, name, value code and value name of its eight global dimensions."""
    lake = Landing(spark, root)
    return with_dimensions(_entries(lake), lake.dimension_pivot()).select(*GL_ENTRY_DIMENSION_COLUMNS)


TB_GROUP = [
    "bcCompanyId", "bcCompanyName", "accountNumber", "fiscalYear", "fiscalPeriodNumber", "fiscalPeriodName",
    "periodStart", "periodEnd", "calendarFallback", *value_code_columns(),
]
TB_COLUMNS = [
    "bcCompanyId", "bcCompanyName", "accountNumber", "accountName", "accountCategory", "fiscalYear",
    "fiscalPeriodNumber", "fiscalPeriodName", "periodStart", "periodEnd", "calendarFallback",
    *value_code_columns(), "debitAmount", "creditAmount", "netChange", "balanceToDate", "entryCount",
]


def with_fiscal_period(gl: DataFrame, periods: DataFrame, dates: DataFrame) -> DataFrame:
    """Match each entry to every fiscal period of its company that covers its posting date.

    `dates` (bcCompanyId, postingDate) holds at least the entries' own dates.
    There are few different ones, so periods are matched with dates first and
    entries then join on (company, date): no join of entries is keyed on the
    company alone, and open periods need no assumed end.
    """
    p = periods.select(
        F.col("bcCompanyId").alias("_fCo"),
        F.col("startingDate").alias("_fStart"),
        F.col("endingDate").alias("_fEnd"),
        F.col("fiscalYear").alias("_fYear"),
        F.col("periodNumber").alias("_fNum"),
        F.col("name").alias("_fName"),
    )
    days = dates.select(F.col("bcCompanyId").alias("_dCo"), F.col("postingDate").alias("_dDate")).distinct()
    calendar = days.join(p, (F.col("_dCo") == F.col("_fCo")) & (F.col("_dDate") >= F.col("_fStart"))
                         & (F.col("_dDate") <= F.coalesce(F.col("_fEnd"), F.lit(OPEN_END)))).drop("_fCo")
    return gl.join(calendar, (gl.bcCompanyId == F.col("_dCo")) & (gl.postingDate == F.col("_dDate")), "left").drop("_dCo", "_dDate")


def trial_balance(spark, root: str, path: str | None = None) -> DataFrame:
    """Debits, credits, net change and running balance per company, account, fiscal period and dimensions.

    The table is written to `path`, or to a new place in the shared folder.
    """
    return stored(trial_balance_frame(Landing(spark, root)), "trial_balance", path)


def trial_balance_frame(lake: Landing) -> DataFrame:
    # Entries are summed first, so the joins read sums per account, dimension set and day.
    sums = _entries(lake).groupBy("bcCompanyId", "bcCompanyName", "accountNumber", "dimensionSetId", "postingDate").agg(
        F.sum("debitAmount").alias("debitAmount"), F.sum("creditAmount").alias("creditAmount"),
        F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("_entries"))
    gl = with_dimensions(sums, lake.dimension_pivot(), value_code_columns())
    gl = with_fiscal_period(gl, lake.current("fiscal_periods"), lake.raw("gl_entries").select("bcCompanyId", "postingDate"))
    matched = F.col("_fStart").isNotNull()
    gl = gl.select(
        "bcCompanyId", "bcCompanyName", "accountNumber", *value_code_columns(),
        "debitAmount", "creditAmount", "amount", "_entries",
        F.when(matched, F.col("_fYear")).otherwise(F.year("postingDate")).alias("fiscalYear"),
        F.when(matched, F.col("_fNum")).otherwise(F.month("postingDate")).alias("fiscalPeriodNumber"),
        F.when(matched, F.col("_fName")).otherwise(month_name("postingDate")).alias("fiscalPeriodName"),
        F.when(matched, F.col("_fStart")).otherwise(month_start("postingDate")).alias("periodStart"),
        F.when(matched, F.col("_fEnd")).alias("periodEnd"),
        F.when(matched, 0).otherwise(1).alias("calendarFallback"),
    )
    tb = gl.groupBy(*TB_GROUP).agg(
        F.sum("debitAmount").cast(MONEY).alias("debitAmount"),
        F.sum("creditAmount").cast(MONEY).alias("creditAmount"),
        F.sum("amount").cast(MONEY).alias("netChange"),
        F.sum("_entries").cast("bigint").alias("entryCount"),
    )
    order = ["periodStart", "bcCompanyName", "fiscalYear", "fiscalPeriodNumber", "fiscalPeriodName", "periodEnd",
             "calendarFallback"]
    w = (
        Window.partitionBy("bcCompanyId", "accountNumber", *value_code_columns())
        .orderBy(*[F.col(c).asc_nulls_first() for c in order])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    tb = tb.withColumn("balanceToDate", F.sum("netChange").over(w).cast(MONEY))
    return _with_account(tb, _accounts(lake)).select(*TB_COLUMNS)


def gl_transaction_balance_check(spark, root: str) -> DataFrame:
    """G/L transactions whose entries do not sum to zero; they are stored and logged as an alert."""
    gl = Landing(spark, root).current("gl_entries")
    sums = gl.groupBy("bcCompanyId", env_key().alias("_environment"), "transactionNumber").agg(
        F.count(F.lit(1)).alias("entryCount"),
        F.sum("amount").alias("amountSum"),
        F.sum("debitAmount").alias("debitSum"),
        F.sum("creditAmount").alias("creditSum"),
    )
    unbalanced = sums.where((F.col("amountSum") != 0) | (F.col("debitSum") != F.col("creditSum")))
    return alerted(stored(unbalanced, "unbalanced_transactions"), "unbalanced G/L transactions")


def gl_daily_account_balances(spark, root: str) -> DataFrame:
    """Daily net change and running balance per company and account (days with entries only)."""
    gl = _entries(Landing(spark, root))
    daily = gl.groupBy("bcCompanyId", "accountNumber", "postingDate").agg(F.sum("amount").alias("netAmount"))
    w = (
        Window.partitionBy("bcCompanyId", "accountNumber")
        .orderBy(F.col("postingDate").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.withColumn("balance", F.sum("netAmount").over(w).cast(MONEY))


def gl_by_department(spark, root: str) -> DataFrame:
    """Monthly G/L net amount per company, account and value of global dimension 1."""
    lake = Landing(spark, root)
    keys = ["bcCompanyId", "accountNumber", "periodYear", "periodMonth"]
    # Entries are summed per dimension set first; only these sums meet the dimensions.
    sums = _entries(lake).withColumns({"periodYear": F.year("postingDate"), "periodMonth": F.month("postingDate")}).groupBy(
        *keys, "dimensionSetId").agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("entries"))
    return with_dimensions(sums, lake.dimension_pivot(), ["dimension1ValueCode"]).groupBy(*keys, "dimension1ValueCode").agg(
        F.sum("amount").cast(MONEY).alias("netAmount"), F.sum("entries").alias("entryCount"))


def ar_control_reconciliation(spark, root: str, as_of=None) -> DataFrame:
    """Receivables balance in the general ledger against the customer ledger, per company."""
    lake = Landing(spark, root)
    a = as_date(as_of)
    receivable = (
        lake.current("gl_accounts")
        .where(F.col("subCategory") == "Receivables")
        .select(F.col("bcCompanyId").alias("_aCo"), code("number").alias("_aNum"))
        .distinct()
    )
    gl = _entries(lake).where(F.col("postingDate") <= F.lit(a))
    gl = gl.join(receivable, (gl.bcCompanyId == receivable._aCo) & (gl.accountNumber == receivable._aNum), "left_semi")
    gl_side = gl.groupBy("bcCompanyId").agg(F.sum("amount").alias("glBalance"))
    sub = (
        lake.current("cust_ledger_entries")
        .where(F.col("postingDate") <= F.lit(a))
        .groupBy(F.col("bcCompanyId").alias("_sCo"))
        .agg(F.sum("amountLcy").alias("subledgerBalance"))
    )
    both = gl_side.join(sub, gl_side.bcCompanyId == sub._sCo, "full_outer")
    g = F.coalesce(F.col("glBalance"), F.lit(0)).cast(MONEY)
    s = F.coalesce(F.col("subledgerBalance"), F.lit(0)).cast(MONEY)
    return both.select(
        F.coalesce(F.col("bcCompanyId"), F.col("_sCo")).alias("bcCompanyId"),
        g.alias("glBalance"), s.alias("subledgerBalance"), (g - s).cast(MONEY).alias("difference"),
    )


def date_dimension_frame(bounds: DataFrame) -> DataFrame:
    """One row per calendar day between the single row's ``start`` and ``end`` columns."""
    days = bounds.select(F.explode(F.sequence("start", "end", F.expr("interval 1 day"))).alias("date"))
    return days.select(
        "date",
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month"),
        month_name("date").alias("monthName"),
        F.dayofmonth("date").alias("dayOfMonth"),
        (F.weekday("date") + 1).alias("dayOfWeek"),
        (F.weekday("date") >= 5).alias("isWeekend"),
        month_start("date").alias("monthStart"),
    )


def date_dimension(spark, root: str, start=None, end=None) -> DataFrame:
    """Calendar over the posting span of the general ledger, or over given dates."""
    gl = Landing(spark, root).raw("gl_entries")
    bounds = gl.agg(F.min("postingDate").alias("start"), F.max("postingDate").alias("end"))
    if start is not None:
        bounds = bounds.withColumn("start", F.lit(as_date(start)))
    if end is not None:
        bounds = bounds.withColumn("end", F.lit(as_date(end)))
    return date_dimension_frame(bounds)


# SQL (DuckDB dialect) stating what the jobs above return; the report date is today.
_CODES = ", ".join(f"p.dimension{n}ValueCode" for n in range(1, 9))
_CODE_NAMES = ", ".join(f"dimension{n}ValueCode" for n in range(1, 9))
_GL = f"""SELECT g.* REPLACE (rtrim(g.accountNumber) AS accountNumber), {_CODES}
  FROM ({CURRENT_SQL["gl_entries"]}) g
  LEFT JOIN ({DIMENSION_SET_PIVOT_SQL}) p
    ON p.dimensionSetId = g.dimensionSetId AND p.bcCompanyId = g.bcCompanyId AND g.dimensionSetId <> 0"""
_ACCOUNTS = f"""SELECT bcCompanyId AS aCo, rtrim(number) AS aNum, displayName AS accountName,
  category AS accountCategory, subCategory FROM ({CURRENT_SQL["gl_accounts"]}) a"""

GENERAL_LEDGER_DETAIL_SQL = f"""SELECT g.id, g.bcCompanyId, g.bcCompanyName, g.entryNumber, g.postingDate,
  g.documentNumber, g.documentType, g.externalDocumentNumber, g.transactionNumber, g.sourceCode, g.sourceType,
  g.sourceNumber, g.accountId, g.accountNumber, g.description, g.debitAmount, g.creditAmount, g.amount,
  g.additionalCurrencyDebitAmount, g.additionalCurrencyCreditAmount, g.integrationId, g.dimensionSetId,
  a.accountName, a.accountCategory, date_trunc('month', g.postingDate)::DATE AS periodStart, g._environment,
  {", ".join("g." + c for c in _CODE_NAMES.split(", "))}
FROM ({_GL}) g LEFT JOIN ({_ACCOUNTS}) a ON a.aCo = g.bcCompanyId AND a.aNum = g.accountNumber"""

TRIAL_BALANCE_SQL = f"""WITH g AS ({_GL}),
f AS (SELECT bcCompanyId AS fCo, startingDate, endingDate, fiscalYear, periodNumber, name
      FROM ({CURRENT_SQL["fiscal_periods"]}) x),
m AS (SELECT g.*, f.startingDate IS NOT NULL AS matched, f.* FROM g LEFT JOIN f ON f.fCo = g.bcCompanyId
      AND g.postingDate >= f.startingDate AND g.postingDate <= coalesce(f.endingDate, DATE '9999-12-31')),
k AS (SELECT bcCompanyId, bcCompanyName, accountNumber,
        CASE WHEN matched THEN fiscalYear ELSE year(postingDate) END AS fiscalYear,
        CASE WHEN matched THEN periodNumber ELSE month(postingDate) END AS fiscalPeriodNumber,
        CASE WHEN matched THEN name ELSE strftime(postingDate, '%B') END AS fiscalPeriodName,
        CASE WHEN matched THEN startingDate ELSE date_trunc('month', postingDate)::DATE END AS periodStart,
        CASE WHEN matched THEN endingDate END AS periodEnd,
        CASE WHEN matched THEN 0 ELSE 1 END AS calendarFallback,
        {_CODE_NAMES}, debitAmount, creditAmount, amount FROM m),
t AS (SELECT bcCompanyId, bcCompanyName, accountNumber, fiscalYear, fiscalPeriodNumber, fiscalPeriodName,
        periodStart, periodEnd, calendarFallback, {_CODE_NAMES},
        sum(debitAmount) AS debitAmount, sum(creditAmount) AS creditAmount, sum(amount) AS netChange,
        count(*) AS entryCount
      FROM k GROUP BY ALL),
b AS (SELECT t.*, sum(netChange) OVER (PARTITION BY bcCompanyId, accountNumber, {_CODE_NAMES}
        ORDER BY periodStart NULLS FIRST, bcCompanyName NULLS FIRST, fiscalYear NULLS FIRST,
          fiscalPeriodNumber NULLS FIRST, fiscalPeriodName NULLS FIRST, periodEnd NULLS FIRST,
          calendarFallback NULLS FIRST ROWS UNBOUNDED PRECEDING) AS balanceToDate FROM t)
SELECT b.bcCompanyId, b.bcCompanyName, b.accountNumber, a.accountName, a.accountCategory, b.fiscalYear,
  b.fiscalPeriodNumber, b.fiscalPeriodName, b.periodStart, b.periodEnd, b.calendarFallback,
  {", ".join("b." + c for c in _CODE_NAMES.split(", "))}, b.debitAmount, b.creditAmount, b.netChange,
  b.balanceToDate, b.entryCount
FROM b LEFT JOIN ({_ACCOUNTS}) a ON a.aCo = b.bcCompanyId AND a.aNum = b.accountNumber"""

GL_TRANSACTION_BALANCE_CHECK_SQL = f"""SELECT bcCompanyId, coalesce(_environment, '') AS _environment, transactionNumber,
  count(*) AS entryCount, sum(amount) AS amountSum, sum(debitAmount) AS debitSum, sum(creditAmount) AS creditSum
FROM ({CURRENT_SQL["gl_entries"]}) g GROUP BY 1, 2, 3
HAVING sum(amount) <> 0 OR sum(debitAmount) <> sum(creditAmount)"""

GL_DAILY_ACCOUNT_BALANCES_SQL = f"""SELECT bcCompanyId, accountNumber, postingDate, netAmount,
  sum(netAmount) OVER (PARTITION BY bcCompanyId, accountNumber ORDER BY postingDate NULLS FIRST
                       ROWS UNBOUNDED PRECEDING) AS balance
FROM (SELECT bcCompanyId, rtrim(accountNumber) AS accountNumber, postingDate, sum(amount) AS netAmount
      FROM ({CURRENT_SQL["gl_entries"]}) g GROUP BY 1, 2, 3)"""

GL_BY_DEPARTMENT_SQL = f"""SELECT bcCompanyId, accountNumber, year(postingDate) AS periodYear,
  month(postingDate) AS periodMonth, dimension1ValueCode, sum(amount) AS netAmount, count(*) AS entryCount
FROM ({_GL}) g GROUP BY ALL"""

AR_CONTROL_RECONCILIATION_SQL = f"""WITH ra AS (SELECT DISTINCT aCo, aNum FROM ({_ACCOUNTS}) a WHERE subCategory = 'Receivables'),
gs AS (SELECT g.bcCompanyId, sum(g.amount) AS glBalance FROM ({CURRENT_SQL["gl_entries"]}) g
       WHERE g.postingDate <= current_date
         AND EXISTS (SELECT 1 FROM ra WHERE ra.aCo = g.bcCompanyId AND ra.aNum = rtrim(g.accountNumber))
       GROUP BY 1),
ss AS (SELECT bcCompanyId, sum(amountLcy) AS subledgerBalance FROM ({CURRENT_SQL["cust_ledger_entries"]}) e
       WHERE postingDate <= current_date GROUP BY 1)
SELECT coalesce(gs.bcCompanyId, ss.bcCompanyId) AS bcCompanyId, coalesce(glBalance, 0) AS glBalance,
  coalesce(subledgerBalance, 0) AS subledgerBalance, coalesce(glBalance, 0) - coalesce(subledgerBalance, 0) AS difference
FROM gs FULL OUTER JOIN ss ON gs.bcCompanyId = ss.bcCompanyId"""

DATE_DIMENSION_SQL = """SELECT d::DATE AS date, year(d) AS year, quarter(d) AS quarter, month(d) AS month,
  strftime(d, '%B') AS monthName, day(d) AS dayOfMonth, isodow(d) AS dayOfWeek, isodow(d) >= 6 AS isWeekend,
  date_trunc('month', d)::DATE AS monthStart
FROM (SELECT unnest(generate_series(min(postingDate)::TIMESTAMP, max(postingDate)::TIMESTAMP, INTERVAL 1 DAY)) AS d
      FROM gl_entries)"""


def totaling_ranges(accounts: DataFrame) -> DataFrame:
    """Each Total account's totaling filter ('1000..1999|4000') as inclusive (from, to) code ranges."""
    parts = accounts.where(F.coalesce(F.trim("totaling"), F.lit("")) != "").select(
        "bcCompanyId", code("number").alias("totalAccountNumber"), F.col("displayName").alias("accountName"),
        "totaling", F.explode(F.split("totaling", r"\|")).alias("_part"),
    )
    bounds = F.split(F.trim("_part"), r"\.\.")
    return parts.select(
        "bcCompanyId", "totalAccountNumber", "accountName", "totaling",
        F.trim(bounds[0]).alias("_from"),
        # '4000..' has no upper end, and '..1999' no lower one: every code follows an empty string.
        F.when(F.size(bounds) == 1, F.trim(bounds[0])).when(F.trim(bounds[1]) != "", F.trim(bounds[1])).alias("_to"),
    )


def gl_total_account_balances(spark, root: str, as_of=None) -> DataFrame:
    """Balance of every Total account: the G/L entries of all account numbers in its totaling ranges.

    Entries are first summed per (company, account), a table the size of the
    chart of accounts, so the range join runs over two small tables. A posting account inside two ranges of
    one total counts once.
    """
    lake = Landing(spark, root)
    gl = _entries(lake)
    if as_of is not None:
        gl = gl.where(F.col("postingDate") <= F.lit(as_date(as_of)))
    per_account = gl.groupBy(F.col("bcCompanyId").alias("_gCo"), F.col("accountNumber").alias("_gNum")).agg(
        F.sum("debitAmount").alias("_debit"), F.sum("creditAmount").alias("_credit"),
        F.sum("amount").alias("_net"), F.count(F.lit(1)).alias("_n"),
    )
    ranges = totaling_ranges(lake.current("gl_accounts"))
    pairs = ranges.join(
        per_account,
        (per_account._gCo == ranges.bcCompanyId) & (per_account._gNum >= ranges._from)
        & (ranges._to.isNull() | (per_account._gNum <= ranges._to)),
        "left",
    ).dropDuplicates(["bcCompanyId", "totalAccountNumber", "accountName", "totaling", "_gNum"])
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)
    return pairs.groupBy(
        "bcCompanyId", F.col("totalAccountNumber").alias("accountNumber"), "accountName", "totaling"
    ).agg(
        total("_debit").alias("debitAmount"), total("_credit").alias("creditAmount"), total("_net").alias("netChange"),
        F.countDistinct("_gNum").alias("postingAccountCount"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("entryCount"),
    )


GL_TOTAL_ACCOUNT_BALANCES_SQL = f"""WITH g AS (SELECT bcCompanyId, rtrim(accountNumber) AS num, sum(debitAmount) AS d,
    sum(creditAmount) AS c, sum(amount) AS a, count(*) AS n FROM ({CURRENT_SQL["gl_entries"]}) x GROUP BY 1, 2),
r AS (SELECT bcCompanyId, rtrim(number) AS totalAccountNumber, displayName AS accountName, totaling,
    trim(split_part(trim(p), '..', 1)) AS lo,
    CASE WHEN strpos(p, '..') > 0 THEN nullif(trim(split_part(trim(p), '..', 2)), '') ELSE trim(p) END AS hi
  FROM (SELECT *, unnest(string_split(totaling, '|')) AS p FROM ({CURRENT_SQL["gl_accounts"]}) y
        WHERE coalesce(trim(totaling), '') <> '')),
pairs AS (SELECT DISTINCT r.bcCompanyId, r.totalAccountNumber, r.accountName, r.totaling, g.num, g.d, g.c, g.a, g.n
  FROM r LEFT JOIN g ON g.bcCompanyId = r.bcCompanyId AND g.num >= r.lo AND (r.hi IS NULL OR g.num <= r.hi))
SELECT bcCompanyId, totalAccountNumber AS accountNumber, accountName, totaling, coalesce(sum(d), 0) AS debitAmount, coalesce(sum(c), 0) AS creditAmount,
  coalesce(sum(a), 0) AS netChange, count(DISTINCT num) AS postingAccountCount, coalesce(sum(n), 0) AS entryCount
FROM pairs GROUP BY 1, 2, 3, 4"""
