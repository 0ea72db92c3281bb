"""Erasing the personal data of customers from all landed versions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import code, non_blank
from ..operators.current import current_state_sql
from ..session import stored, work_path
from ..sources.landing import Landing

# Per landing table, the columns that hold personal data and the customer number that each belongs to.
PERSONAL_DATA = {
    "customer_master": {"displayName": "number", "email": "number", "phoneNumber": "number"},
    "cust_ledger_entries": {"customerName": "customerNumber"},
    "sales_orders": {"customerName": "customerNumber"},
    "posted_sales_invoices": {"sellToCustomerName": "sellToCustomerNumber", "billToName": "billToCustomerNumber"},
}


def blocked_customers(customers: DataFrame) -> DataFrame:
    """(company, number) of which every current customer record is blocked for everything."""
    return customers.where(non_blank("number")).groupBy("bcCompanyId", code("number").alias("number")).agg(
        F.min(F.coalesce(F.col("blocked") == "All", F.lit(False))).alias("_all")).where("_all").drop("_all")


def erase_customer_data(spark, root: str, customers: DataFrame | None = None, path: str | None = None) -> DataFrame:
    """Write the tables that name customers without the personal data of the given ones (company, number), and count what was cleared.

    Without a list, customers that are blocked for everything are erased. The cleaned tables are stored under `path`, one
    folder a table, for `read_stored`; rows and all other values stay as they are. Fails if anything of a listed customer is left.
    """
    path = path or work_path(spark, "erased")
    lake = Landing(spark, root)
    listed = blocked_customers(lake.resolved("customer_master")) if customers is None else customers
    listed = stored(listed.where(non_blank("number")).select("bcCompanyId", code("number").alias("number")).distinct(), "erased_customers")
    report = []
    for table, columns in PERSONAL_DATA.items():
        rows = lake.raw(table)
        cleaned = stored(_cleared(rows, listed, columns), table, f"{path}/{table}")
        left = _marked(cleaned, listed, columns).where(reduce(lambda a, b: a | b, [F.col(f"_{n}") & F.col(c).isNotNull() for c, n in columns.items()]))
        if not left.isEmpty():
            raise RuntimeError(f"personal data of erased customers is left in {path}/{table}")
        values = reduce(lambda a, b: a + b, [F.count(c) for c in columns])
        report.append(rows.agg(F.lit(table).alias("tableName"), F.lit(0).cast("bigint").alias("rowCount"), values.alias("clearedValues")))
        report.append(cleaned.agg(F.lit(table).alias("tableName"), F.count(F.lit(1)).alias("rowCount"), (-values).alias("clearedValues")))
    # Values before, less those after.
    return reduce(DataFrame.unionByName, report).groupBy("tableName").agg(F.sum("rowCount").alias("rowCount"), F.sum("clearedValues").alias("clearedValues"))


def _marked(rows: DataFrame, listed: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add a flag per number column: whether it names a listed customer."""
    for number in dict.fromkeys(columns.values()):
        known = listed.select(F.col("bcCompanyId").alias("_company"), F.col("number").alias("_listed"))
        rows = rows.join(known, (rows.bcCompanyId == known._company) & (code(rows[number]) == known._listed), "left").withColumn(
            f"_{number}", F.col("_listed").isNotNull()).drop("_company", "_listed")
    return rows


def _cleared(rows: DataFrame, listed: DataFrame, columns: dict[str, str]) -> DataFrame:
    return _marked(rows, listed, columns).select(*[
        F.when(~F.col(f"_{columns[c]}"), F.col(c)).alias(c) if c in columns else F.col(c) for c in rows.columns])


# SQL (DuckDB dialect) stating what the job above returns without a list.

ERASE_CUSTOMER_DATA_SQL = f"""WITH l AS (SELECT bcCompanyId AS co, rtrim(number) AS number FROM ({current_state_sql("customer_master")})
  WHERE rtrim(number) <> '' GROUP BY ALL HAVING bool_and(coalesce(blocked = 'All', false)))
""" + "\nUNION ALL ".join(
    f"SELECT '{table}' AS tableName, count(*) AS rowCount, " + " + ".join(
        f"count(CASE WHEN (bcCompanyId, rtrim({number})) IN (SELECT (co, number) FROM l) THEN {column} END)" for column, number in columns.items())
    + f" AS clearedValues FROM {table}" for table, columns in PERSONAL_DATA.items())
