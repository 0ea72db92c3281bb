"""Ledger and sales published together as fact and dimension tables for BI tools."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import code, non_blank
from ..operators.current import current_state_sql, first_by_id
from ..session import stored_together, work_path
from ..sources.landing import Landing

UNKNOWN = "unknown"

# Per dimension: its landing table, which of its rows count, and the attributes that reports group by.
DIMENSIONS = {
    "account": ("gl_accounts", "true", ["displayName", "category", "subCategory", "accountType", "incomeBalance"]),
    "customer": ("customer_master", "true", ["displayName", "countryRegionCode", "salespersonCode", "customerPostingGroup"]),
    "item": ("master_records", "recordType = 'Item'", ["displayName", "type", "itemCategoryCode", "baseUnitOfMeasure"]),
}
POINTERS = [("ledger", "account"), ("sales", "customer"), ("sales", "item")]


def members(records: DataFrame, dimension: str, attributes: list[str]) -> DataFrame:
    """One member per company and number, and one that stands for everything unknown.

    A member's key is made of its company and number, so it stays the same from one publication to the next.
    """
    known = first_by_id(records.where(non_blank("number")), [F.col("bcCompanyId"), code("number").alias("number")], attributes)
    unknown = records.sparkSession.range(1).select(F.lit(UNKNOWN).alias(f"{dimension}Key"))
    return known.select(F.concat_ws("|", "bcCompanyId", "number").alias(f"{dimension}Key"), "*").unionByName(unknown, allowMissingColumns=True)


def pointing_at(facts: DataFrame, dimension: str, table: DataFrame, number: str) -> DataFrame:
    """The facts with the key of their member of a dimension; keys are unique, so no fact is lost or repeated."""
    keys = table.where("number is not null").select("bcCompanyId", F.col("number").alias("_number"), f"{dimension}Key")
    joined = facts.withColumn("_number", code(number)).join(keys, ["bcCompanyId", "_number"], "left").drop("_number")
    return joined.withColumn(f"{dimension}Key", F.coalesce(f"{dimension}Key", F.lit(UNKNOWN)))


def star_schema(lake: Landing) -> dict[str, DataFrame]:
    """The dimension tables `account`, `customer` and `item`, and the fact tables `ledger` and `sales`."""
    tables = {name: members(lake.resolved(table).where(which), name, attributes) for name, (table, which, attributes) in DIMENSIONS.items()}
    ledger = pointing_at(lake.resolved("gl_entries"), "account", tables["account"], "accountNumber").select(
        "accountKey", "bcCompanyId", "_environment", "id", "entryNumber", "postingDate", "documentNumber", "debitAmount", "creditAmount", "amount")
    # Invoices find their customers before their lines do: there are far fewer of them.
    headers = first_by_id(lake.resolved("posted_sales_invoices").where("number is not null"), [F.col("bcCompanyId"), code("number").alias("_document")],
                          ["sellToCustomerNumber", "postingDate", "currencyCode"])
    headers = pointing_at(headers, "customer", tables["customer"], "sellToCustomerNumber")
    lines = lake.resolved("posted_sales_invoice_lines").withColumn("_document", code("documentNumber")).join(headers, ["bcCompanyId", "_document"], "left")
    sales = pointing_at(lines, "item", tables["item"], "itemNumber").select(
        F.coalesce("customerKey", F.lit(UNKNOWN)).alias("customerKey"), "itemKey", "bcCompanyId", "_environment", "id", "documentNumber", "lineNumber",
        "postingDate", "currencyCode", "quantity", "lineDiscountAmount", "lineAmount", "amountIncludingTax")
    return tables | {"ledger": ledger, "sales": sales}


def publish_star_schema(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Publish ledger and sales as fact tables whose rows match exactly one member of each dimension table.

    All five tables appear at `path` at once: read them with `read_stored(spark, path, "sales")`. Returned is, per fact
    and dimension, the number of facts, of those that point at the unknown member, and of known members.
    """
    tables = stored_together(spark, star_schema(Landing(spark, root)), path or work_path(spark, "star_schema"))
    counted = lambda fact, dimension, rows: rows.select(F.lit(fact).alias("factTable"), F.lit(dimension).alias("dimensionTable"), *[
        F.coalesce(n.cast("bigint"), F.lit(0).cast("bigint")).alias(name) for name, n in (
            ("factRows", F.lit(rows is tables[fact])), ("unknownRows", (F.col(f"{dimension}Key") == UNKNOWN) & F.lit(rows is tables[fact])),
            ("memberCount", (F.col(f"{dimension}Key") != UNKNOWN) & F.lit(rows is tables[dimension])))])
    # The unknown member gives every pair a row, whatever the facts hold.
    rows = [counted(fact, dimension, tables[side]) for fact, dimension in POINTERS for side in (fact, dimension)]
    return reduce(DataFrame.unionByName, rows).groupBy("factTable", "dimensionTable").agg(
        *[F.sum(c).alias(c) for c in ("factRows", "unknownRows", "memberCount")])


def _members_sql(table: str, which: str = "true") -> str:
    return f"""SELECT DISTINCT bcCompanyId AS co, rtrim(number) AS number FROM ({current_state_sql(table)}) WHERE {which} AND rtrim(number) <> ''"""


# SQL (DuckDB dialect) stating what the job above returns.
PUBLISH_STAR_SCHEMA_SQL = f"""WITH a AS ({_members_sql("gl_accounts")}), c AS ({_members_sql("customer_master")}),
i AS ({_members_sql("master_records", "recordType = 'Item'")}),
h AS (SELECT bcCompanyId AS co, rtrim(number) AS document, rtrim(sellToCustomerNumber) AS customer FROM ({current_state_sql("posted_sales_invoices")})
  QUALIFY row_number() OVER (PARTITION BY bcCompanyId, rtrim(number) ORDER BY id, coalesce(_environment, '')) = 1),
l AS (SELECT bcCompanyId AS co, rtrim(documentNumber) AS document, rtrim(itemNumber) AS item FROM ({current_state_sql("posted_sales_invoice_lines")}))
SELECT 'ledger' AS factTable, 'account' AS dimensionTable, count(*) AS factRows, count(*) FILTER (NOT EXISTS (
    SELECT 1 FROM a WHERE co = g.bcCompanyId AND number = rtrim(g.accountNumber))) AS unknownRows, (SELECT count(*) FROM a) AS memberCount
  FROM ({current_state_sql("gl_entries")}) g
UNION ALL SELECT 'sales', 'item', count(*), count(*) FILTER (i.co IS NULL), (SELECT count(*) FROM i)
  FROM l LEFT JOIN i ON i.co = l.co AND i.number = l.item
UNION ALL SELECT 'sales', 'customer', count(*), count(*) FILTER (c.co IS NULL), (SELECT count(*) FROM c)
  FROM l LEFT JOIN h ON h.co = l.co AND h.document = l.document LEFT JOIN c ON c.co = l.co AND c.number = h.customer"""
