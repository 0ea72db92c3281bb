"""Sales analysis over posted invoice lines and their headers, and roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import MONEY, code
from ..operators.dimensions import value_code_columns, with_dimensions
from ..sources.landing import Landing
from .tables import CURRENT_SQL, DIMENSION_SET_PIVOT_SQL

SALES_ANALYSIS_COLUMNS = [
    "bcCompanyId", "bcCompanyName", "docClass", "documentNumber", "lineNumber", "postingDate", "customerNumber",
    "customerName", "currencyCode", "salespersonCode", "lineType", "itemNumber", "description", "variantCode",
    "locationCode", "quantity", "unitPrice", "lineDiscountPercent", "lineDiscountAmount", "lineAmount",
    "amountIncludingTax", *value_code_columns(),
]


def sales_analysis_frame(lines: DataFrame, headers: DataFrame, pivot: DataFrame) -> DataFrame:
    """Posted lines joined to their headers; the line's dimension set gives the dimensions."""
    head = headers.select(
        F.col("bcCompanyId").alias("_hCo"),
        code("number").alias("_hNum"),
        F.col("postingDate"),
        F.col("sellToCustomerNumber").alias("customerNumber"),
        F.col("sellToCustomerName").alias("customerName"),
        F.col("currencyCode"),
        F.col("salespersonCode"),
    )
    joined = lines.join(
        head, (lines.bcCompanyId == head._hCo) & (code(lines.documentNumber) == head._hNum), "inner"
    ).drop("_hCo", "_hNum")
    joined = joined.withColumn("docClass", F.lit("Invoice")).withColumnRenamed("type", "lineType")
    return with_dimensions(joined, pivot, value_code_columns()).select(*SALES_ANALYSIS_COLUMNS)


def sales_analysis(spark, root: str, environment: str | None = None) -> DataFrame:
    """Posted sales lines with their headers' attributes and the lines' dimensions."""
    lake = Landing(spark, root, environment=environment)
    return sales_analysis_frame(
        lake.current("posted_sales_invoice_lines"), lake.current("posted_sales_invoices"), lake.dimension_pivot()
    )


def _month(df: DataFrame) -> list:
    return [F.year("postingDate").alias("periodYear"), F.month("postingDate").alias("periodMonth")]


def sales_by_customer(spark, root: str) -> DataFrame:
    """Monthly sales per company, customer and currency."""
    sa = sales_analysis(spark, root)
    return sa.groupBy("bcCompanyId", "customerNumber", *_month(sa), "currencyCode").agg(
        F.max("customerName").alias("customerName"),
        F.sum("lineAmount").cast(MONEY).alias("netAmount"),
        F.sum("amountIncludingTax").cast(MONEY).alias("amountIncludingTax"),
        F.sum("lineDiscountAmount").cast(MONEY).alias("discountAmount"),
        F.countDistinct("documentNumber").alias("documentCount"),
    )


def sales_by_item(spark, root: str) -> DataFrame:
    """Monthly item sales per company, item, location and currency."""
    sa = sales_analysis(spark, root).where(F.col("lineType") == "Item")
    return sa.groupBy("bcCompanyId", "itemNumber", *_month(sa), "locationCode", "currencyCode").agg(
        F.sum("quantity").cast(MONEY).alias("quantity"),
        F.sum("lineAmount").cast(MONEY).alias("netAmount"),
        F.countDistinct("documentNumber").alias("documentCount"),
    )


def sales_by_period(spark, root: str) -> DataFrame:
    """Monthly sales per company, currency, salesperson and line location (calendar months)."""
    sa = sales_analysis(spark, root)
    return sa.groupBy("bcCompanyId", *_month(sa), "currencyCode", "salespersonCode", "locationCode").agg(
        F.sum("lineAmount").cast(MONEY).alias("netAmount"),
        F.sum("amountIncludingTax").cast(MONEY).alias("amountIncludingTax"),
        F.countDistinct("documentNumber").alias("documentCount"),
        F.countDistinct("customerNumber").alias("customerCount"),
    )


def top_n(df: DataFrame, group: str, value: str, tie: str, n: int) -> DataFrame:
    """The n largest rows per group; ``row_number() <= n`` lets Spark cut each
    partition to its own top n before the shuffle."""
    w = Window.partitionBy(group).orderBy(F.col(value).desc_nulls_last(), F.col(tie).asc_nulls_first())
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def top_customers_by_sales(spark, root: str, n: int = 10) -> DataFrame:
    """The customers with the highest net invoiced sales per company (ten by default)."""
    sa = sales_analysis(spark, root)
    totals = sa.groupBy("bcCompanyId", "customerNumber").agg(F.sum("lineAmount").cast(MONEY).alias("netAmount"))
    return top_n(totals, "bcCompanyId", "netAmount", "customerNumber", n).select(
        "bcCompanyId", F.col("rank").cast("int").alias("rank"), "customerNumber", "netAmount"
    )


# SQL (DuckDB dialect) stating what the jobs above return.
SALES_ANALYSIS_SQL = f"""SELECT l.bcCompanyId, l.bcCompanyName, 'Invoice' AS docClass, l.documentNumber, l.lineNumber,
  h.postingDate, h.sellToCustomerNumber AS customerNumber, h.sellToCustomerName AS customerName, h.currencyCode,
  h.salespersonCode, l.type AS lineType, l.itemNumber, l.description, l.variantCode, l.locationCode, l.quantity,
  l.unitPrice, l.lineDiscountPercent, l.lineDiscountAmount, l.lineAmount, l.amountIncludingTax,
  {", ".join(f"p.dimension{n}ValueCode" for n in range(1, 9))}
FROM ({CURRENT_SQL["posted_sales_invoice_lines"]}) l
JOIN ({CURRENT_SQL["posted_sales_invoices"]}) h ON h.bcCompanyId = l.bcCompanyId AND rtrim(h.number) = rtrim(l.documentNumber)
LEFT JOIN ({DIMENSION_SET_PIVOT_SQL}) p ON p.dimensionSetId = l.dimensionSetId AND p.bcCompanyId = l.bcCompanyId
  AND l.dimensionSetId <> 0"""

SALES_BY_CUSTOMER_SQL = f"""SELECT bcCompanyId, customerNumber, year(postingDate) AS periodYear,
  month(postingDate) AS periodMonth, currencyCode, max(customerName) AS customerName, sum(lineAmount) AS netAmount,
  sum(amountIncludingTax) AS amountIncludingTax, sum(lineDiscountAmount) AS discountAmount,
  count(DISTINCT documentNumber) AS documentCount
FROM ({SALES_ANALYSIS_SQL}) s GROUP BY 1, 2, 3, 4, 5"""

SALES_BY_ITEM_SQL = f"""SELECT bcCompanyId, itemNumber, year(postingDate) AS periodYear, month(postingDate) AS periodMonth,
  locationCode, currencyCode, sum(quantity) AS quantity, sum(lineAmount) AS netAmount,
  count(DISTINCT documentNumber) AS documentCount
FROM ({SALES_ANALYSIS_SQL}) s WHERE lineType = 'Item' GROUP BY 1, 2, 3, 4, 5, 6"""

SALES_BY_PERIOD_SQL = f"""SELECT bcCompanyId, year(postingDate) AS periodYear, month(postingDate) AS periodMonth,
  currencyCode, salespersonCode, locationCode, sum(lineAmount) AS netAmount,
  sum(amountIncludingTax) AS amountIncludingTax, count(DISTINCT documentNumber) AS documentCount,
  count(DISTINCT customerNumber) AS customerCount
FROM ({SALES_ANALYSIS_SQL}) s GROUP BY 1, 2, 3, 4, 5, 6"""

TOP_CUSTOMERS_BY_SALES_SQL = f"""SELECT bcCompanyId, rank, customerNumber, netAmount FROM (
  SELECT bcCompanyId, customerNumber, netAmount, CAST(row_number() OVER (PARTITION BY bcCompanyId
    ORDER BY netAmount DESC NULLS LAST, customerNumber ASC NULLS FIRST) AS INTEGER) AS rank
  FROM (SELECT bcCompanyId, customerNumber, sum(lineAmount) AS netAmount FROM ({SALES_ANALYSIS_SQL}) s GROUP BY 1, 2))
WHERE rank <= 10"""
