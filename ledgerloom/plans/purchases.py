"""Purchase analysis over posted invoice and credit memo lines, and roll-ups.

Credit memos count against purchases: their quantities and amounts are negated,
unit costs and discount percentages are not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import MONEY, RATIO, code
from ..operators.current import current_state_sql
from ..operators.dimensions import value_code_columns, with_dimensions
from ..sources.landing import Landing
from .tables import DIMENSION_SET_PIVOT_SQL

PURCHASE_ANALYSIS_COLUMNS = [
    "bcCompanyId", "bcCompanyName", "docClass", "documentNumber", "lineNumber", "postingDate", "vendorNumber", "vendorName",
    "currencyCode", "purchaserCode", "lineType", "itemNumber", "description", "variantCode", "locationCode", "quantity",
    "directUnitCost", "lineDiscountPercent", "lineAmount", "amountIncludingTax", *value_code_columns(),
]


def purchase_analysis(spark, root: str, environment: str | None = None) -> DataFrame:
    """Posted purchase lines with their headers' attributes and the lines' dimensions."""
    lake = Landing(spark, root, environment=environment)
    headers = lake.resolved("posted_purchase_documents").select(
        "bcCompanyId", F.col("documentType").alias("docClass"), code("number").alias("documentNumber"), "postingDate",
        F.col("buyFromVendorNumber").alias("vendorNumber"), F.col("buyFromVendorName").alias("vendorName"), "currencyCode", "purchaserCode")
    signed = {c: F.when(F.col("docClass") == "Credit Memo", -F.col(c)).otherwise(F.col(c)).cast(MONEY)
              for c in ("quantity", "lineAmount", "amountIncludingTax")}
    lines = lake.resolved("posted_purchase_lines").withColumnsRenamed({"documentType": "docClass", "type": "lineType"})
    lines = lines.withColumns(signed | {"documentNumber": code("documentNumber")})
    joined = lines.join(headers, ["bcCompanyId", "docClass", "documentNumber"])
    return with_dimensions(joined, lake.dimension_pivot(), value_code_columns()).select(*PURCHASE_ANALYSIS_COLUMNS)


def _by_month(lines: DataFrame, keys: list[str], *more) -> DataFrame:
    month = [F.year("postingDate").alias("periodYear"), F.month("postingDate").alias("periodMonth")]
    # Invoices and credit memos are numbered apart.
    return lines.groupBy(*keys, *month).agg(
        F.sum("lineAmount").cast(MONEY).alias("netAmount"), F.sum("amountIncludingTax").cast(MONEY).alias("amountIncludingTax"),
        F.countDistinct("docClass", "documentNumber").alias("documentCount"), *more)


def purchases_by_vendor(spark, root: str) -> DataFrame:
    """Monthly purchases per company, vendor and currency."""
    lines = purchase_analysis(spark, root).withColumn("vendorNumber", code("vendorNumber"))
    return _by_month(lines, ["bcCompanyId", "vendorNumber", "currencyCode"], F.max("vendorName").alias("vendorName"))


def purchases_by_item(spark, root: str) -> DataFrame:
    """Monthly purchases per company, item, location and currency, with the average unit cost where the quantity is not zero."""
    lines = purchase_analysis(spark, root).where("lineType = 'Item'").withColumn("vendorNumber", code("vendorNumber"))
    totals = _by_month(lines, ["bcCompanyId", "itemNumber", "locationCode", "currencyCode"],
                       F.sum("quantity").cast(MONEY).alias("quantity"), F.countDistinct("vendorNumber").alias("vendorCount"))
    average = F.when(F.col("quantity") != 0, F.col("netAmount") / F.col("quantity")).cast(RATIO)
    return totals.withColumn("averageUnitCost", average)


# SQL (DuckDB dialect) stating what the jobs above return.
PURCHASE_ANALYSIS_SQL = f"""SELECT l.bcCompanyId, l.bcCompanyName, l.documentType AS docClass, rtrim(l.documentNumber) AS documentNumber,
  l.lineNumber, h.postingDate, h.buyFromVendorNumber AS vendorNumber, h.buyFromVendorName AS vendorName, h.currencyCode,
  h.purchaserCode, l.type AS lineType, l.itemNumber, l.description, l.variantCode, l.locationCode, l.quantity * s AS quantity,
  l.directUnitCost, l.lineDiscountPercent, l.lineAmount * s AS lineAmount, l.amountIncludingTax * s AS amountIncludingTax,
  {", ".join(f"p.dimension{n}ValueCode" for n in range(1, 9))}
FROM (SELECT *, CASE WHEN documentType = 'Credit Memo' THEN -1 ELSE 1 END AS s FROM ({current_state_sql("posted_purchase_lines")}) x) l
JOIN ({current_state_sql("posted_purchase_documents")}) h ON h.bcCompanyId = l.bcCompanyId AND h.documentType = l.documentType
  AND rtrim(h.number) = rtrim(l.documentNumber)
LEFT JOIN ({DIMENSION_SET_PIVOT_SQL}) p ON p.dimensionSetId = l.dimensionSetId AND p.bcCompanyId = l.bcCompanyId AND l.dimensionSetId <> 0"""

PURCHASES_BY_VENDOR_SQL = f"""SELECT bcCompanyId, rtrim(vendorNumber) AS vendorNumber, currencyCode, year(postingDate) AS periodYear,
  month(postingDate) AS periodMonth, sum(lineAmount) AS netAmount, sum(amountIncludingTax) AS amountIncludingTax,
  count(DISTINCT docClass || documentNumber) AS documentCount, max(vendorName) AS vendorName
FROM ({PURCHASE_ANALYSIS_SQL}) a GROUP BY 1, 2, 3, 4, 5"""

PURCHASES_BY_ITEM_SQL = f"""SELECT bcCompanyId, itemNumber, locationCode, currencyCode, year(postingDate) AS periodYear,
  month(postingDate) AS periodMonth, sum(lineAmount) AS netAmount, sum(amountIncludingTax) AS amountIncludingTax,
  count(DISTINCT docClass || documentNumber) AS documentCount, sum(quantity) AS quantity, count(DISTINCT rtrim(vendorNumber)) AS vendorCount
FROM ({PURCHASE_ANALYSIS_SQL}) a WHERE lineType = 'Item' GROUP BY 1, 2, 3, 4, 5, 6"""
