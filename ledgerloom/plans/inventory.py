"""Inventory value and gross margin from value entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import MONEY, RATIO, code, env_key, month_start
from ..sources.landing import Landing
from .sales import top_n
from .tables import CURRENT_SQL


def inventory_valuation_frame(values: DataFrame) -> DataFrame:
    inv = values.where(F.col("inventoriable"))
    grouped = inv.groupBy(
        "bcCompanyId", "bcCompanyName", "itemNumber", "variantCode", "locationCode", "inventoryPostingGroup"
    ).agg(
        F.sum("valuedQuantity").alias("quantity"),
        F.sum("costAmountActual").alias("costAmountActual"),
        F.sum("costAmountExpected").alias("costAmountExpected"),
        F.sum("costAmountNonInvtbl").alias("costAmountNonInventoriable"),
        F.sum("costPostedToGl").alias("costPostedToGl"),
        F.count(F.lit(1)).alias("valueEntryCount"),
        F.max("postingDate").alias("lastMovementDate"),
    )
    return grouped.select(
        "bcCompanyId", "bcCompanyName", "itemNumber", "variantCode", "locationCode", "inventoryPostingGroup",
        "quantity", "costAmountActual", "costAmountExpected", "costAmountNonInventoriable", "costPostedToGl",
        (F.col("costAmountActual") - F.col("costPostedToGl")).cast(MONEY).alias("costNotYetInGl"),
        F.when(F.col("quantity") != 0, F.col("costAmountActual") / F.col("quantity")).cast(RATIO).alias("averageUnitCost"),
        "valueEntryCount", "lastMovementDate",
    )


def inventory_valuation(spark, root: str, environment: str | None = None) -> DataFrame:
    """Inventory quantity and cost per company, item, variant, location and posting group."""
    return inventory_valuation_frame(Landing(spark, root, environment=environment).current("value_entries"))


def inventory_on_hand(spark, root: str, environment: str | None = None) -> DataFrame:
    """Stock on hand per item and location, its status against reorder point and safety stock, and its value.

    The location's own policy (no variant) gives the reorder point. Where one item or policy exists under several
    ids, the one with the smallest id counts, so stock is never multiplied. An unknown available quantity has
    the status 'Unknown'.
    """
    records = Landing(spark, root, environment=environment).current("master_records")
    stock = records.where("recordType = 'Item Availability'").withColumns(
        {"itemNumber": code("itemNo"), "locationCode": code("locationCode")})
    items = records.where("recordType = 'Item'").groupBy("bcCompanyId", code("number").alias("itemNumber")).agg(
        F.min_by(F.struct("displayName", "itemCategoryCode", "baseUnitOfMeasure", "unitCost"), F.struct("id", env_key())).alias("_item"))
    policies = records.where("recordType = 'Stockkeeping Unit' AND trim(coalesce(variantCode, '')) = ''").groupBy(
        "bcCompanyId", code("itemNo").alias("itemNumber"), code("locationCode").alias("locationCode")).agg(
        F.min_by(F.struct("reorderPoint", "reorderQuantity"), F.struct("id", env_key())).alias("_policy"))
    available, point, safety = F.col("availableQuantity"), F.col("_policy.reorderPoint"), F.col("safetyStockQuantity")
    status = (F.when(available.isNull(), "Unknown").when(available <= 0, "Out of stock")
              .when(available <= point, "Below reorder point")
              .when((safety > 0) & (available <= safety), "Below safety stock").otherwise("OK"))
    rows = stock.drop("displayName", "itemCategoryCode", "baseUnitOfMeasure", "unitCost", "reorderPoint", "reorderQuantity")
    return rows.join(items, ["bcCompanyId", "itemNumber"], "left").join(
        policies, ["bcCompanyId", "itemNumber", "locationCode"], "left").select(
        "bcCompanyId", "bcCompanyName", "_environment", "id", "itemNumber", "locationCode",
        F.coalesce("_item.displayName", "description").alias("itemName"), "_item.itemCategoryCode", "_item.baseUnitOfMeasure",
        "onHandQuantity", "reservedQuantity", "qtyOnPurchaseOrder", "availableQuantity", "_policy.reorderPoint",
        "_policy.reorderQuantity", "safetyStockQuantity", status.alias("stockStatus"), "_item.unitCost",
        (F.col("onHandQuantity") * F.coalesce("_item.unitCost", F.lit(0))).cast(MONEY).alias("indicativeValue"))


def gross_margin_frame(values: DataFrame) -> DataFrame:
    sales = values.where(F.col("itemLedgerEntryType") == "Sale")
    grouped = sales.groupBy(
        "bcCompanyId", "bcCompanyName", month_start("postingDate").alias("periodStart"),
        F.year("postingDate").alias("periodYear"), F.month("postingDate").alias("periodMonth"),
        "itemNumber", "variantCode", "locationCode", F.col("sourceNumber").alias("customerNumber"),
        "salespersonPurchaserCode",
    ).agg(
        F.sum(-F.col("valuedQuantity")).alias("quantitySold"),
        F.sum("salesAmountActual").alias("revenue"),
        F.sum(-F.col("costAmountActual")).alias("costOfGoodsSold"),
        F.sum("costAmountActual").alias("_cost"),
        F.sum("discountAmount").alias("discountAmount"),
        F.count(F.lit(1)).alias("valueEntryCount"),
    )
    margin = (F.col("revenue") + F.col("_cost")).cast(MONEY)
    return grouped.select(
        "bcCompanyId", "bcCompanyName", "periodStart", "periodYear", "periodMonth", "itemNumber", "variantCode",
        "locationCode", "customerNumber", "salespersonPurchaserCode",
        F.col("quantitySold").cast(MONEY).alias("quantitySold"),
        F.col("revenue").cast(MONEY).alias("revenue"),
        F.col("costOfGoodsSold").cast(MONEY).alias("costOfGoodsSold"),
        margin.alias("grossMargin"),
        F.when(F.col("revenue") != 0, margin * 100 / F.col("revenue")).cast(RATIO).alias("grossMarginPercent"),
        F.col("discountAmount").cast(MONEY).alias("discountAmount"),
        "valueEntryCount",
    )


def gross_margin(spark, root: str) -> DataFrame:
    """Monthly revenue, cost of goods sold and margin per item, variant, location, customer and salesperson."""
    return gross_margin_frame(Landing(spark, root).current("value_entries"))


def top_items_by_margin(spark, root: str, n: int = 20) -> DataFrame:
    """The items with the largest gross margin per company (twenty by default)."""
    gm = gross_margin(spark, root)
    totals = gm.groupBy("bcCompanyId", "itemNumber").agg(
        F.sum("grossMargin").cast(MONEY).alias("grossMargin"), F.sum("revenue").cast(MONEY).alias("revenue")
    )
    return top_n(totals, "bcCompanyId", "grossMargin", "itemNumber", n).select(
        "bcCompanyId", F.col("rank").cast("int").alias("rank"), "itemNumber", "grossMargin", "revenue"
    )


# SQL (DuckDB dialect) stating what the jobs above return.
INVENTORY_VALUATION_SQL = f"""SELECT bcCompanyId, bcCompanyName, itemNumber, variantCode, locationCode, inventoryPostingGroup,
  sum(valuedQuantity) AS quantity, sum(costAmountActual) AS costAmountActual,
  sum(costAmountExpected) AS costAmountExpected, sum(costAmountNonInvtbl) AS costAmountNonInventoriable,
  sum(costPostedToGl) AS costPostedToGl, sum(costAmountActual) - sum(costPostedToGl) AS costNotYetInGl,
  CASE WHEN sum(valuedQuantity) <> 0
    THEN round(CAST(sum(costAmountActual) AS DOUBLE) / CAST(sum(valuedQuantity) AS DOUBLE), 6) END AS averageUnitCost, count(*) AS valueEntryCount, max(postingDate) AS lastMovementDate
FROM ({CURRENT_SQL["value_entries"]}) v WHERE inventoriable GROUP BY 1, 2, 3, 4, 5, 6"""

GROSS_MARGIN_SQL = f"""SELECT bcCompanyId, bcCompanyName, date_trunc('month', postingDate)::DATE AS periodStart,
  year(postingDate) AS periodYear, month(postingDate) AS periodMonth, itemNumber, variantCode, locationCode,
  sourceNumber AS customerNumber, salespersonPurchaserCode, sum(-valuedQuantity) AS quantitySold,
  sum(salesAmountActual) AS revenue, sum(-costAmountActual) AS costOfGoodsSold,
  sum(salesAmountActual) + sum(costAmountActual) AS grossMargin,
  CASE WHEN sum(salesAmountActual) <> 0 THEN round(CAST(sum(salesAmountActual) + sum(costAmountActual) AS DOUBLE)
    * 100 / CAST(sum(salesAmountActual) AS DOUBLE), 6) END AS grossMarginPercent,
  sum(discountAmount) AS discountAmount, count(*) AS valueEntryCount
FROM ({CURRENT_SQL["value_entries"]}) v WHERE itemLedgerEntryType = 'Sale' GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9, 10"""

TOP_ITEMS_BY_MARGIN_SQL = f"""SELECT bcCompanyId, rank, itemNumber, grossMargin, revenue FROM (
  SELECT bcCompanyId, itemNumber, grossMargin, revenue, CAST(row_number() OVER (PARTITION BY bcCompanyId
    ORDER BY grossMargin DESC NULLS LAST, itemNumber ASC NULLS FIRST) AS INTEGER) AS rank
  FROM (SELECT bcCompanyId, itemNumber, sum(grossMargin) AS grossMargin, sum(revenue) AS revenue
        FROM ({GROSS_MARGIN_SQL}) g GROUP BY 1, 2))
WHERE rank <= 20"""
