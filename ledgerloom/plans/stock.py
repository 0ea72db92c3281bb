"""Stock by the receipts it is left from, and what to order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import MONEY, as_date, code, days_between, env_key, non_blank, norm_id
from ..functions.windows import running_sum
from ..operators.current import current_state_sql, first_by_id
from ..sources.landing import Landing

STOCK_GROUP = ["bcCompanyId", "itemNumber", "variantCode", "locationCode"]
# Entries are summed in blocks of this many entry numbers, so that a busy item's history is spread over tasks.
ENTRY_BLOCK = 10_000


def stock_age_by_cost_layer(spark, root: str, as_of=None) -> DataFrame:
    """What is left of each receipt once everything issued is taken from the oldest receipts, with its age and cost.

    Ages count up to `as_of`, by default the latest posting date.
    """
    entries = Landing(spark, root).resolved("value_entries").where("inventoriable")
    day = F.lit(as_date(as_of)) if as_of is not None else entries.agg(F.max("postingDate")).scalar()
    layers = cost_layers(entries).withColumn("remainingCost", (
        (F.coalesce("costAmountActual", F.lit(0)) + F.coalesce("costAmountExpected", F.lit(0))).cast("double")
        * F.col("remainingQuantity").cast("double") / F.col("receivedQuantity").cast("double")))
    return layers.select(
        "_environment", "id", *STOCK_GROUP, F.col("postingDate").alias("receivedOn"), "receivedQuantity", "remainingQuantity",
        "remainingCost", days_between("postingDate", day).alias("ageDays"))


def cost_layers(entries: DataFrame) -> DataFrame:
    """Receipts with a quantity left, first in, first out.

    What a group issued in total enters its history as one negative amount before all receipts. A running total is then
    what the receipts so far leave, and a receipt has the part of its own quantity left that this total covers.
    """
    costs = ["costAmountActual", "costAmountExpected"]
    order = ["_place", "postingDate", "entryNumber", "id", "_environment"]
    receipts = entries.where("valuedQuantity > 0").select(
        *STOCK_GROUP, F.lit(1).alias("_place"), "postingDate", "entryNumber", norm_id().alias("id"), env_key().alias("_environment"),
        F.col("valuedQuantity").alias("receivedQuantity"), *costs)
    issued = entries.where("valuedQuantity < 0").groupBy(*STOCK_GROUP).agg(F.sum("valuedQuantity").cast(MONEY).alias("receivedQuantity"))
    history = receipts.unionByName(issued.withColumn("_place", F.lit(0)), allowMissingColumns=True)
    history = running_sum(history, STOCK_GROUP, order, "receivedQuantity", "_left",
                          [F.col("_place"), F.col("postingDate"), F.floor(F.col("entryNumber") / ENTRY_BLOCK)])
    return history.where("_place = 1 and _left > 0").withColumn("remainingQuantity", F.least("receivedQuantity", "_left"))


def replenishment_proposal(spark, root: str) -> DataFrame:
    """Items at or below their reorder point at a location, with the quantity to order and the vendor; blocked items are left out."""
    records = Landing(spark, root).resolved("master_records")
    of_type = lambda kind: records.where(F.col("recordType") == kind)
    stock = of_type("Item Availability").where("not coalesce(blocked, false)").select(
        env_key().alias("_environment"), norm_id().alias("id"), "bcCompanyId", code("itemNo").alias("itemNumber"), "locationCode",
        code("locationCode").alias("_location"),
        (F.col("availableQuantity") + F.coalesce("qtyOnPurchaseOrder", F.lit(0))).cast(MONEY).alias("projectedQuantity"))
    policies = first_by_id(
        of_type("Stockkeeping Unit").where(code("variantCode") == ""),
        [F.col("bcCompanyId"), code("itemNo").alias("itemNumber"), code("locationCode").alias("_location")],
        ["reorderingPolicy", "reorderPoint", "reorderQuantity", "maximumInventory"])
    vendors = first_by_id(of_type("Item").where(non_blank("number")), [F.col("bcCompanyId"), code("number").alias("itemNumber")], ["vendorNo"])
    quantity = F.when(F.col("reorderingPolicy") == "Fixed Reorder Qty.", F.col("reorderQuantity")).when(
        F.col("reorderingPolicy") == "Maximum Qty.", F.col("maximumInventory") - F.col("projectedQuantity"))
    due = stock.join(policies, ["bcCompanyId", "itemNumber", "_location"]).where("projectedQuantity <= reorderPoint")
    return due.withColumn("orderQuantity", quantity.cast(MONEY)).where("orderQuantity > 0").join(vendors, ["bcCompanyId", "itemNumber"], "left").select(
        "_environment", "id", "bcCompanyId", "itemNumber", "locationCode", "projectedQuantity", "orderQuantity", F.col("vendorNo").alias("vendorNumber"))


# SQL (DuckDB dialect) stating what the jobs above return.

STOCK_AGE_BY_COST_LAYER_SQL = f"""WITH v AS (SELECT * FROM ({current_state_sql("value_entries")}) WHERE inventoriable),
r AS (
  SELECT *, sum(greatest(valuedQuantity, 0)) OVER (
      PARTITION BY bcCompanyId, itemNumber, variantCode, locationCode
      ORDER BY postingDate NULLS FIRST, entryNumber NULLS FIRST, id, coalesce(_environment, '') ROWS UNBOUNDED PRECEDING)
    + sum(least(valuedQuantity, 0)) OVER (PARTITION BY bcCompanyId, itemNumber, variantCode, locationCode) AS left_over
  FROM v WHERE valuedQuantity IS NOT NULL)
SELECT coalesce(_environment, '') AS _environment, id, bcCompanyId, itemNumber, variantCode, locationCode, postingDate AS receivedOn,
  valuedQuantity AS receivedQuantity, least(valuedQuantity, left_over) AS remainingQuantity,
  CAST(coalesce(costAmountActual, 0) + coalesce(costAmountExpected, 0) AS DOUBLE) * CAST(least(valuedQuantity, left_over) AS DOUBLE)
    / CAST(valuedQuantity AS DOUBLE) AS remainingCost,
  date_diff('day', postingDate, (SELECT max(postingDate) FROM v)) AS ageDays
FROM r WHERE valuedQuantity > 0 AND left_over > 0"""

REPLENISHMENT_PROPOSAL_SQL = f"""WITH m AS ({current_state_sql("master_records")}),
policy AS (SELECT * FROM m WHERE recordType = 'Stockkeeping Unit' AND rtrim(variantCode) = '' QUALIFY row_number() OVER (
  PARTITION BY bcCompanyId, rtrim(itemNo), rtrim(locationCode) ORDER BY id, coalesce(_environment, '')) = 1),
item AS (SELECT * FROM m WHERE recordType = 'Item' QUALIFY row_number() OVER (
  PARTITION BY bcCompanyId, rtrim(number) ORDER BY id, coalesce(_environment, '')) = 1)
SELECT * FROM (
  SELECT coalesce(s._environment, '') AS _environment, s.id, s.bcCompanyId, rtrim(s.itemNo) AS itemNumber, s.locationCode,
    s.availableQuantity + coalesce(s.qtyOnPurchaseOrder, 0) AS projectedQuantity,
    CASE p.reorderingPolicy WHEN 'Fixed Reorder Qty.' THEN p.reorderQuantity
      WHEN 'Maximum Qty.' THEN p.maximumInventory - (s.availableQuantity + coalesce(s.qtyOnPurchaseOrder, 0)) END AS orderQuantity,
    i.vendorNo AS vendorNumber
  FROM m s JOIN policy p ON p.bcCompanyId = s.bcCompanyId AND rtrim(p.itemNo) = rtrim(s.itemNo) AND rtrim(p.locationCode) = rtrim(s.locationCode)
  LEFT JOIN item i ON i.bcCompanyId = s.bcCompanyId AND rtrim(i.number) = rtrim(s.itemNo)
  WHERE s.recordType = 'Item Availability' AND NOT coalesce(s.blocked, false)
    AND s.availableQuantity + coalesce(s.qtyOnPurchaseOrder, 0) <= p.reorderPoint)
WHERE orderQuantity > 0"""
