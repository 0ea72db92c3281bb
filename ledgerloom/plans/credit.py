"""Sales orders against the credit limit and the balance that held on the day of the order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import MONEY, code, env_key, non_blank, norm_id
from ..operators.current import current_state_sql
from ..sources.landing import Landing
from .receivables import CUSTOMER_HISTORY_SQL, customer_versions


def order_credit_check(spark, root: str) -> DataFrame:
    """Every current sales order with the credit limit in force and the customer's balance at the end of the order's day."""
    lake = Landing(spark, root)
    orders = lake.resolved("sales_orders").select(
        env_key().alias("_environment"), norm_id().alias("id"), "bcCompanyId", "customerNumber", code("customerNumber").alias("_customer"),
        "orderDate", "totalAmountIncludingTax", "currencyCode")
    known = customer_days(customer_versions(lake.raw("customer_master")), lake.resolved("detailed_cust_ledger_entries"), orders)
    checked = orders.join(known, ["bcCompanyId", "_customer", "orderDate"], "left")
    checked = checked.withColumn("balance", F.when(F.col("orderDate").isNotNull(), F.coalesce("balance", F.lit(0))).cast(MONEY))
    local = ~F.coalesce(non_blank("currencyCode"), F.lit(False))
    over = (F.col("creditLimit") > 0) & (F.col("balance") + F.col("totalAmountIncludingTax") > F.col("creditLimit"))
    usable = local & F.col("creditLimit").isNotNull() & F.col("balance").isNotNull() & F.col("totalAmountIncludingTax").isNotNull()
    return checked.select("_environment", "id", "bcCompanyId", "customerNumber", "orderDate", "totalAmountIncludingTax",
                          "limitValidFrom", "creditLimit", "balance", F.when(usable, over).alias("overLimit"))


def customer_days(versions: DataFrame, movements: DataFrame, orders: DataFrame) -> DataFrame:
    """Per customer and day with an order: the credit limit in force and the balance at the end of the day.

    An as-of join without a range join: limits, movements and order days are put into one table with a row per
    customer and day, in which each day takes the last limit known and the sum of all movements so far. However many
    orders and entries a customer has, a task sorts only as many rows as there are days.
    """
    limit = F.struct(F.col("validFrom").alias("limitValidFrom"), "creditLimit")
    # The latest version of a day counts; of several, that with the smallest id.
    rank = F.struct((-F.unix_micros(F.col("validFrom").cast("timestamp"))).alias("age"), "id", "_environment")
    limits = versions.groupBy("bcCompanyId", code("number").alias("_customer"), F.to_date("validFrom").alias("orderDate")).agg(
        F.min_by(limit, rank).alias("limit"))
    moved = movements.groupBy("bcCompanyId", code("customerNumber").alias("_customer"), F.col("postingDate").alias("orderDate")).agg(
        F.sum("amountLcy").alias("moved"))
    asked = orders.select("bcCompanyId", "_customer", "orderDate", F.lit(True).alias("asked")).distinct()
    days = limits.unionByName(moved, allowMissingColumns=True).unionByName(asked, allowMissingColumns=True).where(
        non_blank("_customer") & F.col("orderDate").isNotNull())
    days = days.groupBy("bcCompanyId", "_customer", "orderDate").agg(
        F.max("limit").alias("limit"), F.sum("moved").alias("moved"), F.max("asked").alias("asked"))
    so_far = Window.partitionBy("bcCompanyId", "_customer").orderBy("orderDate").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select("bcCompanyId", "_customer", "orderDate", "asked", F.last("limit", ignorenulls=True).over(so_far).alias("limit"),
                       F.sum("moved").over(so_far).alias("balance")).where("asked").select(
        "bcCompanyId", "_customer", "orderDate", "limit.*", "balance")


# SQL (DuckDB dialect) stating what the job above returns.

ORDER_CREDIT_CHECK_SQL = f"""WITH o AS ({current_state_sql("sales_orders")}),
h AS (SELECT h.*, m.bcCompanyId FROM ({CUSTOMER_HISTORY_SQL}) h JOIN (
  SELECT DISTINCT coalesce(_environment, '') AS _environment, lower(id) AS id, bcCompanyId FROM customer_master) m USING (_environment, id)),
d AS ({current_state_sql("detailed_cust_ledger_entries")}),
l AS (SELECT o._environment, o.id, h.validFrom AS limitValidFrom, h.creditLimit FROM o JOIN h ON h.bcCompanyId = o.bcCompanyId
    AND rtrim(h.number) = rtrim(o.customerNumber) AND rtrim(h.number) <> '' AND h.validFrom < o.orderDate + INTERVAL 1 DAY
  QUALIFY row_number() OVER (PARTITION BY coalesce(o._environment, ''), o.id ORDER BY h.validFrom DESC, h.id, h._environment) = 1),
b AS (SELECT o._environment, o.id, sum(d.amountLcy) AS balance FROM o JOIN d ON d.bcCompanyId = o.bcCompanyId
    AND rtrim(d.customerNumber) = rtrim(o.customerNumber) AND rtrim(d.customerNumber) <> '' AND d.postingDate <= o.orderDate GROUP BY ALL)
SELECT *, CASE WHEN rtrim(coalesce(currencyCode, '')) = '' AND creditLimit IS NOT NULL AND balance IS NOT NULL AND totalAmountIncludingTax IS NOT NULL
  THEN creditLimit > 0 AND balance + totalAmountIncludingTax > creditLimit END AS overLimit FROM (
  SELECT coalesce(o._environment, '') AS _environment, o.id, o.bcCompanyId, o.customerNumber, o.orderDate, o.totalAmountIncludingTax, o.currencyCode,
    l.limitValidFrom, l.creditLimit, CASE WHEN o.orderDate IS NOT NULL THEN coalesce(b.balance, 0) END AS balance
  FROM o LEFT JOIN l ON l.id = o.id AND l._environment IS NOT DISTINCT FROM o._environment
  LEFT JOIN b ON b.id = o.id AND b._environment IS NOT DISTINCT FROM o._environment)"""
