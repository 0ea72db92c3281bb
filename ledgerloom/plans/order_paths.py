"""The way of sales orders through their events, and orders whose posting event was lost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import MONEY, code, env_key, non_blank, norm_id
from ..operators.current import current_state_sql
from ..sources.landing import Landing

POSTING_EVENTS = ["salesShipmentPosted", "salesInvoicePosted", "salesCreditMemoPosted", "salesReturnReceiptPosted"]
ORDER = ["bcCompanyId", "_environment", "orderNumber"]


def order_paths(spark, root: str) -> DataFrame:
    """Per company, the event sequences that sales orders go through: orders per path, and the mean hours each step takes."""
    lake = Landing(spark, root)
    orders = lake.resolved("sales_orders").where(non_blank("number")).select(
        "bcCompanyId", env_key().alias("_environment"), code("number").alias("orderNumber")).distinct()
    named = F.array(code("sourceDocumentNumber"), F.when(F.col("documentType") == "Order", code("documentNumber")))
    events = lake.resolved("document_events").where("eventType like 'sales%'").select(
        "bcCompanyId", env_key().alias("_environment"), F.explode(F.array_distinct(named)).alias("orderNumber"),
        F.struct("sequence", "occurredAt", norm_id().alias("id"), "eventType").alias("event"))
    # An order has a handful of events. Those of other documents go before they are gathered.
    taken = events.join(orders, ORDER, "left_semi").groupBy(*ORDER).agg(F.array_sort(F.collect_list("event")).alias("events"))
    paths = orders.join(taken, ORDER, "left").select(
        "bcCompanyId", "events", F.coalesce(F.array_join("events.eventType", " > "), F.lit("")).alias("path"))
    steps = paths.select("bcCompanyId", "path", "events", F.posexplode_outer("events").alias("at", "event"))
    before = F.try_element_at("events", F.when(F.col("at") > 0, F.col("at")).cast("int"))
    hours = (F.unix_micros(F.col("event.occurredAt").cast("timestamp")) - F.unix_micros(before["occurredAt"].cast("timestamp"))) / 3.6e9
    return steps.groupBy("bcCompanyId", "path", F.coalesce(F.col("at") + 1, F.lit(0)).alias("step"), F.col("event.eventType").alias("eventType")).agg(
        F.count(F.lit(1)).alias("orderCount"), F.avg(hours).alias("meanHours"))


def lost_order_exits(spark, root: str) -> DataFrame:
    """Orders that look open though they were invoiced, because no posting event of theirs ever landed."""
    lake = Landing(spark, root)
    number = lambda column: code(column).alias("orderNumber")
    orders = lake.current("sales_orders").where((F.col("_rowState") == "Active") & non_blank("number")).select(
        "bcCompanyId", env_key().alias("_environment"), number("number"), norm_id().alias("id"))
    invoices = lake.resolved("posted_sales_invoices").where(non_blank("orderNumber")).groupBy(
        "bcCompanyId", env_key().alias("_environment"), number("orderNumber")).agg(
        F.count(F.lit(1)).alias("invoiceCount"), F.min("postingDate").alias("firstInvoicedOn"), F.max("postingDate").alias("lastInvoicedOn"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("invoicedAmount"))
    posted = lake.raw("document_events").where(F.col("eventType").isin(POSTING_EVENTS)).select(
        "bcCompanyId", env_key().alias("_environment"), number("sourceDocumentNumber"))
    return orders.join(invoices, ORDER).join(posted, ORDER, "left_anti").select(
        "_environment", "id", "bcCompanyId", "orderNumber", "invoiceCount", "firstInvoicedOn", "lastInvoicedOn", "invoicedAmount")


# SQL (DuckDB dialect) stating what the first job above returns.

ORDER_PATHS_SQL = f"""WITH o AS (SELECT DISTINCT bcCompanyId, coalesce(_environment, '') AS env, rtrim(number) AS num
  FROM ({current_state_sql("sales_orders")}) WHERE rtrim(number) <> ''),
e AS (SELECT o.*, v.id, v.eventType, v.occurredAt, row_number() OVER w AS step,
    date_diff('microsecond', lag(v.occurredAt) OVER w, v.occurredAt) / 3.6e9 AS hours
  FROM o LEFT JOIN ({current_state_sql("document_events")}) v ON v.bcCompanyId = o.bcCompanyId AND coalesce(v._environment, '') = o.env
    AND v.eventType LIKE 'sales%' AND (rtrim(v.sourceDocumentNumber) = o.num OR v.documentType = 'Order' AND rtrim(v.documentNumber) = o.num)
  WINDOW w AS (PARTITION BY o.bcCompanyId, o.env, o.num ORDER BY v.sequence, v.occurredAt, v.id)),
p AS (SELECT *, coalesce(string_agg(eventType, ' > ' ORDER BY step) OVER (PARTITION BY bcCompanyId, env, num), '') AS path FROM e)
SELECT bcCompanyId, path, CASE WHEN id IS NULL THEN 0 ELSE step END AS step, eventType, count(*) AS orderCount, avg(hours) AS meanHours
FROM p GROUP BY ALL"""
