"""Different customers over any span of months, from one stored summary per month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import code, month_start, non_blank
from ..session import stored
from ..sources.landing import Landing

# Sketches of 2^14 registers are right to 0.8 %, and take at most 16 KB a month.
SKETCH_SIZE = 14


def distinct_customers_over_months(spark, root: str) -> DataFrame:
    """Estimated number of different customers invoiced in every span of whole months of each company."""
    return customers_in_spans(monthly_customers(Landing(spark, root).resolved("posted_sales_invoices")))


def monthly_customers(invoices: DataFrame, path: str | None = None) -> DataFrame:
    """Store one sketch of customers per company and month. Sketches merge, so a month is never read again for a longer span."""
    counted = invoices.where(non_blank("sellToCustomerNumber") & F.col("postingDate").isNotNull())
    return stored(counted.groupBy("bcCompanyId", month_start("postingDate").alias("month")).agg(
        F.hll_sketch_agg(code("sellToCustomerNumber"), F.lit(SKETCH_SIZE)).alias("customers")), "monthly_customers", path)


def customers_in_spans(months: DataFrame) -> DataFrame:
    """(company, firstMonth, lastMonth, customerCount) for all spans between a company's first and last month.

    The sketches of spans with one first month are running unions, month after month.
    """
    calendar = months.groupBy("bcCompanyId").agg(F.min("month").alias("start"), F.max("month").alias("end")).select(
        "bcCompanyId", "start", F.explode(F.expr("sequence(start, end, interval 1 month)")).alias("month"))
    spans = calendar.join(months, ["bcCompanyId", "month"], "left").withColumn("firstMonth", F.explode(F.expr("sequence(start, month, interval 1 month)")))
    so_far = Window.partitionBy("bcCompanyId", "firstMonth").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = spans.withColumn("merged", F.hll_union_agg("customers").over(so_far))
    return merged.select("bcCompanyId", "firstMonth", F.col("month").alias("lastMonth"),
                         F.coalesce(F.hll_sketch_estimate("merged"), F.lit(0)).cast("bigint").alias("customerCount"))
