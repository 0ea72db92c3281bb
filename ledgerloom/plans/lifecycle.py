"""Document lifecycle: the document history in one vocabulary, open documents,
their ageing, the open-order backlog and backlog snapshots.

The history maps each document set onto shared column names; the mapping is
data (target <- source, or a typed null) so adding a set is one entry.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import MONEY, as_date, days_between
from ..operators.current import ENV_KEY, keyed_versions
from ..operators.exits import exits_over_time, with_derived_state
from ..operators.dimensions import ATTRIBUTES, SLOTS, with_dimensions
from ..sources.landing import Landing

HISTORY_COLUMNS = (
    ("entitySet", "string"), ("side", "string"), ("documentType", "string"), ("id", "string"),
    ("documentNumber", "string"), ("integrationId", "string"), ("status", "string"), ("partyNumber", "string"),
    ("partyName", "string"), ("currencyCode", "string"), ("orderDate", "date"), ("postingDate", "date"),
    ("documentDate", "date"), ("dueDate", "date"), ("requestedDate", "date"), ("promisedDate", "date"),
    ("locationCode", "string"), ("personCode", "string"), ("externalDocumentNumber", "string"),
    ("amountExcludingTax", MONEY), ("taxAmount", MONEY), ("amountIncludingTax", MONEY),
    ("fullyHandled", "boolean"), ("dimensionSetId", "bigint"), ("bcCompanyId", "string"),
    ("bcCompanyName", "string"), ("_environment", "string"), ("_firstLoadedAt", "timestamp_ntz"),
    ("_lastLoadedAt", "timestamp_ntz"), ("_rowState", "string"), ("_exitedAt", "timestamp_ntz"),
    ("_exitRef", "string"),
)

# Per document set: (table, side, documentType, {target: source}). Targets not
# named keep the column of the same name; ``None`` gives a typed null.
HISTORY_BRANCHES = {
    "salesOrders": (
        "sales_orders", "Sales", "Order",
        {
            "documentNumber": "number",
            "partyNumber": "customerNumber",
            "partyName": "customerName",
            "requestedDate": "requestedDeliveryDate",
            "promisedDate": "promisedDeliveryDate",
            "personCode": "salespersonCode",
            "amountExcludingTax": "totalAmountExcludingTax",
            "taxAmount": "totalTaxAmount",
            "amountIncludingTax": "totalAmountIncludingTax",
            "fullyHandled": "fullyShipped",
            "_lastLoadedAt": "_loadedAt",
        },
    ),
}


def history_branch(current: DataFrame, entity_set: str, side: str, document_type: str, mapping: dict) -> DataFrame:
    fixed = {"entitySet": entity_set, "side": side, "documentType": document_type}
    cols = []
    for name, dtype in HISTORY_COLUMNS:
        if name in fixed:
            cols.append(F.lit(fixed[name]).cast(dtype).alias(name))
            continue
        source = mapping.get(name, name)
        if source is None or source not in current.columns:
            cols.append(F.lit(None).cast(dtype).alias(name))
        else:
            cols.append(F.col(source).cast(dtype).alias(name))
    return current.select(*cols)


def document_history_frame(lake: Landing) -> DataFrame:
    """All open and exited documents of every mapped set, in one vocabulary."""
    frames = [
        history_branch(lake.current(table), entity_set, side, doc_type, mapping)
        for entity_set, (table, side, doc_type, mapping) in HISTORY_BRANCHES.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def document_history(spark, root: str) -> DataFrame:
    return document_history_frame(Landing(spark, root))


def current_sales_orders(spark, root: str) -> DataFrame:
    """Current sales orders with their derived state: Active, Posted, Cancelled or Deleted."""
    return Landing(spark, root).current("sales_orders")


def open_sales_orders(spark, root: str) -> DataFrame:
    return current_sales_orders(spark, root).where(F.col("_rowState") == "Active")


LIFECYCLE_COLUMNS = [
    "entitySet", "side", "documentType", "id", "documentNumber", "bcStatus", "lifecycleState",
    "becameDocumentNumber", "partyNumber", "documentDate", "firstSeenUtc", "exitedUtc", "daysInFlight",
    "bcCompanyId", "_environment",
]


def document_lifecycle(spark, root: str, as_of=None) -> DataFrame:
    """Per document: state, what it became, when first seen and exited, and days in flight."""
    a = as_date(as_of)
    h = document_history(spark, root)
    end = F.coalesce(F.to_date("_exitedAt"), F.lit(a))
    return h.select(
        "entitySet", "side", "documentType", "id", "documentNumber",
        F.col("status").alias("bcStatus"), F.col("_rowState").alias("lifecycleState"),
        F.col("_exitRef").alias("becameDocumentNumber"), "partyNumber", "documentDate",
        F.col("_firstLoadedAt").alias("firstSeenUtc"), F.col("_exitedAt").alias("exitedUtc"),
        days_between(F.col("documentDate"), end).alias("daysInFlight"), "bcCompanyId", "_environment",
    )


AGING_COLUMNS = [
    "entitySet", "side", "documentType", "id", "documentNumber", "status", "partyNumber", "partyName",
    "currencyCode", "amountExcludingTax", "documentDate", "dueDate", "requestedDate", "ageDays", "ageBucket",
    "isOverdue", "locationCode", "personCode", "bcCompanyId", "bcCompanyName",
]


def with_age(documents: DataFrame, as_of: Column) -> DataFrame:
    """Add age in days, age bucket and overdue flag of open documents as of a date."""
    bucket = (
        F.when(F.col("documentDate").isNull(), "Unknown")
        .when(F.col("ageDays") <= 7, "0-7")
        .when(F.col("ageDays") <= 30, "8-30")
        .when(F.col("ageDays") <= 60, "31-60")
        .when(F.col("ageDays") <= 90, "61-90")
        .otherwise("90+")
    )
    overdue = F.when(F.col("dueDate").isNotNull() & (F.col("dueDate") < as_of), 1).otherwise(0)
    return (
        documents.where(F.col("_rowState") == "Active")
        .withColumn("ageDays", days_between(F.col("documentDate"), as_of))
        .withColumn("ageBucket", bucket)
        .withColumn("isOverdue", overdue.cast("int"))
    )


def open_document_aging_frame(history: DataFrame, as_of, more: tuple[str, ...] = ()) -> DataFrame:
    return with_age(history, F.lit(as_date(as_of))).select(*AGING_COLUMNS, *more)


def open_document_aging(spark, root: str, as_of=None, environment: str | None = None) -> DataFrame:
    """Age and overdue flag of every open document as of a date (default today, UTC)."""
    return open_document_aging_frame(document_history_frame(Landing(spark, root, environment=environment)), as_of)


def orders_by_month_end(orders: DataFrame, last: dt.date | None, from_files: bool = False) -> DataFrame:
    """The current version of every order at each month end up to `last`, as known on that day.

    A version is current from its load until a newer version is loaded, so each
    version is repeated only for the month ends it was current at.
    """
    keyed, order, _ = keyed_versions(orders, from_files=from_files)
    newer = Window.partitionBy(ENV_KEY, "id").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    first = F.last_day(F.to_date("_loadedAt"))
    until = F.last_day(F.to_date(F.min("_loadedAt").over(newer)))
    spans = keyed.select(
        "id", "bcCompanyId", "number", "currencyCode", "documentDate", "dueDate", "totalAmountExcludingTax",
        "lastModifiedDateTime", "_environment", first.alias("_first"),
        F.coalesce(F.add_months(F.trunc(until, "month"), -1), F.lit(last).cast("date")).alias("_last"))
    months = F.sequence(F.trunc("_first", "month"), F.trunc("_last", "month"), F.expr("interval 1 month"))
    held = spans.where(F.trunc("_first", "month") <= F.trunc("_last", "month"))
    return held.withColumn("_month", F.explode(months)).withColumn("monthEnd", F.last_day("_month")).drop("_first", "_last", "_month")


def backlog_over_time(spark, root: str) -> DataFrame:
    """Open sales-order backlog at every past month end, by company, currency and age.

    Each month end uses only what had landed by then, versions and events
    alike, so later loads never change an earlier month.
    """
    lake = Landing(spark, root)
    last = lake.raw("sales_orders").agg(F.max("_loadedAt")).first()[0]
    orders = orders_by_month_end(lake.raw("sales_orders"), last and last.date(), from_files=True)
    states = with_derived_state(orders, exits_over_time(lake.raw("document_events"), ["salesOrders"]), "salesOrders", as_of="monthEnd")
    return with_age(states, F.col("monthEnd")).groupBy("monthEnd", "bcCompanyId", "currencyCode", "ageBucket").agg(
        F.count(F.lit(1)).alias("documentCount"), F.sum("totalAmountExcludingTax").cast(MONEY).alias("backlogValue"),
        F.sum("isOverdue").cast("bigint").alias("overdueCount"))


BACKLOG_GROUP = [
    "bcCompanyId", "bcCompanyName", "side", "documentType", "entitySet", "status", "currencyCode",
    "locationCode", "ageBucket",
]


def open_order_backlog(spark, root: str, as_of=None) -> DataFrame:
    """Open documents summed by company, type, status, currency, location and age bucket."""
    aged = open_document_aging(spark, root, as_of)
    return aged.groupBy(*BACKLOG_GROUP).agg(
        F.count(F.lit(1)).alias("documentCount"),
        F.sum("amountExcludingTax").cast(MONEY).alias("backlogValue"),
        F.min("documentDate").alias("oldestDocumentDate"),
        F.sum("isOverdue").cast("bigint").alias("overdueCount"),
    )


def backlog_by_dimension(spark, root: str, as_of=None) -> DataFrame:
    """Open documents per value of each global dimension, such as by department; each document counts once per slot."""
    lake = Landing(spark, root)
    aged = open_document_aging_frame(document_history_frame(lake), as_of, ("dimensionSetId",))
    slots = F.explode(F.array(*[
        F.struct(F.lit(n).alias("dimensionNumber"), *[F.col(f"dimension{n}{part}").alias(f"dimension{part}") for part, _ in ATTRIBUTES])
        for n in SLOTS]))
    rows = with_dimensions(aged, lake.dimension_pivot()).select("*", slots.alias("_slot")).select(*aged.columns, "_slot.*")
    return rows.groupBy("bcCompanyId", "dimensionNumber", "dimensionCode", "dimensionValueCode", "currencyCode", "ageBucket").agg(
        F.max("dimensionName").alias("dimensionName"), F.max("dimensionValueName").alias("dimensionValueName"),
        F.count(F.lit(1)).alias("documentCount"), F.sum("amountExcludingTax").cast(MONEY).alias("backlogValue"),
        F.min("documentDate").alias("oldestDocumentDate"), F.sum("isOverdue").cast("bigint").alias("overdueCount"))


def capture_backlog(aging: DataFrame, captured_on, history_path: str) -> DataFrame:
    """Append one day's ageing rows to the backlog history, partitioned by capture date.

    A rerun for the same day replaces that day's rows, also by none, and never touches other days.
    """
    from ..sources.loads import write_part

    snap = aging.withColumn("capturedOn", F.lit(as_date(captured_on)))
    return write_part(snap, history_path, "capturedOn", as_date(captured_on)).select(*AGING_COLUMNS, "capturedOn")


def capture_backlog_snapshot(spark, root: str, as_of=None, history_path: str | None = None) -> DataFrame:
    """Capture today's open-document ageing into the backlog history and return the captured rows."""
    from ..session import work_path

    path = history_path or work_path(spark, "backlog_history")
    today = as_date(as_of)
    return capture_backlog(open_document_aging(spark, root, today), today, path)
