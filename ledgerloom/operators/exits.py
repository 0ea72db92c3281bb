"""Document exits derived from the document event feed.

Open documents (orders, quotes, invoices in progress, ...) leave the source
by being posted, cancelled or deleted; the source announces this only as
events. Each exit rule maps an event to an exit of one document set, matched
either by the document's record id or by its number. The rules are data: one
scan of the event feed joins the small rule table (broadcast, its size is
fixed by the rules below), and one shuffle keeps the newest exit per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from ..functions.columns import NULL_CLOCK, code, env_key, non_blank

# Document sets and the documentType their events carry.
SALES_SETS = (
    ("salesQuotes", "Quote"),
    ("salesOrders", "Order"),
    ("salesInvoices", "Invoice"),
    ("salesCreditMemos", "Credit Memo"),
    ("salesBlanketOrders", "Blanket Order"),
    ("salesReturnOrders", "Return Order"),
)
PURCHASE_SETS = (
    ("purchaseQuotes", "Quote"),
    ("purchaseOrders", "Order"),
    ("purchaseInvoices", "Invoice"),
    ("purchaseCreditMemos", "Credit Memo"),
    ("purchaseBlanketOrders", "Blanket Order"),
    ("purchaseReturnOrders", "Return Order"),
)
# Posting events whose sourceDocumentNumber names the document that was posted.
SALES_POSTING_EVENTS = ("salesShipmentPosted", "salesInvoicePosted", "salesCreditMemoPosted", "salesReturnReceiptPosted")
PURCHASE_POSTING_EVENTS = (
    "purchaseReceiptPosted",
    "purchaseInvoicePosted",
    "purchaseCreditMemoPosted",
    "purchaseReturnShipmentPosted",
)
TRANSFER_POSTING_EVENTS = ("transferShipmentPosted", "transferReceiptPosted")


def _family(sets, deleted_event, cancelled_event, posting_events):
    rules = []
    for entity_set, doc_type in sets:
        rules.append((entity_set, deleted_event, doc_type, "delete"))
        if cancelled_event:
            rules.append((entity_set, cancelled_event, doc_type, "cancel"))
        for event in posting_events:
            rules.append((entity_set, event, None, "post"))
    return rules


def exit_rules() -> list[tuple[str, str, str | None, str]]:
    """(entitySet, eventType, documentType or None for any, rule kind)."""
    rules = _family(SALES_SETS, "salesDocumentDeleted", "salesDocumentCancelled", SALES_POSTING_EVENTS)
    rules += _family(PURCHASE_SETS, "purchaseDocumentDeleted", "purchaseDocumentCancelled", PURCHASE_POSTING_EVENTS)
    rules += _family((("transferOrders", "Transfer Order"),), "transferOrderDeleted", None, TRANSFER_POSTING_EVENTS)
    rules += _family((("warehouseShipments", "Warehouse Shipment"),), "warehouseShipmentDeleted", None, ())
    rules += _family((("warehouseReceipts", "Warehouse Receipt"),), "warehouseReceiptDeleted", None, ())
    return rules


SALES_ENTITY_SETS = tuple(s for s, _ in SALES_SETS)

EXIT_COLUMNS = (
    "entitySet",
    "bcCompanyId",
    "_environment",
    "matchKind",
    "matchId",
    "matchNumber",
    "rowState",
    "exitRef",
    "exitedAt",
    "sequence",
)


def _sql_text(value: str | None) -> str:
    return "NULL" if value is None else "'" + value.replace("'", "''") + "'"


def _rule_frame(spark: SparkSession, entity_sets=None) -> DataFrame:
    """The rule table as a VALUES relation: one local table, parsed in a single call."""
    rules = [r for r in exit_rules() if entity_sets is None or r[0] in entity_sets]
    rows = ", ".join("(" + ", ".join(_sql_text(v) for v in rule) + ")" for rule in rules)
    return spark.sql(f"SELECT * FROM VALUES {rows} AS rules(ruleSet, ruleEvent, ruleDocType, ruleKind)")


def exit_candidates(events: DataFrame, entity_sets=None, more: tuple[str, ...] = ()) -> DataFrame:
    """Every (event, rule) pair that yields an exit, before keeping the newest; `more` event columns stay."""
    rules = F.broadcast(_rule_frame(events.sparkSession, entity_sets))
    ev = events.select(
        "bcCompanyId",
        env_key().alias("_environment"),
        "sequence",
        "eventType",
        "occurredAt",
        "documentType",
        "documentNumber",
        "documentId",
        "sourceDocumentNumber",
        *more,
    )
    joined = ev.join(
        rules,
        (ev.eventType == rules.ruleEvent)
        & (rules.ruleDocType.isNull() | (ev.documentType == rules.ruleDocType)),
        "inner",
    )
    kind = F.col("ruleKind")
    by_id = (kind == "delete") & F.col("documentId").isNotNull()
    match_kind = F.when(by_id, "id").otherwise("number")
    match_number = (
        F.when(kind == "post", code("sourceDocumentNumber"))
        .when(by_id, F.lit(None))
        .otherwise(code("documentNumber"))
    )
    valid = (
        F.when(kind == "post", non_blank("sourceDocumentNumber"))
        .when(by_id, F.lit(True))
        .otherwise(non_blank("documentNumber"))
    )
    row_state = F.when(kind == "delete", "Deleted").when(kind == "cancel", "Cancelled").otherwise("Posted")
    exit_ref = F.when(kind == "delete", F.lit(None).cast("string")).otherwise(F.col("documentNumber"))
    return joined.where(valid).select(
        F.col("ruleSet").alias("entitySet"),
        "bcCompanyId",
        "_environment",
        match_kind.alias("matchKind"),
        F.when(by_id, F.lower("documentId")).alias("matchId"),
        match_number.cast("string").alias("matchNumber"),
        row_state.alias("rowState"),
        exit_ref.alias("exitRef"),
        F.col("occurredAt").alias("exitedAt"),
        "sequence",
        *more,
    )


def _newest_first() -> WindowSpec:
    key = ["entitySet", "bcCompanyId", "_environment", "matchKind", "matchId", "matchNumber"]
    return Window.partitionBy(*key).orderBy(
        F.col("sequence").desc(), F.col("exitedAt").desc(), F.col("rowState"), F.col("exitRef")
    )


def exits_over_time(events: DataFrame, entity_sets=None) -> DataFrame:
    """Every exit with the span in which it was the newest one known: from ``knownFrom`` until before
    ``knownUntil`` (null: still), in load time."""
    better = _newest_first().rowsBetween(Window.unboundedPreceding, -1)
    spans = exit_candidates(events, entity_sets, ("_loadedAt",)).select(
        *EXIT_COLUMNS, F.col("_loadedAt").alias("knownFrom"), F.min("_loadedAt").over(better).alias("knownUntil"))
    return spans.where(F.col("knownUntil").isNull() | (F.col("knownUntil") > F.col("knownFrom")))


def newest_exit(candidates: DataFrame) -> DataFrame:
    """Keep the exit with the highest sequence per (set, company, environment, kind, key)."""
    w = _newest_first()
    return candidates.withColumn("_n", F.row_number().over(w)).where("_n = 1").select(*EXIT_COLUMNS)


def document_exits(events: DataFrame, entity_sets=None) -> DataFrame:
    """Newest Posted, Cancelled or Deleted exit per document key, all document sets."""
    return newest_exit(exit_candidates(events, entity_sets))


def sales_document_exits(events: DataFrame) -> DataFrame:
    return document_exits(events, SALES_ENTITY_SETS)


def other_document_exits(events: DataFrame) -> DataFrame:
    sets = {r[0] for r in exit_rules()} - set(SALES_ENTITY_SETS)
    return document_exits(events, sets)


def with_derived_state(resolved: DataFrame, exits: DataFrame, entity_set: str, as_of: str | None = None) -> DataFrame:
    """Attach ``_rowState``, ``_exitedAt`` and ``_exitRef`` to resolved documents.

    The by-id and by-number exits are looked up separately (each key holds at
    most one exit, so neither join multiplies rows). A by-number Posted exit is
    ignored when the document changed after it (a partly posted order stays
    open). Of the remaining two, the higher sequence wins; a tie goes to the
    by-id exit.

    With ``as_of``, a date column of the documents, each row gets its state as
    known at the end of that day, and ``exits`` comes from `exits_over_time`.
    """
    cols = resolved.columns

    def span(prefix: str) -> list[Column]:
        return [] if as_of is None else [F.to_date(c).alias(prefix + c) for c in ("knownFrom", "knownUntil")]

    def known(prefix: str) -> Column:
        if as_of is None:
            return F.lit(True)
        until = F.col(prefix + "knownUntil")
        return (F.col(prefix + "knownFrom") <= F.col(as_of)) & (until.isNull() | (until > F.col(as_of)))

    # matchKind is part of the newest-exit window key, so each filter below
    # reaches the event scan: each lookup shuffles only its own kind of exit.
    mine = exits.where(F.col("entitySet") == entity_set)
    by_id = mine.where(F.col("matchKind") == "id").select(
        F.col("bcCompanyId").alias("_iCo"),
        F.col("_environment").alias("_iEnv"),
        F.col("matchId").alias("_iKey"),
        F.col("rowState").alias("_iState"),
        F.col("exitedAt").alias("_iAt"),
        F.col("exitRef").alias("_iRef"),
        F.col("sequence").alias("_iSeq"),
        *span("_i_"),
    )
    by_number = mine.where(F.col("matchKind") == "number").select(
        F.col("bcCompanyId").alias("_nCo"),
        F.col("_environment").alias("_nEnv"),
        F.col("matchNumber").alias("_nKey"),
        F.col("rowState").alias("_nState"),
        F.col("exitedAt").alias("_nAt"),
        F.col("exitRef").alias("_nRef"),
        F.col("sequence").alias("_nSeq"),
        *span("_n_"),
    )
    docs = resolved.withColumn("_dEnv", env_key()).withColumn("_dNum", code("number"))
    clock = F.coalesce(F.col("lastModifiedDateTime"), F.lit(NULL_CLOCK).cast("timestamp_ntz"))
    joined = docs.join(
        by_id,
        (docs.bcCompanyId == by_id._iCo) & (docs._dEnv == by_id._iEnv) & (docs.id == by_id._iKey) & known("_i_"),
        "left",
    ).join(
        by_number,
        (F.col("bcCompanyId") == by_number._nCo)
        & (F.col("_dEnv") == by_number._nEnv)
        & (F.col("_dNum") == by_number._nKey)
        & ~((by_number._nState == "Posted") & (clock > by_number._nAt))
        & known("_n_"),
        "left",
    )
    id_wins = F.col("_iSeq").isNotNull() & (F.col("_iSeq") >= F.coalesce(F.col("_nSeq"), F.lit(-1)))
    num_wins = ~id_wins & F.col("_nSeq").isNotNull()
    return joined.select(
        *cols,
        F.when(id_wins, F.col("_iState")).when(num_wins, F.col("_nState")).otherwise("Active").alias("_rowState"),
        F.when(id_wins, F.col("_iAt")).when(num_wins, F.col("_nAt")).alias("_exitedAt"),
        F.when(id_wins, F.col("_iRef")).when(num_wins, F.col("_nRef")).alias("_exitRef"),
    )
