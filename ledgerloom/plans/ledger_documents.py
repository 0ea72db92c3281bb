"""Posted subledger documents in one vocabulary, and the load-time-only current
state of a fully refreshed application feed.

Each subledger branch maps its columns onto shared names (target <- source,
``None`` for a typed null); the mapping is data, so another party type is one
more entry. Customer payments carry no due date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.current import current_state_sql, latest_by_load_time as load_time_state
from ..sources.landing import Landing
from .tables import CURRENT_SQL

LEDGER_DOCUMENT_COLUMNS = (
    ("partyType", "string"), ("documentType", "string"), ("documentNumber", "string"),
    ("externalDocumentNumber", "string"), ("partyNumber", "string"), ("partyName", "string"),
    ("postingDate", "date"), ("documentDate", "date"), ("dueDate", "date"), ("currencyCode", "string"),
    ("amount", "decimal(38,20)"), ("amountLcy", "decimal(38,20)"), ("remainingAmount", "decimal(38,20)"),
    ("open", "boolean"), ("entryNumber", "bigint"), ("dimensionSetId", "bigint"), ("bcCompanyId", "string"),
    ("bcCompanyName", "string"), ("_environment", "string"), ("id", "string"),
)

# Per branch: (table, party type, {target: source}).
LEDGER_BRANCHES = (
    ("cust_ledger_entries", "Customer", {"partyNumber": "customerNumber", "partyName": "customerName"}),
    ("vendor_ledger_entries", "Vendor", {"partyNumber": "vendorNumber", "partyName": "vendorName"}),
)


def ledger_branch(current: DataFrame, party_type: str, mapping: dict) -> DataFrame:
    cols = []
    for name, dtype in LEDGER_DOCUMENT_COLUMNS:
        if name == "partyType":
            cols.append(F.lit(party_type).alias(name))
        elif name == "dueDate":
            due = F.col("dueDate") if party_type == "Vendor" else F.when(F.col("documentType") != "Payment", F.col("dueDate"))
            cols.append(due.cast(dtype).alias(name))
        else:
            source = mapping.get(name, name)
            cols.append((F.col(source) if source in current.columns else F.lit(None)).cast(dtype).alias(name))
    return current.where(F.coalesce(F.rtrim("documentType"), F.lit("")) != "").select(*cols)


def ledger_documents(spark, root: str) -> DataFrame:
    """Posted ledger documents of every party type present, in one vocabulary."""
    lake = Landing(spark, root)
    frames = [ledger_branch(lake.current(t), party, m) for t, party, m in LEDGER_BRANCHES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def latest_by_load_time(spark, root: str, table: str = "detailed_cust_ledger_entries") -> DataFrame:
    """Current state of a feed refreshed in full: the newest load of each record wins,
    whatever its source clock says (here the detailed ledger's application feed)."""
    return load_time_state(Landing(spark, root).raw(table), from_files=True)


# SQL (DuckDB dialect) stating what the jobs above return.
LEDGER_DOCUMENTS_SQL = f"""SELECT 'Customer' AS partyType, documentType, documentNumber, externalDocumentNumber,
  customerNumber AS partyNumber, customerName AS partyName, postingDate, documentDate,
  CASE WHEN documentType <> 'Payment' THEN dueDate END AS dueDate, currencyCode, amount, amountLcy,
  remainingAmount, open, entryNumber, dimensionSetId, bcCompanyId, bcCompanyName, _environment, id
FROM ({CURRENT_SQL["cust_ledger_entries"]}) e WHERE coalesce(rtrim(documentType), '') <> ''
UNION ALL SELECT 'Vendor', documentType, documentNumber, externalDocumentNumber, vendorNumber, vendorName, postingDate, documentDate,
  dueDate, currencyCode, amount, amountLcy, remainingAmount, open, entryNumber, dimensionSetId, bcCompanyId, bcCompanyName, _environment, id
FROM ({current_state_sql("vendor_ledger_entries")}) v WHERE coalesce(rtrim(documentType), '') <> ''"""

LATEST_BY_LOAD_TIME_SQL = current_state_sql("detailed_cust_ledger_entries", order_by_source_clock=False)
