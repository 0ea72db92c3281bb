"""Current-state jobs, one per landing table: (spark, root) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..operators import exits
from ..operators.current import current_state_sql
from ..operators.dimensions import dimension_set_pivot_sql
from ..sources.catalog import LANDING_TABLES
from ..session import stored
from ..sources.landing import Landing


def _current(table: str):
    def job(spark, root: str, path: str | None = None) -> DataFrame:
        return stored(Landing(spark, root).current(table), f"current_{table}", path)

    job.__name__ = f"current_{table}"
    job.__doc__ = f"Current state of {table}: one row per (environment key, lower-cased id), written anew by each run."
    return job


current_gl_entries = _current("gl_entries")
current_gl_accounts = _current("gl_accounts")
current_fiscal_periods = _current("fiscal_periods")
current_dimension_set_entries = _current("dimension_set_entries")
current_customers = _current("customer_master")
current_cust_ledger_entries = _current("cust_ledger_entries")
current_detailed_cust_ledger_entries = _current("detailed_cust_ledger_entries")
current_posted_sales_invoices = _current("posted_sales_invoices")
current_posted_sales_invoice_lines = _current("posted_sales_invoice_lines")
current_value_entries = _current("value_entries")
current_document_events = _current("document_events")


def sales_document_exits(spark, root: str) -> DataFrame:
    """Newest Posted, Cancelled or Deleted exit per sales document key."""
    return exits.sales_document_exits(Landing(spark, root).raw("document_events"))


def other_document_exits(spark, root: str) -> DataFrame:
    """Exits of purchase, transfer and warehouse documents."""
    return exits.other_document_exits(Landing(spark, root).raw("document_events"))


def dimension_sets(spark, root: str) -> DataFrame:
    from ..operators.dimensions import dimension_sets as long_form

    return long_form(Landing(spark, root).current("dimension_set_entries"))


def dimension_set_pivot(spark, root: str) -> DataFrame:
    return Landing(spark, root).dimension_pivot()


def event_sequence_gaps(spark, root: str) -> DataFrame:
    """Lost document events: gaps in the sequence numbering per company and environment."""
    from ..operators.gaps import sequence_gaps

    return sequence_gaps(Landing(spark, root).raw("document_events"))


# SQL (DuckDB dialect) stating what the jobs above return, over views named
# after the landing tables.

CURRENT_SQL = {t: current_state_sql(t) for t in LANDING_TABLES}
DIMENSION_SETS_SQL = (
    "SELECT dimensionSetId, bcCompanyId, bcCompanyName, dimensionCode, dimensionName, dimensionValueCode, "
    "dimensionValueName, globalDimensionNumber, _environment, id FROM (" + CURRENT_SQL["dimension_set_entries"]
    + ") d WHERE _rowState = 'Active'"
)
DIMENSION_SET_PIVOT_SQL = dimension_set_pivot_sql(CURRENT_SQL["dimension_set_entries"])
EVENT_SEQUENCE_GAPS_SQL = """SELECT bcCompanyId, _environment, prev + 1 AS gapFrom, sequence - 1 AS gapTo,
  sequence - prev - 1 AS missingCount FROM (
  SELECT bcCompanyId, _environment, sequence,
    lag(sequence) OVER (PARTITION BY bcCompanyId, _environment ORDER BY sequence) AS prev
  FROM (SELECT DISTINCT bcCompanyId, coalesce(_environment, '') AS _environment, sequence
        FROM document_events WHERE sequence IS NOT NULL)) WHERE sequence - prev > 1"""
CURRENT_GL_ENTRIES_SQL = CURRENT_SQL["gl_entries"]
CURRENT_GL_ACCOUNTS_SQL = CURRENT_SQL["gl_accounts"]
CURRENT_FISCAL_PERIODS_SQL = CURRENT_SQL["fiscal_periods"]
CURRENT_DIMENSION_SET_ENTRIES_SQL = CURRENT_SQL["dimension_set_entries"]
CURRENT_CUSTOMERS_SQL = CURRENT_SQL["customer_master"]
CURRENT_CUST_LEDGER_ENTRIES_SQL = CURRENT_SQL["cust_ledger_entries"]
CURRENT_DETAILED_CUST_LEDGER_ENTRIES_SQL = CURRENT_SQL["detailed_cust_ledger_entries"]
CURRENT_POSTED_SALES_INVOICES_SQL = CURRENT_SQL["posted_sales_invoices"]
CURRENT_POSTED_SALES_INVOICE_LINES_SQL = CURRENT_SQL["posted_sales_invoice_lines"]
CURRENT_VALUE_ENTRIES_SQL = CURRENT_SQL["value_entries"]
