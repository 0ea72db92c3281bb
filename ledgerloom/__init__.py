"""ledgerloom: an ERP ledger warehouse built on Spark DataFrames.

Append-only landing tables hold every version of every source record. The
package resolves the current version of each record, derives document
lifecycle states from the document event feed, attaches reporting
dimensions, and builds ledger, receivables, sales, inventory, data-quality
and load-monitoring reports on top, all as lazily evaluated DataFrames.
"""

__version__ = "0.1.0"
