"""The main reports for one environment, stored together with their control totals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import MONEY, as_date
from ..session import work_path
from ..sources.landing import Landing
from ..sources.loads import write_part
from .inventory import inventory_valuation
from .ledger import trial_balance_frame
from .lifecycle import open_document_aging
from .payables import ap_aging
from .purchases import purchase_analysis
from .receivables import ar_aging
from .sales import sales_analysis


def environment_report_pack(spark, root: str, environment: str = "production", as_of=None, path: str | None = None) -> DataFrame:
    """Make and store the main reports for one environment; return each one's row count and control total.

    Only landing rows of that environment take part (a missing one is the blank one). Reports are kept in a folder
    each under `path`, by environment; a rerun replaces those of its own environment only.
    """
    path = path or work_path(spark, "report_pack")
    day = as_date(as_of)
    # Each report with the column that is added up as its control total.
    reports = {
        "trial_balance": (trial_balance_frame(Landing(spark, root, environment=environment)), "debitAmount"),
        "ar_aging": (ar_aging(spark, root, day, environment), "remainingAmountLcy"),
        "ap_aging": (ap_aging(spark, root, day, environment), "remainingAmountLcy"),
        "sales_analysis": (sales_analysis(spark, root, environment), "lineAmount"),
        "purchase_analysis": (purchase_analysis(spark, root, environment), "lineAmount"),
        "inventory_valuation": (inventory_valuation(spark, root, environment), "costAmountActual"),
        "open_document_aging": (open_document_aging(spark, root, day, environment), "amountExcludingTax"),
    }
    totals = []
    for name, (rows, control) in reports.items():
        kept = write_part(rows.withColumn("environment", F.lit(environment)), f"{path}/{name}", "environment", environment)
        totals.append(kept.agg(F.count(F.lit(1)).alias("rowCount"), F.coalesce(F.sum(control), F.lit(0)).cast(MONEY).alias("controlTotal")).select(
            F.lit(environment).alias("environment"), F.lit(name).alias("reportName"), "rowCount", "controlTotal"))
    return reduce(DataFrame.unionByName, totals)
