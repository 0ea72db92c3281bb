"""The dimension bridge: dimension sets in long form, their eight-slot pivot,
and attaching the pivot to fact rows without changing their grain.

A dimension set is an integer naming a set of (dimension, value) pairs; a
dimension that is one of the eight global dimensions carries its slot number.
The pivot has fixed slots, so it is a plain conditional aggregate (no
distinct-values pass as ``pivot()`` would need) and is unique per
(dimensionSetId, bcCompanyId): joining it never multiplies fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = range(1, 9)
ATTRIBUTES = (("Code", "dimensionCode"), ("Name", "dimensionName"), ("ValueCode", "dimensionValueCode"), ("ValueName", "dimensionValueName"))

DIMENSION_SET_COLUMNS = (
    "dimensionSetId",
    "bcCompanyId",
    "bcCompanyName",
    "dimensionCode",
    "dimensionName",
    "dimensionValueCode",
    "dimensionValueName",
    "globalDimensionNumber",
    "_environment",
    "id",
)


def pivot_columns() -> list[str]:
    return [f"dimension{n}{suffix}" for n in SLOTS for suffix, _ in ATTRIBUTES]


def value_code_columns() -> list[str]:
    return [f"dimension{n}ValueCode" for n in SLOTS]


def dimension_sets(current_entries: DataFrame) -> DataFrame:
    """Current dimension set entries in long form (active rows only)."""
    return current_entries.where(F.col("_rowState") == "Active").select(*DIMENSION_SET_COLUMNS)


def dimension_set_pivot(sets: DataFrame) -> DataFrame:
    """One row per (dimensionSetId, bcCompanyId) with the eight global slots."""
    aggs = [F.max("bcCompanyName").alias("bcCompanyName")]
    for n in SLOTS:
        in_slot = F.col("globalDimensionNumber") == n
        for suffix, source in ATTRIBUTES:
            aggs.append(F.max(F.when(in_slot, F.col(source))).alias(f"dimension{n}{suffix}"))
    return sets.groupBy("dimensionSetId", "bcCompanyId").agg(*aggs)


# Facts without a dimension set are spread over this many join keys per company.
UNSET_SPREAD = 1024


def with_dimensions(facts: DataFrame, pivot: DataFrame, columns: list[str] | None = None,
                    set_column: str = "dimensionSetId") -> DataFrame:
    """Left-join the pivot on (set, company); set 0 or null gives null dimensions.

    The pivot grows with the data, so no broadcast is forced: adaptive execution
    broadcasts it at run time when its measured size is small, and otherwise
    splits skewed partitions of the hot shared sets. Facts without a set (0 or
    null, often a large share of all rows) would all meet in one partition per
    company; they get a join key spread by a hash of their record id instead,
    and the residual condition keeps them from matching any set.
    """
    wanted = columns or pivot_columns()
    right = pivot.select(
        F.col("dimensionSetId").alias("_pSet"), F.col("bcCompanyId").alias("_pCo"), *wanted
    )
    has_set = facts[set_column].isNotNull() & (facts[set_column] != F.lit(0))
    # Sums without ids are few; their accounts spread them.
    spread_by = [c for c in ("id", "accountNumber") if c in facts.columns][:1]
    spread = F.pmod(F.xxhash64(*spread_by), F.lit(UNSET_SPREAD)) if spread_by else F.lit(0)
    keyed = facts.withColumn("_fSet", F.when(has_set, facts[set_column]).otherwise(-1 - spread))
    cond = (
        (keyed._fSet == right._pSet)
        & (keyed.bcCompanyId == right._pCo)
        & (keyed[set_column] != F.lit(0))
    )
    return keyed.join(right, cond, "left").drop("_fSet", "_pSet", "_pCo")


def dimension_set_pivot_sql(current_entries_sql: str) -> str:
    """SQL (DuckDB dialect) of the eight-slot pivot over current dimension set entries."""
    slots = ",\n  ".join(
        f"max(CASE WHEN globalDimensionNumber = {n} THEN {src} END) AS dimension{n}{suffix}"
        for n in SLOTS for suffix, src in ATTRIBUTES
    )
    return f"""SELECT dimensionSetId, bcCompanyId, max(bcCompanyName) AS bcCompanyName,
  {slots}
FROM ({current_entries_sql}) d WHERE _rowState = 'Active' GROUP BY dimensionSetId, bcCompanyId"""
