"""Runs of present sequence numbers (islands) and the gaps between them.

The event feed numbers events without gaps per company and environment, so
a gap means lost events. One company can hold most events, so a window over
the whole company would sort its history in one task. Instead sequences are
cut into fixed-width ranges; islands are found inside each range in
parallel, and only the few islands per key are merged in a second window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGE_WIDTH = 1 << 16
KEYS = ["bcCompanyId", "_environment"]


def islands(sequences: DataFrame, width: int = RANGE_WIDTH) -> DataFrame:
    """(bcCompanyId, _environment, sequence) -> maximal runs (lo, hi); repeats count once."""
    distinct = sequences.select(*KEYS, "sequence").where(F.col("sequence").isNotNull()).distinct()
    ranged = distinct.withColumn("_range", F.floor(F.col("sequence") / width))
    w = Window.partitionBy(*KEYS, "_range").orderBy("sequence")
    runs = ranged.withColumn("_run", F.col("sequence") - F.row_number().over(w))
    local = runs.groupBy(*KEYS, "_range", "_run").agg(F.min("sequence").alias("lo"), F.max("sequence").alias("hi"))
    return merge_islands(local.select(*KEYS, "lo", "hi"))


def merge_islands(parts: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent runs per key into maximal runs."""
    w = Window.partitionBy(*KEYS).orderBy("lo", "hi")
    reach = F.max("hi").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.withColumn("_new", F.when(reach.isNull() | (F.col("lo") > reach + 1), 1).otherwise(0))
    grouped = starts.withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return grouped.groupBy(*KEYS, "_island").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).drop("_island")


def gaps_between(runs: DataFrame) -> DataFrame:
    """One row per gap between consecutive runs of a key."""
    w = Window.partitionBy(*KEYS).orderBy("lo")
    prev = F.lag("hi").over(w)
    with_prev = runs.withColumn("_prev", prev).where(F.col("_prev").isNotNull() & (F.col("lo") - F.col("_prev") > 1))
    return with_prev.select(
        *KEYS,
        (F.col("_prev") + 1).cast("bigint").alias("gapFrom"),
        (F.col("lo") - 1).cast("bigint").alias("gapTo"),
        (F.col("lo") - F.col("_prev") - 1).cast("bigint").alias("missingCount"),
    )


def sequence_gaps(events: DataFrame) -> DataFrame:
    """Lost events: gaps in the sequence numbering per company and environment key."""
    keyed = events.select("bcCompanyId", F.coalesce(F.col("_environment"), F.lit("")).alias("_environment"), "sequence")
    return gaps_between(islands(keyed))
