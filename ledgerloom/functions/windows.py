"""Running totals that stay spread out when one group is hot.

A running sum over one partition key sorts that key's whole history in one
task. When a single key (a counter-sales customer, a busy account) holds a
large share of all rows, that task becomes the job. ``running_sum`` splits each
key's ordered history into chunks whose order agrees with the sort order,
sums inside each chunk in parallel, and adds the total of all earlier chunks,
which is a running sum over the small table of chunk totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sum(df: DataFrame, partition: list[str], order: list[str], value: str, out: str, chunk: list[Column]) -> DataFrame:
    """Add ``out`` = SUM(value) over partition ordered by ``order``, ROWS up to the current row."""
    return running_sums(df, partition, order, {out: (value, [])}, chunk)


def running_sums(df: DataFrame, partition: list[str], order: list[str], sums: dict[str, tuple[str, list[str]]], chunk: list[Column]) -> DataFrame:
    """Add several running sums over one order: each ``out: (value, within)`` sums per ``partition`` and the columns ``within``.

    All of them share one table of chunk totals, so the input is read twice
    however many there are.

    ``chunk`` are expressions that are non-decreasing along ``order`` within a
    partition (for example the first order column, then a coarse bucket of the
    next one). Nulls add nothing; a result is null only while every value so
    far is null, as with SQL's SUM.
    """
    names = [f"_chunk{i}" for i in range(len(chunk))]
    staged = df.select("*", *[c.alias(n) for c, n in zip(chunk, names)])
    first_nulls = lambda columns: [F.col(c).asc_nulls_first() for c in columns]
    finest = [*partition, *dict.fromkeys(c for _, within in sums.values() for c in within), *names]
    totals = staged.groupBy(*finest).agg(*[F.sum(value).alias(f"_total_{out}") for out, (value, _) in sums.items()])
    local, offsets = {}, []
    for out, (value, within) in sums.items():
        inner = Window.partitionBy(*partition, *within, *names)
        local[f"_local_{out}"] = F.sum(value).over(inner.orderBy(*first_nulls(order)).rowsBetween(Window.unboundedPreceding, Window.currentRow))
        # Up to and including this chunk, less the chunk itself: other columns may split it into several totals.
        so_far, total = Window.partitionBy(*partition, *within).orderBy(*first_nulls(names)), F.col(f"_total_{out}")
        earlier = F.count(total).over(so_far) > F.count(total).over(inner)
        offsets.append(F.when(earlier, F.sum(total).over(so_far) - F.coalesce(F.sum(total).over(inner), F.lit(0))).alias(f"_offset_{out}"))
    before = totals.select(*[F.col(k).alias(f"_o{i}") for i, k in enumerate(finest)], *offsets)
    joined = staged.withColumns(local).join(before, [F.col(k).eqNullSafe(F.col(f"_o{i}")) for i, k in enumerate(finest)])
    return joined.select(*df.columns, *[
        F.when(F.col(f"_local_{out}").isNotNull() | F.col(f"_offset_{out}").isNotNull(),
               F.coalesce(f"_local_{out}", F.lit(0)) + F.coalesce(f"_offset_{out}", F.lit(0))).cast(df.schema[value].dataType).alias(out)
        for out, (value, _) in sums.items()])
