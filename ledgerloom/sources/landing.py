"""Reading landing tables, and the warehouse view over one landing root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.columns import env_key
from . import catalog

DEFAULT_LAYOUT = "{root}/{table}.parquet"


def read_landing(spark: SparkSession, root: str, table: str, layout: str = DEFAULT_LAYOUT) -> DataFrame:
    """Scan one landing table with its declared schema, or its files' own if none is declared."""
    reader = spark.read.schema(catalog.schema(table)) if table in catalog.SCHEMA_DDL else spark.read
    return reader.parquet(layout.format(root=root, table=table))


class Landing:
    """All landing tables under one root, with memoised current-state frames.

    Frames are lazy; memoising only shares the logical plan between reports
    built from one object, so Catalyst sees one plan per report.

    With an ``environment``, only its landing rows take part in anything built
    from the object; a missing environment is the blank one.
    """

    def __init__(self, spark: SparkSession, root: str, layout: str = DEFAULT_LAYOUT, environment: str | None = None):
        self.spark = spark
        self.root = root
        self.layout = layout
        self.environment = environment
        self._memo: dict[str, DataFrame] = {}

    def raw(self, table: str) -> DataFrame:
        key = "raw:" + table
        if key not in self._memo:
            rows = read_landing(self.spark, self.root, table, self.layout)
            self._memo[key] = rows if self.environment is None else rows.where(env_key() == self.environment)
        return self._memo[key]

    def memo(self, key: str, build) -> DataFrame:
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def current(self, table: str) -> DataFrame:
        """Current state of a table; sales orders carry their derived lifecycle state."""
        from ..operators import current as cur

        if table == "sales_orders":
            from ..operators import exits

            return self.memo(
                "current:" + table,
                lambda: exits.with_derived_state(
                    cur.resolve_latest(self.raw(table), from_files=True), self.exits(), "salesOrders"
                ),
            )
        return self.memo("current:" + table, lambda: cur.current_state(self.raw(table), from_files=True))

    def resolved(self, table: str) -> DataFrame:
        """Current rows without lifecycle state, for uses that need no exit lookups."""
        from ..operators import current as cur

        return self.memo("resolved:" + table, lambda: cur.resolve_latest(self.raw(table), from_files=True))

    def exits(self) -> DataFrame:
        from ..operators import exits

        return self.memo("exits", lambda: exits.document_exits(self.raw("document_events")))

    def dimension_pivot(self) -> DataFrame:
        from ..operators import dimensions

        return self.memo(
            "pivot", lambda: dimensions.dimension_set_pivot(dimensions.dimension_sets(self.current("dimension_set_entries")))
        )
