"""Current-state resolution over an append-only landing table.

A landing table holds every version of every record. The current state has
one row per (environment key, record id): the version with the latest source
clock (null is oldest), then the latest load time. ``_firstLoadedAt`` keeps the
earliest load of the key. Replays and exact copies of a version change nothing.

The resolution is one shuffle on (environment key, id) followed by a sort
inside each partition: the environment key is materialised as a column first so
both window functions share one partitioning.

Versions that tie on source clock and load time are ordered by their place in
the landing files (file, row index) when the input is a file scan
(``from_files=True``): Parquet scans supply it without reading any other
column, so a report that needs five columns of a wide table reads five
columns. Other input (streaming batches, merged tables) is ordered by a hash
of the whole row. Either way the winner is the same on every rerun.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import env_key, norm_id, row_hash, source_clock

ENV_KEY = "_envKey"


def resolve_latest(landing: DataFrame, order_by_source_clock: bool = True, from_files: bool = False) -> DataFrame:
    """Newest version per (environment key, lower-cased id), plus ``_firstLoadedAt``.

    Input that already carries ``_firstLoadedAt`` (a current table merged with
    new versions) keeps the earliest of those values. With
    ``order_by_source_clock=False`` only the load time orders versions (for
    feeds that carry no source clock and are refreshed in full).
    """
    cols = [c for c in landing.columns if c != "_firstLoadedAt"]
    first = "_firstLoadedAt" if "_firstLoadedAt" in landing.columns else "_loadedAt"
    keyed, order, tie = keyed_versions(landing, order_by_source_clock, from_files)
    by_key = Window.partitionBy(ENV_KEY, "id")
    ranked = keyed.withColumns({
        "_firstLoadedAt": F.min(first).over(by_key),
        "_version": F.row_number().over(by_key.orderBy(*order)),
    }).where(F.col("_version") == 1)
    out = ranked.drop("_version", ENV_KEY, *tie)
    # _firstLoadedAt always comes last, also when the input carried it.
    return out if out.columns[-1] == "_firstLoadedAt" else out.select(*cols, "_firstLoadedAt")


def keyed_versions(landing: DataFrame, order_by_source_clock: bool = True,
                   from_files: bool = False) -> tuple[DataFrame, list[Column], list[str]]:
    """Versions with their record key (``_envKey``, lower-cased ``id``), their order from newest
    to oldest, and the names of the helper columns that the order uses."""
    cols = [c for c in landing.columns if c != "_firstLoadedAt"]
    keyed, tie = _with_tie_break(landing.withColumns({"id": norm_id("id"), ENV_KEY: env_key()}), cols, from_files)
    clock = [source_clock().desc()] if "lastModifiedDateTime" in cols else []
    # Where load time decides, versions of one load follow their source clock.
    order = [*clock, F.col("_loadedAt").desc()] if order_by_source_clock else [F.col("_loadedAt").desc(), *clock]
    return keyed, [*order, *[F.col(c).desc() for c in tie]], tie


def _with_tie_break(keyed: DataFrame, cols: list[str], from_files: bool) -> tuple[DataFrame, list[str]]:
    """Add the last version-order key: the row's place in its file, else a whole-row hash."""
    if from_files:
        place = {"_tieFile": F.xxhash64(F.col("_metadata.file_path")), "_tieRow": F.col("_metadata.row_index")}
        return keyed.withColumns(place), list(place)
    return keyed.withColumn("_tieRow", row_hash(cols)), ["_tieRow"]


def with_active_state(current: DataFrame) -> DataFrame:
    """Record sets that never exit are always Active."""
    return current.withColumns({
        "_rowState": F.lit("Active"),
        "_exitedAt": F.lit(None).cast("timestamp_ntz"),
        "_exitRef": F.lit(None).cast("string"),
    })


def current_state(landing: DataFrame, from_files: bool = False) -> DataFrame:
    """Current rows of a record set without a lifecycle: resolved, state Active."""
    return with_active_state(resolve_latest(landing, from_files=from_files))


def latest_by_load_time(landing: DataFrame, from_files: bool = False) -> DataFrame:
    """Current rows of a fully refreshed feed: the newest load wins."""
    return with_active_state(resolve_latest(landing, order_by_source_clock=False, from_files=from_files))


def current_state_sql(table: str, with_state: bool = True, order_by_source_clock: bool = True) -> str:
    """SQL (DuckDB dialect) stating the current state of a landing table."""
    clock = "coalesce(t.lastModifiedDateTime, TIMESTAMP '1900-01-01') DESC"
    order = f"{clock}, t._loadedAt DESC" if order_by_source_clock else f"t._loadedAt DESC, {clock}"
    state = (
        ", 'Active' AS _rowState, CAST(NULL AS TIMESTAMP) AS _exitedAt, CAST(NULL AS VARCHAR) AS _exitRef"
        if with_state else ""
    )
    return f"""SELECT * EXCLUDE (_rn){state} FROM (
  SELECT t.* REPLACE (lower(t.id) AS id),
    min(t._loadedAt) OVER (PARTITION BY coalesce(t._environment, ''), lower(t.id)) AS _firstLoadedAt,
    row_number() OVER (PARTITION BY coalesce(t._environment, ''), lower(t.id)
                       ORDER BY {order}) AS _rn
  FROM {table} t) WHERE _rn = 1"""


def first_by_id(rows: DataFrame, keys: list[Column], columns: list[str]) -> DataFrame:
    """One row per key: of several records that share it, the one with the smallest id, then environment."""
    return rows.groupBy(*keys).agg(F.min_by(F.struct(*columns), F.struct(norm_id("id"), env_key())).alias("_first")).select(
        *[F.col(c) for c in rows.select(*keys).columns], "_first.*")
