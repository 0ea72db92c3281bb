"""Load operators of the landing zone: append a batch, pull increments past a
stored mark, a bounded first load, undoing a run, and compaction.

Landing tables are insert-only. Every writer here writes new files (or new
partitions) and never edits rows in place; readers see a write only once its
job has committed.
"""

from __future__ import annotations

import datetime as dt
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.types import StringType, StructField, StructType

from ..functions.columns import as_date, env_key
from ..operators.current import current_state_sql, resolve_latest
from ..session import stored, work_path
from . import catalog
from .landing import Landing


# Landing tables have a folder for each load, named by its run number; the first load of a feed has one, too.
LOAD = "load"
CURSOR_TYPES = {"lastModifiedDateTime": "timestamp_ntz", "sequence": "bigint"}


def write_part(df: DataFrame, path: str, column: str, value) -> DataFrame:
    """Replace the part of a table whose `column` has one value, and return what it holds then.

    An empty part is written too, so it replaces earlier rows like any other.
    A blank value's folder has the name that Spark gives to missing values.
    Other parts and the session's settings stay as they are.
    """
    kept = df.drop(column)
    part = f"{path}/{column}={quote(str(value), safe='-_.~ ') or '__HIVE_DEFAULT_PARTITION__'}"
    kept.write.mode("overwrite").parquet(part)
    return df.sparkSession.read.schema(kept.schema).parquet(part).withColumn(column, F.lit(value)).select(*df.columns)


def read_runs(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A landing table written load by load, first load and appends alike, with the columns of `schema`."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def stamp_batch(source: DataFrame, environment: str, run: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Replace the load stamps of a batch: one UTC load time shared by the whole batch."""
    at = loaded_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    payload = [c for c in source.columns if c not in catalog.LOAD_STAMPS]
    return source.select(
        *payload,
        F.lit(environment).cast("string").alias("_environment"),
        F.lit(at).cast("timestamp_ntz").alias("_loadedAt"),
        F.lit(run).cast("string").alias("_runNumber"),
    )


def append_landing(batch: DataFrame, target: str, environment: str, run: str,
                   loaded_at: dt.datetime | None = None) -> DataFrame:
    """Append a stamped batch to a landing table partitioned by run number.

    Nothing already landed is matched or merged. Rerunning the same run
    overwrites only that run's partition, so its rows never land twice.
    """
    stamped = stamp_batch(batch, environment, run, loaded_at)
    return write_part(stamped.withColumn(LOAD, F.lit(run)), target, LOAD, run).select(*stamped.columns)


def append_landing_batch(spark: SparkSession, root: str, environment: str = "production", run: str | None = None,
                         target: str | None = None, table: str = "gl_entries") -> DataFrame:
    """Land the rows of a table as one batch of source records under a new run."""
    run = run or "run-" + dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d-%H%M%S")
    target = target or work_path(spark, "landing", table)
    return append_landing(Landing(spark, root).raw(table), target, environment, run)


class MarkStore:
    """High-water marks of one table per key, stored as versioned Parquet folders.

    A new version is written only after the pulled rows are written, so a
    restart resumes from the last stored mark (and may re-pull some rows,
    which current-state resolution collapses).
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _all(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.path)
        except AnalysisException:
            return None

    def latest_version(self) -> int:
        stored = self._all()
        if stored is None:
            return -1
        row = stored.agg(F.max("version")).first()
        return -1 if row[0] is None else int(row[0])

    def marks(self) -> DataFrame | None:
        version = self.latest_version()
        if version < 0:
            return None
        return self._all().where(F.col("version") == version).drop("version")

    def store(self, marks: DataFrame) -> None:
        version = self.latest_version() + 1
        marks.withColumn("version", F.lit(version)).write.mode("append").partitionBy("version").parquet(self.path)


def pull_since(source: DataFrame, cursor: str, keys: list[str], marks: DataFrame | None) -> DataFrame:
    """Rows whose cursor is strictly past the stored mark of their key (all rows of keys without a mark)."""
    keyed = source.withColumn("_key_env", env_key()) if "_key_env" in keys else source
    if marks is None:
        return keyed.drop("_key_env") if "_key_env" in keys else keyed
    # Marks are a stored table of one row per key; Spark broadcasts it while its files are small.
    m = marks.select(*[F.col(k).alias("_m_" + k) for k in keys], F.col("mark").alias("_mark"))
    cond = None
    for k in keys:
        c = keyed[k].eqNullSafe(F.col("_m_" + k))
        cond = c if cond is None else cond & c
    joined = keyed.join(m, cond, "left")
    pulled = joined.where(F.col("_mark").isNull() | (F.col(cursor) > F.col("_mark")))
    drop = ["_mark", *["_m_" + k for k in keys]] + (["_key_env"] if "_key_env" in keys else [])
    return pulled.drop(*drop)


def maybe_past_marks(cursor: str, marks: list[Row]) -> Column:
    """True for every row that a pull can return: past the smallest mark, or of a key without a mark.

    Built from constants, so it reaches the file scan and skips what earlier pulls have read. There is one mark
    per company, or company and environment.
    """
    known = F.lit(False)
    for row in marks:
        key = F.col("bcCompanyId") == row.bcCompanyId
        if "_key_env" in row:
            named = F.col("_environment").isNotNull() & (F.col("_environment") == row["_key_env"])
            key = key & (named if row["_key_env"] else named | F.col("_environment").isNull())
        known = known | key
    smallest = min((row.mark for row in marks), default=None)
    return ~known if smallest is None else ~known | (F.col(cursor) > F.lit(smallest).cast(CURSOR_TYPES[cursor]))


def _pull(spark, root, table, cursor, keys, state_path, target):
    state_path = state_path or work_path(spark, "marks")
    target = target or work_path(spark, "pulled", table)
    store = MarkStore(spark, f"{state_path}/{table}")
    source = Landing(spark, root).raw(table)
    old = store.marks()
    pull = store.latest_version() + 1
    unread = source if old is None else source.where(maybe_past_marks(cursor, old.collect()))
    pulled = pull_since(unread, cursor, keys, old)
    written = write_part(pulled.withColumn("pull", F.lit(pull)), target, "pull", pull).select(*source.columns)
    keyed = written.withColumn("_key_env", env_key()) if "_key_env" in keys else written
    new = keyed.where(F.col(cursor).isNotNull()).groupBy(*keys).agg(F.max(cursor).alias("mark"))
    if old is not None:
        new = new.unionByName(old).groupBy(*keys).agg(F.max("mark").alias("mark"))
    store.store(new)
    return written


def incremental_pull(spark: SparkSession, root: str, state_path: str | None = None, target: str | None = None,
                     table: str = "sales_orders") -> DataFrame:
    """Pull rows changed after the stored high-water mark of their company; advance the mark."""
    return _pull(spark, root, table, "lastModifiedDateTime", ["bcCompanyId"], state_path, target)


def incremental_event_pull(spark: SparkSession, root: str, state_path: str | None = None,
                           target: str | None = None) -> DataFrame:
    """Pull events past the last sequence seen per company and environment key."""
    return _pull(spark, root, "document_events", "sequence", ["bcCompanyId", "_key_env"], state_path, target)


def bounded_first_load(spark: SparkSession, root: str, start="2025-01-01", target: str | None = None,
                       table: str = "gl_entries") -> DataFrame:
    """First load of a large ledger feed, limited to postings on or after a start date."""
    source = Landing(spark, root).raw(table)
    target = target or work_path(spark, "first_load", table)
    source.where(F.col("postingDate") >= F.lit(as_date(start))).write.mode("errorifexists").parquet(f"{target}/{LOAD}=first-load")
    return read_runs(spark, target, source.schema)


def latest_run(landing: DataFrame) -> tuple[str | None, list[Row]]:
    """The run that landed last, and the folders that hold its rows, found in one pass over the table."""
    runs = landing.groupBy("_runNumber").agg(F.max("_loadedAt").alias("at"), F.collect_set(F.struct(LOAD)).alias("loads"))
    row = runs.orderBy(F.desc("at"), F.desc("_runNumber")).first()
    return (None, []) if row is None else (row["_runNumber"], row["loads"])


def undo_run(spark: SparkSession, root: str, run: str | None = None, target: str | None = None,
             table: str = "cust_ledger_entries") -> DataFrame:
    """Remove the rows of one run (by default the latest) from the landing table at `target`, and return what is left.

    `target` has a folder for each load, as the loads above write it. Only folders that hold rows of the run are written
    anew, as a rule its own one. Without a `target`, the table of `root` is first laid out like that in a new place.
    """
    source = Landing(spark, root).raw(table)
    if target is None:
        target = work_path(spark, "landing", table)
        source.withColumn(LOAD, F.col("_runNumber")).repartition(LOAD).write.partitionBy(LOAD).parquet(target)
    landing = spark.read.schema(StructType([*source.schema.fields, StructField(LOAD, StringType())])).parquet(target)
    if run is None:
        run, loads = latest_run(landing)
    else:
        loads = landing.where(F.col("_runNumber") == run).select(LOAD).distinct().collect()
    undone = F.col("_runNumber").eqNullSafe(F.lit(run))
    for (load,) in loads:
        # Kept rows are set aside first: a folder can't be read while it is replaced.
        kept = stored(landing.where(F.col(LOAD).eqNullSafe(F.lit(load)) & ~undone), "kept_rows")
        write_part(kept, target, LOAD, load or "")
    return read_runs(spark, target, source.schema)


def compact(landing: DataFrame, target: str, from_files: bool = False) -> DataFrame:
    """Newest version per record plus its first load time, written to a new location."""
    resolve_latest(landing, from_files=from_files).write.mode("errorifexists").parquet(target)
    return landing.sparkSession.read.parquet(target)


def compact_landing(spark: SparkSession, root: str, target: str | None = None, table: str = "sales_orders") -> DataFrame:
    target = target or work_path(spark, "compacted", table)
    return compact(Landing(spark, root).raw(table), target, from_files=True)


# SQL (DuckDB dialect) stating what the loads return on a first run with default parameters.
INCREMENTAL_PULL_SQL = "SELECT * FROM sales_orders"
INCREMENTAL_EVENT_PULL_SQL = "SELECT * FROM document_events"
BOUNDED_FIRST_LOAD_SQL = "SELECT * FROM gl_entries WHERE postingDate >= DATE '2025-01-01'"
UNDO_RUN_SQL = """SELECT * FROM cust_ledger_entries WHERE _runNumber IS DISTINCT FROM
  (SELECT _runNumber FROM cust_ledger_entries ORDER BY _loadedAt DESC, _runNumber DESC LIMIT 1)"""
COMPACT_LANDING_SQL = current_state_sql("sales_orders", with_state=False)
