"""Session settings and the shared work folder.

Jobs that write tables (load operators, streaming sinks, checkpoints) put
their output under the folder the cluster names in ``spark.checkpoint.dir``.
The setting is read from the session; it is only filled in when unset, which
happens in local test sessions.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

# Settings a warehouse session wants at any scale: adaptive execution (runtime
# broadcast of small shuffled sides, skew-join splitting, partition coalescing)
# and UTC as the session zone, since landing stamps are UTC without a zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Large scans: fewer, fuller input splits and shuffle partitions sized at
    # run time, so partition counts follow the data rather than a constant.
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "ledgerloom") -> SparkSession:
    """A session with the recommended settings; the UI stays off."""
    builder = SparkSession.builder.master(master).appName(app_name)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a local one only if none is named.

    On a cluster an unnamed folder is an error: a machine-local folder would
    not survive the loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    named = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not named:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        # A local session without a named folder (tests, a laptop) gets its own.
        named = tempfile.mkdtemp(prefix="ledgerloom-ckpt-")
        spark.conf.set("spark.checkpoint.dir", named)
    sc.setCheckpointDir(named)
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job's output."""
    return "/".join([ensure_checkpoint_dir(spark), "ledgerloom", *parts, uuid.uuid4().hex])


def stored(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write a job's result and return what was written.

    Without a `path` it goes to a new place in the shared folder. With one, it
    becomes the table's newest version there: it is written beside the earlier
    ones, and readers (`read_stored`) see it once it is complete. So a job can
    run again and again on one path, and a crash leaves the last table as it was.
    Earlier versions stay until you remove them.
    """
    spark = df.sparkSession
    target = f"{path}/versions/{uuid.uuid4().hex}" if path else work_path(spark, name)
    df.write.mode("errorifexists").parquet(target)
    if path:
        _show_version(spark, path, target)
    return spark.read.schema(df.schema).parquet(target)


def stored_together(spark: SparkSession, tables: dict[str, DataFrame], path: str) -> dict[str, DataFrame]:
    """Write several tables as one new version of `path`, which readers see once all of them are complete; return what was written."""
    target = f"{path}/versions/{uuid.uuid4().hex}"
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{target}/{name}")
    _show_version(spark, path, target)
    return {name: spark.read.schema(df.schema).parquet(f"{target}/{name}") for name, df in tables.items()}


def read_stored(spark: SparkSession, path: str, table: str | None = None) -> DataFrame:
    """The newest complete version of a table written by `stored` with this path, or of one of the tables that `stored_together` wrote there."""
    newest = _newest_version(spark, path)
    if newest is None:
        raise FileNotFoundError(f"no complete table in {path}")
    return spark.read.parquet(f"{path}/versions/{newest[1]}" + (f"/{table}" if table else ""))


def _show_version(spark: SparkSession, path: str, target: str) -> None:
    number = (_newest_version(spark, path) or (0, None))[0] + 1
    spark.createDataFrame([(number, target.rsplit("/", 1)[1])], "number int, folder string").coalesce(1).write.mode("append").parquet(f"{path}/complete")


def _newest_version(spark: SparkSession, path: str) -> tuple[int, str] | None:
    try:
        row = spark.read.parquet(f"{path}/complete").orderBy("number", "folder", ascending=False).first()
    except AnalysisException:
        return None
    return row and tuple(row)


def alerted(findings: DataFrame, what: str) -> DataFrame:
    """Log an alert if a stored check has findings."""
    count = findings.count()
    if count:
        log.warning("%s: %s findings in %s", what, count, findings.inputFiles()[0].rsplit("/", 1)[0])
    return findings
