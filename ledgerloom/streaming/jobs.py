"""Streaming jobs: the current customer ledger, document exits, the event gap
monitor and shipments without an invoice, each kept up to date from a landing table read as a stream.

Progress is checkpointed by Structured Streaming; the sinks are idempotent
upserts, so a restart neither loses nor double-applies a micro-batch.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from ..functions.columns import code, env_key, non_blank, norm_id
from ..operators import current as cur
from ..operators import exits as ex
from ..operators import gaps as gp
from ..session import work_path
from ..sources import catalog
from ..sources.landing import DEFAULT_LAYOUT
from .upsert import MergedTable, run_available, stream_source

log = logging.getLogger(__name__)


def stream_current_state(spark: SparkSession, root: str, table: str = "cust_ledger_entries",
                         target: str | None = None, checkpoint: str | None = None, compact_every: int = 20,
                         layout: str = DEFAULT_LAYOUT, files_per_trigger: int = 1) -> DataFrame:
    """Keep the current table up to date from the landing table read as a stream."""
    target = target or work_path(spark, "stream_current", table)
    checkpoint = checkpoint or target + "_checkpoint"
    sink = MergedTable(spark, target, cur.resolve_latest, compact_every)
    run_available(stream_source(spark, root, table, layout, files_per_trigger), sink.apply, checkpoint)
    return cur.with_active_state(sink.read())


def stream_document_exits(spark: SparkSession, root: str, target: str | None = None,
                          checkpoint: str | None = None, compact_every: int = 20,
                          layout: str = DEFAULT_LAYOUT, files_per_trigger: int = 1) -> DataFrame:
    """Maintain the sales document exit table from the event feed read as a stream."""
    target = target or work_path(spark, "stream_exits")
    checkpoint = checkpoint or target + "_checkpoint"
    sink = MergedTable(spark, target, ex.newest_exit, compact_every)

    def handle(batch: DataFrame, batch_id: int) -> None:
        sink.apply(ex.exit_candidates(batch, ex.SALES_ENTITY_SETS), batch_id)

    run_available(stream_source(spark, root, "document_events", layout, files_per_trigger), handle, checkpoint)
    return sink.read().select(*ex.EXIT_COLUMNS)


class GapMonitor:
    """Per-key runs of present sequence numbers, versioned by micro-batch.

    The state is the merged islands (one row per run between gaps), so its size
    follows the number of gaps, not the number of events. Each batch writes a
    new version; a replayed batch rewrites its own version.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _versions(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.path + "/islands")
        except AnalysisException:
            return None

    def state_before(self, batch_id: int) -> DataFrame | None:
        stored = self._versions()
        if stored is None:
            return None
        row = stored.where(F.col("batch") < batch_id).agg(F.max("batch")).first()
        if row[0] is None:
            return None
        return stored.where(F.col("batch") == row[0]).drop("batch")

    def latest(self) -> DataFrame | None:
        stored = self._versions()
        if stored is None:
            return None
        row = stored.agg(F.max("batch")).first()
        return stored.where(F.col("batch") == row[0]).drop("batch")

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        keyed = batch.select("bcCompanyId", F.coalesce(F.col("_environment"), F.lit("")).alias("_environment"),
                             "sequence")
        new_runs = gp.islands(keyed)
        before = self.state_before(batch_id)
        runs = new_runs if before is None else gp.merge_islands(before.unionByName(new_runs))
        runs = runs.checkpoint(eager=True)
        runs.write.mode("overwrite").parquet(
            f"{self.path}/islands/batch={batch_id}"
        )
        found = gp.gaps_between(runs)
        if before is not None:
            old = gp.gaps_between(before)
            found = found.join(old, gp.KEYS + ["gapFrom", "gapTo"], "left_anti")
        alerts = found
        alerts.write.mode("overwrite").parquet(f"{self.path}/alerts/batch={batch_id}")
        lost = self.spark.read.schema(alerts.schema).parquet(f"{self.path}/alerts/batch={batch_id}").count()
        if lost:
            log.warning("%s new gaps in the event numbering; see %s/alerts/batch=%s", lost, self.path, batch_id)


def stream_event_gap_monitor(spark: SparkSession, root: str, target: str | None = None,
                             checkpoint: str | None = None, layout: str = DEFAULT_LAYOUT,
                             files_per_trigger: int = 1) -> DataFrame:
    """Watch the event stream for lost sequence numbers; return the gaps known after the stream."""
    target = target or work_path(spark, "gap_monitor")
    checkpoint = checkpoint or target + "_checkpoint"
    monitor = GapMonitor(spark, target)
    run_available(stream_source(spark, root, "document_events", layout, files_per_trigger), monitor.handle, checkpoint)
    state = monitor.latest()
    return gp.gaps_between(state)


SHIPMENT_COLUMNS = ["bcCompanyId", "eventType", "occurredAt", "sourceDocumentNumber", "documentNumber", *catalog.LOAD_STAMPS, "id", "lastModifiedDateTime"]


def stream_uninvoiced_shipments(spark: SparkSession, root: str, days: int = 14, target: str | None = None, checkpoint: str | None = None,
                                compact_every: int = 20, layout: str = DEFAULT_LAYOUT, files_per_trigger: int = 1) -> DataFrame:
    """Shipments whose order wasn't invoiced within `days` days, from the event feed read as a stream.

    Events may land years late and in any order, so they are merged into a stored table instead of a join's state, which
    would have to forget late ones. `uninvoiced_shipments` answers from that table at any time.
    """
    target = target or work_path(spark, "stream_shipments")
    sink = MergedTable(spark, target, cur.resolve_latest, compact_every)
    handle = lambda batch, batch_id: sink.apply(batch.select(*SHIPMENT_COLUMNS), batch_id)
    run_available(stream_source(spark, root, "document_events", layout, files_per_trigger), handle, checkpoint or target + "_checkpoint")
    return uninvoiced_shipments(sink.read(), days)


def uninvoiced_shipments(events: DataFrame, days: int = 14) -> DataFrame:
    """Shipments without an invoice of their order from their own day up to `days` later, once that time has passed in the feed."""
    order = ["bcCompanyId", env_key().alias("_environment"), code("sourceDocumentNumber").alias("orderNumber")]
    day = F.to_date("occurredAt")
    shipped = events.where((F.col("eventType") == "salesShipmentPosted") & non_blank("sourceDocumentNumber")).select(
        *order, norm_id().alias("id"), code("documentNumber").alias("shipmentNumber"), F.col("occurredAt").alias("shippedAt"), day.alias("_shipped"))
    invoiced = events.where(F.col("eventType") == "salesInvoicePosted").select(*order, day.alias("_invoiced")).distinct()
    passed = shipped.where(F.date_add("_shipped", days) < events.agg(F.max(day)).scalar())
    same = [passed[c] == invoiced[c] for c in ("bcCompanyId", "_environment", "orderNumber")]
    in_time = F.col("_invoiced").between(F.col("_shipped"), F.date_add("_shipped", days))
    return passed.join(invoiced, [*same, in_time], "left_anti").select("_environment", "id", "bcCompanyId", "orderNumber", "shipmentNumber", "shippedAt")


# SQL (DuckDB dialect) stating what the last stream returns with 14 days.

STREAM_UNINVOICED_SHIPMENTS_SQL = f"""WITH e AS ({cur.current_state_sql("document_events")})
SELECT coalesce(_environment, '') AS _environment, id, bcCompanyId, rtrim(sourceDocumentNumber) AS orderNumber, rtrim(documentNumber) AS shipmentNumber,
  occurredAt AS shippedAt
FROM e s WHERE eventType = 'salesShipmentPosted' AND rtrim(sourceDocumentNumber) <> ''
  AND CAST(occurredAt AS DATE) + 14 < (SELECT max(CAST(occurredAt AS DATE)) FROM e)
  AND NOT EXISTS (SELECT 1 FROM e i WHERE i.eventType = 'salesInvoicePosted' AND i.bcCompanyId = s.bcCompanyId
    AND coalesce(i._environment, '') = coalesce(s._environment, '') AND rtrim(i.sourceDocumentNumber) = rtrim(s.sourceDocumentNumber)
    AND CAST(i.occurredAt AS DATE) BETWEEN CAST(s.occurredAt AS DATE) AND CAST(s.occurredAt AS DATE) + 14)"""
