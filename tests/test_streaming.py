"""Streaming jobs over a landing table split into several files: one micro-batch
per file, in load order and in reverse (late rows with older versions or lower
sequences arriving after newer ones). The final tables equal the batch jobs."""

import os
import tempfile
import time

import duckdb
import pytest

from ledgerloom.operators import exits
from ledgerloom.operators.current import resolve_latest
from ledgerloom.operators.gaps import sequence_gaps
from ledgerloom.sources.landing import Landing
from ledgerloom.streaming import jobs as streams
from ledgerloom.streaming.upsert import MergedTable

from oracle import rows_of_spark

PARTS = 3


def _split(src_root, table, reverse):
    """Write the table as PARTS files ordered by load time (or reversed), one after another."""
    folder = tempfile.mkdtemp(prefix="ledgerloom-split-")
    os.makedirs(f"{folder}/{table}")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW t AS SELECT *, ntile({PARTS}) OVER (ORDER BY _loadedAt, id) AS _part "
                f"FROM read_parquet('{src_root}/{table}.parquet')")
    order = range(PARTS, 0, -1) if reverse else range(1, PARTS + 1)
    for i, part in enumerate(order):
        con.execute(f"COPY (SELECT * EXCLUDE (_part) FROM t WHERE _part = {part}) "
                    f"TO '{folder}/{table}/part-{i:02d}.parquet' (FORMAT PARQUET)")
        time.sleep(0.05)
    return folder


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.001")


def _same(a, b):
    cols = a.columns
    assert sorted(rows_of_spark(a, cols), key=repr) == sorted(rows_of_spark(b.select(*cols), cols), key=repr)


@pytest.mark.parametrize("reverse", [False, True])
def test_current_state_stream_equals_batch(spark, root, reverse):
    folder = _split(root, "cust_ledger_entries", reverse)
    target = tempfile.mkdtemp(prefix="ledgerloom-st-") + "/cle"
    got = streams.stream_current_state(spark, folder, target=target, layout="{root}/{table}", compact_every=2)
    _same(Landing(spark, root).current("cust_ledger_entries"), got)


@pytest.mark.parametrize("reverse", [False, True])
def test_exit_stream_equals_batch(spark, root, reverse):
    folder = _split(root, "document_events", reverse)
    target = tempfile.mkdtemp(prefix="ledgerloom-sx-") + "/exits"
    got = streams.stream_document_exits(spark, folder, target=target, layout="{root}/{table}", compact_every=2)
    _same(exits.sales_document_exits(Landing(spark, root).raw("document_events")), got)


@pytest.mark.parametrize("reverse", [False, True])
def test_shipment_stream_equals_batch(spark, root, reverse):
    folder = _split(root, "document_events", reverse)
    target = tempfile.mkdtemp(prefix="ledgerloom-su-") + "/shipments"
    got = streams.stream_uninvoiced_shipments(spark, folder, target=target, layout="{root}/{table}", compact_every=2)
    again = streams.stream_uninvoiced_shipments(spark, folder, target=target, layout="{root}/{table}", compact_every=2)
    _same(streams.uninvoiced_shipments(resolve_latest(Landing(spark, root).raw("document_events"))), got)
    _same(got, again)


@pytest.mark.parametrize("reverse", [False, True])
def test_gap_monitor_equals_batch(spark, root, reverse):
    folder = _split(root, "document_events", reverse)
    target = tempfile.mkdtemp(prefix="ledgerloom-sg-") + "/gaps"
    got = streams.stream_event_gap_monitor(spark, folder, target=target, layout="{root}/{table}")
    _same(sequence_gaps(Landing(spark, root).raw("document_events")), got)


def test_a_base_that_was_not_completed_loses_nothing(spark, root):
    """A crash after a base's files are written but before it is recorded leaves the table as it was."""
    rows = Landing(spark, root).raw("cust_ledger_entries")
    table = MergedTable(spark, tempfile.mkdtemp(prefix="ledgerloom-crash-") + "/t", resolve_latest, compact_every=2)
    halves = [rows.where("_loadedAt < '2025-06-01'"), rows.where("_loadedAt >= '2025-06-01'")]
    table.apply(halves[0], 0)
    halves[1].limit(3).write.parquet(f"{table.path}/bases/batch=1")
    _same(resolve_latest(halves[0]), table.read())
    table.apply(halves[1], 1)
    table.apply(halves[1], 1)
    _same(resolve_latest(rows), table.read())
