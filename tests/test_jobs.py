"""Load operators, streaming restarts and the queries without an exact SQL statement."""

import datetime as dt
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import analytics, ledger, lifecycle
from ledgerloom.sources import loads
from ledgerloom.sources.landing import Landing
from ledgerloom.streaming import jobs as streams


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.01")


def test_append_rerun_replaces_its_run(spark, root):
    target = tempfile.mkdtemp(prefix="ledgerloom-append-") + "/gl"
    batch = Landing(spark, root).raw("gl_entries")
    n = batch.count()
    loads.append_landing(batch, target, "production", "run-a")
    loads.append_landing(batch.limit(10), target, "production", "run-b")
    again = loads.append_landing(batch, target, "production", "run-a")
    stored = spark.read.parquet(target)
    assert again.count() == n
    assert stored.count() == n + 10
    assert again.select("_loadedAt").distinct().count() == 1
    payload = [c for c in batch.columns if not c.startswith("_")]
    assert again.select(*payload).exceptAll(batch.select(*payload)).count() == 0
    assert batch.select(*payload).exceptAll(again.select(*payload)).count() == 0


def test_pull_advances_the_mark(spark, root):
    state = tempfile.mkdtemp(prefix="ledgerloom-marks-")
    target = tempfile.mkdtemp(prefix="ledgerloom-pulled-") + "/orders"
    first = loads.incremental_pull(spark, root, state_path=state, target=target)
    assert first.count() == Landing(spark, root).raw("sales_orders").count()
    second = loads.incremental_pull(spark, root, state_path=state, target=target)
    assert second.count() == 0
    events = loads.incremental_event_pull(spark, root, state_path=state, target=target + "_events")
    assert events.count() == Landing(spark, root).raw("document_events").count()
    assert loads.incremental_event_pull(spark, root, state_path=state, target=target + "_events2").count() == 0


def test_pull_filter_keeps_all_rows_past_their_mark_and_those_without_one(spark):
    rows = [("a", None, 5), ("a", "", 6), ("a", "x", 1), ("b", "x", 3), ("b", "x", 4), ("c", None, 1), ("a", None, None)]
    df = spark.createDataFrame(rows, "bcCompanyId string, _environment string, sequence long")
    marks = spark.createDataFrame([("a", "", 5), ("b", "x", 3)], "bcCompanyId string, _key_env string, mark long")
    keys = ["bcCompanyId", "_key_env"]
    unread = df.where(loads.maybe_past_marks("sequence", marks.collect()))
    expected = [("a", "", 6), ("a", "x", 1), ("b", "x", 4), ("c", None, 1)]
    for source in (df, unread):
        assert sorted(map(repr, map(tuple, loads.pull_since(source, "sequence", keys, marks).collect()))) == sorted(map(repr, expected))
    assert ("b", "x", 3) not in [tuple(r) for r in unread.collect()]


def test_first_load_is_monotone_in_start_date(spark, root):
    early = loads.bounded_first_load(spark, root, start="2024-06-01")
    late = loads.bounded_first_load(spark, root, start="2025-06-01")
    assert late.exceptAll(early).count() == 0
    assert late.where(F.col("postingDate") < F.lit(dt.date(2025, 6, 1))).count() == 0


def test_undo_removes_only_that_run(spark, root):
    raw = Landing(spark, root).raw("cust_ledger_entries")
    run = raw.select("_runNumber").first()[0]
    undone = loads.undo_run(spark, root, run=run)
    assert undone.where(F.col("_runNumber") == run).count() == 0
    assert undone.count() == raw.where(F.col("_runNumber") != run).count()


def test_compacting_twice_gives_the_same_rows(spark, root):
    once = loads.compact_landing(spark, root)
    twice = loads.compact(once.drop("_firstLoadedAt").withColumn("_firstLoadedAt", F.col("_loadedAt")),
                          tempfile.mkdtemp(prefix="ledgerloom-compact-") + "/t")
    cols = [c for c in once.columns if c != "_firstLoadedAt"]
    assert once.select(*cols).exceptAll(twice.select(*cols)).count() == 0


def test_stream_restart_does_not_double_apply(spark, root):
    target = tempfile.mkdtemp(prefix="ledgerloom-stream-") + "/cle"
    first = streams.stream_current_state(spark, root, target=target, checkpoint=target + "_ck")
    n = first.count()
    again = streams.stream_current_state(spark, root, target=target, checkpoint=target + "_ck")
    assert again.count() == n == Landing(spark, root).current("cust_ledger_entries").count()


def _duck(root):
    con = duckdb.connect()
    for t in ("cust_ledger_entries", "gl_entries"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def test_approx_distinct_within_bound(spark, root):
    got = {(r.bcCompanyId, r.periodYear, r.periodMonth): r.customerCount
           for r in analytics.approx_distinct_customers_by_month(spark, root).collect()}
    exact_rows = Landing(spark, root).current("cust_ledger_entries").where(F.col("documentType") == "Payment")
    exact = {(r[0], r[1], r[2]): r[3] for r in exact_rows.groupBy(
        "bcCompanyId", F.year("postingDate"), F.month("postingDate")).agg(
        F.countDistinct(F.rtrim("customerNumber"))).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= (1 if n < 20 else 0.05 * n)


def test_quantiles_lie_within_rank_bound(spark, root):
    got = analytics.approx_gl_amount_quantiles(spark, root).collect()
    sizes = {}
    for r in Landing(spark, root).current("gl_entries").select(
            "bcCompanyId", F.rtrim("accountNumber").alias("a"), F.abs("amount").cast("double").alias("s")).collect():
        if r.s is not None:
            sizes.setdefault((r.bcCompanyId, r.a), []).append(r.s)
    for row in got:
        values = sorted(sizes[(row.bcCompanyId, row.accountNumber)])
        n = len(values)
        assert row.entryCount == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and any(abs(rank - q * n) <= 0.01 * n + 1 for rank in ranks)


def test_payment_model_predicts_every_open_invoice(spark, root):
    out = analytics.payment_delay_model(spark, root, model_path=tempfile.mkdtemp(prefix="ledgerloom-model-"))
    open_invoices = Landing(spark, root).current("cust_ledger_entries").where(
        (F.col("documentType") == "Invoice") & F.col("open"))
    assert out.count() == open_invoices.count()
    assert out.where(F.col("predictedDaysToPay") < 0).count() == 0


def test_forecast_gives_three_months_per_company(spark, root):
    out = analytics.sales_forecast(spark, root, output_path=tempfile.mkdtemp(prefix="ledgerloom-forecast-"))
    per_company = {r[0]: r[1] for r in out.groupBy("bcCompanyId").count().collect()}
    assert per_company and all(n == 3 for n in per_company.values())


def test_landing_runs_share_one_layout_and_keep_their_names(spark, root):
    target = tempfile.mkdtemp(prefix="ledgerloom-runs-") + "/gl"
    first = loads.bounded_first_load(spark, root, target=target).count()
    batch = Landing(spark, root).raw("gl_entries").limit(5)
    assert {r._runNumber for r in loads.append_landing(batch, target, "production", "007").collect()} == {"007"}
    stored = lambda: loads.read_runs(spark, target, batch.schema)
    assert stored().count() == first + 5
    assert stored().where("_runNumber = '007'").count() == 5
    assert loads.append_landing(batch.limit(0), target, "production", "007").count() == 0
    assert stored().count() == first
    assert loads.append_landing(batch.limit(0), target + "-new", "production", "1").count() == 0


def test_an_empty_capture_replaces_the_day(spark, root):
    path = tempfile.mkdtemp(prefix="ledgerloom-backlog-") + "/history"
    aged = lifecycle.open_document_aging(spark, root, "2026-06-30")
    assert lifecycle.capture_backlog(aged, "2026-06-29", path).count() == aged.count() > 0
    assert lifecycle.capture_backlog(aged, "2026-06-30", path).count() == aged.count()
    assert lifecycle.capture_backlog(aged.limit(0), "2026-06-30", path).count() == 0
    assert spark.read.parquet(path).count() == aged.count()


def test_short_sales_histories_are_forecast_at_their_level(spark):
    monthly = spark.createDataFrame([("c", dt.date(2025, m, 1), 100.0) for m in (1, 2, 3)], "bcCompanyId string, periodStart date, netSales double")
    assert [r.forecastAmount for r in analytics.seasonal_forecast(monthly).collect()] == [100.0] * 3


def test_backlog_by_dimension_counts_every_open_document_in_each_slot(spark, root):
    counts = {r[0]: r[1] for r in lifecycle.backlog_by_dimension(spark, root).groupBy("dimensionNumber").agg(F.sum("documentCount")).collect()}
    assert counts == dict.fromkeys(range(1, 9), lifecycle.open_document_aging(spark, root).count())


def test_total_accounts_with_open_ranges(spark):
    accounts = spark.createDataFrame([("c", "9", "t", "4000.."), ("c", "8", "u", "..1999|2500")], "bcCompanyId string, number string, displayName string, totaling string")
    assert {(r.totalAccountNumber, r._from, r._to) for r in ledger.totaling_ranges(accounts).collect()} == {("9", "4000", None), ("8", "", "1999"), ("8", "2500", "2500")}
