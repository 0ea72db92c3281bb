"""Jobs that store a table can run again on the same path, and crashes leave what was complete (all values are made up for the tests)."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import analytics, refresh, tables
from ledgerloom.session import read_stored, stored
from ledgerloom.sources import loads
from ledgerloom.sources.landing import Landing


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.001")


def rows(df):
    return sorted(map(repr, df.collect()))


def test_a_second_run_replaces_the_table(spark, root, tmp_path):
    path = str(tmp_path / "customers")
    for _ in range(2):
        written = tables.current_customers(spark, root, path)
        assert rows(read_stored(spark, path)) == rows(written)
    assert rows(written) == rows(Landing(spark, root).current("customer_master"))


def test_a_crash_leaves_the_last_complete_table(spark, tmp_path):
    path = str(tmp_path / "t")
    with pytest.raises(FileNotFoundError):
        read_stored(spark, path)
    stored(spark.range(3), "t", path)
    with pytest.raises(Exception, match="stopped"):
        stored(spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error("stopped")).alias("id")), "t", path)
    assert read_stored(spark, path).count() == 3
    stored(spark.range(5), "t", path)
    assert read_stored(spark, path).count() == 5


def test_a_refresh_repeated_after_a_crash_reports_and_stores_the_same(spark, root, tmp_path, monkeypatch):
    """The first run stops once all tables are written, before its marks are stored."""
    expected = refresh.nightly_refresh(spark, root, str(tmp_path / "undisturbed"))
    path = str(tmp_path / "crashed")
    with monkeypatch.context() as patched:
        store, calls = loads.MarkStore.store, []

        def stop_at_second_call(self, marks):
            calls.append(1)
            if len(calls) == 2:
                raise RuntimeError("stopped")
            store(self, marks)

        patched.setattr(loads.MarkStore, "store", stop_at_second_call)
        with pytest.raises(RuntimeError):
            refresh.nightly_refresh(spark, root, path)
    current = refresh.CurrentStore(spark, path)
    before = Landing(spark, root).raw("cust_ledger_entries").where(F.col("_loadedAt") <= F.lit(refresh.FIRST_MARK))
    assert current.table("cust_ledger_entries").count() == before.select(F.coalesce("_environment", F.lit("")), F.lower("id")).distinct().count()
    assert rows(refresh.nightly_refresh(spark, root, path)) == rows(expected)
    for table in ("cust_ledger_entries", "sales_orders"):
        assert rows(current.table(table)) == rows(refresh.CurrentStore(spark, str(tmp_path / "undisturbed")).table(table))


def test_undoing_a_run_writes_only_its_folder(spark, root, tmp_path):
    path = str(tmp_path / "landing")
    batch = Landing(spark, root).raw("cust_ledger_entries").limit(20)
    for run in ("r1", "r2", "r3"):
        loads.append_landing(batch, path, "production", run, dt.datetime(2026, 1, int(run[1])))
    files = lambda run: {(f, os.path.getmtime(f"{path}/load={run}/{f}")) for f in os.listdir(f"{path}/load={run}") if f.endswith(".parquet")}
    before = files("r1"), files("r3")
    assert {r[0] for r in loads.undo_run(spark, root, run="r2", target=path).select("_runNumber").distinct().collect()} == {"r1", "r3"}
    assert (files("r1"), files("r3")) == before
    assert loads.undo_run(spark, root, run="none", target=path).count() == 40
    assert loads.undo_run(spark, root, target=path).select("_runNumber").distinct().collect() == [("r1",)]


def test_the_latest_run_is_undone_in_every_folder_that_holds_its_rows(spark, root, tmp_path):
    """Loads may hold rows of several runs; those without a load time count as the oldest."""
    path, batch = str(tmp_path / "landing"), Landing(spark, root).raw("cust_ledger_entries").limit(1)
    day = lambda n: dt.datetime(2026, 1, n)
    for load, run, at in [("a", "r1", day(1)), ("a", "r3", day(2)), ("b", "r3", day(3)), ("b", None, day(2)), ("", "r3", None), ("", "r2", day(3)), ("c", None, None)]:
        loads.stamp_batch(batch, "production", run).withColumn("_loadedAt", F.lit(at).cast("timestamp_ntz")).withColumn(
            "load", F.lit(load)).write.mode("append").partitionBy("load").parquet(path)
    landing = spark.read.parquet(path)
    run, folders = loads.latest_run(landing)
    assert (run, {load for (load,) in folders}) == ("r3", {"a", "b", None})
    for left in (["r1", "r2", None, None], ["r1", None, None], ["r1"], []):
        found = [r[0] for r in loads.undo_run(spark, root, target=path).select("_runNumber").collect()]
        assert sorted(found, key=str) == sorted(left, key=str)
    assert loads.latest_run(landing.limit(0)) == (None, [])


def test_the_payment_model_is_stored_with_its_error_and_predictions(spark, root, tmp_path):
    path = str(tmp_path / "model")
    for _ in range(2):
        predicted = analytics.payment_delay_model(spark, root, path)
        assert rows(read_stored(spark, f"{path}/predictions")) == rows(predicted) != []
        error = read_stored(spark, f"{path}/metrics").first()
        assert error.holdoutRows > 0 and error.mae <= 1.05 * error.baselineMae


def test_forecasts_begin_after_the_last_month_of_all_companies(spark, data_root, tmp_path):
    for scale in ("sf0.001", "sf0.01"):
        path = str(tmp_path / scale)
        found = analytics.sales_forecast(spark, os.path.join(data_root, scale), output_path=path)
        assert found.select("periodStart").distinct().count() == 3
        error = read_stored(spark, f"{path}/backtest").first()
        assert error.forecastError <= error.seasonalNaiveError


def test_months_without_sales_count_as_zero(spark):
    monthly = spark.createDataFrame([("a", dt.date(2025, m, 1), 12.0) for m in range(1, 13)] + [("b", dt.date(2025, 1, 1), 24.0)],
                                    "bcCompanyId string, periodStart date, netSales double")
    found = {(r.bcCompanyId, r.periodStart.month): r.forecastAmount for r in analytics.seasonal_forecast(monthly).collect()}
    assert found == {("a", 1): 12.0, ("a", 2): 12.0, ("a", 3): 12.0, ("b", 1): 13.0, ("b", 2): 2.0, ("b", 3): 2.0}
