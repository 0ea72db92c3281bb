"""Reports rebuilt for past dates, the report pack, the stored current tables, and small hand-made cases
(all ids, names and amounts are made up for the tests)."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import inventory, lifecycle, refresh
from ledgerloom.plans.report_pack import environment_report_pack
from ledgerloom.plans.statements import restatements
from ledgerloom.sources.landing import Landing
from ledgerloom.sources.loads import write_part


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    return path


@pytest.fixture(scope="module")
def odd_root(data_root):
    """The tables with nulls and repeated keys, or the smallest ones where they are not present."""
    path = os.path.join(data_root, "odd")
    return path if os.path.isdir(path) else os.path.join(data_root, "sf0.001")


def copy_tables(spark, root, target, change, tables=refresh.TABLES):
    """Copy landing tables after a change to their rows."""
    for table in tables:
        change(table, Landing(spark, root).raw(table)).write.parquet(f"{target}/{table}.parquet")
    return str(target)


def rows(df):
    return sorted(map(repr, df.collect()))


def test_past_backlog_equals_the_backlog_of_what_had_landed_by_then(spark, root, tmp_path):
    history = lifecycle.backlog_over_time(spark, root).cache()
    for day in (dt.date(2024, 8, 31), dt.date(2025, 10, 31), dt.date(2026, 6, 30)):
        end = dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1)
        past = copy_tables(spark, root, tmp_path / str(day), lambda t, df: df.where(F.col("_loadedAt") < F.lit(end)),
                           ["sales_orders", "document_events"])
        aged = lifecycle.open_document_aging(spark, past, day)
        expected = aged.groupBy("bcCompanyId", "currencyCode", "ageBucket").agg(
            F.count(F.lit(1)).alias("documentCount"), F.sum("amountExcludingTax").alias("backlogValue"),
            F.sum("isOverdue").alias("overdueCount"))
        got = history.where(F.col("monthEnd") == F.lit(day)).select(expected.columns)
        assert rows(got) == rows(expected) != []


def test_refreshed_tables_equal_tables_built_at_once(spark, odd_root, tmp_path):
    path = str(tmp_path / "store")
    report = {r.tableName: r for r in refresh.nightly_refresh(spark, odd_root, path).collect()}
    lake, store = Landing(spark, odd_root), refresh.CurrentStore(spark, path)
    assert set(report) == set(refresh.TABLES)
    for table, r in report.items():
        raw = lake.raw(table)
        assert r.batchRows == raw.where(F.col("_loadedAt") > F.lit(refresh.FIRST_MARK)).count()
        assert r.markAfter == raw.agg(F.max("_loadedAt")).first()[0]
        # Versions that tie may differ in content, so the tables are compared by what decides between versions.
        columns = ["_environment", "id", "lastModifiedDateTime", "_loadedAt", "_firstLoadedAt", "_rowState", "_exitRef"]
        key = [F.coalesce("_environment", F.lit("")).alias("_environment"), *columns[1:]]
        assert rows(store.table(table).select(key)) == rows(lake.current(table).select(key)), table
    again = refresh.nightly_refresh(spark, odd_root, path).collect()
    assert all((r.batchRows, r.newRecords, r.updatedRecords, r.unchangedRecords) == (0, 0, 0, 0) for r in again)
    assert {r.tableName: r.markAfter for r in again} == {t: r.markAfter for t, r in report.items()}


def test_batch_report_tells_new_updated_and_unchanged_records_apart(spark):
    ddl = "_environment string, id string, lastModifiedDateTime timestamp_ntz, _loadedAt timestamp_ntz"
    day = lambda n: dt.datetime(2026, 1, n)
    stored = spark.createDataFrame([(None, "A", day(1), day(2)), ("", "b", None, day(2)), ("x", "c", day(3), day(3))], ddl)
    batch = spark.createDataFrame([("", "a", day(1), day(9)), ("", "B", day(1), day(9)), ("", "B", day(1), day(9)),
                                   ("y", "c", day(3), day(10))], ddl)
    assert tuple(refresh.batch_report("t", stored, batch, day(3)).first()) == ("t", 4, 1, 1, 1, day(10))
    assert tuple(refresh.batch_report("t", stored, batch.limit(0), day(3)).first()) == ("t", 0, 0, 0, 0, day(3))


def test_other_environments_do_not_change_the_report_pack(spark, odd_root, tmp_path):
    only = copy_tables(spark, odd_root, tmp_path / "only", lambda t, df: df.where("_environment = 'production'"))
    path = str(tmp_path / "pack")
    pack = environment_report_pack(spark, odd_root, as_of="2026-06-30", path=path)
    expected = rows(pack)
    assert expected == rows(environment_report_pack(spark, only, as_of="2026-06-30"))
    environment_report_pack(spark, odd_root, environment="", as_of="2026-06-30", path=path)
    assert rows(pack) == expected
    stored = spark.read.parquet(f"{path}/ar_aging")
    assert {r[0] for r in stored.select("environment").distinct().collect()} <= {"production", None}


def test_a_blank_part_can_be_read_with_the_whole_table(spark, tmp_path):
    df = spark.createDataFrame([(1, "")], "n int, part string")
    assert write_part(df, str(tmp_path / "t"), "part", "").collect() == [(1, "")]
    assert spark.read.parquet(str(tmp_path / "t")).collect() == [(1, None)]


def test_restatements_compare_the_reported_with_the_latest_state(spark):
    ddl = ("id string, bcCompanyId string, accountNumber string, postingDate date, amount int, "
           "lastModifiedDateTime timestamp_ntz, _environment string, _loadedAt timestamp_ntz")
    jan, feb = dt.date(2026, 1, 15), dt.date(2026, 2, 1)
    in_time, late = dt.datetime(2026, 2, 5, 23, 59), dt.datetime(2026, 2, 6)
    entries = spark.createDataFrame([
        ("same", "c", "1", jan, 5, in_time, None, in_time),
        ("moved", "c", "2 ", jan, 7, in_time, None, in_time), ("MOVED", "c", "2", feb, 7, late, "", late),
        ("late", "c", "3", jan, 9, in_time, None, late),
        ("undated", "c", "4", None, 9, in_time, None, late),
        ("zero", "c", "5", jan, None, in_time, None, late),
    ], ddl)
    got = {(r.accountNumber, r.periodStart.month): (int(r.reportedAmount), int(r.latestAmount), r.reportedEntries, r.latestEntries)
           for r in restatements(entries, 5).collect()}
    assert got == {("2", 1): (7, 0, 1, 0), ("3", 1): (0, 9, 0, 1), ("5", 1): (0, 0, 0, 1)}


def test_stock_rows_are_never_multiplied_by_items_or_policies(spark, root):
    stock = inventory.inventory_on_hand(spark, root)
    snapshots = Landing(spark, root).resolved("master_records").where("recordType = 'Item Availability'")
    assert stock.count() == snapshots.count()
    assert stock.where("availableQuantity <= 0 AND stockStatus <> 'Out of stock'").count() == 0
    assert {r[0] for r in stock.select("stockStatus").distinct().collect()} <= {
        "Unknown", "Out of stock", "Below reorder point", "Below safety stock", "OK"}
