"""Stock layers, credit checks, similar names and other reports against plain Python on hand-made rows (all values are made up for the tests)."""

import datetime as dt
import random

from pyspark.sql import functions as F

from ledgerloom.operators.current import resolve_latest
from ledgerloom.plans import account_tree, bucketed, credit, erasure, full_refresh, month_end, order_paths, repeat_customers, similar_names, star_schema, stock
from ledgerloom.session import read_stored
from ledgerloom.sources.landing import Landing
from ledgerloom.streaming.jobs import uninvoiced_shipments

from test_small_cases import found


def rows(df):
    return sorted(map(repr, df.collect()))


def test_issues_use_up_the_oldest_receipts(spark, landing):
    """A busy item's history spans many blocks of entries; another item is issued more than it received."""
    rng = random.Random(1)
    entries = [{"itemNumber": "A", "entryNumber": rng.randrange(10**6), "postingDate": f"2025-{rng.randint(1, 12):02}-01", "inventoriable": True,
                "valuedQuantity": rng.choice([5, 3, 2, -4]), "costAmountActual": 10} for _ in range(300)]
    entries += [{"itemNumber": "B", "inventoriable": True, "valuedQuantity": q, "entryNumber": i} for i, q in enumerate([5, -9, None])]
    entries += [{"itemNumber": None, "inventoriable": True, "valuedQuantity": 2, "entryNumber": 1}, {"itemNumber": "A", "inventoriable": False, "valuedQuantity": 99}]
    for i, entry in enumerate(entries):
        entry["id"] = f"e{i:03}"
    issued = -sum(e["valuedQuantity"] for e in entries[:300] if e["valuedQuantity"] < 0)
    expected = [(None, "e303", 2.0, None, None)]
    for e in sorted((e for e in entries[:300] if e["valuedQuantity"] > 0), key=lambda e: (e["postingDate"], e["entryNumber"], e["id"])):
        used = min(issued, e["valuedQuantity"])
        issued -= used
        if used < e["valuedQuantity"]:
            left = e["valuedQuantity"] - used
            expected.append(("A", e["id"], float(left), round(10 * left / e["valuedQuantity"], 9),
                             (dt.date(2025, 12, 31) - dt.date.fromisoformat(e["postingDate"])).days))
    got = [(item, i, left, cost and round(cost, 9), age) for item, i, left, cost, age in found(
        stock.stock_age_by_cost_layer(spark, landing(value_entries=entries), "2025-12-31"), "itemNumber", "id", "remainingQuantity", "remainingCost", "ageDays")]
    assert sorted([x if x[0] else (*x[:3], None, None) for x in got], key=repr) == sorted(expected, key=repr)


def test_the_limit_and_balance_of_the_order_day_count(spark, landing):
    version = lambda day, limit, **more: {"id": "c", "number": "C1", "lastModifiedDateTime": day, "creditLimit": limit} | more
    order = lambda i, day, **more: {"id": i, "customerNumber": "C1 ", "orderDate": day, "totalAmountIncludingTax": 10, "currencyCode": ""} | more
    root = landing(
        customer_master=[version("2025-02-01 08:00:00", 100), version("2025-03-01 23:59:59", 50), version("2025-03-01 12:00:00", 1), version("2025-05-01", 0)],
        detailed_cust_ledger_entries=[{"customerNumber": "C1", "postingDate": day, "amountLcy": n} for day, n in (("2025-01-15", 30), ("2025-03-01", 20), ("2025-04-01", 7))],
        sales_orders=[order("early", "2025-01-31"), order("first", "2025-02-01"), order("changed", "2025-03-01"), order("no limit", "2025-06-01"),
                      order("foreign", "2025-03-01", currencyCode="EUR"), order("undated", None), order("unnamed", "2025-03-01", customerNumber=" ")])
    checked = credit.order_credit_check(spark, root)
    assert found(checked, "id", "creditLimit", "balance", "overLimit") == sorted([
        ("early", None, 30.0, None), ("first", 100.0, 30.0, False), ("changed", 50.0, 50.0, True), ("no limit", 0.0, 57.0, False),
        ("foreign", 50.0, 50.0, None), ("undated", None, None, None), ("unnamed", None, 0.0, None)], key=repr)
    plan = checked._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_all_pairs_of_similar_names_are_found(spark):
    rng = random.Random(2)
    names = {"".join(rng.choice("abé ") for _ in range(rng.randint(1, 13))).strip() for _ in range(250)} - {""}
    for name in list(names)[:150]:
        for _ in range(2):
            at = rng.randrange(len(name) + 1)
            name = name[:at] + rng.choice(["", "x", "b"]) + name[at + rng.randint(0, 1):]
        names.add(name.strip() or "y")
    df = spark.createDataFrame([("", "co", "Customer", n) for n in names], "_environment string, bcCompanyId string, partyType string, name string")
    expected = {(a, b, edits(a, b)) for a in names for b in names if a < b and abs(len(a) - len(b)) <= 2
                and edits(a, b) <= min(2, max(len(a), len(b)) // 5)}
    assert {(r.name1, r.name2, r.distance) for r in similar_names.similar_names(df).collect()} == expected
    assert len(expected) > 100


def test_names_compare_without_case_and_extra_blanks(spark, landing):
    names = {"a": "Northwind  Traders", "b": " NORTHWIND TRADERS", "c": "Northwind Tradérs", "d": "Other", "e": None, "f": " "}
    root = landing(customer_master=[{"id": i, "displayName": n} for i, n in names.items()],
                   master_records=[{"id": "v", "recordType": "Vendor", "displayName": "Northwind Traders"}])
    assert found(similar_names.similar_customers_and_vendors(spark, root), "firstId", "secondId", "distance") == [("a", "b", 0), ("a", "c", 1), ("b", "c", 1)]


def test_balances_add_up_below_their_heading(spark, landing):
    account = lambda number, kind, level: {"number": number, "accountType": kind, "indentation": level}
    root = landing(
        gl_accounts=[account("10", "Heading", 0), account("11", "Heading", 1), account("12 ", "Posting", 2), account("13", "Posting", None),
                     account("19", "Total", 0), account("20", "Posting", 1)],
        gl_entries=[{"accountNumber": n, "amount": a} for n, a in (("12", 5), ("12 ", 1), ("11", 2), ("20", 7), ("99", 100), ("13", None))])
    assert found(account_tree.account_tree_balances(spark, root), "accountNumber", "parentNumber", "depth", "ownBalance", "balance") == [
        ("10", None, 0, 0.0, 8.0), ("11", "10", 1, 2.0, 8.0), ("12", "11", 2, 6.0, 6.0), ("13", None, 0, 0.0, 0.0), ("19", None, 0, 0.0, 0.0),
        ("20", None, 0, 7.0, 7.0)]


def test_replayed_events_do_not_change_a_path(spark, landing):
    event = lambda i, kind, hour, **more: {"id": i, "eventType": kind, "sequence": hour, "occurredAt": f"2025-01-01 {hour:02}:00:00"} | more
    events = [event("1", "salesDocumentReleased", 1, documentNumber="SO1", documentType="Order"), event("2", "salesShipmentPosted", 4, sourceDocumentNumber="SO1 "),
              event("3", "salesDocumentReleased", 3, documentNumber="SO1", documentType="Quote"), event("4", "purchaseReceiptPosted", 3, sourceDocumentNumber="SO1")]
    root = landing(sales_orders=[{"number": "SO1"}, {"number": "SO2"}, {"number": " "}], document_events=[*events, events[1] | {"_loadedAt": "2025-02-01"}])
    path = "salesDocumentReleased > salesShipmentPosted"
    assert found(order_paths.order_paths(spark, root), "path", "step", "orderCount", "meanHours") == [
        ("", 0, 1, None), (path, 1, 1, None), (path, 2, 1, 3.0)]
    invoice = [{"orderNumber": n, "postingDate": "2025-01-09", "amount": 4} for n in ("SO1", "SO2", "SO2 ")]
    assert found(order_paths.lost_order_exits(spark, landing(
        sales_orders=[{"number": "SO1"}, {"number": "SO2"}, {"number": "SO3"}], posted_sales_invoices=invoice, document_events=events)),
        "orderNumber", "invoiceCount", "invoicedAmount") == [("SO2", 2, 8.0)]


def test_spans_of_months_count_each_customer_once(spark, tmp_path):
    rng = random.Random(3)
    sales = [(f"{'ab'[i % 2]}", f"C{int(rng.random() ** 2 * 3000)} ", dt.date(2025, rng.choice([1, 2, 3, 5, 8]), 3)) for i in range(20_000)]
    df = spark.createDataFrame([*sales, ("a", " ", dt.date(2024, 1, 1)), ("a", "C1", None)], "bcCompanyId string, sellToCustomerNumber string, postingDate date")
    spans = repeat_customers.customers_in_spans(repeat_customers.monthly_customers(df, str(tmp_path / "months"))).collect()
    assert len(spans) == 2 * 8 * 9 // 2
    for r in spans:
        exact = len({c for co, c, day in sales if co == r.bcCompanyId and r.firstMonth <= day.replace(day=1) <= r.lastMonth})
        assert abs(r.customerCount - exact) <= max(1, 0.05 * exact)


def test_a_closed_month_keeps_its_balances(spark, landing, tmp_path):
    entry = lambda co, n, day, account="10": [{"bcCompanyId": co, "transactionNumber": n, "postingDate": day, "accountNumber": a, "amount": x,
                                              "debitAmount": max(x, 0), "creditAmount": max(-x, 0)} for a, x in ((account, 5), ("20", -5))]
    accounts = [{"bcCompanyId": co, "number": n} for co in "ab" for n in ("10", "20")]
    first = entry("a", 1, "2025-01-05") + entry("a", 2, "2025-02-05") + entry("b", 1, "2025-02-01", "unknown")
    path = str(tmp_path / "close")
    close = lambda entries: found(month_end.month_end_close(spark, landing(gl_accounts=accounts, gl_entries=entries), "2025-02-10", path), "bcCompanyId", "unknownAccountEntries", "status")
    balances = lambda: found(month_end.closed_balances(spark, path), "bcCompanyId", "accountNumber", "balance")
    assert close(first) == [("a", 0, "Closed"), ("b", 1, "Refused")]
    assert balances() == [("a", "10", 10.0), ("a", "20", -10.0)]
    assert close(entry("a", 1, "2025-02-05") + entry("b", 1, "2025-02-01")) == [("a", 0, "Closed"), ("b", 0, "Closed")]
    assert balances() == [("a", "10", 10.0), ("a", "20", -10.0), ("b", "10", 5.0), ("b", "20", -5.0)]


def test_merging_a_night_leaves_stored_buckets_where_they_are(spark, landing):
    rng = random.Random(4)
    versions = [{"id": f"{rng.choice('aA')}{rng.randrange(60)}", "_environment": rng.choice([None, "", "x"]), "amount": i, "_loadedAt": f"2025-01-{i // 20 + 1:02} 00:{i % 20:02}:00",
                 "lastModifiedDateTime": rng.choice([None, f"2025-01-{rng.randint(1, 9):02}"])} for i in range(400)]
    landed = Landing(spark, landing(cust_ledger_entries=versions)).raw("cust_ledger_entries")
    late = F.col("_loadedAt") >= "2025-01-15"
    stored = bucketed.write_buckets(resolve_latest(landed.where(~late)), "test_bucketed_entries", 4)
    merged = bucketed.merged_with(stored, landed.where(late))
    assert rows(merged.drop("_envKey", "_environment")) == rows(resolve_latest(landed).drop("_environment"))
    plan = merged._jdf.queryExecution().executedPlan().toString()
    scan = plan[:plan.index("test_bucketed_entries")]
    assert "Exchange" not in scan[scan.index("SortMergeJoin"):]


def test_shipments_count_as_invoiced_within_their_days(spark):
    event = lambda i, kind, day, order: (i, "co", kind, dt.datetime(2025, 1, day, 12), order, f"D{i}", None)
    events = [event("1", "salesShipmentPosted", 1, "A"), event("2", "salesInvoicePosted", 4, "A "), event("3", "salesShipmentPosted", 1, "B"),
              event("4", "salesInvoicePosted", 5, "B"), event("5", "salesShipmentPosted", 6, "C"), event("6", "salesShipmentPosted", 5, "D"), event("7", "other", 9, None),
              event("8", "salesShipmentPosted", 1, " ")]
    df = spark.createDataFrame(events, "id string, bcCompanyId string, eventType string, occurredAt timestamp_ntz, sourceDocumentNumber string, documentNumber string, _environment string")
    assert sorted(r.orderNumber for r in uninvoiced_shipments(df, 3).collect()) == ["B", "D"]


def test_erasing_clears_all_versions_once(spark, landing, tmp_path):
    master = [{"id": "1", "number": "C1", "displayName": "Old", "email": "a@example.com", "blocked": ""},
              {"id": "1", "number": "C1 ", "displayName": "New", "blocked": "All", "_loadedAt": "2025-02-01"}, {"id": "2", "number": "C2", "displayName": "Kept", "blocked": "Ship"}]
    invoices = [{"sellToCustomerNumber": "C2", "sellToCustomerName": "Kept", "billToCustomerNumber": "C1", "billToName": "New"}]
    root, path = landing(customer_master=master, posted_sales_invoices=invoices), str(tmp_path / "erased")
    counts = ["tableName", "rowCount", "clearedValues"]
    assert found(erasure.erase_customer_data(spark, root, path=path), *counts) == [
        ("cust_ledger_entries", 0, 0), ("customer_master", 3, 3), ("posted_sales_invoices", 1, 1), ("sales_orders", 0, 0)]
    for table in erasure.PERSONAL_DATA:
        read_stored(spark, f"{path}/{table}").write.parquet(f"{tmp_path}/again/{table}.parquet")
    assert found(read_stored(spark, f"{path}/posted_sales_invoices"), "sellToCustomerName", "billToName") == [("Kept", None)]
    assert {r[2] for r in found(erasure.erase_customer_data(spark, f"{tmp_path}/again"), *counts)} == {0}


def test_every_fact_points_at_one_member(spark, landing, tmp_path):
    """Two customers and two invoices share a number; other facts name nothing, a blank or a member of another company."""
    root = landing(
        gl_accounts=[{"number": "10 ", "displayName": "Cash"}, {"number": " "}],
        customer_master=[{"id": "b", "number": "C1", "displayName": "Second"}, {"id": "a", "number": "C1 ", "displayName": "First"},
                         {"number": "C2", "bcCompanyId": "other"}],
        master_records=[{"recordType": "Item", "number": "I1"}, {"recordType": "Vendor", "number": "V1"}],
        gl_entries=[{"accountNumber": n, "amount": 5} for n in ("10", "10 ", " ", None, "99")],
        posted_sales_invoices=[{"id": "y", "number": "P1", "sellToCustomerNumber": "C9"}, {"id": "x", "number": "P1", "sellToCustomerNumber": "C1"},
                               {"number": "P2", "sellToCustomerNumber": "C2"}],
        posted_sales_invoice_lines=[{"documentNumber": d, "itemNumber": i, "lineAmount": 1} for d, i in (("P1 ", "I1"), ("P2", "V1"), (None, "I1"), ("P3", None))])
    for _ in range(2):
        report = star_schema.publish_star_schema(spark, root, f"{tmp_path}/star")
        assert found(report, *report.columns) == [("ledger", "account", 5, 3, 1), ("sales", "customer", 4, 3, 2), ("sales", "item", 4, 2, 1)]
    table = lambda name: read_stored(spark, f"{tmp_path}/star", name)
    assert found(table("sales").join(table("customer"), "customerKey"), "displayName") == sorted([("First",), *[(None,)] * 3], key=repr)
    assert table("ledger").join(table("account"), "accountKey").count() == 5


def test_refreshes_are_compared_without_building_them(spark, landing, tmp_path):
    day = lambda n: f"2025-01-{n:02}"
    row = lambda n, on, entry, amount, by=0, kind="Application": {
        "id": f"d{n}", "entryNumber": n, "postingDate": on and day(on), "custLedgerEntryNumber": entry, "amount": amount, "unappliedByEntryNumber": by, "entryType": kind}
    root = landing(detailed_cust_ledger_entries=[
        row(1, 1, 7, 100, kind="Initial Entry"), row(2, 2, 7, -40, by=5), row(3, 2, None, -1), row(4, 4, 7, -10),
        row(5, 5, 7, 40, kind="Correction"),  # undoes entry 2, which the refresh of day 6 is the first to lack
        row(6, 6, 8, -5, by=6),  # undone on its own day: that refresh never held it
        row(7, 8, 9, -5, by=99), row(8, None, 7, -5), row(9, 9, 7, 3, kind="Correction")])
    changes = full_refresh.full_refresh_changes(spark, root, f"{tmp_path}/feed")
    date = lambda n: dt.date(2025, 1, n)
    assert found(changes, "refreshDate", "applications", "added", "removed", "changed") == [
        (date(2), 2, 2, 0, 0), (date(4), 3, 1, 0, 1), (date(6), 2, 0, 1, 1), (date(8), 3, 1, 0, 0)]
    assert found(read_stored(spark, f"{tmp_path}/feed/removed"), "refreshDate", "id") == [(date(6), "d2")]
