"""Reports over a few hand-made landing rows with the rows they must return (all names, numbers and amounts are made up)."""

import datetime as dt

from ledgerloom.plans import analytics, inventory, ledger


def found(df, *columns):
    plain = lambda v: float(v) if type(v).__name__ == "Decimal" else v
    return sorted((tuple(plain(v) for v in row) for row in df.select(*columns).collect()), key=repr)


def test_gross_margin_turns_outbound_signs_around(spark, landing):
    sale = {"itemLedgerEntryType": "Sale", "itemNumber": "A", "postingDate": "2025-03-09", "valuedQuantity": -2, "salesAmountActual": 50,
            "costAmountActual": -30, "inventoriable": True}
    charge = sale | {"valuedQuantity": 0, "salesAmountActual": 0, "costAmountActual": -10, "inventoriable": False}
    root = landing(value_entries=[sale, charge, sale | {"itemLedgerEntryType": "Purchase"}, sale | {"itemNumber": "B", "salesAmountActual": 0}])
    assert found(inventory.gross_margin(spark, root), "itemNumber", "periodStart", "quantitySold", "revenue", "costOfGoodsSold", "grossMargin",
                 "grossMarginPercent") == [
        ("A", dt.date(2025, 3, 1), 2.0, 50.0, 40.0, 10.0, 20.0), ("B", dt.date(2025, 3, 1), 2.0, 0.0, 30.0, -30.0, None)]


def test_trial_balance_counts_overlaps_twice_and_falls_back_to_months(spark, landing):
    entry = lambda day, amount: {"accountNumber": "10 ", "postingDate": day, "amount": amount, "debitAmount": amount, "creditAmount": 0}
    period = lambda n, start, end: {"startingDate": start, "endingDate": end, "periodNumber": n, "fiscalYear": 2025, "name": f"P{n}"}
    root = landing(gl_entries=[entry("2025-01-31", 1), entry("2025-02-01", 2), entry("2024-12-31", 4)], gl_accounts=[{"number": "10", "displayName": "Cash"}],
                   fiscal_periods=[period(1, "2025-01-01", "2025-01-31"), period(13, "2025-01-31", "2025-01-31"), period(2, "2025-02-01", None)])
    assert found(ledger.trial_balance(spark, root), "accountName", "periodStart", "fiscalPeriodName", "calendarFallback", "netChange", "balanceToDate") == [
        ("Cash", dt.date(2024, 12, 1), "December", 1, 4.0, 4.0), ("Cash", dt.date(2025, 1, 1), "P1", 0, 1.0, 5.0),
        ("Cash", dt.date(2025, 1, 31), "P13", 0, 1.0, 6.0), ("Cash", dt.date(2025, 2, 1), "P2", 0, 2.0, 8.0)]


def test_document_chains_hold_every_document(spark, landing):
    event = lambda kind, number, source=None, result=None: {
        "eventType": kind, "documentNumber": number, "sourceDocumentNumber": source, "resultDocumentNumber": result, "sequence": 1, "occurredAt": "2025-01-01"}
    root = landing(
        document_events=[event("salesShipmentPosted", "SH1", "SO1 "), event("salesInvoicePosted", "IN1", "SO1", "PI1"),
                         event("salesDocumentReleased", "SO2", "SO1"), event("salesDocumentDeleted", " ")],
        posted_sales_invoices=[{"number": "PI1", "orderNumber": ""}, {"number": "PI9", "orderNumber": "SO3"}], sales_orders=[{"number": "SO4"}])
    chains = {row[0]: row[1:] for row in found(analytics.document_chain_components(spark, root), "documentNumber", "componentId", "componentSize")}
    assert {n: chains[n] for n in ("IN1", "PI1", "SH1", "SO1")} == dict.fromkeys(("IN1", "PI1", "SH1", "SO1"), ("IN1", 4))
    assert (chains["PI9"], chains["SO3"], chains["SO4"], chains["SO2"]) == (("PI9", 2), ("PI9", 2), ("SO4", 1), ("SO2", 1))
    assert len(chains) == 8
