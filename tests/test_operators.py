"""Operator tests on small rows built here (all ids, names and amounts are made up for the tests)."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerloom.functions.windows import running_sum, running_sums
from ledgerloom.operators import current, exits, gaps
from ledgerloom.operators.components import connected_components
from ledgerloom.operators.dimensions import dimension_set_pivot, with_dimensions

T0 = dt.datetime(2025, 1, 1, 8, 0)


def ts(hours):
    return T0 + dt.timedelta(hours=hours)


VERSION_DDL = "id string, bcCompanyId string, v string, lastModifiedDateTime timestamp_ntz, _environment string, " \
              "_loadedAt timestamp_ntz, _runNumber string"


def test_newest_version_wins_and_first_load_is_kept(spark):
    rows = [
        ("AAA", "c1", "old", ts(0), "production", ts(1), "r1"),
        ("aaa", "c1", "new", ts(5), "production", ts(6), "r2"),
        ("aaa", "c1", "new", ts(5), "production", ts(9), "r3"),  # replay of the newest version
        ("aaa", "c1", "stale", ts(2), "production", ts(20), "r4"),  # older version landing late
        ("aaa", "c1", "undated", None, "production", ts(30), "r5"),  # null clock is oldest
        ("bbb", "c1", "x", ts(1), None, ts(1), "r1"),
        ("bbb", "c1", "y", ts(2), "", ts(2), "r2"),  # null and empty environment are one key
        ("bbb", "c1", "z", ts(3), "sandbox", ts(3), "r3"),
    ]
    df = spark.createDataFrame(rows, VERSION_DDL)
    got = {(r["_environment"] or "", r.id): (r.v, r._loadedAt, r._firstLoadedAt)
           for r in current.current_state(df).collect()}
    assert got[("production", "aaa")] == ("new", ts(9), ts(1))
    assert got[("", "bbb")] == ("y", ts(2), ts(1))
    assert got[("sandbox", "bbb")] == ("z", ts(3), ts(3))
    assert len(got) == 3


def test_replays_and_copies_change_nothing(spark):
    rows = [("k%d" % (i % 7), "c1", "v%d" % i, ts(i), "production", ts(i + 1), "r%d" % i) for i in range(30)]
    base = spark.createDataFrame(rows, VERSION_DDL)
    replayed = base.unionByName(base.withColumn("_runNumber", F.lit("again")).withColumn(
        "_loadedAt", F.col("_loadedAt") + F.expr("interval 1 hour"))).unionByName(base)
    cols = ["id", "v", "lastModifiedDateTime"]
    a = sorted(tuple(r) for r in current.resolve_latest(base).select(*cols).collect())
    b = sorted(tuple(r) for r in current.resolve_latest(replayed).select(*cols).collect())
    assert a == b


def test_ties_read_from_files_resolve_the_same_way_and_prune_columns(spark, tmp_path):
    # Versions of one record that tie on source clock and load time but differ:
    # the winner is whichever the files order last, the same on every read.
    rows = [("k%d" % (i % 5), "c1", "v%d" % i, ts(1), "production", ts(2), "r1") for i in range(40)]
    path = str(tmp_path / "tied")
    spark.createDataFrame(rows, VERSION_DDL).repartition(3).write.parquet(path)
    picks = [
        sorted(tuple(r) for r in current.resolve_latest(spark.read.parquet(path), from_files=True)
               .select("id", "v").collect())
        for _ in range(3)
    ]
    assert picks[0] == picks[1] == picks[2]
    assert [r[0] for r in picks[0]] == ["k0", "k1", "k2", "k3", "k4"]
    narrow = current.resolve_latest(spark.read.parquet(path), from_files=True).select("id", "bcCompanyId")
    scan = narrow._jdf.queryExecution().executedPlan().toString()
    assert "v:string" not in scan and "_runNumber" not in scan


ORDER_DDL = "id string, bcCompanyId string, number string, lastModifiedDateTime timestamp_ntz, _environment string, " \
            "_loadedAt timestamp_ntz, _runNumber string"
EVENT_DDL = "id string, bcCompanyId string, sequence bigint, eventType string, occurredAt timestamp_ntz, " \
            "documentType string, documentNumber string, documentId string, sourceDocumentNumber string, " \
            "_environment string"


def _event(seq, etype, at, doc_type=None, number=None, doc_id=None, source=None):
    return (f"e{seq}", "c1", seq, etype, at, doc_type, number, doc_id, source, "production")


def test_exit_rules_truth_table(spark):
    orders = [
        ("o-id", "c1", "SO1", ts(0), "production", ts(0), "r"),       # deleted by id
        ("o-num", "c1", "SO2 ", ts(0), "production", ts(0), "r"),     # cancelled by number, padded number
        ("o-both", "c1", "SO3", ts(0), "production", ts(0), "r"),     # by-id delete seq 10 vs cancel seq 10: id wins
        ("o-late", "c1", "SO4", ts(0), "production", ts(0), "r"),     # cancel seq 11 beats delete-by-id seq 5
        ("o-post", "c1", "SO5", ts(0), "production", ts(0), "r"),     # posted, not changed after: Posted
        ("o-open", "c1", "SO6", ts(50), "production", ts(50), "r"),   # posted, changed after: stays Active
        ("o-none", "c1", "SO7", ts(0), "production", ts(0), "r"),     # no events
        ("o-sand", "c1", "SO2", ts(0), "sandbox", ts(0), "r"),        # other environment: Active
    ]
    events = [
        _event(1, "salesDocumentDeleted", ts(1), "Order", "SO1", "O-ID"),
        _event(2, "salesDocumentCancelled", ts(2), "Order", "SO2"),
        _event(10, "salesDocumentDeleted", ts(3), "Order", "SO3", "o-both"),
        _event(10, "salesDocumentCancelled", ts(3), "Order", "SO3"),
        _event(5, "salesDocumentDeleted", ts(4), "Order", "SO4", "o-late"),
        _event(11, "salesDocumentCancelled", ts(5), "Order", "SO4"),
        _event(12, "salesShipmentPosted", ts(6), "Shipment", "SH1", None, "SO5"),
        _event(13, "salesInvoicePosted", ts(7), "Invoice", "SI1", None, "SO6"),
        _event(14, "salesDocumentDeleted", ts(8), "Quote", "SO7"),  # a quote, not the order SO7
    ]
    o = spark.createDataFrame(orders, ORDER_DDL)
    e = spark.createDataFrame(events, EVENT_DDL)
    state = exits.with_derived_state(current.resolve_latest(o), exits.document_exits(e), "salesOrders")
    got = {(r._environment, r.id): (r._rowState, r._exitRef) for r in state.collect()}
    assert got[("production", "o-id")] == ("Deleted", None)
    assert got[("production", "o-num")] == ("Cancelled", "SO2")
    assert got[("production", "o-both")] == ("Deleted", None)
    assert got[("production", "o-late")] == ("Cancelled", "SO4")
    assert got[("production", "o-post")] == ("Posted", "SH1")
    assert got[("production", "o-open")] == ("Active", None)
    assert got[("production", "o-none")] == ("Active", None)
    assert got[("sandbox", "o-sand")] == ("Active", None)


def test_chunked_running_sum_equals_plain_window(spark):
    random.seed(3)
    rows = []
    for i in range(3000):
        key = "HOT" if i % 3 else f"k{i % 11}"  # one key holds two thirds of the rows
        amount = None if i % 97 == 0 else Decimal(random.randint(-5000, 5000)) / 100
        rows.append((key, dt.date(2025, 1, 1) + dt.timedelta(days=random.randint(0, 40)), i, amount))
    df = spark.createDataFrame(rows, "k string, d date, n bigint, amount decimal(38,20)")
    chunked = running_sum(df, ["k"], ["d", "n"], "amount", "rs", [F.col("d"), F.floor(F.col("n") / 64)])
    w = Window.partitionBy("k").orderBy("d", "n").rowsBetween(Window.unboundedPreceding, 0)
    plain = df.withColumn("rs", F.sum("amount").over(w))
    assert sorted(map(tuple, chunked.select("k", "n", "rs").collect())) == sorted(
        map(tuple, plain.select("k", "n", "rs").collect()))


def test_running_sums_at_two_levels_share_their_chunks(spark):
    rng = random.Random(4)
    rows = [(rng.choice("ab"), rng.choice(["x", "y", None]), i, None if i % 5 else Decimal(rng.randint(-99, 99))) for i in range(400)]
    df = spark.createDataFrame(rows, "k string, c string, n bigint, amount decimal(38,20)")
    chunked = running_sums(df, ["k"], ["n"], {"fine": ("amount", ["c"]), "all": ("amount", [])}, [F.floor(F.col("n") / 16)])
    plain = df.withColumns({out: F.sum("amount").over(Window.partitionBy(*keys).orderBy("n").rowsBetween(Window.unboundedPreceding, 0))
                            for out, keys in (("fine", ["k", "c"]), ("all", ["k"]))})
    assert sorted(chunked.collect(), key=lambda r: r.n) == sorted(plain.collect(), key=lambda r: r.n)
    assert chunked._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1


def test_gaps_across_range_boundaries_match_brute_force(spark):
    random.seed(5)
    present = sorted(random.sample(range(1, 400), 330))
    rows = [("c1", "production", s) for s in present] + [("c1", "production", present[3])]
    rows += [("c2", "", s) for s in (7, 8, 9, 15, 16, 40)]
    df = spark.createDataFrame(rows, "bcCompanyId string, _environment string, sequence bigint")
    got = sorted(tuple(r) for r in gaps.gaps_between(gaps.islands(df, width=16)).collect())
    expected = []
    for company, env, seqs in (("c1", "production", present), ("c2", "", [7, 8, 9, 15, 16, 40])):
        for a, b in zip(seqs, seqs[1:]):
            if b - a > 1:
                expected.append((company, env, a + 1, b - 1, b - a - 1))
    assert got == sorted(expected)


def test_components_match_union_find(spark):
    random.seed(11)
    nodes = [f"D{i:03d}" for i in range(120)]
    edges = [(random.choice(nodes), random.choice(nodes)) for _ in range(90)]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    expected = {n: min(members[find(n)]) for n in nodes}
    node_df = spark.createDataFrame([("c1", n) for n in nodes], "bcCompanyId string, node string")
    edge_df = spark.createDataFrame([("c1", a, b) for a, b in edges], "bcCompanyId string, src string, dst string")
    got = {r.node: r.component for r in connected_components(node_df, edge_df).collect()}
    assert got == expected


def test_pivot_join_never_multiplies_rows(spark):
    entries = spark.createDataFrame(
        [(1, "c1", "co", "DEPT", "Dept", "SALES", "Sales", 1, "production", "a"),
         (1, "c1", "co", "DEPT", "Dept", "ADMIN", "Admin", 1, "sandbox", "b"),  # same slot twice: largest wins
         (1, "c1", "co", "AREA", "Area", "NORTH", "North", 0, "production", "c"),
         (2, "c1", "co", "PROJ", "Project", "P1", "P one", 3, "production", "d")],
        "dimensionSetId bigint, bcCompanyId string, bcCompanyName string, dimensionCode string, "
        "dimensionName string, dimensionValueCode string, dimensionValueName string, "
        "globalDimensionNumber int, _environment string, id string",
    )
    pivot = dimension_set_pivot(entries)
    facts = spark.createDataFrame([(1, "c1"), (1, "c1"), (2, "c1"), (0, "c1"), (None, "c1"), (9, "c1")],
                                  "dimensionSetId bigint, bcCompanyId string")
    out = with_dimensions(facts, pivot, ["dimension1ValueCode", "dimension3ValueCode"]).collect()
    assert len(out) == 6
    by_set = {(r.dimensionSetId, r.dimension1ValueCode, r.dimension3ValueCode) for r in out}
    assert (1, "SALES", None) in by_set and (2, None, "P1") in by_set and (0, None, None) in by_set


def test_facts_without_a_set_spread_and_never_match(spark):
    # Pivot rows for set 0 and for negative sets must not attach to facts
    # without a set, whatever join key those facts are spread over.
    pivot = spark.createDataFrame(
        [(s, "c1", f"v{s}") for s in range(-1100, 3)],
        "dimensionSetId bigint, bcCompanyId string, dimension1ValueCode string",
    )
    facts = spark.createDataFrame(
        [(f"e{i}", 0 if i % 3 else None, "c1") for i in range(3000)] + [("x1", 1, "c1"), ("x2", -5, "c1")],
        "id string, dimensionSetId bigint, bcCompanyId string",
    )
    out = with_dimensions(facts, pivot, ["dimension1ValueCode"])
    rows = {r.id: r.dimension1ValueCode for r in out.collect()}
    assert len(rows) == out.count() == 3002
    assert rows["x1"] == "v1" and rows["x2"] == "v-5"
    assert all(rows[f"e{i}"] is None for i in range(3000))


def test_open_and_overlapping_fiscal_periods_match_by_date(spark):
    from ledgerloom.plans.ledger import with_fiscal_period

    d = dt.date
    periods = spark.createDataFrame(
        [("c", d(1900, 1, 1), None, 1900, 1, "open"), ("c", d(2025, 1, 1), d(2025, 1, 31), 2025, 1, "jan"), ("c", d(2025, 3, 1), d(2025, 2, 1), 2025, 3, "inverted")],
        "bcCompanyId string, startingDate date, endingDate date, fiscalYear int, periodNumber int, name string")
    entries = spark.createDataFrame([(1, "c", d(2025, 1, 31)), (2, "c", d(2098, 5, 5)), (3, "x", d(2025, 1, 1)), (4, "c", None)],
                                    "n int, bcCompanyId string, postingDate date")
    got = {(r.n, r._fName) for r in with_fiscal_period(entries, periods, entries).collect()}
    assert got == {(1, "open"), (1, "jan"), (2, "open"), (3, None), (4, None)}


def test_long_chains_are_one_component(spark):
    nodes = spark.createDataFrame([("c", str(i)) for i in range(1000, 1301)], "bcCompanyId string, node string")
    edges = spark.createDataFrame([("c", str(i), str(i + 1)) for i in range(1000, 1300)], "bcCompanyId string, src string, dst string")
    assert {r.component for r in connected_components(nodes, edges).collect()} == {"1000"}
