"""The chart of accounts as a tree with balances, and ledger totals over any choice of dimensions."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import MONEY, code, non_blank
from ..operators.current import current_state_sql, first_by_id
from ..operators.dimensions import dimension_set_pivot_sql, with_dimensions
from ..session import stored
from ..sources.landing import Landing


def account_tree_balances(spark, root: str) -> DataFrame:
    """Every account with its parent heading, its depth, its own balance and that of all accounts below it."""
    lake = Landing(spark, root)
    accounts = first_by_id(lake.resolved("gl_accounts").where(non_blank("number")), [F.col("bcCompanyId"), code("number").alias("accountNumber")],
                           ["accountType", "indentation"])
    own = lake.resolved("gl_entries").groupBy("bcCompanyId", code("accountNumber").alias("accountNumber")).agg(F.sum("amount").alias("ownBalance"))
    chart = stored(with_parents(accounts).join(own, ["bcCompanyId", "accountNumber"], "left").withColumn(
        "ownBalance", F.coalesce("ownBalance", F.lit(0)).cast(MONEY)), "chart")
    # Each account with itself and every heading above it: an amount counts once for each.
    above = spark.sql("""WITH RECURSIVE above(bcCompanyId, accountNumber, ownBalance, heading, steps) AS (
        SELECT bcCompanyId, accountNumber, ownBalance, accountNumber, 0 FROM {chart}
        UNION ALL
        SELECT a.bcCompanyId, a.accountNumber, a.ownBalance, c.parentNumber, a.steps + 1
        FROM above a JOIN {chart} c ON c.bcCompanyId = a.bcCompanyId AND c.accountNumber = a.heading WHERE c.parentNumber IS NOT NULL)
        SELECT * FROM above""", chart=chart)
    above = stored(above, "account_headings")
    depth = above.groupBy("bcCompanyId", "accountNumber").agg(F.max("steps").alias("depth"))
    balance = above.groupBy("bcCompanyId", F.col("heading").alias("accountNumber")).agg(F.sum("ownBalance").cast(MONEY).alias("balance"))
    return chart.join(depth, ["bcCompanyId", "accountNumber"]).join(balance, ["bcCompanyId", "accountNumber"]).select(
        "bcCompanyId", "accountNumber", "accountType", "parentNumber", "depth", "ownBalance", "balance")


def with_parents(accounts: DataFrame) -> DataFrame:
    """Add `parentNumber`: the nearest account before with a smaller indentation, if that is a heading.

    A Total closes its heading, so what follows it at a deeper level has no parent. Every account asks for the last
    account before it on each smaller level; the nearest of the answers is the one.
    """
    level = F.greatest(F.coalesce("indentation", F.lit(0)), F.lit(0))
    levels = accounts.withColumn("level", level)
    asked = levels.where("level > 0").select("bcCompanyId", "accountNumber", F.explode(F.expr("sequence(0, level - 1)")).alias("level"))
    known = levels.withColumn("found", F.struct("accountNumber", "accountType"))
    before = Window.partitionBy("bcCompanyId", "level").orderBy("accountNumber").rowsBetween(Window.unboundedPreceding, -1)
    nearest = known.select("bcCompanyId", "accountNumber", "level", "found").unionByName(asked, allowMissingColumns=True).withColumn(
        "before", F.last("found", ignorenulls=True).over(before)).where("found is null").groupBy("bcCompanyId", "accountNumber").agg(
        F.max("before").alias("before"))
    return accounts.join(nearest, ["bcCompanyId", "accountNumber"], "left").select(
        "bcCompanyId", "accountNumber", "accountType", F.when(F.col("before.accountType") == "Heading", F.col("before.accountNumber")).alias("parentNumber"))


def ledger_totals_by_dimensions(spark, root: str, slots: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Net change and entries per account for every subset of the chosen global dimensions.

    `groupedBy` names the subset. A value code is null outside it, and inside it for entries without a value.
    """
    lake = Landing(spark, root)
    slots = tuple(sorted(slots))
    codes = [f"dimension{n}ValueCode" for n in slots]
    # Entries are summed per dimension set first; only these sums meet the dimensions and are repeated for each subset.
    sums = lake.resolved("gl_entries").groupBy("bcCompanyId", code("accountNumber").alias("accountNumber"), "dimensionSetId").agg(
        F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("entries"))
    keys = ["bcCompanyId", "accountNumber"]
    subsets = [[*keys, *chosen] for n in range(len(codes) + 1) for chosen in combinations(codes, n)]
    grouped = F.concat_ws(",", *[F.when(F.grouping(c) == 0, str(n)) for n, c in zip(slots, codes)])
    columns = [*keys, *codes]
    return with_dimensions(sums, lake.dimension_pivot(), codes).groupingSets([[F.col(c) for c in s] for s in subsets], *columns).agg(
        grouped.alias("groupedBy"), F.sum("amount").cast(MONEY).alias("netChange"), F.sum("entries").alias("entryCount")).select(
        *keys, "groupedBy", *codes, F.coalesce("netChange", F.lit(0)).cast(MONEY).alias("netChange"), "entryCount")


# SQL (DuckDB dialect) stating what the jobs above return.

ACCOUNT_TREE_BALANCES_SQL = f"""WITH RECURSIVE a AS (
  SELECT bcCompanyId, rtrim(number) AS accountNumber, accountType, coalesce(indentation, 0) AS indentation FROM ({current_state_sql("gl_accounts")})
  WHERE rtrim(number) <> '' QUALIFY row_number() OVER (PARTITION BY bcCompanyId, rtrim(number) ORDER BY id, coalesce(_environment, '')) = 1),
p AS (SELECT a.*, (SELECT max(b.accountNumber) FROM a b WHERE b.bcCompanyId = a.bcCompanyId AND b.accountNumber < a.accountNumber
                   AND b.indentation < a.indentation) AS nearest FROM a),
c AS (SELECT p.*, h.accountNumber AS parentNumber, coalesce((SELECT sum(e.amount) FROM ({current_state_sql("gl_entries")}) e
        WHERE e.bcCompanyId = p.bcCompanyId AND rtrim(e.accountNumber) = p.accountNumber), 0) AS ownBalance
      FROM p LEFT JOIN a h ON h.bcCompanyId = p.bcCompanyId AND h.accountNumber = p.nearest AND h.accountType = 'Heading'),
up AS (SELECT bcCompanyId, accountNumber, ownBalance, accountNumber AS heading, 0 AS steps FROM c
  UNION ALL SELECT u.bcCompanyId, u.accountNumber, u.ownBalance, c.parentNumber, steps + 1 FROM up u
    JOIN c ON c.bcCompanyId = u.bcCompanyId AND c.accountNumber = u.heading WHERE c.parentNumber IS NOT NULL)
SELECT bcCompanyId, accountNumber, accountType, parentNumber, ownBalance,
  (SELECT max(steps) FROM up WHERE up.bcCompanyId = c.bcCompanyId AND up.accountNumber = c.accountNumber) AS depth,
  (SELECT sum(ownBalance) FROM up WHERE up.bcCompanyId = c.bcCompanyId AND up.heading = c.accountNumber) AS balance FROM c"""

_SUBSETS = [[n for n in (1, 2, 3) if mask >> (n - 1) & 1] for mask in range(8)]
LEDGER_TOTALS_BY_DIMENSIONS_SQL = f"""WITH e AS (
  SELECT e.bcCompanyId, rtrim(e.accountNumber) AS accountNumber, e.amount, p.dimension1ValueCode, p.dimension2ValueCode, p.dimension3ValueCode
  FROM ({current_state_sql("gl_entries")}) e LEFT JOIN ({dimension_set_pivot_sql(current_state_sql("dimension_set_entries"))}) p
    ON p.dimensionSetId = e.dimensionSetId AND p.bcCompanyId = e.bcCompanyId AND e.dimensionSetId <> 0)
""" + "\nUNION ALL ".join(f"""SELECT bcCompanyId, accountNumber, '{",".join(map(str, subset))}' AS groupedBy,
  {", ".join(f"{f'dimension{n}ValueCode' if n in subset else 'NULL'} AS dimension{n}ValueCode" for n in (1, 2, 3))},
  coalesce(sum(amount), 0) AS netChange, count(*) AS entryCount FROM e GROUP BY {", ".join(["bcCompanyId", "accountNumber", *[f"e.dimension{n}ValueCode" for n in subset]])}"""
    for subset in _SUBSETS)
