"""Mixing sources to target weights, with DataFrame functions only.

Each source's weight is its share of all tokens raised to an exponent between 0
(all sources alike) and 1 (as they are). The exponent is found by bisection on
the small table of source totals, to meet an entropy or a repetition limit.

The weights are then realised exactly: every pass over a source visits its
blocks in a new random order, and the last pass stops within the block where
the source's token budget ends. Blocks spread one large source over many tasks,
and only totals per block are ever summed in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.windows import running_sum
from ledgerloom.llm.tables import staged

BLOCKS = 64
# 4,096 ranges of 64-bit keys.
KEY_RANGE_BITS = 52
# Points tried in each step of the search, and steps: the exponent is right to 16^-6.
POINTS, STEPS = 16, 6


def word_count(text: Column) -> Column:
    """Words of a text and one end mark, so that no document is free."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long") + 1


def source_shares(totals: DataFrame) -> DataFrame:
    """Add each source's share of all tokens to rows (source, tokens)."""
    whole = totals.agg(F.sum("tokens")).first()[0]
    return totals.withColumn("share", F.col("tokens") / F.lit(whole).cast("double"))


def find_exponent(shares: DataFrame, entropy: float | None = None, max_repeats: float | None = None) -> float:
    """The smallest exponent at which the weights' entropy (in nats) or the repetition of any source is within the limit.

    Repetition is counted with the budget that passes over every source at
    least once. Both measures fall as the exponent grows. 1 if no exponent
    meets the limit.
    """
    if (entropy is None) == (max_repeats is None):
        raise ValueError("give either entropy or max_repeats")
    power = F.pow("share", F.col("exponent"))
    low, high = 0.0, 1.0
    for _ in range(STEPS):
        tried = [low + (high - low) * i / POINTS for i in range(POINTS + 1)]
        found = (
            shares.select("share", F.explode(F.array(*map(F.lit, tried))).alias("exponent"))
            .select("exponent", "share", power.alias("power"), (power / F.col("share")).alias("repeats"))
            .groupBy("exponent").agg(
                F.sum("power").alias("total"), F.sum(F.col("power") * F.log("share")).alias("logs"),
                (F.max("repeats") / F.min("repeats")).alias("repeats"))
            .select("exponent", "repeats", (F.log("total") - F.col("exponent") * F.col("logs") / F.col("total")).alias("entropy"))
        )
        limit = F.col("entropy") <= entropy if entropy is not None else F.col("repeats") <= max_repeats
        first = found.where(limit).agg(F.min("exponent")).first()[0]
        if first is None:
            return 1.0
        at = tried.index(first)
        low, high = tried[max(0, at - 1)], tried[at]
    return high


def mix_sources(docs: DataFrame, entropy: float | None = None, max_repeats: float | None = None, budget: int | None = None, seed: int = 0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Documents repeated or left out so that each source holds its weight's part of the tokens.

    Adds to every column of `docs`: `pass` (0 for a document's first copy) and
    `position` (0 to 1; ordered by it, all sources run side by side at their
    weights). `budget` is the mix's size in words; without it, the mix is as
    large as it takes to hold every document at least once. A null source is a
    source of its own. Rows repeated under one id are taken together. An empty
    table gives an empty mix. Columns of `docs` named pass or position are replaced.
    """
    source = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("-"))
    key = F.xxhash64(F.lit(seed), F.col(id_col))
    block = F.pmod(F.xxhash64(key), F.lit(BLOCKS)).cast("int")
    measured = staged(docs.select(source.alias("_source"), key.alias("_key"), block.alias("_block"), word_count(F.col(text_col)).alias("tokens")), "measured")
    blocks = staged(measured.groupBy("_source", "_block").agg(F.sum("tokens").alias("tokens")), "block-totals")
    shares = source_shares(blocks.groupBy("_source").agg(F.sum("tokens").alias("tokens")))
    exponent = find_exponent(shares, entropy, max_repeats)
    budgets = _budgets(shares, exponent, budget)
    plan = staged(_schedule(measured, blocks, budgets, seed), "mixing-plan")
    # The plan has BLOCKS rows a source and pass; Spark broadcasts it if it is small.
    # The document's own columns travel inside one, where their names can't clash.
    keyed = docs.select(F.struct("*").alias("_doc"), source.alias("_own_source"), key.alias("_own_key"), block.alias("_own_block"))
    taken = (F.col("_own_source") == F.col("_source")) & (F.col("_own_block") == F.col("_block")) & (F.col("_own_key") <= F.col("_until"))
    own = [F.col("_doc")[c].alias(c) for c in docs.columns if c not in ("pass", "position")]
    return keyed.join(plan, taken).select(*own, "pass", "position")


def _budgets(shares: DataFrame, exponent: float, budget: int | None) -> DataFrame:
    """(source, budget, repeats): the tokens each source gives, and how often it is passed over."""
    power = shares.withColumn("_power", F.pow("share", F.lit(exponent)))
    total, least = power.agg(F.sum("_power"), F.min(F.col("_power") / F.col("tokens"))).first()
    # The default budget passes once over the source that is repeated least.
    size = F.col("_power") * (F.lit(budget) / F.lit(total) if budget is not None else 1 / F.lit(least)).cast("double")
    return power.select(
        "_source", F.round(size).cast("long").alias("budget"), F.floor(F.round(size) / F.col("tokens")).alias("repeats"))


def _schedule(measured: DataFrame, blocks: DataFrame, budgets: DataFrame, seed: int) -> DataFrame:
    """(source, block, pass, position, until): the blocks each pass takes, whole or up to a key."""
    order = Window.partitionBy("_source").orderBy("pass", F.xxhash64(F.lit(seed), "pass", "_block"), "_block")
    planned = (
        blocks.join(budgets, "_source").withColumn("pass", F.explode(F.sequence(F.lit(0), F.col("repeats").cast("int"))))
        .withColumn("_before", F.coalesce(F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .where(F.col("_before") < F.col("budget"))
        .withColumn("_need", F.col("budget") - F.col("_before"))
    )
    # In the one block per source where the budget ends, documents are taken by key until it is met.
    last = planned.where(F.col("_need") < F.col("tokens")).select("_source", "_block", "pass", "_need")
    # The block of a large source is summed in ranges of keys, so that no task sorts all of it.
    summed = running_sum(measured.join(last, ["_source", "_block"]), ["_source", "_block", "pass"], ["_key"], "tokens", "_sum", [F.shiftright("_key", KEY_RANGE_BITS)])
    ends = summed.where(F.col("_sum") - F.col("tokens") < F.col("_need")).groupBy("_source", "_block", "pass").agg(F.max("_key").alias("_end"))
    return planned.join(ends, ["_source", "_block", "pass"], "left").select(
        "_source", "_block", "pass", (F.col("_before") / F.col("budget")).alias("position"),
        F.coalesce("_end", F.lit(2**63 - 1)).alias("_until"))
