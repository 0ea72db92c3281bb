"""Customers, and vendors, that were probably entered twice under similar names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import env_key, norm_id
from ..session import stored
from ..sources.landing import Landing

GROUP = ["_environment", "bcCompanyId", "partyType"]


def similar_customers_and_vendors(spark, root: str) -> DataFrame:
    """Pairs of customers, or vendors, of one company and environment whose names differ in at most two characters and a fifth of their length."""
    lake = Landing(spark, root)
    parties = lake.resolved("customer_master").withColumn("partyType", F.lit("Customer")).unionByName(
        lake.resolved("master_records").where("recordType = 'Vendor'").withColumn("partyType", F.lit("Vendor")), allowMissingColumns=True)
    name = F.trim(F.regexp_replace(F.lower("displayName"), r"(?U)\s+", " "))
    parties = stored(parties.select(env_key().alias("_environment"), "bcCompanyId", "partyType", norm_id().alias("id"), name.alias("name")).where("name <> ''"), "parties")
    pairs = similar_names(parties.select(*GROUP, "name").distinct())
    side = lambda n: parties.select(*GROUP, F.col("id").alias(f"id{n}"), F.col("name").alias(f"name{n}"))
    # Equal names need no comparison, only their different ids.
    equal = side(1).join(side(2).withColumn("name1", F.col("name2")), [*GROUP, "name1"]).where("id1 < id2").withColumn("distance", F.lit(0))
    unlike = pairs.join(side(1), [*GROUP, "name1"]).join(side(2), [*GROUP, "name2"])
    first, second = F.struct(F.col("id1").alias("id"), F.col("name1").alias("name")), F.struct(F.col("id2").alias("id"), F.col("name2").alias("name"))
    return equal.unionByName(unlike).select(*GROUP, F.least(first, second).alias("a"), F.greatest(first, second).alias("b"), "distance").select(
        *GROUP, F.col("a.id").alias("firstId"), F.col("b.id").alias("secondId"), F.col("a.name").alias("firstName"),
        F.col("b.name").alias("secondName"), "distance")


def similar_names(names: DataFrame) -> DataFrame:
    """Pairs (name1 < name2) of different names of a group that are at most `distance` edits apart, 1 or 2 by their length.

    An edit changes at most as many letter groups of size q as these are long. So two names that are d edits apart have
    one of their q * d + 1 rarest groups in common, if they are long enough to have one left at all. Only such names are
    compared: pairs of up to 9 characters (one edit) by their pairs of letters, longer ones (two edits) by threes.
    """
    size = F.char_length("name")
    near = [_near(names.where(size.between(4, 9)), 2, 1).where("greatest(char_length(name1), char_length(name2)) between 5 and 9"),
            _near(names.where(size >= 8), 3, 2).where("greatest(char_length(name1), char_length(name2)) >= 10")]
    return near[0].unionByName(near[1])


def _near(names: DataFrame, q: int, edits: int) -> DataFrame:
    """Pairs of names with a rare letter group in common that are at most `edits` apart."""
    grams = names.withColumn("gram", F.explode(F.expr(f"array_distinct(transform(sequence(1, char_length(name) - {q - 1}), i -> substring(name, i, {q})))")))
    counts = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("names"))
    rarest = Window.partitionBy(*GROUP, "name").orderBy("names", "gram")
    keys = grams.join(counts, "gram").withColumn("rank", F.row_number().over(rarest)).where(F.col("rank") <= q * edits + 1)
    side = lambda n: keys.select(*GROUP, "gram", F.col("name").alias(f"name{n}"))
    pairs = side(1).join(side(2), [*GROUP, "gram"]).where(
        (F.col("name1") < F.col("name2")) & (F.abs(F.char_length("name1") - F.char_length("name2")) <= edits))
    return pairs.withColumn("distance", F.levenshtein("name1", "name2", edits)).where("distance > 0").drop("gram").distinct()
