"""Reading input tables and keeping intermediate ones in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import ensure_checkpoint_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path under the shared checkpoint folder, which every executor can read."""
    return f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Write `df` once to the shared folder and read it back.

    This cuts the lineage: lost executors cost no recomputation, and a table
    used twice is computed once. The files live as long as the session's
    checkpoints and are cleared with them.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_unique_ids(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, str]:
    """The rows, and the name of a column that tells them apart: the ids themselves unless some repeat.

    Otherwise rows are numbered in the order of their ids, missing ones last,
    so that a decision for the smallest id still falls on it.
    """
    if docs.groupBy(id_col).count().where("count > 1").isEmpty():
        return docs, id_col
    name = "_row"
    while name in docs.columns:
        name += "_"
    in_order = docs.orderBy(F.col(id_col).asc_nulls_last(), F.xxhash64(text_col))
    return staged(in_order.withColumn(name, F.monotonically_increasing_id()), "numbered"), name
