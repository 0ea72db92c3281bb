"""From raw documents to packed training sequences.

Each stage takes the documents its predecessor kept, and the folder of the
input tables. `run` writes every stage's result to the shared folder and reads
it back for the next one, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import exact_dedup, mixing, packing, quality, setsketch
from ledgerloom.llm.queries import learnable_labels
from ledgerloom.llm.tables import read_table, staged


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.keep_good(docs, quality.fit(docs, learnable_labels(spark, folder)))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first of all documents with the same text."""
    return exact_dedup.keep_first_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates: five-word shingles, at least 80 % shared."""
    return setsketch.keep_one_of_each(docs, size=5, percent=80)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of small sources, up to twice, and keep every document at least once."""
    # Packed into one column, a document's own columns can have any name.
    whole = docs.select(F.struct("*").alias("document"), "doc_id", "text", "source")
    return mixing.mix_sources(whole, max_repeats=2.0).select("document.*")


def pack_into_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lay the documents out in training sequences of 1024 tokens."""
    return packing.pack_documents(docs, size=1024, end_id=2)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("source mixing", mix_to_weights),
    ("sequence packing", pack_into_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table `documents`; the last stage's result is returned."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
