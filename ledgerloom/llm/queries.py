"""One job per operator over the tables `documents`, `embeddings`, `pages` and `labels` of a folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import codebooks, exact_dedup, harmonic, lines, mixing, packing, passages, quality, setsketch, vantage, warc
from ledgerloom.llm import token_counts as counting
from ledgerloom.llm.tables import read_table, scratch_path


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, what is left once passages of 13 words or more that an earlier document holds are removed."""
    kept = passages.remove_repeated_passages(read_table(spark, folder, "documents"), window=13)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its words and greedy word pieces."""
    return counting.count_tokens(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), size=1024, end_id=2)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the document that stands for all copies of its text."""
    return exact_dedup.find_copies(read_table(spark, folder, "documents"))


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, what is left without the lines that ten or more documents hold."""
    kept = lines.drop_common_lines(read_table(spark, folder, "documents"), min_documents=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and return what the archives hold of each page."""
    path = scratch_path(spark, "warc")
    warc.write_archives(read_table(spark, folder, "pages"), path, min_revisit_bytes=100)
    found = warc.read_archives(spark, path).where("record_type != 'gap'")
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """A mix in which every document occurs and small sources are repeated up to twice."""
    return mixing.mix_sources(read_table(spark, folder, "documents"), max_repeats=2.0).select("doc_id", "source", "pass", "position")


def learnable_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labels outside the fold held out for measuring."""
    return read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))


def held_out(doc_id: Column) -> Column:
    """Whether a document is in the fold that no model learns from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, by a classifier trained on the labels that are not held out."""
    docs = read_table(spark, folder, "documents")
    scored = quality.score(docs, quality.fit(docs, learnable_labels(spark, folder)))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the group of documents that share at least 85 % of their three-word shingles along some chain."""
    return setsketch.near_duplicates(read_table(spark, folder, "documents"), size=3, percent=85)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors, among all, of every vector whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return vantage.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), count=20)


def padless_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens that need no padding."""
    return harmonic.pack_harmonic(read_table(spark, folder, "documents"), size=4096, end_id=2)


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector as four bytes, its squared error, the error of all vectors with its label, and a digest of the codebooks."""
    found = codebooks.compress_vectors(read_table(spark, folder, "embeddings"), positions=4, entries=256, rounds=4, scale=1024)
    digest = hashlib.sha256(",".join(map(str, found.codebooks.ravel().tolist())).encode()).hexdigest()
    by_label = found.codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return found.codes.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.array_join(F.transform("codes", lambda x: F.lower(F.lpad(F.hex(x), 2, "0"))), "").alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))
