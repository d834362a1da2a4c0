"""Exact deduplication against a persistent index of text digests.

The index is a table with one row per distinct text seen so far: ``digest``
(SHA-256 of the UTF-8 text) and ``keep_id`` (the document that stays).  It is
bucketed and sorted by digest, so new data is compared with it by a sort-merge
anti-join that moves only the new digests, and what is new is appended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainfeed.storage import cut_lineage, fresh_dir

BUCKETS = 64


class DigestIndex:
    """A digest index in the folder ``path``, created there when the folder is new.

    Use the same number of ``buckets`` each time: about one per 100 million
    texts keeps a bucket within a task's memory.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self.spark, self.table = spark, f"digest_index_{uuid.uuid4().hex}"
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'")
        self.buckets = buckets

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def append_new(self, texts: DataFrame) -> None:
        """Append the rows of ``texts`` (digest, keep_id; one per digest) not indexed yet."""
        new = texts.join(self.rows().hint("merge"), "digest", "left_anti")
        # Rows arrive bucket by bucket, so a bucket grows by one file.
        dealt = new.select("digest", "keep_id").repartition(self.buckets, "digest")
        dealt.write.insertInto(self.table)


def text_digest(text: Column | str) -> Column:
    """SHA-256 (binary) of a text column's UTF-8 bytes; null counts as an empty text."""
    text = F.col(text) if isinstance(text, str) else text
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def exact_duplicates(docs: DataFrame, index: DigestIndex | None = None) -> DataFrame:
    """Which rows of ``docs`` stay when every text is kept once; new texts join the index.

    Returns one row per row of ``docs``: doc_id, keep_id (the document that
    stays), group_size (rows of ``docs`` with this text), kept and digest.  Of
    equal texts the largest doc_id stays, unless the index already holds the
    text: then the document indexed first stays and all new ones go.  Rows that
    repeat both doc_id and text count as copies of one document and are all
    marked alike.  A text whose rows all lack a doc_id is kept under a null id.
    Without ``index``, ``docs`` is compared with an empty one of its own.
    """
    spark = docs.sparkSession
    digests = cut_lineage(docs.select("doc_id", text_digest("text").alias("digest")))
    groups = cut_lineage(digests.groupBy("digest").agg(
        F.max("doc_id").alias("last_id"), F.count("*").alias("group_size")))
    index = index or DigestIndex(spark, fresh_dir(spark, "digest-index"))
    index.append_new(groups.select("digest", F.col("last_id").alias("keep_id")))
    # Both sides come from written tables, so Spark can split a text with very many copies.
    kept = cut_lineage(groups.join(index.rows(), "digest").select("digest", "keep_id", "group_size"))
    return digests.join(kept, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "digest")


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex | None = None) -> DataFrame:
    """Rows of ``docs`` that stay, all columns; of fully repeated documents one row."""
    # One partitioning, by id and digest, serves the join and what repeats within it.
    key = [F.coalesce("doc_id", F.lit(0)).alias("__id"), F.col("doc_id").isNull().alias("__no_id")]
    decided = exact_duplicates(docs, index).filter("kept").select("digest", *key).distinct()
    marked = docs.select("*", text_digest("text").alias("__of"), *key)
    decided = decided.withColumnRenamed("digest", "__of")
    found = marked.join(decided, ["__of", "__id", "__no_id"], "left_semi")
    return found.dropDuplicates(["__of", "__id", "__no_id"]).select(docs.columns)
