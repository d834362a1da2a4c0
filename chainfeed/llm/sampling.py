"""Samples of bounded size for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainfeed.storage import cut_lineage


def smallest_hashes(rows: DataFrame, key: list[str], most: int) -> DataFrame:
    """About ``most`` rows (all, if there are fewer): those with the smallest hashes of ``key``.

    The limit for the hash follows from the number of rows, so what a task lets
    through shrinks as tasks are added.  At least ``most`` rows are left but in one
    case of millions, and only some per cent more.
    """
    total = rows.count()
    wanted = most + 5 * most ** 0.5 + 20
    if total <= wanted:
        return rows
    return rows.filter(F.xxhash64(*key) < int(wanted / total * 2 ** 64) - 2 ** 63)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """doc_id, text and ``label`` of up to ``most`` documents of ``docs`` that ``labels`` marks.

    Rows without a doc_id or label are no labels; of several labels of a document
    the largest counts, and of several texts the one with the smallest hash.  Null
    texts are empty.  The result is written to the checkpoint folder.
    """
    marked = labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    chosen = smallest_hashes(marked, ["doc_id"], most).groupBy("doc_id").agg(F.max(label).alias(label)) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    # At most `most` rows, so the labels can be sent to every task.
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", text.alias("text")).join(F.broadcast(chosen), "doc_id")
    return cut_lineage(found.groupBy("doc_id").agg(
        F.min_by("text", F.struct(F.xxhash64("text"), "text")).alias("text"), F.max(label).alias(label)))
