"""Hard negatives for contrastive training: rows of another label that score nearly like a positive.

A row's score is its inner product with the anchor.  All scores of a tile of anchors
and candidates come from one matrix product in 64-bit whole numbers, by Strassen's
recursion: seven products of half the size instead of eight, with zeros where a side
is odd.  Only sums and products of whole numbers occur, so scores are exact.

Every task keeps the best few rows for each anchor (or anchor and positive) while it
reads its candidates.  Such short lists can be merged in any order, first from tile to
tile and then across tasks.

Anchors are taken in blocks of bounded size, each compared with all rows, which are
read twice a block: for the positives, whose scores set the windows, and for the
negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainfeed.llm.vectors import as_matrix, whole_vectors
from chainfeed.storage import fresh_dir

SCALE = 256
# Anchors that are sent to all tasks at once, on average.
BLOCK_ANCHORS = 16_384
TILE_ANCHORS = 512
TILE_ROWS = 2048
LEAF = 16
# Rows that one task compares with a block of anchors, or a few times as many where files are read together.
FILE_ROWS = 8192
NONE = np.iinfo(np.int64).min + 1


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Matrix product of whole numbers by Strassen's recursion."""
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= LEAF:
        return a @ b
    if m % 2 or k % 2 or n % 2:
        return product(np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, n % 2))))[:m, :n]
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))
    both = product(a11 + a22, b11 + b22)
    low_left = product(a21 + a22, b11)
    up_right = product(a11, b12 - b22)
    down = product(a22, b21 - b11)
    right = product(a11 + a12, b22)
    return np.block([[both + down - right + product(a12 - a22, b21 + b22), up_right + right],
                     [low_left + down, both - low_left + up_right + product(a21 - a11, b11 + b12)]])


class BestRows:
    """The best ``most`` rows of each of ``lists`` lists: higher scores first, then smaller ids."""

    def __init__(self, lists: int, most: int):
        self.scores = np.full((lists, most), NONE)
        self.ids = np.zeros((lists, most), np.int64)

    def merge(self, lists: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offer rows to ``lists``: ``scores`` (lists, rows), ``NONE`` where a row doesn't count,
        and the ``ids`` of the rows, ascending."""
        most = self.scores.shape[1]
        # Only lists in which a row can take a place are looked at further.
        some = (scores >= np.maximum(self.scores[lists, -1], NONE + 1)[:, None]).any(axis=1)
        lists, scores = lists[some], scores[some]
        if not len(lists):
            return
        rows = scores.shape[1]
        if rows > most:
            # Score and place in one number, so that the best are found without sorting the rest.
            place = np.arange(rows)[::-1]
            packed = np.where(scores == NONE, NONE, scores * rows + place)
            packed = np.partition(packed, rows - most, axis=1)[:, rows - most:]
            counts = packed != NONE
            at = rows - 1 - packed % rows
            scores, ids = np.where(counts, packed // rows, NONE), np.where(counts, ids[at], 0)
        else:
            ids = np.broadcast_to(ids, scores.shape)
        scores = np.hstack([self.scores[lists], scores])
        ids = np.hstack([self.ids[lists], ids])
        order = np.lexsort((ids, -scores), axis=1)[:, :most]
        self.scores[lists] = np.take_along_axis(scores, order, axis=1)
        self.ids[lists] = np.take_along_axis(ids, order, axis=1)

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List number, id and score of every row kept."""
        at, place = np.nonzero(self.scores != NONE)
        return at, self.ids[at, place], self.scores[at, place]


def _candidate_tiles(batches: Iterator[pa.RecordBatch], width: int):
    """vec_ids (ascending), labels and vectors (as columns) of the rows, tile by tile."""
    for batch in batches:
        for at in range(0, batch.num_rows, TILE_ROWS):
            part = batch.slice(at, TILE_ROWS)
            ids = part["vec_id"].to_numpy(zero_copy_only=False)
            order = ids.argsort()
            vectors = as_matrix(part["vector"], width)[order]
            yield ids[order], part["label"].to_numpy(zero_copy_only=False)[order], vectors.T


def _lists(rows: DataFrame, search: Callable, most: int) -> DataFrame:
    """``search`` in every task, merged: the best ``most`` rows of each ``list``."""
    def work(batches):
        lists, ids, scores = search(batches).rows()
        yield pa.RecordBatch.from_arrays([pa.array(lists), pa.array(ids), pa.array(scores)], ["list", "id", "score"])

    found = rows.mapInArrow(work, "list bigint, id bigint, score bigint")
    best = F.row_number().over(Window.partitionBy("list").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", best).filter(F.col("rank") <= most)


def _positives(rows: DataFrame, anchors, most: int) -> DataFrame:
    """The best rows with each anchor's own label."""
    def search(batches):
        ids, labels, vectors = anchors.value
        best = BestRows(len(ids), most)
        for row_ids, row_labels, columns in _candidate_tiles(batches, vectors.shape[1]):
            for label in np.intersect1d(labels, row_labels):
                same, here = np.flatnonzero(labels == label), row_labels == label
                for at in range(0, len(same), TILE_ANCHORS):
                    part = same[at:at + TILE_ANCHORS]
                    scores = product(vectors[part], columns[:, here])
                    scores[ids[part][:, None] == row_ids[here]] = NONE
                    best.merge(part, scores, row_ids[here])
        return best

    return _lists(rows, search, most)


def _negatives(rows: DataFrame, anchors, windows, most: int, low: int, high: int) -> DataFrame:
    """The best rows of other labels within the window of each positive.

    ``windows``: anchor's place and score of every positive; its number is the list's.
    """
    def search(batches):
        _, labels, vectors = anchors.value
        of, positive = windows.value
        best = BestRows(len(of), most)
        starts = np.searchsorted(of, np.arange(0, len(labels) + TILE_ANCHORS, TILE_ANCHORS))
        for row_ids, row_labels, columns in _candidate_tiles(batches, vectors.shape[1]):
            for tile, (start, stop) in enumerate(zip(starts, starts[1:])):
                first = tile * TILE_ANCHORS
                scores = product(vectors[first:first + TILE_ANCHORS], columns)
                scores[labels[first:first + TILE_ANCHORS, None] == row_labels] = NONE
                for at in range(start, stop, TILE_ANCHORS):
                    lists = np.arange(at, min(at + TILE_ANCHORS, stop))
                    mine, limit = scores[of[lists] - first], positive[lists, None]
                    inside = (mine != NONE) & (100 * mine >= low * limit) & (100 * mine <= high * limit)
                    best.merge(lists, np.where(inside, mine, NONE), row_ids)
        return best

    return _lists(rows, search, most)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                        low: int = 80, high: int = 100, scale: int = SCALE) -> DataFrame:
    """For each anchor and positive, the hardest negatives of ``vectors`` (vec_id, label, embedding).

    An anchor's positives are the ``positives`` best other rows of its label.  A
    negative has another label and scores ``low`` to ``high`` per cent of the positive.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score; pairs without a negative have no row.

    ``vec_id`` and ``label`` are whole numbers.  Rows without either, or without a
    whole, finite vector, take no part.  Rows that share a vec_id each count, but not
    as each other's positives.
    """
    spark = vectors.sparkSession
    path = fresh_dir(spark, "hard-negatives")
    schema = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, " \
             "negative_score bigint"
    numbered = vectors.filter("vec_id is not null and label is not null").withColumn("row", F.monotonically_increasing_id())
    # Comparing takes far longer than reading, so rows are dealt to more tasks than their size asks for.
    whole_vectors(numbered, scale, "row", "vec_id", "label").repartition(-(-vectors.count() // FILE_ROWS) or 1) \
        .write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    chosen = rows.filter(is_anchor)
    blocks = -(-chosen.count() // BLOCK_ANCHORS)
    for block in range(blocks):
        taken = chosen.filter(F.pmod(F.xxhash64("row"), F.lit(blocks)) == block).orderBy("row").toArrow()
        if not taken.num_rows:
            continue
        taken = taken.combine_chunks().to_batches()[0]
        ids, labels = (taken[name].to_numpy(zero_copy_only=False) for name in ("vec_id", "label"))
        anchors = spark.sparkContext.broadcast((ids, labels, as_matrix(taken["vector"], len(taken["vector"][0]))))
        # A few rows for each anchor of the block.
        best = _positives(rows, anchors, positives).orderBy("list", "rank").toArrow()
        of, scores = best["list"].to_numpy(), best["score"].to_numpy()
        windows = spark.sparkContext.broadcast((of, scores))
        pairs = spark.createDataFrame(pa.table({
            "list": np.arange(len(of)), "anchor_id": ids[of].astype(np.int64), "positive_id": best["id"],
            "positive_score": scores}))
        _negatives(rows, anchors, windows, negatives, low, high).join(F.broadcast(pairs), "list").select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")).write.parquet(f"{path}/found/{block}")
        anchors.destroy()
        windows.destroy()
    if not blocks:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(f"{path}/found")
