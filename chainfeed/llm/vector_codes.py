"""Compress vectors to short codes by a codebook for each part of a vector.

A vector is cut into equal parts, and each part is replaced by the number of the
nearest entry in its position's codebook.  The codebooks are refined in rounds, in
whole numbers throughout, so a result doesn't depend on how rows are spread.

Most entries are ruled out without a look at their components (LAESA).  The
distances from every part to a few fixed pivots are computed once.  By the triangle
inequality, a part is at least as far from an entry as their distances to any pivot
differ.  Entries are tried in the order of that bound until it exceeds the best
distance found.

Each round reads the table once and sends sums per entry to where the job is planned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainfeed.llm.vectors import as_matrix, whole_vectors
from chainfeed.storage import cut_lineage, fresh_dir

SCALE = 4096
PIVOTS = 4


def roots(squares: np.ndarray) -> np.ndarray:
    """Square roots of whole numbers, rounded down."""
    found = np.sqrt(squares.astype(np.float64)).astype(np.int64)
    found -= found * found > squares
    return found + ((found + 1) ** 2 <= squares)


def distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Squared distances (rows, points)."""
    return ((rows[:, None, :] - points[None, :, :]) ** 2).sum(axis=2)


def spread(entries: np.ndarray, most: int = PIVOTS) -> np.ndarray:
    """Up to ``most`` of the entries that lie far from each other, as pivots."""
    chosen, away = [0], distances(entries, entries[:1])[:, 0]
    while len(chosen) < most and away.max() > 0:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, distances(entries, entries[chosen[-1:]])[:, 0])
    return entries[chosen]


def nearest(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray,
            pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry of each part, the lowest on ties, and its squared distance.

    ``to_pivots`` (parts, pivots) are distances rounded down.
    """
    between = roots(distances(pivots, entries))
    # Rounded distances differ by less than one more than the true ones.
    least = np.abs(to_pivots[:, :, None] - between[None]).max(axis=1) - 1
    least = np.maximum(least, 0) ** 2
    order = least.argsort(axis=1, kind="stable")
    best = np.full(len(parts), np.iinfo(np.int64).max)
    which = np.full(len(parts), len(entries))
    open_ = np.arange(len(parts))
    for step in range(len(entries)):
        entry = order[open_, step]
        near = least[open_, entry] <= best[open_]
        open_, entry = open_[near], entry[near]
        if not len(open_):
            break
        found = ((parts[open_] - entries[entry]) ** 2).sum(axis=1)
        better = (found < best[open_]) | ((found == best[open_]) & (entry < which[open_]))
        best[open_[better]], which[open_[better]] = found[better], entry[better]
    return which, best


def _coded(batch: pa.RecordBatch, books: np.ndarray, pivots: list[np.ndarray]):
    """Parts (positions, rows, width) of a batch, their entries and squared distances."""
    positions, _, width = books.shape
    parts = as_matrix(batch["vector"], positions * width).reshape(-1, positions, width).transpose(1, 0, 2)
    to_pivots = as_matrix(batch["to_pivots"], sum(map(len, pivots)))
    ends = np.cumsum([len(p) for p in pivots])
    found = [nearest(part, to_pivots[:, end - len(p):end], book, p)
             for part, book, p, end in zip(parts, books, pivots, ends)]
    return parts, np.stack([f[0] for f in found]), np.stack([f[1] for f in found])


def _with_pivot_distances(rows: DataFrame, pivots: list[np.ndarray], size: int) -> DataFrame:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = as_matrix(batch["vector"], size).reshape(batch.num_rows, len(pivots), -1)
            found = np.hstack([roots(distances(parts[:, i], p)) for i, p in enumerate(pivots)])
            ends = pa.array(np.arange(batch.num_rows + 1) * found.shape[1], pa.int32())
            yield batch.append_column("to_pivots", pa.ListArray.from_arrays(ends, pa.array(found.ravel())))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(add, f"{fields}, to_pivots array<bigint>")


def _refined(rows: DataFrame, books: np.ndarray, pivots: list[np.ndarray]) -> np.ndarray:
    """Codebooks with each entry moved to the mean of its parts, rounded down; unused ones stay."""
    positions, entries, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((positions * entries, width + 1), np.int64)
        for batch in batches:
            parts, which, _ = _coded(batch, books, pivots)
            for i in range(positions):
                np.add.at(sums[i * entries:(i + 1) * entries, :width], which[i], parts[i])
                sums[i * entries:(i + 1) * entries, width] += np.bincount(which[i], minlength=entries)
        columns = [pa.array(np.arange(len(sums))), *map(pa.array, sums.T)]
        yield pa.RecordBatch.from_arrays(columns, ["entry", *[f"s{i}" for i in range(width + 1)]])

    names = [f"s{i}" for i in range(width + 1)]
    partial = rows.mapInArrow(add_up, ", ".join(f"{n} bigint" for n in ["entry", *names]))
    moved = books.reshape(-1, width).copy()
    for row in partial.groupBy("entry").agg(*[F.sum(n).alias(n) for n in names]).collect():
        if row[-1]:
            moved[row["entry"]] = [total // row[-1] for total in row[1:-1]]
    return moved.reshape(books.shape)


def _first_vectors(rows: DataFrame, most: int) -> np.ndarray:
    """Vectors of the ``most`` smallest vec_ids, null last."""
    # Every task answers with as many rows, so only ids are asked for first.
    by_id = F.asc_nulls_last("vec_id")
    ids = [r[0] for r in rows.select("vec_id").orderBy(by_id).limit(most).collect()]
    if ids and ids[-1] is not None:
        rows = rows.filter(F.col("vec_id") <= ids[-1])
    return np.array([r["vector"] for r in rows.select("vec_id", "vector").orderBy(by_id, "vector").limit(most).collect()],
                    np.int64)


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6,
                     scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (parts, entries, components of a part).

    ``vectors`` has vec_id, label and embedding; other columns are ignored.  The
    codes have vec_id, label, ``code`` (one byte for each part) and ``error``, the
    squared distance between a vector and what its code stands for, in units of
    1 / ``scale``.  Rows without a whole, finite vector are left out; repeated rows
    are each coded.  A codebook starts as that part of the vectors with the smallest
    vec_ids, and has fewer entries when there are fewer vectors.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has one byte for each part: 1 to 256 entries")
    path = fresh_dir(vectors.sparkSession, "vector-parts")
    whole = whole_vectors(vectors, scale, "vec_id", "label")
    first = _first_vectors(whole, entries)
    coded = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, " \
            f"label {vectors.schema['label'].dataType.simpleString()}, code binary, error bigint"
    if not len(first):
        return vectors.sparkSession.createDataFrame([], coded), np.zeros((parts, 0, 0), np.int64)
    if first.shape[1] % parts:
        raise ValueError(f"{first.shape[1]} components can't be cut into {parts} equal parts")
    books = np.ascontiguousarray(first.reshape(len(first), parts, -1).transpose(1, 0, 2))
    pivots = [spread(book) for book in books]
    _with_pivot_distances(whole, pivots, first.shape[1]).write.parquet(path)
    rows = vectors.sparkSession.read.parquet(path)
    for _ in range(rounds):
        books = _refined(rows, books, pivots)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, which, error = _coded(batch, books, pivots)
            codes = [bytes(row) for row in which.T.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], pa.array(codes, pa.binary()), pa.array(error.sum(axis=0))],
                ["vec_id", "label", "code", "error"])

    return rows.mapInArrow(assign, coded), books


def books_digest(books: np.ndarray) -> str:
    """SHA-256 (hex) of all components in decimal, joined by commas, by part, entry and place."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def with_label_errors(codes: DataFrame) -> DataFrame:
    """``codes`` with ``label_error``: the error summed over all rows of the same label, null being one."""
    codes = cut_lineage(codes)
    sums = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(sums, codes["label"].eqNullSafe(sums["of"])).drop("of")
