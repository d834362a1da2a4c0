"""Vector codes and hard negatives against plain versions, on vectors made up for the tests."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainfeed.llm import hard_negatives, vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string, row string, vector string"


@pytest.fixture(scope="module")
def rows():
    """Vectors with repeats, ties and gaps; null, NaN and infinite components; columns named like an operator's own."""
    draw = np.random.default_rng(3)
    rows = []
    for i in range(300):
        vector = [float(x) for x in np.float32(draw.normal(0, 0.3, 16).round(1))]
        rows.append((i * 5, vector, [0, 1, 2, None][(i + i // 20) % 4], "x", "x", "x"))
    rows += [rows[7], rows[8], (2000, rows[11][1], 1, "x", "x", "x"), (None, rows[12][1], 1, "x", "x", "x")]
    rows += [(3000 + i, v, 1, "x", "x", "x") for i, v in enumerate(
        [None, [None] * 16, [float("nan")] + [0.0] * 15, [float("inf")] + [0.0] * 15])]
    return rows


def _whole(rows, scale):
    kept = [r for r in rows if r[1] is not None and None not in r[1] and np.isfinite(r[1]).all()]
    return kept, np.floor(np.array([r[1] for r in kept], float) * scale).astype(np.int64)


def _plain_codes(rows, parts, entries, rounds):
    kept, whole = _whole(rows, vector_codes.SCALE)
    order = sorted(range(len(kept)), key=lambda i: (kept[i][0] is None, kept[i][0], whole[i].tolist()))
    cut = whole.reshape(len(kept), parts, -1)
    books = cut[order[:entries]].transpose(1, 0, 2).copy()

    def assign():
        away = ((cut[:, :, None, :] - books[None]) ** 2).sum(axis=3)
        return away.argmin(axis=2), away.min(axis=2).sum(axis=1)

    for _ in range(rounds):
        which, _ = assign()
        for part in range(parts):
            for entry in set(which[:, part]):
                books[part, entry] = cut[which[:, part] == entry, part].sum(axis=0) // (which[:, part] == entry).sum()
    which, error = assign()
    return Counter((r[0], r[2], bytes(w.tolist()), int(e)) for r, w, e in zip(kept, which, error)), books


@pytest.mark.parametrize("parts, entries, taken", [(4, 16, 400), (8, 200, 400), (2, 16, 9)])
def test_codes_equal_a_full_search(spark, rows, parts, entries, taken):
    rows = rows[:taken]
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(5)
    codes, books = vector_codes.compress_vectors(vectors, parts, entries, rounds=3)
    want, want_books = _plain_codes(rows, parts, entries, 3)
    found = vector_codes.with_label_errors(codes).collect()
    assert Counter((r["vec_id"], r["label"], bytes(r["code"]), r["error"]) for r in found) == want
    assert (books == want_books).all()
    sums = Counter()
    for (_, label, _, error), times in want.items():
        sums[label] += error * times
    assert {r["label"]: r["label_error"] for r in found} == dict(sums)


def test_bounds_never_rule_out_the_nearest_entry():
    draw = np.random.default_rng(5)
    for reach in (2, 50, 1 << 24):
        entries, parts = draw.integers(-reach, reach, (40, 3)), draw.integers(-reach, reach, (500, 3))
        parts[:40] = entries
        pivots = vector_codes.spread(entries)
        which, best = vector_codes.nearest(parts, vector_codes.roots(vector_codes.distances(parts, pivots)), entries, pivots)
        away = vector_codes.distances(parts, entries)
        assert (which == away.argmin(axis=1)).all() and (best == away.min(axis=1)).all()


def test_vectors_that_cannot_be_coded(spark, rows):
    codes, books = vector_codes.compress_vectors(spark.createDataFrame([r for r in rows if r[0] and r[0] >= 3000], SCHEMA))
    assert codes.count() == 0 and books.size == 0
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA), parts=5)


@pytest.mark.parametrize("shape", [(1, 1, 1), (17, 17, 17), (33, 64, 100), (70, 19, 40), (512, 3, 2)])
def test_recursive_product_is_exact(shape):
    draw = np.random.default_rng(7)
    a, b = draw.integers(-2**25, 2**25, shape[:2]), draw.integers(-2**25, 2**25, shape[1:])
    assert (hard_negatives.product(a, b) == a @ b).all()


def _plain_negatives(rows):
    kept, whole = _whole([r for r in rows if r[0] is not None and r[2] is not None], hard_negatives.SCALE)
    found = Counter()
    for anchor, vector in zip(kept, whole):
        if anchor[0] % 100:
            continue
        scored = sorted(((int(other @ vector), r[0], r[2]) for r, other in zip(kept, whole)), key=lambda x: (-x[0], x[1]))
        same = [x for x in scored if x[2] == anchor[2] and x[1] != anchor[0]][:5]
        for positive, positive_id, _ in same:
            hard = [x for x in scored if x[2] != anchor[2] and 80 * positive <= 100 * x[0] <= 100 * positive][:5]
            found.update((anchor[0], positive_id, rank, negative_id, positive, score)
                         for rank, (score, negative_id, _) in enumerate(hard, 1))
    return found


@pytest.mark.parametrize("block, tile", [(16_384, 512), (7, 3)])
def test_negatives_equal_a_full_sort(spark, rows, monkeypatch, block, tile):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block)
    monkeypatch.setattr(hard_negatives, "TILE_ANCHORS", tile)
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", 4 * tile)
    monkeypatch.setattr(hard_negatives, "FILE_ROWS", 100)
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 100 == 0)
    want = _plain_negatives(rows)
    assert len(want) > 50 and Counter(map(tuple, found.collect())) == want


def test_no_anchor_has_no_negatives(spark, rows):
    vectors = spark.createDataFrame(rows, SCHEMA)
    assert hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") == -1).count() == 0
    assert hard_negatives.mine_hard_negatives(vectors.filter("false"), F.lit(True)).count() == 0
