"""Vectors as whole numbers, shared by the operators that must add them up exactly."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest component after scaling: squares and products of a few thousand of them add up within 64 bits.
LARGEST = 1 << 25


def whole_vectors(vectors: DataFrame, scale: int, *keep: str) -> DataFrame:
    """Columns ``keep`` and ``vector``: every component x of ``embedding`` as floor(scale * x).

    Rows are left out whose embedding is null or has a null, NaN or infinite component.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * float(scale)))
    return vectors.filter(F.coalesce(finite, F.lit(False))).select(*keep, scaled.alias("vector"))


def as_matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """The vectors of an Arrow column as rows; all must have ``width`` components within ``LARGEST``."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    if (sizes != width).any():
        raise ValueError(f"vectors have {width} components and {int(sizes[sizes != width][0])}")
    found = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64, copy=False).reshape(-1, width)
    if found.size and max(found.max(), -found.min()) > LARGEST:
        raise ValueError(f"a scaled component is beyond {LARGEST}")
    return found
