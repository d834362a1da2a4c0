"""Arrow helpers shared by the operators that work on whole texts in Python."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

# Characters of text that an operator holds as Python objects at a time.
SLICE_CHARS = 4_000_000


def text_slices(texts: pa.Array, max_chars: int = SLICE_CHARS) -> Iterator[list[str]]:
    """The texts of one Arrow array in order, null as empty, in lists of about ``max_chars``.

    A single text longer than that forms a list of its own, whole.
    """
    part, held = [], 0
    for scalar in texts:
        text = scalar.as_py() or ""
        if part and held + len(text) > max_chars:
            yield part
            part, held = [], 0
        part.append(text)
        held += len(text)
    if part:
        yield part


def array_slices(texts: pa.Array, max_chars: int) -> Iterator[pa.Array]:
    """The same slices as ``text_slices`` makes, left in Arrow."""
    texts = texts.fill_null("")
    ends = np.cumsum(pc.utf8_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_chars, "right")))
        yield texts.slice(start, stop - start)
        start = stop


def once_per_worker(key: tuple, make: Callable):
    """What ``make`` returns, made once in each Python worker and kept for its later tasks.

    The package is sent to workers by value, so its own globals start afresh with
    every task; a module registered in the worker does not.
    """
    kept = sys.modules.setdefault("chainfeed_worker_state", ModuleType("chainfeed_worker_state"))
    if getattr(kept, "key", None) != key:  # one at a time, so that memory stays bounded
        kept.key, kept.value = key, make()
    return kept.value


def text_udf(returns: str, prepare: Callable[[], Callable[[list[str]], pa.Array]]):
    """A column function over a text column.

    ``prepare`` runs once per task and returns the function that maps a list of
    texts to an Arrow array of results.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = prepare()
        for texts in batches:
            done = [work(part) for part in text_slices(texts)]
            yield pa.concat_arrays(done) if done else work([])

    return F.arrow_udf(run, returns)
