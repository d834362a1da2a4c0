"""Simple-8b: whole numbers packed into 64-bit words.

The top four bits of a word select how many values share its other 60 bits.
Values are cut into blocks of ``BLOCK`` values; a block's words can be found
by its offset and decoded without its neighbours.  A value that needs more than
60 bits is an escape: its word holds a position in the list of wide values that
follows the packed words.
"""

from __future__ import annotations

import numpy as np

BLOCK = 65_536
# Values in a word by selector; each gets 60 // count bits.
COUNTS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.int64)
ESCAPE = 15
PAYLOAD = np.uint64((1 << 60) - 1)
TOP = np.uint64(60)


def pack_block(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed words and wide values of one block."""
    values = values.astype(np.uint64)
    size = len(values)
    wide = values > PAYLOAD
    # The widest selector that fits from each position on: `highest` holds the
    # maximum of the next `count` values, grown from one count to the next.
    # What fits a count also fits the smaller ones, so the selector is how many more fit.
    best = np.zeros(size, np.int8)
    small = values if size and values.max() >> np.uint64(32) else values.astype(np.uint32)
    highest = small
    for held, count in zip(COUNTS.tolist(), COUNTS[1:].tolist()):
        if count > size:
            break
        grown = highest[:size - count + 1].copy()
        for extra in range(held, count):
            np.maximum(grown, small[extra:extra + len(grown)], out=grown)
        fits = grown < 1 << 60 // count
        if not fits.any():
            break
        best[:len(fits)] += fits
        highest = grown
    best[wide] = ESCAPE
    starts, at, steps = [], 0, np.where(wide, 1, COUNTS[np.where(wide, 0, best)]).tolist()
    while at < size:
        starts.append(at)
        at += steps[at]
    starts = np.array(starts, np.int64)
    selectors = best[starts]
    words = selectors.astype(np.uint64) << TOP
    for selector in np.unique(selectors):
        rows = np.flatnonzero(selectors == selector)
        if selector == ESCAPE:
            words[rows] |= np.arange(len(rows), dtype=np.uint64)
            continue
        count = int(COUNTS[selector])
        packed = np.zeros(len(rows), np.uint64)
        for i in range(count):
            packed |= values[starts[rows] + i] << np.uint64(i * (60 // count))
        words[rows] |= packed
    return words, values[wide]


def unpack_block(words: np.ndarray, wide: np.ndarray) -> np.ndarray:
    selectors = (words >> TOP).astype(np.int64)
    counts = np.where(selectors == ESCAPE, 1, COUNTS[np.minimum(selectors, len(COUNTS) - 1)])
    starts = np.cumsum(counts) - counts
    values = np.empty(int(counts.sum()), np.uint64)
    for selector in np.unique(selectors):
        rows = np.flatnonzero(selectors == selector)
        payload = words[rows] & PAYLOAD
        if selector == ESCAPE:
            values[starts[rows]] = wide[payload.astype(np.int64)]
            continue
        count = int(COUNTS[selector])
        bits = 60 // count
        for i in range(count):
            values[starts[rows] + i] = payload >> np.uint64(i * bits) & np.uint64((1 << bits) - 1)
    return values


def pack(values: np.ndarray) -> tuple[bytes, list[int]]:
    """Packed bytes of ``values``, and for each block the offsets of its words and wide values.

    Offsets count 64-bit words from the start; a final entry marks the end.
    """
    parts, offsets, at = [], [], 0
    for start in range(0, len(values), BLOCK):
        for part in pack_block(values[start:start + BLOCK]):
            offsets.append(at)
            parts.append(part.astype("<u8").tobytes())
            at += len(part)
    return b"".join(parts), [*offsets, at]


def unpack(data: bytes, offsets: list[int]) -> np.ndarray:
    words = np.frombuffer(data, "<u8")
    blocks = [unpack_block(words[a:b], words[b:c])
              for a, b, c in zip(offsets[0::2], offsets[1::2], offsets[2::2])]
    return np.concatenate(blocks) if blocks else np.empty(0, np.uint64)
