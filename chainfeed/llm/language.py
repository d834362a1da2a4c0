"""Language identification with a small recurrent network over bytes.

A gated recurrent network reads stretches of UTF-8 bytes in both directions
and gives every byte a probability for each language.  A document's
probabilities are the means over all of its bytes.  The network is trained in
numpy, by backpropagation through time, on short stretches of labelled
documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainfeed.llm.arrow import text_udf
from chainfeed.llm.sampling import smallest_hashes

UNKNOWN = "und"
STRETCH = 64
HIDDEN = 8
# Stretches that the network reads side by side; their arrays stay in the CPU cache.
SIDE_BY_SIDE = 4096
# Labelled documents that training draws a stretch from.
TRAIN_DOCS = 4000


@dataclass
class ByteTagger:
    """Weights by direction (0 forward, 1 backward): ``enter`` (2, 3H, 256), ``carry``
    (2, 3H, H), and ``out`` (languages, 2H + 1).  The three gates are reset,
    update and candidate; inputs of the first two are halved, so that
    ``(tanh(x) + 1) / 2`` is their logistic function."""

    languages: list[str]
    enter: np.ndarray
    carry: np.ndarray
    out: np.ndarray

    def states(self, codes: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Hidden states (steps, 2, H, columns) for bytes ``codes`` (steps, columns)."""
        steps, columns = codes.shape
        size = self.carry.shape[2]
        state = np.zeros((2, size, columns), np.float32)
        found = np.empty((steps, 2, size, columns), np.float32)
        gates = np.empty((2, 3 * size, columns), np.float32)
        for t in range(steps):
            np.take(self.enter[0], codes[t], axis=1, out=gates[0], mode="clip")
            np.take(self.enter[1], codes[steps - 1 - t], axis=1, out=gates[1], mode="clip")
            carried = self.carry @ state
            both = gates[:, :2 * size]
            both += carried[:, :2 * size]
            np.tanh(both, out=both)
            both += 1
            both *= 0.5
            reset, update = both[:, :size], both[:, size:]
            candidate = np.tanh(gates[:, 2 * size:] + reset * carried[:, 2 * size:])
            if keep is not None:
                keep.append((state, reset.copy(), update.copy(), candidate, carried[:, 2 * size:]))
            state = candidate + update * (state - candidate)
            found[t, 0], found[steps - 1 - t, 1] = state[0], state[1]
        return found

    def probabilities(self, codes: np.ndarray, keep: list | None = None):
        """Language probabilities (languages, steps * columns) of every byte, and the states."""
        found = self.states(codes, keep)
        steps, _, size, columns = found.shape
        flat = found.reshape(steps, 2 * size, columns).transpose(1, 0, 2).reshape(2 * size, -1)
        scores = self.out[:, :-1] @ flat + self.out[:, -1:]
        scores -= scores.max(axis=0)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=0)
        return scores, flat

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross-entropy over all bytes, for enter, carry and out."""
        keep: list = []
        error, flat = self.probabilities(codes, keep)
        steps, columns = codes.shape
        error[np.tile(labels, steps), np.arange(error.shape[1])] -= 1
        error /= error.shape[1]
        size = self.carry.shape[2]
        d_out = np.hstack([error @ flat.T, error.sum(axis=1, keepdims=True)])
        back = (self.out[:, :-1].T @ error).reshape(2, size, steps, columns)
        d_enter, d_carry = np.zeros_like(self.enter), np.zeros_like(self.carry)
        d_state = np.zeros((2, size, columns), np.float32)
        for t in reversed(range(steps)):
            state, reset, update, candidate, carried = keep[t]
            d_state = d_state + np.stack([back[0, :, t], back[1, :, steps - 1 - t]])
            d_candidate = d_state * (1 - update) * (1 - candidate ** 2)
            # The halved inputs of the gates make their slope 2 * g * (1 - g).
            d_update = d_state * (state - candidate) * 2 * update * (1 - update)
            d_reset = d_candidate * carried * 2 * reset * (1 - reset)
            into = np.concatenate([d_reset, d_update, d_candidate], axis=1)
            through = np.concatenate([d_reset, d_update, d_candidate * reset], axis=1)
            for way, row in enumerate((codes[t], codes[steps - 1 - t])):
                one_hot = np.zeros((columns, 256), np.float32)
                one_hot[np.arange(columns), row] = 1
                d_enter[way] += into[way] @ one_hot
            d_carry += through @ state.transpose(0, 2, 1)
            d_state = d_state * update + self.carry.transpose(0, 2, 1) @ through
        return [d_enter, d_carry, d_out]


def adam(weights: list[np.ndarray], slopes, steps: int, rate: float) -> None:
    """Adjust ``weights`` in place; ``slopes(step)`` gives their gradients."""
    means = [np.zeros_like(w) for w in weights]
    squares = [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        pace = rate * min(1.0, 2 * (1 - (step - 1) / steps))
        for weight, slope, mean, square in zip(weights, slopes(step), means, squares):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope ** 2 - square)
            weight -= pace * (mean / (1 - 0.9 ** step)) / (
                np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)


def train_tagger(stretches: list[str], languages: list[str], steps: int = 500,
                 columns: int = 256, seed: int = 7) -> ByteTagger:
    """Train on stretches of text with their languages; each language is drawn equally often."""
    names = sorted(set(languages))
    draw = np.random.default_rng(seed)
    labels = np.array([names.index(x) for x in languages])
    codes = np.zeros((len(stretches), STRETCH), np.uint8)
    for row, text in zip(codes, stretches):
        data = np.frombuffer(text.encode(), np.uint8)[:STRETCH]
        row[:len(data)] = data
    chance = 1 / np.bincount(labels)[labels]
    chance /= chance.sum()
    scale = 0.3
    tagger = ByteTagger(
        names, draw.normal(0, scale, (2, 3 * HIDDEN, 256)).astype(np.float32),
        draw.normal(0, scale, (2, 3 * HIDDEN, HIDDEN)).astype(np.float32),
        np.zeros((len(names), 2 * HIDDEN + 1), np.float32))

    def slopes(_):
        rows = draw.choice(len(codes), columns, p=chance)
        return tagger.gradients(codes[rows].T, labels[rows])

    adam([tagger.enter, tagger.carry, tagger.out], slopes, steps, 0.02)
    return tagger


def learn_languages(docs: DataFrame, most: int = TRAIN_DOCS) -> ByteTagger:
    """Train on ``docs`` (doc_id, text, lang): one random stretch of up to ``most`` documents.

    Rows without text or language are left out.  The documents with the
    smallest hash of their id are used, so the same rows give the same network.
    Without any, the network calls every text ``und``.
    """
    spare = F.greatest(F.char_length("text") - STRETCH, F.lit(0)) + 1
    start = (F.lit(1) + F.pmod(F.xxhash64(F.lit(1), "doc_id"), spare)).cast("int")
    known = docs.filter("lang is not null and text rlike '\\\\p{L}'")
    rows = smallest_hashes(known, ["doc_id"], most).select(
        F.xxhash64("doc_id").alias("place"), F.substring("text", start, F.lit(STRETCH)).alias("stretch"), "lang"
    ).orderBy("place", "stretch").limit(most).collect()
    if not rows:
        return train_tagger([""], [UNKNOWN], steps=0)
    return train_tagger([r["stretch"] for r in rows], [r["lang"] for r in rows])


def pooled(tagger: ByteTagger, texts: list[str]) -> np.ndarray:
    """Mean probabilities (texts, languages) over all bytes of each text."""
    data = [np.frombuffer(text.encode(), np.uint8) for text in texts]
    sizes = np.array([len(x) for x in data])
    rows = -(-sizes // STRETCH)
    # Each text fills whole rows; what is left of its last row counts for nothing.
    codes = np.zeros((int(rows.sum()), STRETCH), np.uint8)
    flat, first = codes.reshape(-1), np.cumsum(rows) - rows
    for at, text in zip(first * STRETCH, data):
        flat[at:at + len(text)] = text
    filled = np.full(len(codes), STRETCH)
    some = rows > 0
    filled[(first + rows - 1)[some]] = (sizes - (rows - 1) * STRETCH)[some]
    sums = np.zeros((len(codes), len(tagger.languages)), np.float64)
    for at in range(0, len(codes), SIDE_BY_SIDE):
        part = np.ascontiguousarray(codes[at:at + SIDE_BY_SIDE].T)
        found, _ = tagger.probabilities(part)
        found = found.reshape(len(tagger.languages), STRETCH, -1)
        found *= np.arange(STRETCH)[:, None] < filled[at:at + SIDE_BY_SIDE]
        sums[at:at + SIDE_BY_SIDE] = found.sum(axis=1).T
    totals = np.zeros((len(texts), sums.shape[1]))
    np.add.at(totals, np.repeat(np.arange(len(texts)), rows), sums)
    return totals / np.maximum(sizes, 1)[:, None]


def identify_language(text: Column | str, tagger: ByteTagger) -> Column:
    """Language (``lang_pred``) and its mean probability (``score``) of a text column.

    Null texts and texts without a letter are ``und`` with score 0.
    """

    def prepare():
        def work(texts):
            found = pooled(tagger, texts)
            known = [tagger.languages != [UNKNOWN] and any(map(str.isalpha, t)) for t in texts]
            names = [tagger.languages[i] if k else UNKNOWN
                     for i, k in zip(found.argmax(axis=1).tolist(), known)]
            scores = np.where(known, np.clip(found.max(axis=1), 0, 1), 0.0) if texts else np.empty(0)
            return pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                ["lang_pred", "score"])

        return work

    return text_udf("struct<lang_pred: string, score: double>", prepare)(text)
