"""Document quality by a factorisation machine.

Features are the hashed words of a text, statistics of its structure (kinds of
characters, repetition, word lengths) and its length.  Besides a weight,
each feature has a short vector; the products of these vectors score every
pair of features.  With the identity ``sum of products of pairs = (square of
the sum - sum of squares) / 2`` that takes time linear in the features.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainfeed.llm.arrow import text_udf
from chainfeed.llm.language import adam
from chainfeed.llm.sampling import labelled_texts

WORD_FEATURES = 1 << 15
FACTORS = 4
# Labelled documents that the model is fitted on.
TRAIN_DOCS = 4000
KNOWN_WORDS = 500_000

# Kinds of bytes: lower case, upper case, digit, blank, line end, sentence mark,
# other mark, beyond ASCII.
KINDS = np.full(256, 6, np.uint8)
KINDS[97:123], KINDS[65:91], KINDS[48:58], KINDS[128:] = 0, 1, 2, 7
KINDS[list(b" \t\r\v\f")], KINDS[10], KINDS[list(b".,;:?'\"()-")] = 3, 4, 5
STATISTICS = 8 + 5


class WordIds(dict):
    """Feature number by word, computed once per word."""

    def __missing__(self, word: str) -> int:
        if len(self) > KNOWN_WORDS:
            self.clear()
        number = self[word] = crc32(word.encode()) % WORD_FEATURES
        return number


def features(texts: list[str], ids: WordIds) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, feature number and value of every feature above zero, in row order."""
    get, words = ids.__getitem__, []
    statistics = np.zeros((len(texts), STATISTICS), np.float32)
    for row, text in enumerate(texts):
        found = np.fromiter(map(get, text.split()), np.int64)
        words.append(found)
        data = np.frombuffer(text.encode(), np.uint8)
        size = max(len(data), 1)
        statistics[row, :8] = np.bincount(KINDS[data], minlength=8) / size
        statistics[row, 8] = size / (len(found) + 1) / 20
        statistics[row, 9] = np.log1p(len(data)) / 12
        statistics[row, 12] = np.count_nonzero(found[1:] == found[:-1]) / (len(found) + 1)
    sizes = np.array([len(w) for w in words])
    rows = np.repeat(np.arange(len(texts)), sizes)
    pairs, counts = np.unique(rows * WORD_FEATURES + np.concatenate([*words, np.empty(0, np.int64)]),
                              return_counts=True)
    row, word = np.divmod(pairs.astype(np.int64), WORD_FEATURES)
    # Shares of distinct words and of the most common one.
    most = np.zeros(len(texts))
    np.maximum.at(most, row, counts)
    statistics[:, 10] = np.bincount(row, minlength=len(texts)) / np.maximum(sizes, 1)
    statistics[:, 11] = most / np.maximum(sizes, 1)
    lengths = np.sqrt(np.bincount(row, counts.astype(float) ** 2, len(texts)))
    value = counts / lengths[row]
    own_row, own = np.nonzero(statistics)
    rows = np.concatenate([row, own_row])
    order = np.argsort(rows, kind="stable")
    return (rows[order], np.concatenate([word, own + WORD_FEATURES])[order],
            np.concatenate([value, statistics[own_row, own]])[order].astype(np.float32))


@dataclass
class FactorisationMachine:
    bias: np.ndarray  # (1,)
    linear: np.ndarray  # (features,)
    factors: np.ndarray  # (features, FACTORS)

    def raw(self, n: int, rows, columns, values) -> tuple[np.ndarray, np.ndarray]:
        """Scores of ``n`` documents before the logistic function, and the sums of their vectors."""
        vectors = self.factors[columns] * values[:, None]
        sums = np.stack([np.bincount(rows, v, n) for v in vectors.T], axis=1)
        squares = np.bincount(rows, (vectors ** 2).sum(axis=1), n)
        pairs = 0.5 * ((sums ** 2).sum(axis=1) - squares)
        return self.bias[0] + np.bincount(rows, self.linear[columns] * values, n) + pairs, sums

    def score(self, n: int, rows, columns, values) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.raw(n, rows, columns, values)[0], -30, 30)))


def fit_machine(found: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, steps: int = 150,
                shrink: float = 1e-4, seed: int = 7) -> FactorisationMachine:
    """Fit by gradient descent on the logistic loss, over all documents at each step.

    ``found`` has the feature numbers and values of each document.
    """
    rows = np.repeat(np.arange(len(found)), [len(columns) for columns, _ in found])
    columns, values = (np.concatenate(part) for part in zip(*found))
    size, n = WORD_FEATURES + STATISTICS, len(found)
    draw = np.random.default_rng(seed)
    model = FactorisationMachine(np.zeros(1), np.zeros(size), draw.normal(0, 0.05, (size, FACTORS)))
    wanted = labels.astype(float)

    def slopes(_):
        raw, sums = model.raw(n, rows, columns, values)
        error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - wanted) / n
        by_value = error[rows] * values
        inner = sums[rows] - model.factors[columns] * values[:, None]
        d_factors = np.stack([np.bincount(columns, by_value * x, size) for x in inner.T], axis=1)
        return [np.array([error.sum()]),
                np.bincount(columns, by_value, size) + shrink * model.linear,
                d_factors + shrink * model.factors]

    adam([model.bias, model.linear, model.factors], slopes, steps, 0.05)
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, most: int = TRAIN_DOCS) -> FactorisationMachine:
    """Fit on up to ``most`` documents of ``docs`` (doc_id, text) that ``labels`` marks.

    ``labels`` has doc_id and quality (1 good, 0 bad; null is no label).  The
    labels with the smallest hash of their doc_id are used.  Features are computed
    in tasks, one text for each label, and only they are collected.  Without any
    labelled document, the model scores every text 0.5.
    """
    texts = labelled_texts(docs, labels, "quality", most)
    rows = texts.select("doc_id", _features("text").alias("found"), "quality").orderBy("doc_id").toArrow()
    if not rows.num_rows:
        size = WORD_FEATURES + STATISTICS
        return FactorisationMachine(np.zeros(1), np.zeros(size), np.zeros((size, FACTORS)))
    found = [(np.array(r["columns"], np.int64), np.array(r["values"], np.float32)) for r in rows["found"].to_pylist()]
    return fit_machine(found, rows["quality"].to_numpy())


def _features(text: Column | str) -> Column:
    """Feature numbers (``columns``) and ``values`` of a text column."""

    def prepare():
        ids = WordIds()

        def work(texts):
            rows, columns, values = features(texts, ids)
            ends = pa.array(np.searchsorted(rows, np.arange(len(texts) + 1)), pa.int32())
            return pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(ends, pa.array(columns, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(values, pa.float32()))], ["columns", "values"])

        return work

    return text_udf("struct<columns: array<int>, values: array<float>>", prepare)(text)


def quality_score(text: Column | str, model: FactorisationMachine) -> Column:
    """Probability (``double``) that a text is good; null counts as an empty text."""

    def prepare():
        ids = WordIds()
        return lambda texts: pa.array(model.score(len(texts), *features(texts, ids)), pa.float64())

    return text_udf("double", prepare)(text)


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float) -> DataFrame:
    """Rows of ``docs``, all columns, that score at least ``threshold``."""
    model = learn_quality(docs, labels)
    return docs.filter(quality_score(F.col("text"), model) >= threshold)
