"""Token counts of texts without encoding every word.

Before a job starts, every string of the vocabulary is run through the merge
rules once.  Those that come out as a single token are known to count as one
wherever they stand as a word of their own, so such words are counted by
lookup; only the rest are merged.
"""

from __future__ import annotations

import json
import unicodedata

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainfeed.llm.arrow import once_per_worker, text_udf
from chainfeed.llm.bpe import MergeTable, forget_latest, read_definition
from chainfeed.llm.characters import Differences, WordSplitter, library_differences

# Words whose counts a worker keeps.
COUNTED_WORDS = 800_000


def whole_tokens(definition: str) -> list[str]:
    """Vocabulary strings that the merge rules turn into exactly one token."""
    table = MergeTable(definition)
    plain = [t for i, t in enumerate(table.tokens) if t and i not in table.special.values()]
    unique = list(dict.fromkeys(plain))
    order, counts, _ = table.encode(unique)
    found = [unique[i] for i in order[counts == 1]]
    texts = []
    for token in found:
        try:
            texts.append(token.decode("utf-8"))
        except UnicodeDecodeError:  # part of a character: never a word of its own
            continue
    return texts


class TokenCounter:
    """Counts tokens of whole texts for a word-level BPE file (lower case, no white space)."""

    def __init__(self, definition: str, single: list[str], differences: Differences,
                 cached: int = COUNTED_WORDS):
        self.table, self.cached = MergeTable(definition), cached
        spec = json.loads(definition)
        self.words = WordSplitter(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"], differences)
        self.lowered = differences.lowered
        self.special = regex.compile("|".join(map(regex.escape, self.table.special)))
        self.marks = list(self.table.special)
        self.single = frozenset(single)
        self.seen: dict[str, int] = {}

    def learn(self, stretches: list[str]) -> None:
        """Add the counts of stretches of text that hold no plain space."""
        split = [self.words.split(self.lowered(unicodedata.normalize("NFC", s))) for s in stretches]
        rest = list({w for words in split for w in words if w not in self.single})
        order, sizes, _ = self.table.encode([w.encode() for w in rest])
        merged = {rest[i]: size for i, size in zip(order, sizes.tolist())}
        for stretch, words in zip(stretches, split):
            self.seen[stretch] = sum([1 if w in self.single else merged[w] for w in words])

    def count(self, texts: list[str]) -> np.ndarray:
        totals, split = [], []
        for text in texts:
            marked = 0
            if any(mark in text for mark in self.marks):
                # Words on either side of a special token are apart, as at a space.
                text, marked = self.special.subn(" ", text)
            totals.append(marked)
            split.append(text.replace("\n", " ").split(" "))
        self.learn(list(set().union(*split).difference(self.seen)))
        get = self.seen.__getitem__
        counts = [n + sum(map(get, words)) for n, words in zip(totals, split)]
        forget_latest(self.seen, self.cached)
        return np.array(counts, np.int64)


def count_tokens(text: Column | str, tokenizer_path: str) -> Column:
    """Number of tokens of a text column; null counts as an empty text (no tokens)."""
    definition, differences = read_definition(tokenizer_path), library_differences()
    single = whole_tokens(definition)

    def prepare():
        counter = once_per_worker(("count", definition), lambda: TokenCounter(definition, single, differences))
        return lambda texts: pa.array(counter.count(texts), pa.int64())

    return text_udf("bigint", prepare)(text)


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int) -> DataFrame:
    """doc_id, UTF-8 bytes and tokens of every text, and whether the tokens exceed ``limit``."""
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0))
                          .cast("bigint").alias("n_bytes"),
                          count_tokens("text", tokenizer_path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
