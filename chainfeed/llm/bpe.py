"""Byte-pair encoding and decoding with a published vocabulary.

Merging uses a contiguous rank array.  A word starts as one part per byte,
beside an array with the rank of each adjacent pair.  The lowest rank (leftmost
on ties) is found by scanning, the boundary it stands for is deleted, and the
ranks of the two neighbouring pairs are looked up again, until no pair can be
merged.  Short words are merged many at a time, one matrix row each; words
above ``SHORT_WORD`` bytes use a heap, whose cost stays near-linear.

Texts split into words that recur, so each worker keeps the ids of words it has
seen.  Beyond ``CACHED_WORDS`` the latest are forgotten: common words come early.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainfeed.llm.arrow import once_per_worker, text_udf
from chainfeed.llm.characters import Differences, WordSplitter, library_differences

SHORT_WORD = 48
CACHED_WORDS = 400_000
NO_RANK = np.int32(2**31 - 1)
WORD_ROWS = 8192

# Pre-tokenisation pattern of the byte-level vocabulary.
BYTE_LEVEL_WORDS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in byte order.
    """
    spare = iter(range(256, 512))
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return [chr(b) if b in own else chr(next(spare)) for b in range(256)]


class MergeTable:
    """Vocabulary and merge ranks of a ``tokenizers`` BPE file, given as its text."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, letters = spec["model"], byte_letters()
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.first = np.array([vocab[c] for c in letters], np.int32)
        self.last = np.array([vocab[c + suffix] for c in letters], np.int32)
        as_byte = {c: b for b, c in enumerate(letters)}
        self.tokens = [b""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, i in vocab.items():
            body = token.removesuffix(suffix) if suffix else token
            self.tokens[i] = bytes(as_byte[c] for c in body)
        for token, i in self.special.items():
            self.tokens[i] = token.encode()
        self.merged = np.array([vocab[a + b] for a, b in model["merges"]], np.int32)
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in model["merges"]], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.pairs = {int(k): int(r) for k, r in zip(self.keys, self.ranks)}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of adjacent parts; ``NO_RANK`` where none applies."""
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (right >= 0), self.ranks[at], NO_RANK)

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token ids of all words: an order of the words, their counts in it, and all ids."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(sizes, kind="stable")
        short = order[:np.searchsorted(sizes[order], SHORT_WORD, "right")]
        done = [self._merge_short([words[i] for i in short[at:at + WORD_ROWS]])
                for at in range(0, len(short), WORD_ROWS)]
        done += [(np.array([len(x)]), x)
                 for x in (self._merge_long(words[i]) for i in order[len(short):])]
        if not done:
            return order, np.empty(0, np.int64), np.empty(0, np.int32)
        return order, np.concatenate([n for n, _ in done]), np.concatenate([x for _, x in done])

    def decode(self, ids: list[int]) -> str:
        """Text of token ids; bytes that are not valid UTF-8 once joined become U+FFFD."""
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")

    def _merge_short(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token counts and ids of words up to ``SHORT_WORD`` bytes, a matrix row for each."""
        n = np.fromiter(map(len, words), np.int64, len(words))
        rows = np.arange(len(words))
        columns = np.arange(max(n.max(), 1))
        inside = columns < n[:, None]
        data = np.frombuffer(b"".join(words), np.uint8)
        parts = np.full(inside.shape, -1, np.int32)
        parts[inside] = self.first[data]
        some = n > 0
        parts[rows[some], n[some] - 1] = self.last[data[np.cumsum(n)[some] - 1]]
        merged = np.full(inside.shape, -1, np.int32)
        # The last column has no right neighbour and always holds NO_RANK.
        ranks = np.full(inside.shape, NO_RANK, np.int32)
        ranks[:, :-1] = self.rank(parts[:, :-1], parts[:, 1:])
        while len(rows):
            at = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(rows)), at]
            open_ = lowest != NO_RANK
            if not open_.all():
                merged[rows[~open_]] = parts[~open_]
                rows, parts, ranks = rows[open_], parts[open_], ranks[open_]
                at, lowest = at[open_], lowest[open_]
            row = np.arange(len(rows))
            # Delete the boundary: what lies right of it moves one place left.
            parts[:, :-1] = np.where(columns[:-1] > at[:, None], parts[:, 1:], parts[:, :-1])
            ranks[:, :-1] = np.where(columns[:-1] > at[:, None], ranks[:, 1:], ranks[:, :-1])
            parts[:, -1], ranks[:, -1] = -1, NO_RANK
            parts[row, at] = self.merged[lowest]
            # Look up the ranks of the new part with its neighbours.
            right = np.minimum(at + 1, len(columns) - 1)
            ranks[row, at] = self.rank(parts[row, at], np.where(right > at, parts[row, right], -1))
            inner = np.flatnonzero(at > 0)
            before = at[inner] - 1
            ranks[inner, before] = self.rank(parts[inner, before], parts[inner, at[inner]])
        kept = merged >= 0
        return kept.sum(axis=1), merged[kept]

    def _merge_long(self, word: bytes) -> np.ndarray:
        parts = self.first[np.frombuffer(word, np.uint8)].tolist()
        parts[-1] = int(self.last[word[-1]])
        size = len(parts)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        waiting: list[tuple[int, int, int, int]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < size:
                rank = self.pairs.get(parts[left] << 32 | parts[right])
                if rank is not None:
                    heapq.heappush(waiting, (rank, left, parts[left], parts[right]))

        for i in range(size - 1):
            offer(i, i + 1)
        while waiting:
            rank, left, was_left, was_right = heapq.heappop(waiting)
            right = after[left]
            if parts[left] != was_left or right >= size or parts[right] != was_right:
                continue
            parts[left], parts[right] = int(self.merged[rank]), -1
            after[left] = after[right]
            if after[right] < size:
                before[after[right]] = left
            offer(before[left], left)
            offer(left, after[left])
        return np.array([p for p in parts if p >= 0], np.int32)


def forget_latest(table: dict, most: int) -> None:
    """Remove the entries added last until ``most`` are left."""
    for _ in range(len(table) - most):
        table.popitem()


class TextEncoder:
    """Ids of whole texts under a byte-level vocabulary; ``encode_words`` encodes unseen words.

    It returns an order of the words, their token counts in that order, and all ids.

    Words are looked up by the stretches between single spaces, which are never
    merged across.  A text holding a run of white space that a split at spaces
    would cut is split by the vocabulary's own pattern instead.
    """

    RUN = regex.compile(r" (?:\s|\Z)")

    def __init__(self, encode_words, special: dict[str, int], differences: Differences, cached: int = CACHED_WORDS):
        self.encode_words, self.cached = encode_words, cached
        self.words = WordSplitter(BYTE_LEVEL_WORDS, differences)
        self.special = {s: np.array([i], np.uint32).tobytes() for s, i in special.items()}
        self.split_special = regex.compile(
            "(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.seen: dict[str, bytes] = {}

    def pieces(self, text: str) -> list[str]:
        """Parts of ``text`` that are encoded independently of each other."""
        if self.split_special and any(s in text for s in self.special):
            found = []
            for part in self.split_special.split(text):
                found += [part] if part in self.special else self.plain_pieces(part)
            return found
        return self.plain_pieces(text)

    def plain_pieces(self, text: str) -> list[str]:
        if not text:
            return []
        if self.RUN.search(text):
            return self.words.split(text)
        first, *rest = text.split(" ")
        return [first, *[" " + word for word in rest]] if first else [" " + word for word in rest]

    def learn(self, pieces: Iterable[str]) -> None:
        """Add the ids of ``pieces``, and of the words in them, to the table."""
        seen, split, words = self.seen, {}, set()
        for piece in pieces:
            # A blank and letters are one word; anything else is split by the pattern.
            if (piece.isalpha() or piece[0] == " " and piece[1:].isalpha()) and self.words.usual(piece):
                words.add(piece)
            else:
                split[piece] = found = self.words.split(piece)
                words.update(found)
        self.add([word for word in words if word not in seen])
        for piece, found in split.items():
            seen[piece] = b"".join([seen[word] for word in found])

    def add(self, words: list[str]) -> None:
        """Encode ``words`` and keep their ids."""
        order, counts, ids = self.encode_words(words)
        data, ends = ids.astype("<u4").tobytes(), (4 * np.cumsum(counts)).tolist()
        for i, start, end in zip(order, [0, *ends], ends):
            self.seen[words[i]] = data[start:end]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids (unsigned 32-bit) of each text."""
        split = [self.pieces(text) for text in texts]
        self.seen.update(self.special)
        self.learn(set().union(*split).difference(self.seen))
        get = self.seen.__getitem__
        ids = [np.frombuffer(b"".join(map(get, pieces)), np.uint32) for pieces in split]
        forget_latest(self.seen, self.cached)
        return ids


def read_definition(path: str) -> str:
    """Text of a tokenizer file.  It is read where the job is planned and sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def id_lists(ids: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int64).astype(np.int32)
    values = np.concatenate(ids).astype(np.int32) if ids else np.empty(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))


def merge_encoder(definition: str, differences: Differences) -> tuple[MergeTable, TextEncoder]:
    """This worker's merge table and the text encoder that uses it."""

    def make():
        table = MergeTable(definition)
        return table, TextEncoder(lambda words: table.encode([w.encode() for w in words]), table.special, differences)

    return once_per_worker(("merge", definition), make)


def encode_texts(text: Column | str, tokenizer_path: str) -> Column:
    """Token ids (``array<int>``) of a text column; null counts as an empty text.

    Strings of special tokens inside a text become their ids, as the
    ``tokenizers`` library does by default; none are added.
    """
    definition, differences = read_definition(tokenizer_path), library_differences()

    def prepare():
        _, encoder = merge_encoder(definition, differences)
        return lambda texts: id_lists(encoder.encode(texts))

    return text_udf("array<int>", prepare)(text)


def decode_ids(ids: Column | str, tokenizer_path: str) -> Column:
    """Text of a column of token ids, special tokens included; null counts as no ids.

    Bytes that are not valid UTF-8 once joined become U+FFFD.
    """
    definition = read_definition(tokenizer_path)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = MergeTable(definition)
        for lists in batches:
            yield pa.array([table.decode(ids.values.to_pylist()) if ids.is_valid else ""
                            for ids in lists], pa.string())

    return F.arrow_udf(run, "string")(ids)


def token_round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id, token ids and the text decoded from them, for every row of ``docs``.

    Both ways run in one pass, so that the ids do not travel to a second worker.
    """
    definition, differences = read_definition(tokenizer_path), library_differences()

    def prepare():
        table, encoder = merge_encoder(definition, differences)

        def work(texts):
            ids = encoder.encode(texts)
            decoded = pa.array([table.decode(x.tolist()) for x in ids], pa.string())
            return pa.StructArray.from_arrays([id_lists(ids), decoded], ["ids", "decoded"])

        return work

    both = text_udf("struct<ids: array<int>, decoded: string>", prepare)("text")
    return docs.select("doc_id", both.alias("both")).select("doc_id", "both.*")
