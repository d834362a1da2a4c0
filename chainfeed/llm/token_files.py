"""Token ids of a corpus in packed files, in document order.

The files are Parquet, so any reader of the storage can list, split and prune
them.  A row is a run of consecutive documents: ``part`` and ``run`` give its
place in the corpus, ``doc_ids`` and ``n_tokens`` list its documents,
``packed`` holds their ids as Simple-8b words, and ``offsets`` says where each
block of words starts.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chainfeed.llm import simple8b
from chainfeed.llm.arrow import array_slices, once_per_worker
from chainfeed.llm.bpe import TextEncoder, byte_letters, forget_latest, read_definition
from chainfeed.llm.characters import Differences, library_differences
from chainfeed.llm.ordering import running_totals

# Pieces that the library gets as one line, and lines at a time.
LINE_PIECES = 200
LINES = 100
# Characters of text in a run of documents: enough that most of its pieces repeat others.
RUN_CHARS = 4_000_000
# Pieces whose ids a worker keeps: more than usual, since the library takes longer over them.
LIBRARY_WORDS = 800_000
# A blank before white space or the end of a text (as Arrow writes patterns): no place to cut at.
BLANK_RUN = r" (?:[\s\v\x1c-\x1f\x{85}\p{Z}]|\z)"

RUNS = ("part int, run int, doc_ids array<bigint>, n_tokens array<bigint>, "
        "packed binary, offsets array<int>")

RUNS_ARROW = pa.schema([
    ("part", pa.int32()), ("run", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
    ("n_tokens", pa.list_(pa.int64())), ("packed", pa.binary()), ("offsets", pa.list_(pa.int32())),
])


class LibraryEncoder(TextEncoder):
    """Whole texts encoded by the ``tokenizers`` library, each distinct piece once.

    A piece begins with the only blank that it holds, so pieces stay apart when
    joined to lines, and a token that begins with a blank begins a piece.
    """

    def __init__(self, definition: str, differences: Differences):
        # A task has one core; threads of the library's own would take those of its neighbours.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        blank = byte_letters()[ord(" ")]
        self.starts = np.array([(self.tokenizer.id_to_token(i) or "").startswith(blank)
                                for i in range(self.tokenizer.get_vocab_size())])
        self.uncut = "|".join([BLANK_RUN, *map(re.escape, special)])
        super().__init__(self.encode_pieces, special, differences, LIBRARY_WORDS)

    def learn(self, pieces: Iterable[str]) -> None:
        self.add(list(pieces))

    def encode_array(self, texts: pa.Array) -> list[np.ndarray]:
        """Token ids (unsigned 32-bit) of each text of an Arrow array without nulls."""
        uncut = pc.match_substring_regex(texts, self.uncut)
        whole = iter(self.encode(texts.filter(uncut).to_pylist()))
        cut = iter(self.encode_at_blanks(texts.filter(pc.invert(uncut))))
        return [next(whole if x else cut) for x in uncut.to_pylist()]

    def encode_at_blanks(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of texts that can be cut at every blank, with one look-up for each distinct piece."""
        split = pc.split_pattern(texts, " ")
        starts, words = split.offsets.to_numpy(), split.flatten()
        # The first piece of a text is the only one without a blank before it.
        first = np.zeros(len(words), bool)
        first[starts[:-1]] = True
        coded = pc.if_else(pa.array(first), pa.scalar(None, words.type), words).dictionary_encode()
        pieces = [" " + word for word in coded.dictionary.to_numpy(zero_copy_only=False)]
        at = coded.indices.fill_null(0).to_numpy().copy()
        at[first] = np.arange(len(pieces), len(pieces) + len(texts))
        pieces += words.filter(pa.array(first)).to_pylist()
        self.seen[""] = b""
        self.learn({piece for piece in pieces if piece not in self.seen})
        known = [self.seen[piece] for piece in pieces]
        sizes = np.cumsum([0, *map(len, known)], dtype=np.int64)
        known = pa.Array.from_buffers(pa.large_binary(), len(known), [
            None, pa.py_buffer(sizes), pa.py_buffer(b"".join(known))])
        _, ends, data = known.take(pa.array(at)).buffers()
        ends = np.frombuffer(ends, np.int64)[starts] // 4 if len(texts) else starts
        ids = np.frombuffer(data or b"", np.uint32)
        forget_latest(self.seen, self.cached)
        return [ids[a:b] for a, b in zip(ends, ends[1:])]

    def encode_lines(self, lines: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)]

    def encode_pieces(self, pieces: list[str]) -> tuple[list[int], np.ndarray, np.ndarray]:
        joined, alone = [], []
        for i, piece in enumerate(pieces):
            (joined if piece[0] == " " and not piece.isspace() else alone).append(i)
        counts, ids = [np.empty(0, np.int64)], [np.empty(0, np.uint32)]
        for at in range(0, len(joined), LINES * LINE_PIECES):
            some = [pieces[i] for i in joined[at:at + LINES * LINE_PIECES]]
            found = self.encode_lines(["".join(some[k:k + LINE_PIECES])
                                       for k in range(0, len(some), LINE_PIECES)])
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32, sum(map(len, found))))
            counts.append(np.diff(np.flatnonzero(self.starts[ids[-1]]), append=len(ids[-1])))
        for at in range(0, len(alone), LINES):
            found = self.encode_lines([pieces[i] for i in alone[at:at + LINES]])
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32, sum(map(len, found))))
            counts.append(np.fromiter(map(len, found), np.int64, len(found)))
        return [*joined, *alone], np.concatenate(counts), np.concatenate(ids)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str,
                      end_id: int | None = None) -> None:
    """Encode ``text`` of every document and write the ids to the new folder ``path``.

    ``end_id`` is appended to each document.  Null texts count as empty.
    Documents with a null doc_id come first; rows that share a doc_id follow
    each other in the order of their texts.
    """
    definition, differences = read_definition(tokenizer_path), library_differences()
    end = np.array([] if end_id is None else [end_id], np.uint32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = once_per_worker(("library", definition), lambda: LibraryEncoder(definition, differences))
        part, number = TaskContext.get().partitionId(), 0
        for rows in batches:
            at = 0
            for texts in array_slices(rows["text"], RUN_CHARS):
                ids = [np.concatenate([x, end]) for x in encoder.encode_array(texts)]
                packed, offsets = simple8b.pack(np.concatenate(ids))
                yield pa.RecordBatch.from_pylist([{
                    "part": part, "run": number,
                    "doc_ids": rows["doc_id"][at:at + len(ids)].to_pylist(),
                    "n_tokens": [len(x) for x in ids], "packed": packed, "offsets": offsets,
                }], schema=RUNS_ARROW)
                at, number = at + len(ids), number + 1

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id", "text").mapInArrow(run, RUNS).write.parquet(path)


def unpacked(rows: pa.RecordBatch) -> Iterator[tuple[dict, list[np.ndarray]]]:
    """Each run of documents with the ids of each of them."""
    for i in range(rows.num_rows):
        run = {name: rows[name][i].as_py() for name in rows.schema.names}
        ids = simple8b.unpack(run["packed"], run["offsets"]).astype(np.uint32)
        yield run, np.split(ids, np.cumsum(run["n_tokens"])[:-1])


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """doc_id and ids (``array<bigint>``) of each document of a token folder."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for run, ids in unpacked(rows):
                yield pa.RecordBatch.from_arrays([
                    pa.array(run["doc_ids"], pa.int64()),
                    pa.array([x.astype(np.int64) for x in ids], pa.list_(pa.int64())),
                ], ["doc_id", "ids"])

    return spark.read.parquet(path).mapInArrow(read, "doc_id bigint, ids array<bigint>")


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document starts in the token stream, with a checksum of its unpacked ids.

    Returns doc_id, start (ids of all documents before it), n_tokens and
    ids_crc32 (over the ids as little-endian unsigned 32-bit integers).
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for run, ids in unpacked(rows):
                sizes = np.array(run["n_tokens"], np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array([run["part"]] * len(ids), pa.int32()),
                    pa.array([run["run"]] * len(ids), pa.int32()),
                    pa.array(run["doc_ids"], pa.int64()),
                    pa.array(np.cumsum(sizes) - sizes), pa.array(sizes),
                    pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in ids], pa.int64()),
                ], ["part", "run", "doc_id", "inside", "n_tokens", "ids_crc32"])

    files = spark.read.parquet(path)
    docs = files.mapInArrow(read, "part int, run int, doc_id bigint, inside bigint, "
                                  "n_tokens bigint, ids_crc32 bigint")
    sizes = files.select("part", "run", F.aggregate(
        "n_tokens", F.lit(0).cast("bigint"), lambda total, n: total + n).alias("size"))
    starts = running_totals(sizes, [F.col("part"), F.col("run")], "size", "before").drop("size")
    return docs.join(starts, ["part", "run"]).select(
        "doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")
