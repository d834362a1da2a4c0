"""Near-duplicate documents by SimHash.

A fingerprint sums up the hashes of a document's word shingles: a bit is set
when it is set in over half of them.  Documents whose fingerprints differ in at
most ``max_bits`` bits are linked, and linked documents form groups.

Close fingerprints are found by the pigeonhole principle.  Cut into
``max_bits + KEPT`` blocks, two fingerprints that differ in ``max_bits`` bits
still agree in ``KEPT`` whole blocks, so every choice of ``KEPT`` blocks is a
join key, and each pair that meets on a key is verified by its bit distance.
A key shared by more than ``CROWDED`` fingerprints is not joined pair by pair:
its members are linked through the fingerprints that lie half-way between them
(see ``crowded_links``), whose number grows with the members, not their pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainfeed.llm.arrow import text_udf
from chainfeed.llm.components import connected_components
from chainfeed.llm.digests import text_digest
from chainfeed.storage import cut_lineage

BITS = 64
KEPT = 2
CROWDED = 24
SEED = 42
# Shingle hashes whose bits are counted at a time.
HASHES = 50_000


def fingerprint_of(text: str, shingle: int) -> int:
    """SimHash of one text, as an unsigned 64-bit number."""
    # On bytes, lower() and split() know A-Z and the six ASCII white spaces only.
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    size = min(shingle, len(words))
    stops = ends[size - 1:].tolist()
    starts = [0, *(ends[:len(words) - size] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, stops)], "<u8")
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), HASHES):
        bits = np.unpackbits(hashes[at:at + HASHES].view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def simhash(text: Column | str, shingle: int) -> Column:
    """SimHash (``bigint``, same bits) of a text column.

    A-Z count as lower case and words are split at ASCII white space.  A text
    of fewer words than a shingle is one shingle; one without words, or null,
    has fingerprint 0.
    """

    def prepare():
        return lambda texts: pa.array(
            np.array([fingerprint_of(t, shingle) for t in texts], np.uint64).view(np.int64))

    return text_udf("bigint", prepare)(text)


def block_keys(print_: Column, max_bits: int) -> list[Column]:
    """One key per choice of ``KEPT`` blocks: the bits of those blocks, with the choice's number."""
    blocks = max_bits + KEPT
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    keys = []
    for number, chosen in enumerate(combinations(range(blocks), KEPT)):
        mask = sum((1 << edges[b + 1]) - (1 << edges[b]) for b in chosen)
        signed = mask - (1 << BITS) if mask >> (BITS - 1) else mask
        keys.append(F.struct(F.lit(number).cast("tinyint").alias("choice"),
                             print_.bitwiseAND(F.lit(signed)).alias("bits")))
    return keys


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct values of ``fingerprint`` within ``max_bits`` bits.

    Fingerprints in crowded blocks are connected through a chain of links that
    are each within ``max_bits``; others by a link for each close pair.
    """
    keyed = prints.select("fingerprint", F.explode(
        F.array(*block_keys(F.col("fingerprint"), max_bits))).alias("key"))
    # Written first, so that Spark can split a key that very many fingerprints share.
    sizes = cut_lineage(
        keyed.groupBy("key").agg(F.count("*").alias("members")).filter("members > 1"))
    shared = cut_lineage(keyed.join(sizes, "key"))
    few = shared.filter(F.col("members") <= CROWDED)
    left = few.select("key", F.col("fingerprint").alias("a"))
    right = few.select("key", F.col("fingerprint").alias("b"))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    pairs = left.join(right, (left["key"] == right["key"]) & (F.col("a") < F.col("b")) & close)
    crowded = shared.filter(F.col("members") > CROWDED).select("fingerprint").distinct()
    return pairs.select("a", "b").union(crowded_links(crowded, max_bits)).distinct()


def crowded_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links for fingerprints that share a block with very many others.

    Two fingerprints at most 2 bits apart have a point in common that is at most
    one bit away from both, so each fingerprint is listed under itself and its 64
    neighbours.  For a distance of 1, it is listed once without each of its bits.
    All that meet under a point are linked to the smallest of them.
    """
    value, bits = F.col("fingerprint"), [(1 << i) - (1 << BITS) * (i == BITS - 1) for i in range(BITS)]
    if max_bits == 2:
        points = [value, *[value.bitwiseXOR(F.lit(bit)) for bit in bits]]
        points = [F.struct(F.lit(0).alias("bit"), p.alias("value")) for p in points]
    else:
        points = [F.struct(F.lit(i).alias("bit"), value.bitwiseAND(F.lit(~bit)).alias("value"))
                  for i, bit in enumerate(bits)]
    near = prints.repartition("fingerprint").select(
        "fingerprint", F.explode(F.array(*points)).alias("point"))
    meet = near.groupBy("point").agg(
        F.min("fingerprint").alias("a"), F.count("*").alias("n")).filter("n > 1")
    return near.join(meet, "point").filter("a < fingerprint").select(
        "a", F.col("fingerprint").alias("b"))


def with_roots(prints: DataFrame, max_bits: int) -> DataFrame:
    """``prints`` (one row per ``fingerprint``) with ``root``, the smallest fingerprint of its group.

    A group is all that can be reached over links of at most ``max_bits`` bits, 1 or 2.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    roots = connected_components(fingerprint_links(prints, max_bits))
    return prints.join(roots, prints["fingerprint"] == roots["node"], "left").select(
        *prints.columns, F.coalesce("root", "fingerprint").alias("root"))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """doc_id, fingerprint (``bigint``) and component_id of every row of ``docs``.

    ``component_id`` is the smallest doc_id among all documents that can be
    reached over links of at most ``max_bits`` differing bits.  Equal texts
    always share a component.  ``max_bits`` is 1 or 2.
    """
    prints = cut_lineage(docs.select("doc_id", simhash("text", shingle).alias("fingerprint")))
    unique = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    placed = with_roots(unique, max_bits)
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = cut_lineage(placed.join(smallest, "root").select("fingerprint", "component_id"))
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Rows of ``docs`` with one document of each near-duplicate group, all columns.

    The document with the group's smallest doc_id stays, as a single row; one
    without a doc_id stays only when the whole group has none.  Among documents
    that share the doc_id, the smallest text digest decides.
    """
    # Fields of a struct are compared with null equal to null.
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", text_digest("text").alias("digest"))
    unique = cut_lineage(docs.select(simhash("text", shingle).alias("fingerprint"), key.alias("first")).groupBy(
        "fingerprint").agg(F.min("first").alias("first")))
    firsts = with_roots(unique, max_bits).groupBy("root").agg(F.min("first").alias("__key"))
    # The join's partitioning by key also serves to leave one row of each.
    found = docs.withColumn("__key", key).join(firsts, "__key", "left_semi")
    return found.dropDuplicates(["__key"]).select(docs.columns)
