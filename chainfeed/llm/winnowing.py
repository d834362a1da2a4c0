"""Document fingerprints by winnowing.

A text is read as pieces.  A word is one piece.  Where no white space parts the
words (Chinese, Japanese, Thai, or more than ``LONGEST_WORD`` characters on end),
``PIECE`` characters from every character on are one, so that equal passages have
equal pieces wherever they start.  Every run of ``gram`` pieces is hashed, and from
each window of ``window`` consecutive hashes the smallest is kept, the rightmost
on ties.  Any passage of ``gram + window - 1`` whole pieces that two texts share
therefore leaves at least one common hash in both fingerprints.  Positions are
kept beside the hashes, so a match can be located.

Everything here is built-in array functions.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIECE = 8
LONGEST_WORD = 32
# Thai to Burmese, Khmer, Chinese and Japanese: written without spaces between words.
UNSPACED = r"\u0E00-\u109F\u1780-\u17FF\u2E80-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
WORD = rf"(?<!\S)(?:[^\s{UNSPACED}]{{1,{LONGEST_WORD}}}+|\S{{1,{PIECE}}}+)(?!\S)"
# Group 1 is the piece.  The match itself is the whole word, or else one character.
PIECES = rf"(?=({WORD}|\S{{{PIECE}}}))(?:(?<!\S)\1(?!\S)|\S)"
GRAM = 3
WINDOW = 8
# Positions take the lower 32 bits of a packed entry, hashes the 31 above.
POSITIONS = (1 << 32) - 1
# Neighbouring documents are dealt out in slots of about this many; their number
# is bounded, so the table of slots can be sent to every task.
SLOT_DOCS = 1000
MAX_SLOTS = 65_536
# Sampled doc_ids from which the bounds of a slot follow.
SLOT_SAMPLE = 64


def with_fingerprint(df: DataFrame, text: str, name: str, gram: int = GRAM,
                     window: int = WINDOW) -> DataFrame:
    """``df`` with the fingerprint of column ``text``: ``array<bigint>`` in text order.

    Each entry packs a hash and its position (see ``hashes`` and ``positions``).
    A text shorter than a run or window is one run or window; a text without
    words, or null, has an empty fingerprint.
    """
    pieces, found = "__pieces", "__found"
    df = df.withColumn(pieces, F.coalesce(
        F.regexp_extract_all(text, F.lit(PIECES), F.lit(1)), F.array().cast("array<string>")))

    def entry(piece: Column, at: Column) -> Column:
        run = F.xxhash64(piece, *[F.get(pieces, at + i) for i in range(1, gram)])
        return F.shiftleft(run.bitwiseAND(F.lit((1 << 31) - 1)), 32).bitwiseOR(F.lit(POSITIONS) - at)

    df = df.withColumn(found, F.transform(pieces, entry))
    df = df.withColumn(found, F.slice(found, 1, F.greatest(F.size(pieces) - (gram - 1), F.lit(1))))
    # After each step an entry is the minimum of the `span` entries from it on.
    count, span = "__count", 1
    df = df.withColumn(count, F.size(found))
    while span < window:
        step = min(span, window - span)
        df = df.withColumn(found, F.zip_with(
            found, F.slice(found, step + 1, F.col(count)), lambda a, b: F.least(a, b)))
        span += step
    windows = F.slice(found, 1, F.greatest(F.col(count) - (window - 1), F.lit(1)))
    return df.withColumn(name, F.array_distinct(windows)).drop(pieces, found, count)


def hashes(fingerprint: Column | str) -> Column:
    return F.transform(fingerprint, lambda x: F.shiftright(x, 32))


def positions(fingerprint: Column | str) -> Column:
    """Index of the first piece of each kept run."""
    return F.transform(fingerprint, lambda x: F.lit(POSITIONS) - x.bitwiseAND(F.lit(POSITIONS)))


def as_text(hashed: Column | str) -> Column:
    """Hashes as eight hexadecimal digits each, joined by blanks."""
    return F.array_join(F.transform(hashed, lambda x: F.lpad(F.hex(x), 8, "0")), " ")


def likeness(a: Column | str, b: Column | str) -> Column:
    """Shared hashes over all hashes of two lists (0 to 1); 1 when both are empty."""
    every = F.size(F.array_union(a, b))
    return F.when(every == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / every)


def slot_number(ids: list[int | None], slots: int, tie: Column) -> Column:
    """Slot of a row by its ``doc_id``: numbers rise with the id, null comes lowest.

    ``ids`` is a sample of the doc_ids, so each slot gets about as many rows,
    however the ids are spread.  An id that is frequent enough for several slots is
    dealt to them by ``tie``, a hash whose smallest values get the highest slot.
    """
    known = sorted(i for i in ids if i is not None)
    edges = [known[i * len(known) // slots] for i in range(1, slots)] if known else []
    # Looked up in two steps: among every side-th edge, then among those that follow it.
    side = max(1, int(len(edges) ** 0.5))
    groups = [edges[i:i + side] for i in range(0, len(edges), side)]

    def numbers(values, kind: str) -> Column:
        # Written as text, which is read once for the plan: a literal for each number would take long.
        return F.from_json(F.lit(json.dumps(values)), kind)

    def below(test: Callable[[Column], Column]) -> Column:
        first = F.size(F.filter(numbers([g[0] for g in groups], "array<bigint>"), test))
        rest = F.filter(F.get(numbers(groups, "array<array<bigint>>"), first - 1), test)
        return F.when(first == 0, 0).otherwise((first - 1) * side + F.size(rest))

    # From 0 (the largest hash) to 1 (the smallest).
    place = (F.lit(float(1 << 63)) - tie.cast("double")) / float(1 << 64)
    low, high = below(lambda e: e < F.col("doc_id")), below(lambda e: e <= F.col("doc_id"))
    among = F.least(low + F.floor(place * (high - low + 1)), high) if edges else F.lit(0)
    without = -(-slots * (len(ids) - len(known)) // max(len(ids), 1)) or 1
    lowest = F.least(F.floor(place * without), F.lit(without - 1)) - without
    return F.when(F.col("doc_id").isNull(), lowest).otherwise(among).cast("int")


def with_slots(docs: DataFrame, slot_docs: int = SLOT_DOCS) -> DataFrame:
    """Rows of ``docs`` (doc_id, text) dealt to slots of neighbouring doc_ids, each followed by its next row.

    ``slot`` numbers rise with doc_id, and ``tie`` orders rows that share one.  The
    first document of a slot, in descending order, is repeated as a guest
    (``guest`` = 1) in the slot before, and that of the first slot in the last.
    """
    total = docs.count()
    slots = max(1, min(total // slot_docs, MAX_SLOTS))
    share = min(1.0, SLOT_SAMPLE * slots / max(total, 1))
    ids = docs.select("doc_id")
    ids = [r[0] for r in (ids if share == 1 else ids.sample(share, seed=1)).collect()]
    placed = docs.withColumn("tie", F.xxhash64("text"))
    placed = placed.withColumn("slot", slot_number(ids, slots, F.col("tie")))
    # At most MAX_SLOTS rows, ordered in one task and sent to all.
    order = Window.orderBy(F.desc("slot"))
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # The largest doc_id and the smallest hash with it (~x falls as x rises).
    rank = F.struct("doc_id", F.bitwise_not("tie").alias("tie"))
    heads = placed.groupBy("slot").agg(F.max(rank).alias("head")).select(
        "slot", "head", F.coalesce(F.lag("slot").over(order), F.last("slot").over(everything)).alias("before"))
    joined = placed.join(F.broadcast(heads), "slot")
    own = F.struct(F.col("slot").alias("slot"), F.lit(0).alias("guest"))
    guest = F.struct(F.col("before").alias("slot"), F.lit(1).alias("guest"))
    return joined.withColumn("__in", F.explode(
        F.when(rank.eqNullSafe(F.col("head")), F.array(own, guest)).otherwise(F.array(own)))).drop(
        "slot", "head", "before").select("*", "__in.*").drop("__in")


def spliced_fingerprints(docs: DataFrame, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Fingerprints of all texts and of a spliced copy of each, to see how much a match survives.

    The copy replaces the last half of a text's characters by as many from the
    start of the next document in descending doc_id order (after the last comes
    the first).  Returns doc_id, n_chars, edited_text, the hashes
    ``own``, ``edited`` and ``following`` of the text, its copy and the next
    document, and the fingerprints they come from with positions.  Null texts
    count as empty; rows that share a doc_id are ordered by their text's hash.
    """
    rows = with_slots(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    marked = with_fingerprint(rows.repartition("slot"), "text", "fingerprint", gram, window)
    order = Window.partitionBy("slot").orderBy(
        "guest", F.desc_nulls_last("doc_id"), "tie")
    paired = marked.select("doc_id", "text", "fingerprint", "guest",
                           F.lead("text").over(order).alias("next_text"),
                           F.lead("fingerprint").over(order).alias("next_fingerprint"))
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.left("text", F.char_length("text") - half), F.left("next_text", half))
    spliced = paired.filter("guest = 0").select(
        "doc_id", F.char_length("text").cast("bigint").alias("n_chars"), "fingerprint",
        "next_fingerprint", edited.alias("edited_text"))
    spliced = with_fingerprint(spliced, "edited_text", "edited_fingerprint", gram, window)
    return spliced.select(
        "*", hashes("fingerprint").alias("own"), hashes("edited_fingerprint").alias("edited"),
        hashes("next_fingerprint").alias("following"))
