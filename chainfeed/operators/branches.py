"""Questions about branches: when blocks became final, and which blocks a switch took back.

A block's parent is always one number lower, so going down a branch by n numbers is n
steps.  ``doubled_steps`` finds where 1, 2, 4, ... steps lead, and any distance is a sum
of those: a question takes as many rounds as the longest branch's length has binary
digits.  Tables hold one row per distinct block, or per delivery that asks, without
payloads; each round is a join by block and is written to the checkpoint folder.

Input are ``deliveries``: chain, source_id, seq, received_at, block_num, block_hash,
parent_hash and final_num, without landing copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainfeed.functions import DEC20
from chainfeed.operators.sequence import previous_in_source
from chainfeed.storage import cut_lineage


def _block(num: Column | str = "block_num", hash_: str = "block_hash") -> Column:
    num = F.col(num) if isinstance(num, str) else num
    return F.struct("chain", num.cast(DEC20).alias("num"), F.col(hash_).alias("hash"))


def _parent() -> Column:
    return F.when(F.col("block_num") > 0, _block(F.col("block_num") - 1, "parent_hash"))


def has_place() -> Column:
    """True for deliveries that name their block and, above number 0, its parent; others are on no branch."""
    return (F.length("block_hash") > 0) & ((F.length("parent_hash") > 0) | (F.col("block_num") == 0))


def doubled_steps(parents: DataFrame) -> list[DataFrame]:
    """From ``parents`` (block, up): where 1, 2, 4, ... steps down from each block lead."""
    steps = [cut_lineage(parents.select("block", "up").distinct())]
    while not steps[-1].isEmpty():
        later = steps[-1].select(F.col("block").alias("up"), F.col("up").alias("next"))
        steps.append(cut_lineage(steps[-1].join(later, "up").select("block", F.col("next").alias("up")).distinct()))
    return steps[:-1]


def _rounds(rows: DataFrame, distance: Column) -> int:
    """How many of the doubled steps the largest distance needs."""
    return int(rows.agg(F.max(distance)).first()[0] or 0).bit_length()


def _lowered(rows: DataFrame, steps: list[DataFrame], name: str, distance: Column) -> DataFrame:
    """``rows`` with block ``name`` moved down its branch; rows whose branch ends before are left out."""
    rows = rows.withColumn("_far", distance).where(F.col("_far") < 1 << len(steps)) \
        .withColumn("_far", F.col("_far").cast("bigint"))
    rows = cut_lineage(rows)
    for i, step in enumerate(steps[:_rounds(rows, F.col("_far"))]):
        moves = F.col("_far").bitwiseAND(F.lit(1 << i)) != 0
        step = step.select(F.col("block").alias("_from"), F.col("up").alias("_to"))
        joined = rows.join(step, (F.col(name) == F.col("_from")) & moves, "left")
        rows = cut_lineage(joined.where(~moves | F.col("_to").isNotNull())
                           .withColumn(name, F.when(moves, F.col("_to")).otherwise(F.col(name))).drop("_from", "_to"))
    return rows.drop("_far")


def finality_times(deliveries: DataFrame) -> DataFrame:
    """chain, block_num, block_hash, seen_at and final_at of each block that became final.

    A delivery proves all blocks on its block's branch final whose number is at most
    its ``final_num``.  A block with several parents has all of them on its branch.
    ``final_at`` is the earliest such proof, but not before ``seen_at``.
    """
    far = F.col("block_num") - F.least("block_num", "final_num")
    rows = cut_lineage(deliveries.groupBy(_block().alias("block"), _parent().alias("up"), far.alias("far"))
                       .agg(F.min("received_at").alias("at")))
    # Each round moves all blocks, so they go by a number instead of chain, number and hash.
    blocks = cut_lineage(rows.groupBy("block").agg(F.min("at").alias("seen_at"))
                         .withColumn("id", F.monotonically_increasing_id()))
    rows = cut_lineage(rows.join(blocks.select("block", "id"), "block").select(F.col("id").alias("block"), "up", "far", "at"))
    parents = rows.where(F.col("up").isNotNull()).select("block", "up").distinct() \
        .join(blocks.select(F.col("block").alias("up"), "id"), "up").select("block", F.col("id").alias("up"))
    steps = doubled_steps(parents)
    # First down to the highest block that a delivery proves final, then on to all below it.
    proofs = rows.groupBy("block", "far").agg(F.min("at").alias("at"))
    final = _lowered(proofs, steps, "block", F.col("far")).groupBy("block").agg(F.min("at").alias("at"))
    for step in steps:
        passed = final.join(step, "block").select(F.col("up").alias("block"), "at")
        final = cut_lineage(final.unionByName(passed).groupBy("block").agg(F.min("at").alias("at")))
    return blocks.join(final.withColumnRenamed("block", "id"), "id").select(
        "block.chain", F.col("block.num").alias("block_num"), F.col("block.hash").alias("block_hash"), "seen_at",
        F.greatest("seen_at", "at").alias("final_at"))


def taken_back(deliveries: DataFrame) -> DataFrame:
    """Blocks that a source took back: source_id and seq of the delivery that did it, block_num,
    block_hash, and ancestor_num and ancestor_hash where both branches meet (null: nowhere).

    Each delivery is compared with the one before it in its source.  When their
    branches have different blocks for a number, the earlier branch is taken back from
    the lowest such number up, as far as the source had delivered it.  A block's
    parent is the one that its first delivery names.
    """
    rows = cut_lineage(deliveries.select("source_id", "seq", "received_at", _block().alias("block"), _parent().alias("up")))
    first = rows.groupBy("block").agg(F.min(F.struct("received_at", "source_id", "seq", "up")).alias("first"))
    steps = doubled_steps(first.select("block", "first.up").where(F.col("up").isNotNull()))
    pairs = previous_in_source(rows.select("source_id", "seq", "block"), ["block"]) \
        .where(F.col("prev_block").isNotNull() & (F.col("prev_block") != F.col("block")))
    if not steps:
        steps = [first.select("block", "first.up").where("false")]
    # Nearly every delivery simply goes on from the one before.
    goes_on = steps[0].select("block", F.col("up").alias("prev_block"))
    pairs = pairs.join(goes_on, ["block", "prev_block"], "left_anti").select(
        "source_id", "seq", F.col("prev_block").alias("left"), F.col("prev_block").alias("a"), F.col("block").alias("b"))
    gap = F.col("a.num") - F.col("b.num")
    pairs = _lowered(cut_lineage(pairs), steps, "a", F.greatest(gap, F.lit(0)))
    pairs = _lowered(pairs, steps, "b", F.greatest(-gap, F.lit(0))).where(F.col("a") != F.col("b"))
    for step in reversed(steps):
        both = _with_steps(pairs, step)
        apart = F.coalesce(F.col("_a") != F.col("_b"), F.lit(False))
        pairs = cut_lineage(both.select("source_id", "seq", "left", F.when(apart, F.col("_a")).otherwise(F.col("a")).alias("a"),
                                        F.when(apart, F.col("_b")).otherwise(F.col("b")).alias("b")))
    meet = _with_steps(pairs, steps[0]).select(
        "source_id", "seq", F.col("left").alias("block"), F.col("a.num").alias("lowest"),
        F.when(F.col("_a") == F.col("_b"), F.col("_a")).alias("ancestor"))
    back = cut_lineage(meet)
    for step in steps[:_rounds(back, F.col("block.num") - F.col("lowest"))]:
        lower = back.join(step, "block").where(F.col("up.num") >= F.col("lowest")).withColumn("block", F.col("up")).drop("up")
        back = cut_lineage(back.unionByName(lower).distinct())
    had = rows.groupBy("source_id", "block").agg(F.min("seq").alias("had_at"))
    return back.join(had, ["source_id", "block"]).where(F.col("had_at") < F.col("seq")).select(
        "source_id", "seq", F.col("block.num").alias("block_num"), F.col("block.hash").alias("block_hash"),
        F.col("ancestor.num").alias("ancestor_num"), F.col("ancestor.hash").alias("ancestor_hash"))


def _with_steps(pairs: DataFrame, step: DataFrame) -> DataFrame:
    """``pairs`` with ``_a`` and ``_b``: where one of ``step`` leads from ``a`` and from ``b``."""
    for name in ("a", "b"):
        pairs = pairs.join(step.select(F.col("block").alias(name), F.col("up").alias(f"_{name}")), name, "left")
    return pairs
