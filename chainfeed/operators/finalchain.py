"""Choose one block per number, going down each chain from its highest number.

Below a chosen block comes the block that its parent hash names, or none if that
was not delivered under this number.  Below a number without a chosen block comes
the smallest hash.

Most blocks need no walk: the smallest hash of a number is chosen for sure when
every block one number above names it, or when none is there.  Only the blocks
in and around forks stay open.  They are followed from the sure ones by pointer
doubling, so a fork of n blocks takes log2(n) rounds, and all joins are by chain
and number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainfeed.functions import DEC20
from chainfeed.storage import cut_lineage

BLOCK_KEY = ["chain", "block_num", "block_hash"]


def _shifted(by: int):
    return (F.col("block_num") + by).cast(DEC20).alias("block_num")


def chosen_blocks(blocks: DataFrame) -> DataFrame:
    """Keys of the chosen blocks.

    ``blocks``: chain, block_num, block_hash and parent_hash, one row per block.
    """
    blocks = blocks.select(*BLOCK_KEY, "parent_hash")
    lowest = blocks.groupBy("chain", "block_num").agg(F.min("block_hash").alias("lowest"))
    named = blocks.select("chain", _shifted(-1), "parent_hash").groupBy("chain", "block_num") \
        .agg(F.min("parent_hash").alias("named"), F.max("parent_hash").alias("named_last"))
    is_sure = (F.col("block_hash") == F.col("lowest")) & (
        F.col("named").isNull() | (F.col("named") == F.col("lowest")) & (F.col("named_last") == F.col("lowest")))
    known = cut_lineage(blocks.join(lowest, ["chain", "block_num"]).join(named, ["chain", "block_num"], "left")
                        .select(*BLOCK_KEY, "parent_hash", "lowest", is_sure.alias("sure")))
    sure, open_ = known.where("sure").select(*BLOCK_KEY), known.where(~F.col("sure")).select(*BLOCK_KEY)

    # From each block to the open one below it: its parent, or past a number where
    # the parent is missing among others, the smallest hash one further down.
    start = F.struct("block_num", "block_hash").alias("start")
    below = known.select("chain", _shifted(-1), F.col("parent_hash").alias("block_hash"), start, "sure")
    lost = below.join(blocks.select(*BLOCK_KEY), BLOCK_KEY, "left_anti") \
        .join(lowest.select("chain", "block_num"), ["chain", "block_num"], "left_semi") \
        .select("chain", _shifted(-1), "start", "sure").join(lowest, ["chain", "block_num"]) \
        .select("chain", "block_num", F.col("lowest").alias("block_hash"), "start", "sure")
    steps = cut_lineage(below.unionByName(lost).join(open_, BLOCK_KEY, "left_semi"))

    reached = cut_lineage(steps.where("sure").select(*BLOCK_KEY).distinct())
    end = F.struct("block_num", "block_hash").alias("end")
    jump = steps.where(~F.col("sure")).select("chain", "start", end)
    while True:
        further = cut_lineage(reached.select("chain", F.struct("block_num", "block_hash").alias("start"))
                              .join(jump, ["chain", "start"]).select("chain", "end.*"))
        if further.isEmpty():
            return sure.unionByName(reached)
        reached = cut_lineage(reached.unionByName(further).distinct())
        jump = cut_lineage(jump.join(jump.select("chain", F.col("end").alias("next"), F.col("start").alias("end")),
                                     ["chain", "end"]).select("chain", "start", F.col("next").alias("end")))
