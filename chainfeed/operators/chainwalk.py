"""Walk parent links from a start block, from run to run.

Most blocks are the only one of their number and have the only block one number
below as parent.  Such blocks form runs, found in one ordered scan.  A walk that
enters a run at some block passes all blocks below it, so it is enough to know
which runs a walk visits and where it enters them.  The scan looks at ``BUCKET``
consecutive numbers at a time, so a chain without forks has one run per bucket.

Visits are found by pointer doubling over the runs: ``jump`` maps each run to
the one a walk reaches 2^k visits later, ``visits`` holds the first 2^k visits,
and each round doubles both.  The block table itself is read once to find the
runs and once to list the walk's blocks.

A walk stops at an empty parent hash, at a parent that was never delivered, or
just before a hash would repeat.  Rounds write their tables to the checkpoint
folder to keep the plan short; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainfeed.storage import cut_lineage

# Consecutive block numbers that one task puts in order.
BUCKET = 1 << 20

# Guards against a runaway loop; 2^64 runs would need 64 rounds.
MAX_ROUNDS = 64


def block_runs(nodes: DataFrame, bucket: int = BUCKET) -> DataFrame:
    """Each block's run: chain, hash, block_num, run (hash of its lowest block), above
    (blocks of the run below this one) and next (parent of the lowest block)."""
    bucketed = nodes.withColumn("_bucket", F.floor(F.col("block_num") / F.lit(bucket)))
    level = Window.partitionBy("chain", "_bucket", "block_num")
    upwards = Window.partitionBy("chain", "_bucket").orderBy("block_num")
    counted = bucketed.withColumn("_alone", F.count(F.lit(1)).over(level) == 1)
    below = counted.withColumn("_below", F.lag(F.struct("block_num", "hash", "_alone")).over(upwards))
    linked = F.coalesce(
        F.col("_alone") & F.col("_below._alone") & (F.col("_below.block_num") == F.col("block_num") - 1)
        & (F.col("_below.hash") == F.col("parent")), F.lit(False))
    lowest = F.when(~F.col("_linked"), F.struct("block_num", "hash", "parent"))
    so_far = F.max(lowest).over(upwards.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # Blocks that share their number are each a run of their own, whatever their order.
    placed = below.withColumn("_linked", linked).withColumn("_run", F.coalesce(lowest, so_far))
    return placed.select("chain", "hash", "block_num", F.col("_run.hash").alias("run"),
                         (F.col("block_num") - F.col("_run.block_num")).cast("bigint").alias("above"),
                         F.col("_run.parent").alias("next"))


def _visits(runs: DataFrame, starts: DataFrame) -> DataFrame:
    """Runs that each chain's walk visits: chain, run, entry (``above`` of the block
    where it enters), end (depth of the run's lowest block) and hops (1, 2, ...)."""
    lowest = runs.where("above = 0")
    entries = runs.select("chain", F.col("hash").alias("next"), F.col("run").alias("to"),
                          F.col("above").alias("to_entry"), (F.col("above") + 1).alias("blocks"))
    jump = cut_lineage(lowest.select("chain", "run", "next").join(entries, ["chain", "next"]).drop("next"))
    sizes = lowest.groupBy("chain").agg(F.count(F.lit(1)).alias("runs"))
    visits = cut_lineage(
        starts.select("chain", F.col("parent").alias("next")).join(entries, ["chain", "next"]).join(sizes, "chain")
        .select("chain", F.col("to").alias("run"), F.col("to_entry").alias("entry"), F.col("blocks").alias("end"),
                F.lit(1).cast("bigint").alias("hops"), "runs"))
    step = 1
    for _ in range(MAX_ROUNDS):
        # After one visit more than there are runs, a walk has come back to one of them.
        grown = visits.join(jump, ["chain", "run"]).where(F.col("hops") + step <= F.col("runs") + 1).select(
            "chain", F.col("to").alias("run"), F.col("to_entry").alias("entry"),
            (F.col("end") + F.col("blocks")).alias("end"), (F.col("hops") + step).alias("hops"), "runs")
        grown = cut_lineage(grown)
        if grown.isEmpty():
            return visits.drop("runs")
        visits = cut_lineage(visits.unionByName(grown))
        later = jump.select("chain", F.col("run").alias("to"), F.col("to").alias("to2"),
                            F.col("to_entry").alias("entry2"), F.col("blocks").alias("blocks2"))
        jump = cut_lineage(jump.join(later, ["chain", "to"]).select(
            "chain", "run", F.col("to2").alias("to"), F.col("entry2").alias("to_entry"),
            (F.col("blocks") + F.col("blocks2")).alias("blocks")))
        step *= 2
    raise RuntimeError(f"the walk did not end within {MAX_ROUNDS} rounds")


def _repeats(runs: DataFrame, starts: DataFrame, visits: DataFrame) -> DataFrame:
    """Per chain whose walk meets a hash again: the depth where it first does."""
    earlier = Window.partitionBy("chain", "run").orderBy("hops").rowsBetween(Window.unboundedPreceding, -1)
    again = visits.withColumn("_before", F.max("entry").over(earlier)).where(F.col("_before").isNotNull()) \
        .select("chain", (F.col("end") - F.least("entry", "_before")).alias("cut"))
    origin = starts.select("chain", "hash").join(runs, ["chain", "hash"]).select("chain", "run", "above")
    back = visits.join(origin, ["chain", "run"]).where(F.col("entry") >= F.col("above")) \
        .select("chain", (F.col("end") - F.col("above")).alias("cut"))
    return again.unionByName(back).groupBy("chain").agg(F.min("cut").alias("cut"))


def walk_parents(nodes: DataFrame, starts: DataFrame, bucket: int = BUCKET) -> DataFrame:
    """Blocks on the walk from each chain's start.

    ``nodes``: chain, hash, block_num, parent (one row per chain and non-empty
    hash; parent NULL when empty).  ``starts``: chain, hash, block_num, parent
    for depth 0.  Returns chain, depth, block_num, hash.
    """
    runs = cut_lineage(block_runs(nodes, bucket))
    visits = _visits(runs, starts)
    visits = visits.join(_repeats(runs, starts, visits), "chain", "left")
    depth = F.col("end") - F.col("above")
    walk = runs.join(visits, ["chain", "run"]).where(
        (F.col("above") <= F.col("entry")) & (F.col("cut").isNull() | (depth < F.col("cut"))))
    return starts.select("chain", F.lit(0).cast("bigint").alias("depth"), "block_num", "hash").unionByName(
        walk.select("chain", depth.alias("depth"), "block_num", "hash"))
