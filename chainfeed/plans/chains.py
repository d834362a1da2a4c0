"""Jobs across the observers of one chain: forks, tips, coverage, header versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainfeed.functions import DEC20, block_day, hex_lower
from chainfeed.operators.backfill import plan_backfill
from chainfeed.operators.chainwalk import walk_parents
from chainfeed.operators.sequence import rank_in_group
from chainfeed.plans.common import small_table, source_chains, typed
from chainfeed.plans.sequence import QUANTILE_ACCURACY
from chainfeed.storage import build_from_cached, cut_lineage

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def chain_blocks(spark: SparkSession, data_dir: str, extra=()) -> DataFrame:
    """Accepted blocks with the chain of their source; unregistered sources are left out."""
    t = typed(spark, data_dir, extra=extra)
    return t.join(source_chains(spark, data_dir), "source_id", "inner")


def fork_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block numbers for which one chain's observers delivered different hashes."""
    b = chain_blocks(spark, data_dir).where(F.length("block_hash") > 0)
    g = b.groupBy("chain", "block_num").agg(
        F.countDistinct("block_hash").alias("hashes"), F.countDistinct("source_id").alias("sources"))
    return g.where(F.col("hashes") >= 2)


def chain_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chain and UTC day: distinct block numbers delivered, range and missing numbers."""
    b = chain_blocks(spark, data_dir).withColumn("day", block_day("block_ts"))
    g = b.groupBy("chain", "day").agg(
        F.countDistinct("block_num").alias("blocks"), F.min("block_num").alias("min_num"),
        F.max("block_num").alias("max_num"))
    return g.select("chain", "day", "blocks", "min_num", "max_num",
                    (F.col("max_num") - F.col("min_num") + 1 - F.col("blocks")).cast(DEC20).alias("missing"))


def tip_table(blocks: DataFrame) -> DataFrame:
    """Per chain: highest number, smallest hash hex at it, hashes at it, its block time."""
    # One row per chain; chains come from the size-checked observer registry.
    tips = blocks.groupBy("chain").agg(F.max("block_num").alias("tip_num"))
    at_tip = blocks.join(F.broadcast(tips), "chain").where(F.col("block_num") == F.col("tip_num")) \
        .select("chain", "tip_num", hex_lower("block_hash").alias("hex"), "block_ts", "parent_hash")
    return at_tip.groupBy("chain", "tip_num").agg(
        F.min(F.struct("hex", "block_ts", "parent_hash")).alias("_tip"),
        F.countDistinct("hex").alias("hashes_at_tip"),
    ).select("chain", "tip_num", F.col("_tip.hex").alias("tip_hex"), "hashes_at_tip",
             F.col("_tip.block_ts").alias("tip_ts"), F.col("_tip.parent_hash").alias("tip_parent_hash"))


def chain_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest delivered block of each chain."""
    b = chain_blocks(spark, data_dir).select("chain", "block_num", "block_hash", "parent_hash", "block_ts")
    return build_from_cached(b, tip_table).drop("tip_parent_hash")


def chain_block_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct block of each chain, with where and when it was first seen."""
    b = chain_blocks(spark, data_dir, extra=("received_at",)).where(F.length("block_hash") > 0)
    g = b.groupBy("chain", "block_hash").agg(
        F.min("block_num").alias("block_num"),
        F.count(F.lit(1)).alias("deliveries"),
        F.countDistinct("source_id").alias("sources"),
        F.min(F.struct("received_at", "source_id", "seq")).alias("_first"),
    )
    return g.select("chain", hex_lower("block_hash").alias("hash_hex"), "block_num", "deliveries", "sources",
                    F.col("_first.received_at").alias("first_received"),
                    F.col("_first.source_id").alias("first_source"))


def observer_block_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per observer: block numbers of its chain, inside its own delivered range, that it never delivered.

    A number counts for the chain when any registered observer of that chain
    delivered an accepted block with it.  ``chain_blocks`` is how many such
    numbers lie between the observer's smallest and largest delivered number,
    ``delivered`` how many of them it delivered itself, and ``missing`` the
    difference: lost messages or outages of this observer rather than gaps
    the whole chain shares (those appear in ``chain_coverage``).

    The chain's numbers are ranked in buckets of consecutive numbers with the
    bucket counts carried forward, so no chain is sorted in one task; each
    observer then needs only the ranks of its two bounds, looked up through a
    size-checked broadcast of one row per observer.  No observer is paired
    with the chain's blocks.
    """
    def misses(b):
        ranks = rank_in_group(b.select("chain", "block_num").distinct(), "chain", "block_num", "_rank")
        bounds = small_table(b.groupBy("source_id", "chain").agg(
            F.min("block_num").alias("min_num"), F.max("block_num").alias("max_num"),
            F.countDistinct("block_num").alias("delivered")))
        low = ranks.join(bounds.select("source_id", "chain", F.col("min_num").alias("block_num")),
                         ["chain", "block_num"]).select("source_id", F.col("_rank").alias("_low"))
        high = ranks.join(bounds.select("source_id", "chain", F.col("max_num").alias("block_num")),
                          ["chain", "block_num"]).select("source_id", F.col("_rank").alias("_high"))
        out = bounds.join(low, "source_id").join(high, "source_id")
        span = (F.col("_high") - F.col("_low") + 1).cast("bigint")
        return out.select("source_id", "chain", "min_num", "max_num", "delivered", span.alias("chain_blocks"),
                          (span - F.col("delivered")).cast("bigint").alias("missing"))

    return build_from_cached(chain_blocks(spark, data_dir).select("source_id", "chain", "block_num"), misses)


def backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holes in each chain's block numbers, and which observer to ask again for each.

    A number is missing when no observer of the chain delivered it.  As few observers
    as possible are asked; a hole that none of them can fill has no ``source_id``.
    """
    return build_from_cached(chain_blocks(spark, data_dir).select("chain", "source_id", "block_num"), plan_backfill)


def header_type_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted blocks per chain, UTC day and header type."""
    b = chain_blocks(spark, data_dir).withColumn("day", block_day("block_ts"))
    return b.groupBy("chain", "day", "header_type").agg(F.count(F.lit(1)).alias("blocks"))


def header_upgrade_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chain and header type: first and last block number and time delivered."""
    b = chain_blocks(spark, data_dir)
    return b.groupBy("chain", "header_type").agg(
        F.min("block_num").alias("first_num"), F.max("block_num").alias("last_num"),
        F.min("block_ts").alias("first_ts"), F.max("block_ts").alias("last_ts"),
        F.count(F.lit(1)).alias("blocks"))


def approx_distinct_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chain and UTC day: exact deliveries and a sketch estimate of distinct block hashes."""
    b = chain_blocks(spark, data_dir).where(F.length("block_hash") > 0).withColumn("day", block_day("block_ts"))
    return b.groupBy("chain", "day").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.approx_count_distinct("block_hash", DISTINCT_RSD).alias("distinct_blocks"))


def approx_finality_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chain: approximate median and 99th percentile of finality lag (block_num - final_num)."""
    b = chain_blocks(spark, data_dir)
    lag = (F.col("block_num") - F.col("final_num")).cast("double")
    q = b.groupBy("chain").agg(F.count(F.lit(1)).alias("blocks"),
                               F.percentile_approx(lag, [0.5, 0.99], QUANTILE_ACCURACY).alias("q"))
    return q.select("chain", "blocks", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99"))


def canonical_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chain walked back from each tip along parent hashes, one row per depth.

    A hash delivered with different numbers counts with its smallest number
    (and that delivery's parent hash).  The walk stops at an empty parent hash,
    an undelivered parent, or before a hash would repeat.
    """
    # Tips, nodes and the walk all read the decoded blocks: decode them once.
    b = cut_lineage(chain_blocks(spark, data_dir).select("chain", "block_num", "block_hash", "parent_hash",
                                                         "block_ts"))
    tips = cut_lineage(tip_table(b))
    nodes = (b.where(F.length("block_hash") > 0)
             .groupBy("chain", "block_hash").agg(F.min(F.struct("block_num", "parent_hash")).alias("_m"))
             .select("chain", F.col("block_hash").alias("hash"), F.col("_m.block_num").alias("block_num"),
                     F.when(F.length("_m.parent_hash") > 0, F.col("_m.parent_hash")).alias("parent")))
    starts = tips.select("chain", F.unhex("tip_hex").alias("hash"), F.col("tip_num").alias("block_num"),
                         F.when(F.length("tip_parent_hash") > 0, F.col("tip_parent_hash")).alias("parent"))
    walk = walk_parents(nodes, starts)
    return walk.select("chain", "depth", "block_num", hex_lower("hash").alias("hash_hex"))
