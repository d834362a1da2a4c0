"""Jobs that follow each source's arrival order: gaps, replays, parent links, delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainfeed.functions import DEC20, delay_seconds, hex_lower
from chainfeed.operators.sequence import SEQ_BUCKET_COL, previous_in_source, running_max_before
from chainfeed.plans.common import typed
from chainfeed.storage import build_from_cached

# Relative rank error of the approximate quantiles (1 / accuracy).
QUANTILE_ACCURACY = 10_000


def _ordered(spark: SparkSession, data_dir: str, cols) -> DataFrame:
    """Accepted blocks with the given columns, clustered by source and seq bucket."""
    return typed(spark, data_dir, seq_clustered=True).select("source_id", "seq", SEQ_BUCKET_COL, *cols)


def nonce_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted blocks whose number jumps by more than one over the source's previous block."""
    def gaps(t):
        p = previous_in_source(t, ["block_num"])
        gap = p.where(F.col("block_num") > F.col("prev_block_num") + 1)
        return gap.select(
            "source_id", "seq", F.col("prev_block_num").alias("prev_num"), "block_num",
            (F.col("block_num") - F.col("prev_block_num") - 1).cast(DEC20).alias("missing"))

    return build_from_cached(_ordered(spark, data_dir, ["block_num"]), gaps)


def falling_nonces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted blocks whose number is not above the largest one the source delivered before."""
    def falls(t):
        r = running_max_before(t, "block_num", "max_before")
        return r.where(F.col("block_num") <= F.col("max_before")).select("source_id", "seq", "block_num",
                                                                          "max_before")

    return build_from_cached(_ordered(spark, data_dir, ["block_num"]), falls)


def finality_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted blocks whose last final number is below the source's previous block's.

    A node's highest final block should never move backwards; a drop marks
    replayed messages after a reconnect or a misbehaving node.  Within each
    source, in seq order, one row per accepted block whose final_num is below
    the final_num of the accepted block just before it: source_id, seq,
    prev_seq, prev_final, final_num.
    """
    def drops(t):
        p = previous_in_source(t, ["final_num"])
        return p.where(F.col("final_num") < F.col("prev_final_num")).select(
            "source_id", "seq", "prev_seq", F.col("prev_final_num").alias("prev_final"), "final_num")

    return build_from_cached(_ordered(spark, data_dir, ["final_num"]), drops)


def redelivered_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks (by hash) a source delivered two or more times under different seq."""
    t = typed(spark, data_dir).where(F.length("block_hash") > 0)
    g = t.groupBy("source_id", "block_hash").agg(
        F.count(F.lit(1)).alias("deliveries"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
    return g.where(F.col("deliveries") >= 2).select(
        "source_id", hex_lower("block_hash").alias("hash_hex"), "deliveries", "first_seq", "last_seq")


def parent_link_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive accepted blocks of a source whose parent hash is not the previous block's hash."""
    def breaks(t):
        p = previous_in_source(t, ["block_hash"])
        broken = p.where(F.col("prev_seq").isNotNull() & (F.col("parent_hash") != F.col("prev_block_hash")))
        return broken.select(
            "source_id", "seq", "prev_seq",
            hex_lower("prev_block_hash").alias("expected_hex"), hex_lower("parent_hash").alias("parent_hex"))

    return build_from_cached(_ordered(spark, data_dir, ["block_hash", "parent_hash"]), breaks)


def finality_lag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: how far the last final block trails each delivered block."""
    t = typed(spark, data_dir)
    lag = (F.col("block_num") - F.col("final_num"))
    return t.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("blocks"),
        F.min(lag).alias("min_lag"),
        F.max(lag).alias("max_lag"),
        F.avg(lag.cast("double")).alias("avg_lag"),
    )


def late_blocks(spark: SparkSession, data_dir: str, max_delay_s: float = 60.0) -> DataFrame:
    """Accepted blocks that landed more than ``max_delay_s`` seconds after their block time."""
    t = typed(spark, data_dir, extra=("received_at",))
    d = t.select("source_id", "seq", "block_num", delay_seconds("received_at", "block_ts").alias("delay_s"))
    return d.where(F.col("delay_s") > F.lit(float(max_delay_s)))


def delivery_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: approximate median, 90th and 99th percentile of landing delay, in seconds."""
    t = typed(spark, data_dir, extra=("received_at",))
    d = t.select("source_id", delay_seconds("received_at", "block_ts").alias("delay_s"))
    q = d.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("blocks"),
        F.percentile_approx("delay_s", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"))
    return q.select("source_id", "blocks", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))
