"""Jobs on a chain's branches: one feed without forks, time to finality, and reorganisations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainfeed.functions import hex_lower
from chainfeed.operators.blocks import project_blocks, render_feed
from chainfeed.operators.branches import finality_times, has_place, taken_back
from chainfeed.operators.finalchain import BLOCK_KEY, chosen_blocks
from chainfeed.plans.common import decode_messages, load_spec, small_table, source_chains
from chainfeed.sinks.feed import write_feed
from chainfeed.sources.landed import MESSAGE_KEY, filter_block_topic, read_messages, table_path
from chainfeed.storage import cut_lineage, fresh_dir


def chain_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted blocks of ``hub_messages`` with their chain, landing copies removed, without payloads.

    Deliveries without a block hash, or without a parent's hash above number 0, are left out.
    """
    msgs = read_messages(spark, table_path(data_dir, "hub_messages"))
    decoded = decode_messages(msgs, load_spec(spark, data_dir), extra=("received_at",))
    return project_blocks(decoded, extra=("received_at",)).where(has_place()).join(source_chains(spark, data_dir), "source_id")


def finality_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each block took from its first delivery until a delivery proved it final.

    Fork losers and blocks that no delivery calls final yet have no row.
    """
    times = finality_times(chain_deliveries(spark, data_dir))
    delay = (F.unix_micros("final_at") - F.unix_micros("seen_at")) / 1e6
    return times.select("chain", "block_num", hex_lower("block_hash").alias("hash_hex"), "seen_at", "final_at",
                        delay.alias("delay_s"))


def reorg_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks that a source took back by switching to another branch, with the last block it kept."""
    return taken_back(chain_deliveries(spark, data_dir)).select(
        "source_id", "seq", "block_num", hex_lower("block_hash").alias("hash_hex"), "ancestor_num",
        F.when(F.col("ancestor_hash").isNotNull(), hex_lower("ancestor_hash")).alias("ancestor_hex"))


def final_chain_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each final block of each chain once, without fork losers, from all observers' deliveries.

    Reads ``hub_messages`` and writes ``final/`` (the blocks) and ``feed/``, where
    each chain stands as one source whose lines rise by block number.  A block is
    taken from its first delivery.  Blocks above the highest number that any
    observer called final are left for a later run.  Payloads are read only
    after the blocks are chosen.
    """
    out = (out_dir or fresh_dir(spark, "feed-final")).rstrip("/")
    spec = load_spec(spark, data_dir)
    msgs = read_messages(spark, table_path(data_dir, "hub_messages"))
    delivered = chain_deliveries(spark, data_dir)
    fields = ["parent_num", "parent_hash", "final_num", "block_ts"]
    blocks = cut_lineage(delivered.groupBy(*BLOCK_KEY).agg(
        F.min(F.struct("received_at", *MESSAGE_KEY, *fields)).alias("first"),
        F.max("final_num").alias("last_final")).select(*BLOCK_KEY, "first.*", "last_final"))
    final = small_table(blocks.groupBy("chain").agg(F.max("last_final").alias("chain_final")))
    chosen = blocks.join(chosen_blocks(blocks), BLOCK_KEY, "left_semi").join(final, "chain") \
        .where(F.col("block_num") <= F.col("chain_final")).select(*BLOCK_KEY, *MESSAGE_KEY, *fields)
    payloads = filter_block_topic(msgs, spec).select(*MESSAGE_KEY, "payload")
    chosen.join(payloads, MESSAGE_KEY).dropDuplicates(MESSAGE_KEY).write.parquet(f"{out}/final")
    lines = render_feed(spark.read.parquet(f"{out}/final"), keep=("chain", "block_num", *MESSAGE_KEY))
    write_feed(lines.select(F.col("chain").alias("source_id"), F.col("block_num").alias("seq"), "line"), f"{out}/feed")
    return lines
