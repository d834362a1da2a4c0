"""Jobs over decoded block messages: decoding stages, typed blocks, rejects, health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainfeed.functions import DEC20
from chainfeed.operators.blocks import (
    audit_blocks,
    decode_headers,
    rejected,
    resolve_header_types,
    validate_blocks,
)
from chainfeed.plans.common import decoded_blocks, messages, typed
from chainfeed.sources.landed import distinct_rows
from chainfeed.spec import BLOCK_TOPIC
from chainfeed.storage import fresh_dir


def block_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outer block of each block message: parse flag, block-data flag, tag, hash, final nonce."""
    return decoded_blocks(spark, data_dir).select(
        "source_id", "seq", "payload_ok", "has_block_data", "header_type", "block_hash", "final_num")


def header_type_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header tag of each block with block data, and whether the registry knows it exactly."""
    return resolve_header_types(decoded_blocks(spark, data_dir))


def header_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header of each block with a registered tag, brought to nonce, previous hash and time."""
    return decode_headers(decoded_blocks(spark, data_dir))


def block_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """First failing check of each block message (NULL when accepted)."""
    return validate_blocks(decoded_blocks(spark, data_dir))


def typed_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per accepted block message, with the original payload bytes."""
    return typed(spark, data_dir, payload=True)


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every block message that cannot become a feed line, with its error and raw payload."""
    return rejected(decoded_blocks(spark, data_dir, payload=True))


def block_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Number and hash of every accepted block, written as its own table and read back."""
    out_dir = out_dir or fresh_dir(spark, "audit")
    audit_blocks(typed(spark, data_dir)).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected block messages per source and error code."""
    d = decoded_blocks(spark, data_dir).where(F.col("error").isNotNull())
    return d.groupBy("source_id", "error").agg(F.count(F.lit(1)).alias("messages"))


def unregistered_header_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header tags found in block data that the registry does not know, with traffic and time range."""
    d = decoded_blocks(spark, data_dir, extra=("received_at",))
    d = d.where(F.col("payload_ok") & F.col("has_block_data") & ~F.col("type_known"))
    return d.groupBy("header_type").agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("source_id").alias("sources"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )


def blocks_with_empty_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted blocks whose hash or parent hash is empty (printed as empty feed fields)."""
    t = typed(spark, data_dir)
    h = F.length("block_hash") == 0
    p = F.length("parent_hash") == 0
    return t.where(h | p).select(
        "source_id", "seq", "block_num",
        F.when(h & p, "both").when(h, "hash").otherwise("parent").alias("empty_field"))


def source_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: traffic, block messages, accepted and rejected, time range and block range."""
    m = distinct_rows(messages(spark, data_dir).select("source_id", "seq", "topic", "received_at"))
    traffic = m.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("topic") == F.lit(BLOCK_TOPIC), 1)).alias("block_messages"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    d = decoded_blocks(spark, data_dir)
    ok = F.col("error").isNull()
    blocks = d.groupBy("source_id").agg(
        F.count(F.when(ok, 1)).alias("accepted"),
        F.count(F.when(~ok, 1)).alias("rejected"),
        F.min(F.when(ok, F.col("nonce"))).cast(DEC20).alias("min_num"),
        F.max(F.when(ok, F.col("nonce"))).cast(DEC20).alias("max_num"),
    )
    out = traffic.join(blocks, "source_id", "left")
    return out.select(
        "source_id", "messages", "block_messages",
        F.coalesce("accepted", F.lit(0)).cast("bigint").alias("accepted"),
        F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
        "first_received", "last_received", "min_num", "max_num")

