"""Jobs over landed messages and raw frames, before any block is decoded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainfeed.plans.common import frames, load_spec, messages, observers, small_table
from chainfeed.sources.envelopes import check_formats, decode_envelopes
from chainfeed.sources.landed import distinct_rows, unique_messages
from chainfeed.sources.merge import merge_shards
from chainfeed.spec import BLOCK_TOPIC, FRAME_FORMATS

# Chains a sharded deployment knows, with the shard id each one must carry.
CHAIN_SHARDS = {"shard-0": 0, "shard-1": 1, "shard-2": 2, "meta": 4294967295}


def landed_messages_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed messages with the declared schema, one row per (source_id, seq)."""
    return unique_messages(messages(spark, data_dir))


def block_topic_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block messages only (topic equal to the block topic byte for byte), with their version."""
    m = messages(spark, data_dir).where(F.col("topic") == F.lit(BLOCK_TOPIC))
    return distinct_rows(m.select("source_id", "seq", "version"))


def topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per source and exact topic spelling (NULL is its own group)."""
    m = distinct_rows(messages(spark, data_dir).select("source_id", "seq", "topic"))
    return (m.groupBy("source_id", "topic").agg(F.count(F.lit(1)).alias("messages"))
            .withColumn("is_block", F.coalesce(F.col("topic") == F.lit(BLOCK_TOPIC), F.lit(False))))


def payload_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload size profile per exact topic: counts of NULL and empty payloads, mean and max length."""
    m = messages(spark, data_dir).select(
        "source_id", "seq", "topic", F.length("payload").cast("bigint").alias("n"))
    m = distinct_rows(m)
    return m.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("n").isNull(), 1)).alias("null_payloads"),
        F.count(F.when(F.col("n") == 0, 1)).alias("empty_payloads"),
        F.avg("n").cast("double").alias("avg_bytes"),
        F.max("n").alias("max_bytes"),
    )


def landed_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sources with landing copies: keys landed more than once and the surplus rows."""
    per_key = messages(spark, data_dir).groupBy("source_id", "seq").agg(F.count(F.lit(1)).alias("rows"))
    return (per_key.groupBy("source_id").agg(
        F.count(F.when(F.col("rows") > 1, 1)).alias("copied_keys"),
        F.sum(F.col("rows") - 1).cast("bigint").alias("extra_rows"))
        .where(F.col("extra_rows") > 0))


def observer_registry_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problems of the stream registry: unregistered streams and unusable registrations."""
    obs = observers(spark, data_dir)
    seen = (messages(spark, data_dir).select("source_id").distinct()
            .unionByName(frames(spark, data_dir).select("source_id").distinct()).distinct())
    unregistered = seen.join(small_table(obs.select("source_id")), "source_id", "left_anti") \
        .select("source_id", F.lit("unregistered").alias("problem"))
    chain = F.lower(F.trim(F.col("chain")))
    known = F.create_map(*[x for k, v in CHAIN_SHARDS.items() for x in (F.lit(k), F.lit(v).cast("bigint"))])
    bad_chain = ~F.coalesce(chain.isin(*CHAIN_SHARDS), F.lit(False))
    expected = known[chain]
    problems = obs.select(
        "source_id",
        F.array_compact(F.array(
            F.when(bad_chain, F.lit("bad_chain")),
            F.when(~bad_chain & (F.col("shard_id").isNull() | (F.col("shard_id") != expected)),
                   F.lit("shard_mismatch")),
            F.when(~F.coalesce(F.col("frame_format").isin(*FRAME_FORMATS), F.lit(False)), F.lit("bad_format")),
        )).alias("problems"),
    ).select("source_id", F.explode("problems").alias("problem"))
    return unregistered.unionByName(problems)


def _formats(spark, data_dir):
    obs = observers(spark, data_dir)
    check_formats(obs)
    return small_table(obs.select("source_id", "frame_format"))


def envelope_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames unwrapped per their source's format, unreadable ones flagged 'bad_envelope'."""
    spec = load_spec(spark, data_dir)
    formats = _formats(spark, data_dir)
    return decode_envelopes(frames(spark, data_dir), formats, spec)


def frame_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per frame source: format, frames, unreadable frames, readable frames without payload."""
    env = envelope_decode(spark, data_dir)
    return env.groupBy("source_id").agg(
        F.first("format", ignorenulls=True).alias("format"),
        F.count(F.lit(1)).alias("frames"),
        F.count(F.when(F.col("error").isNotNull(), 1)).alias("bad_envelopes"),
        F.count(F.when(F.col("error").isNull() & F.col("payload").isNull(), 1)).alias("null_payloads"),
    )


def shard_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """All observers' messages, landed and unwrapped from frames, in one table."""
    spec = load_spec(spark, data_dir)
    landed = unique_messages(messages(spark, data_dir).select("source_id", "seq", "topic", "version", "payload"))
    unwrapped = decode_envelopes(frames(spark, data_dir), _formats(spark, data_dir), spec)
    return merge_shards([landed, unwrapped.drop("format")])


# SQL statements of the same results, over the landed tables as views.
LANDED_MESSAGES_SQL = "SELECT DISTINCT source_id, seq, received_at, topic, version, payload FROM node_messages"

BLOCK_TOPIC_FILTER_SQL = "SELECT DISTINCT source_id, seq, version FROM node_messages WHERE topic = 'SaveBlock'"

TOPIC_COUNTS_SQL = """
SELECT source_id, topic, count(*) AS messages, coalesce(topic = 'SaveBlock', false) AS is_block
FROM (SELECT DISTINCT source_id, seq, topic FROM node_messages)
GROUP BY source_id, topic
"""

PAYLOAD_SIZE_STATS_SQL = """
SELECT topic, count(*) AS messages,
       count(*) FILTER (WHERE n IS NULL) AS null_payloads,
       count(*) FILTER (WHERE n = 0) AS empty_payloads,
       avg(n)::DOUBLE AS avg_bytes, max(n) AS max_bytes
FROM (SELECT DISTINCT source_id, seq, topic, octet_length(payload)::BIGINT AS n FROM node_messages)
GROUP BY topic
"""

LANDED_DUPLICATE_ROWS_SQL = """
SELECT source_id, count(*) FILTER (WHERE rows > 1) AS copied_keys, sum(rows - 1)::BIGINT AS extra_rows
FROM (SELECT source_id, seq, count(*) AS rows FROM node_messages GROUP BY source_id, seq)
GROUP BY source_id
HAVING sum(rows - 1) > 0
"""

OBSERVER_REGISTRY_CHECK_SQL = """
WITH seen AS (SELECT source_id FROM node_messages UNION SELECT source_id FROM ws_frames),
obs AS (SELECT *, lower(trim(chain)) AS c FROM observers)
SELECT source_id, 'unregistered' AS problem FROM seen WHERE source_id NOT IN (SELECT source_id FROM observers)
UNION ALL
SELECT source_id, 'bad_chain' FROM obs WHERE c IS NULL OR c NOT IN ('shard-0', 'shard-1', 'shard-2', 'meta')
UNION ALL
SELECT source_id, 'shard_mismatch' FROM obs
WHERE c IN ('shard-0', 'shard-1', 'shard-2', 'meta')
  AND (shard_id IS NULL OR shard_id <> CASE c WHEN 'shard-0' THEN 0 WHEN 'shard-1' THEN 1
                                            WHEN 'shard-2' THEN 2 ELSE 4294967295 END)
UNION ALL
SELECT source_id, 'bad_format' FROM obs WHERE frame_format IS NULL OR frame_format NOT IN ('json', 'proto')
"""
