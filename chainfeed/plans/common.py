"""Loading and shared derivations used by the jobs.

Every job takes the folder holding the landed tables (``node_messages``,
``ws_frames``, ``observers``, ``header_layouts``, ``feed_commits``) and builds a
lazy plan over them; Catalyst pushes the topic filter and column selection into
the Parquet scan before the decoder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainfeed.functions import chain_name
from chainfeed.operators.blocks import decode_blocks, project_blocks
from chainfeed.operators.policy import source_policies
from chainfeed.operators.sequence import SEQ_BUCKET_COL, unique_in_seq_buckets
from chainfeed.sources.landed import (
    filter_block_topic,
    read_commits,
    read_frames,
    read_messages,
    read_observers,
    read_registry,
    table_path,
    unique_messages,
)
from chainfeed.storage import cut_lineage
from chainfeed.spec import WireSpec


@dataclass(frozen=True)
class FeedInput:
    """What a continued feed reads from a data folder.

    ``earlier_log`` is the progress log of the feed before it, if there was one.
    ``spec`` and ``policies`` (source_id, policy) replace the folder's registry and
    the policies of its observers.
    """

    table: str = "node_messages"
    earlier_log: str | None = "feed_commits"
    spec: WireSpec | None = None
    policies: DataFrame | None = None

    def messages(self, spark: SparkSession, data_dir: str, streaming: bool = False, **options) -> DataFrame:
        return read_messages(spark, table_path(data_dir, self.table), streaming, **options)

    def current_spec(self, spark: SparkSession, data_dir: str) -> WireSpec:
        return self.spec or load_spec(spark, data_dir)

    def current_policies(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return source_policies(observers(spark, data_dir)) if self.policies is None else self.policies


# Largest per-source or per-stream table that is broadcast to every task.
MAX_BROADCAST_ROWS = 1_000_000


def small_table(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` when it holds at most ``max_rows`` rows, else join it normally.

    The table is checkpointed first (reliable storage), so counting it and the
    join that follows do not compute it twice.
    """
    df = cut_lineage(df)
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def load_spec(spark: SparkSession, data_dir: str) -> WireSpec:
    return read_registry(spark, table_path(data_dir, "header_layouts"))


def messages(spark: SparkSession, data_dir: str, streaming: bool = False, **options) -> DataFrame:
    return read_messages(spark, table_path(data_dir, "node_messages"), streaming, **options)


def frames(spark: SparkSession, data_dir: str, streaming: bool = False, **options) -> DataFrame:
    return read_frames(spark, table_path(data_dir, "ws_frames"), streaming, **options)


def observers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_observers(spark, table_path(data_dir, "observers"))


def commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_commits(spark, table_path(data_dir, "feed_commits"))


def decode_messages(msgs: DataFrame, spec: WireSpec, extra=(), payload: bool = False,
                    seq_clustered: bool = False) -> DataFrame:
    """Decoded block messages of a message DataFrame, landing copies removed.

    Copies are removed where the shuffle is smallest: before decoding when the
    payload is kept (the decoded columns would only add to the shuffled rows,
    and the decoder then runs on the shuffled partitions), after decoding when
    it is dropped (the shuffle then carries no payload, and only the decoded
    columns that the consumer reads; see ``unique_messages``).

    With ``seq_clustered`` the copies are removed by ``unique_in_seq_buckets``
    instead, for jobs that scan each source in seq order next.
    """
    cols = ["source_id", "seq", *extra, "payload"]
    blocks = filter_block_topic(msgs, spec).select(*cols)
    if payload:
        return decode_blocks(unique_messages(blocks), spec)
    decoded = decode_blocks(blocks, spec).drop("payload")
    return unique_in_seq_buckets(decoded) if seq_clustered else unique_messages(decoded)


def decoded_blocks(spark: SparkSession, data_dir: str, extra=(), payload: bool = False,
                   spec: WireSpec | None = None, seq_clustered: bool = False) -> DataFrame:
    spec = spec or load_spec(spark, data_dir)
    return decode_messages(messages(spark, data_dir), spec, extra, payload, seq_clustered)


def typed(spark: SparkSession, data_dir: str, extra=(), payload: bool = False,
          seq_clustered: bool = False) -> DataFrame:
    """Accepted block messages with derived fields (see ``project_blocks``).

    ``seq_clustered`` keeps the seq bucket column of ``unique_in_seq_buckets``
    for the ordered scans of ``chainfeed.operators.sequence``.
    """
    decoded = decoded_blocks(spark, data_dir, extra, payload, seq_clustered=seq_clustered)
    keep = (*extra, SEQ_BUCKET_COL) if seq_clustered else extra
    return project_blocks(decoded, extra=keep)


def source_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """source_id and normalised chain of each registered source (size-checked broadcast)."""
    obs = observers(spark, data_dir).select("source_id", chain_name("chain").alias("chain"))
    return small_table(obs)


def policies(spark: SparkSession, data_dir: str) -> DataFrame:
    return small_table(source_policies(observers(spark, data_dir)))
