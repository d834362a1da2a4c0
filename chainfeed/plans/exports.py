"""Blocks exported by nodes whose releases use wire schemas of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainfeed.functions import DEC20, hex_lower
from chainfeed.operators.blocks import decode_exports
from chainfeed.sources.landed import EXPORTS_SCHEMA, read_releases, read_table, table_path, unique_messages


def decoded_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each block message of ``node_exports``, decoded by the schema of its release in ``wire_schemas``.

    A new release is one more row there.  Messages that cannot be decoded stay,
    with their error; see ``decode_exports``.
    """
    releases = read_releases(spark, table_path(data_dir, "wire_schemas"))
    msgs = read_table(spark, table_path(data_dir, "node_exports"), EXPORTS_SCHEMA) \
        .select("source_id", "seq", "schema_id", "topic", "payload")
    return unique_messages(decode_exports(msgs, releases).select(
        "source_id", "seq", "schema_id", "header_type", F.col("nonce").cast(DEC20).alias("block_num"),
        hex_lower("block_hash").alias("hash_hex"), hex_lower("prev_hash").alias("parent_hex"),
        "final_num", "block_ts", "error"))
