"""From block messages to decoded, validated and typed blocks, and feed lines.

``decode_blocks`` is the single Python pass: one ``mapInArrow`` that parses the
outer block, looks the header tag up in the registry and parses the header with
that type's layout, so the input is scanned once.  The remaining steps are
built-in expressions that share its stage; none of them shuffles.

Column pruning and filter pushdown stop at ``mapInArrow``, so callers select
the columns they need and apply the topic filter before decoding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from chainfeed.functions import DEC20, FEED_BUCKET_COL, feed_line, hex_lower, parent_num
from chainfeed.operators.wire import BLOCK_FIELDS, block_batches, release_batches
from chainfeed.spec import WireSpec

TYPED_COLUMNS = ["source_id", "seq", "header_type", "block_num", "block_hash", "parent_num",
                 "parent_hash", "final_num", "block_ts", "payload"]


def decode_blocks(messages: DataFrame, spec: WireSpec) -> DataFrame:
    """Append payload_ok, has_block_data, header_type, block_hash, final_num,
    type_known, header_ok, nonce, prev_hash, block_ts and error to each row.

    ``error`` is the first failing check, in order: bad_payload,
    missing_block_data (NULL, empty or no block data), unknown_header_type
    (tag not registered exactly), bad_header.  Other columns pass through.
    """
    spec.validate()
    return messages.mapInArrow(block_batches(spec), _with_block_fields(messages))


def decode_exports(messages: DataFrame, releases: dict[str, WireSpec]) -> DataFrame:
    """As ``decode_blocks``, for messages of several node releases, told apart by ``schema_id``.

    Keeps the block messages of known releases by their own topic.  Without its
    release a message cannot be told from others, so all of those are kept, with
    the error unknown_schema.
    """
    known = F.coalesce(F.col("schema_id").isin(list(releases)), F.lit(False))
    wanted = ~known
    for name, spec in releases.items():
        wanted = wanted | ((F.col("schema_id") == name) & (F.col("topic") == spec.block_topic))
    return messages.where(wanted).mapInArrow(release_batches(releases), _with_block_fields(messages))


def _with_block_fields(messages: DataFrame) -> StructType:
    return StructType([*messages.schema.fields,
                       *[StructField(name, _parse_datatype_string(t)) for name, t in BLOCK_FIELDS]])


def resolve_header_types(decoded: DataFrame) -> DataFrame:
    """Blocks with block data, their tag as found, and whether the registry knows it.

    The lookup itself happens in ``decode_blocks``, which needs the matching
    layout to parse the header; matching is exact, so 'shardheaderv1',
    'MetaHeader ' and '' are unknown.
    """
    return decoded.where(F.col("payload_ok") & F.col("has_block_data")).select(
        "source_id", "seq", "header_type", "type_known")


def decode_headers(decoded: DataFrame) -> DataFrame:
    """Headers of blocks with a registered tag, in the common form: nonce, previous hash, time.

    ``header_ok`` is false when the header bytes do not parse as that type's
    message; absent fields (or an absent nested header) read as 0 or empty.
    """
    return decoded.where(F.col("type_known")).select(
        "source_id", "seq", "header_ok", "nonce", "prev_hash", "block_ts")


def validate_blocks(decoded: DataFrame) -> DataFrame:
    """Keys and first error of each decoded block message (NULL when accepted)."""
    return decoded.select("source_id", "seq", "error")


def project_blocks(decoded: DataFrame, extra=(), with_rejected: bool = False) -> DataFrame:
    """Typed blocks: the accepted rows with derived number, parent link and time.

    ``parent_num`` is ``block_num - 1`` floored at zero; ``final_num`` is copied
    unchecked; hashes are the bytes as given; the payload is the original bytes.
    ``with_rejected`` keeps the other rows too; take ``error`` along to tell them apart.
    """
    n = F.col("nonce").cast(DEC20)
    cols = [
        "source_id", "seq", "header_type",
        n.alias("block_num"),
        "block_hash",
        parent_num(n).alias("parent_num"),
        F.col("prev_hash").alias("parent_hash"),
        F.col("final_num").cast(DEC20).alias("final_num"),
        F.col("block_ts").cast(DEC20).alias("block_ts"),
    ]
    if "payload" in decoded.columns:
        cols.append("payload")
    if FEED_BUCKET_COL in decoded.columns:
        # Keeps the feed clustering of cluster_for_feed visible to the sink.
        cols.append(FEED_BUCKET_COL)
    cols += list(extra)
    return (decoded if with_rejected else decoded.where(F.col("error").isNull())).select(*cols)


def render_feed(blocks: DataFrame, keep=("source_id", "seq")) -> DataFrame:
    """The BLOCK line of each typed block, beside the given key columns."""
    line = feed_line("block_num", "block_hash", "parent_num", "parent_hash", "final_num", "block_ts",
                     "payload")
    return blocks.select(*keep, line.alias("line"))


def audit_blocks(blocks: DataFrame) -> DataFrame:
    """Number and hash of every accepted block, for the audit table."""
    return blocks.select("source_id", "seq", "block_num", hex_lower("block_hash").alias("hash_hex"))


def rejected(decoded: DataFrame) -> DataFrame:
    """Block messages that cannot become a feed line, with error and raw bytes."""
    return decoded.where(F.col("error").isNotNull()).select("source_id", "seq", "error", "payload")
