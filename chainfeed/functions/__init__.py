"""Column expressions shared by the operators (all built-in, JVM side)."""

from chainfeed.functions.scalars import (
    DEC20,
    FEED_BUCKET,
    FEED_BUCKET_COL,
    base64_flat,
    block_day,
    chain_name,
    delay_seconds,
    feed_bucket,
    feed_line,
    hex_lower,
    num_text,
    parent_num,
)

__all__ = ["DEC20", "FEED_BUCKET", "FEED_BUCKET_COL", "base64_flat", "block_day", "chain_name", "delay_seconds",
           "feed_bucket", "feed_line", "hex_lower", "num_text", "parent_num"]
