"""Scalar expressions of the feed line and of the derived block fields.

Every expression is a built-in Spark function, so whole-stage code generation
covers them.  The traps they avoid: Spark's ``hex`` is upper case; ``base64``
may wrap its output with CRLF after 57 input bytes; ``concat_ws`` skips NULLs
and would shift later fields; unsigned 64-bit numbers overflow ``bigint``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from chainfeed.spec import BLOCK_PREFIX

DEC20 = DecimalType(20, 0)

# Consecutive seq values per feed segment file, and the column that carries a row's segment bucket.
FEED_BUCKET = 1 << 16
FEED_BUCKET_COL = "feed_bucket"

# Seconds since the epoch of 10000-01-01; later block times have no calendar day.
_MAX_EPOCH_SECONDS = 253402300800


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def feed_bucket(width: int = FEED_BUCKET) -> Column:
    """Segment bucket of a row in the feed layout: seq divided by ``width``, rounded down."""
    return F.floor(F.col("seq") / F.lit(width)).cast("long")


def hex_lower(c) -> Column:
    """Lowercase hex of a binary column; empty bytes give ''."""
    return F.lower(F.hex(_c(c)))


def base64_flat(c) -> Column:
    """Standard padded base64 on one line, whatever the session's chunking setting."""
    return F.replace(F.base64(_c(c)), F.lit("\r\n"), F.lit(""))


def parent_num(c) -> Column:
    """Block number minus one, floored at zero, kept as decimal(20,0)."""
    n = _c(c)
    return F.when(n == 0, F.lit(0).cast(DEC20)).otherwise((n - 1).cast(DEC20))


def num_text(c) -> Column:
    """Plain decimal text of an unsigned 64-bit value held as decimal(20,0)."""
    return _c(c).cast("string")


def feed_line(block_num, block_hash, parent, parent_hash, final_num, block_ts, payload) -> Column:
    """The BLOCK line: nine fields joined by single spaces."""
    parts = [
        F.lit(BLOCK_PREFIX),
        num_text(block_num),
        hex_lower(block_hash),
        num_text(parent),
        hex_lower(parent_hash),
        num_text(final_num),
        num_text(block_ts),
        base64_flat(payload),
    ]
    return F.concat_ws(" ", *[F.coalesce(p, F.lit("")) for p in parts])


def chain_name(c) -> Column:
    """Chain names compare trimmed and case-insensitively."""
    return F.lower(F.trim(_c(c)))


def block_day(block_ts) -> Column:
    """UTC calendar day of a block time given in epoch seconds."""
    ts = _c(block_ts)
    days = F.floor(ts / 86400).cast("int")
    return F.when(ts < _MAX_EPOCH_SECONDS, F.date_from_unix_date(days))


def delay_seconds(received_at, block_ts) -> Column:
    """Landing time minus block time, in seconds with microsecond precision."""
    micros = F.unix_micros(_c(received_at)).cast(DecimalType(38, 0)) - _c(block_ts).cast(DecimalType(38, 0)) * 1000000
    return (micros / F.lit(1000000)).cast("double")
