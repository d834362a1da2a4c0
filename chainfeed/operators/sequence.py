"""Ordered scans within a source, without putting a source in one task.

Questions like "the previous accepted block of this source" or "the largest
number delivered before" follow arrival order within a source.  A window
partitioned by source alone would send the hottest source, possibly a third of
all rows, to a single task.  These scans split each source into buckets of
``width`` consecutive ``seq`` values instead:

1. a window partitioned by (source_id, bucket) answers the question inside each
   bucket; it sorts at most ``width`` rows per key;
2. the last row (or running aggregate) of each bucket forms a summary with one
   row per non-empty bucket;
3. a window over that summary, partitioned by source, carries each bucket's
   answer into the next one; it sees only ``rows / width`` rows per source;
4. an equi-join on (source_id, bucket) attaches the carried value.  The large
   side is already partitioned on those keys by step 1, so only the summary
   moves.

Rows must be unique per (source_id, seq); remove landing copies first.
``unique_in_seq_buckets`` does that in the shuffle step 1 needs, so the windows
add no exchange.  Steps 1 and 2 read the input twice, and Spark does not share
an exchange between the two sides of such a self-join: cache the input while
the result is built (``chainfeed.storage.build_from_cached``) so that it is
computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Consecutive seq values per bucket: bounds the rows one window task sorts.
SEQ_BUCKET = 1 << 20

_B = "_seq_bucket"


def seq_bucket(width: int = SEQ_BUCKET):
    return F.floor(F.col("seq") / F.lit(width)).cast("long")


SEQ_BUCKET_COL = _B


def with_bucket(df: DataFrame, width: int = SEQ_BUCKET) -> DataFrame:
    """Add the seq bucket column; an existing one of the default width is kept,
    so rows clustered by ``unique_in_seq_buckets`` need no new exchange."""
    if _B in df.columns and width == SEQ_BUCKET:
        return df
    return df.withColumn(_B, seq_bucket(width))


def unique_in_seq_buckets(df: DataFrame) -> DataFrame:
    """One row per (source_id, seq), hash-partitioned on (source_id, seq bucket).

    Removes landing copies (whole-row copies of a key) in the same shuffle the
    ordered scans below need, and keeps the bucket column: carried through,
    it lets their windows run without another exchange.
    """
    b = with_bucket(df)
    return b.repartition("source_id", _B).dropDuplicates(["source_id", _B, "seq"])


def previous_in_source(df: DataFrame, cols, width: int = SEQ_BUCKET) -> DataFrame:
    """Add prev_seq and prev_<col> for each col: the row just before in the source's seq order.

    The first row of a source gets NULLs.
    """
    cols = list(cols)
    base = df.columns
    b = with_bucket(df, width)
    w = Window.partitionBy("source_id", _B).orderBy("seq")
    within = b.select(
        "*",
        F.lag("seq").over(w).alias("_in_seq"),
        *[F.lag(c).over(w).alias(f"_in_{c}") for c in cols],
        F.lead("seq").over(w).isNull().alias("_is_last"),
    )
    last = within.where("_is_last").select(
        "source_id", _B, F.col("seq").alias("_last_seq"), *[F.col(c).alias(f"_last_{c}") for c in cols])
    wb = Window.partitionBy("source_id").orderBy(_B)
    carry = last.select(
        "source_id", _B,
        F.lag("_last_seq").over(wb).alias("_carry_seq"),
        *[F.lag(f"_last_{c}").over(wb).alias(f"_carry_{c}") for c in cols],
    )
    joined = within.join(carry, ["source_id", _B], "left")
    first_in_bucket = F.col("_in_seq").isNull()
    return joined.select(
        *base,
        F.when(first_in_bucket, F.col("_carry_seq")).otherwise(F.col("_in_seq")).alias("prev_seq"),
        *[F.when(first_in_bucket, F.col(f"_carry_{c}")).otherwise(F.col(f"_in_{c}")).alias(f"prev_{c}")
          for c in cols],
    )


def running_maxes_before(df: DataFrame, group: str, order: str, maxes: dict[str, str],
                         width: int = SEQ_BUCKET) -> DataFrame:
    """Add each column named in ``maxes``: the largest value of its source column over the
    group's earlier rows in ascending ``order`` (NULL where there is none).

    ``order`` is a number; rows equal in it come in any order.  Buckets of ``width``
    consecutive ``order`` values are scanned apart, as described above.
    """
    base = df.columns
    b = df if _B in base else df.withColumn(_B, F.floor(F.col(order) / F.lit(width)).cast("long"))
    w = Window.partitionBy(group, _B).orderBy(order)
    before, upto = w.rowsBetween(Window.unboundedPreceding, -1), w.rowsBetween(Window.unboundedPreceding, 0)
    within = b.select(
        "*",
        *[F.max(col).over(before).alias(f"_in_{out}") for out, col in maxes.items()],
        *[F.max(col).over(upto).alias(f"_upto_{out}") for out, col in maxes.items()],
        F.lead(F.lit(True)).over(w).isNull().alias("_is_last"),
    )
    last = within.where("_is_last")
    wb = Window.partitionBy(group).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carry = last.select(group, _B, *[F.max(f"_upto_{out}").over(wb).alias(f"_carry_{out}") for out in maxes])
    joined = within.join(carry, [group, _B], "left")
    return joined.select(*base, *[F.greatest(f"_in_{out}", f"_carry_{out}").alias(out) for out in maxes])


def running_max_before(df: DataFrame, col: str, out: str, width: int = SEQ_BUCKET) -> DataFrame:
    """Add ``out``: the largest ``col`` over the source's earlier rows (NULL for the first)."""
    found = running_maxes_before(with_bucket(df, width), "source_id", "seq", {out: col}, width)
    return found.select(*df.columns, out)


def rank_in_group(df: DataFrame, group: str, order: str, out: str = "rank", width: int = SEQ_BUCKET) -> DataFrame:
    """Add ``out``: 1, 2, ... in ascending ``order`` within each ``group``.

    ``order`` is a non-negative number, unique within its group.  Rows are
    ranked inside buckets of ``width`` consecutive ``order`` values, and each
    bucket adds the row count of the group's earlier buckets (a window over one
    row per bucket), so no group is sorted in one task.
    """
    base = df.columns
    bucket = F.floor(F.col(order) / F.lit(width)).cast("long")
    b = df.withColumn(_B, bucket)
    w = Window.partitionBy(group, _B).orderBy(order)
    within = b.select("*", F.row_number().over(w).alias("_in_rank"))
    counts = b.groupBy(group, _B).agg(F.count(F.lit(1)).alias("_n"))
    wb = Window.partitionBy(group).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carry = counts.select(group, _B, F.coalesce(F.sum("_n").over(wb), F.lit(0)).alias("_before"))
    joined = within.join(carry, [group, _B], "left")
    return joined.select(*base, (F.col("_before") + F.col("_in_rank")).cast("bigint").alias(out))


def rank_in_source(df: DataFrame, out: str = "rank", width: int = SEQ_BUCKET) -> DataFrame:
    """Add ``out``: 1, 2, ... in the source's seq order, counted per bucket and carried forward."""
    return rank_in_group(df, "source_id", "seq", out, width)
