"""Feed files: one INIT line, then block lines in arrival order, per source.

Layout of a feed folder::

    <path>/source_id=<s>/segment=0-init/part-*.txt                 the INIT line
    <path>/source_id=<s>/segment=1-<batch>-<bucket>/part-*.txt     block lines

``batch`` and ``bucket`` are zero-padded to the width of the largest number, so a source's feed is its
segments read in path order, each file top to bottom.  A bucket holds the
lines of a fixed number of consecutive seq values, which bounds a segment file and
lets a hot source spread over many write tasks.

The lines of one (source_id, bucket) must meet in one task, in seq order.
``write_feed`` asks for that with a window over (source_id, feed_bucket)
ordered by seq, so Catalyst adds the exchange only when the lines are not
already clustered that way.  Lines derived from ``cluster_for_feed``, the
landing-copy removal of the feed jobs, are, also through a cached table, so the
feed is written without a second shuffle of the payloads.  The segments are
then sorted within each task; with the partition columns leading the sort,
the writer keeps that order.

How many seq values a segment spans is the session setting
``chainfeed.feed.segmentWidth`` (default 65,536), which the shuffle and the sink
both follow: choose it so that this many blocks fill one task and one file
well, for example 256 for blocks of 1 MB.  Every run that continues a feed may
use another width, but a batch is written again with the width it had.

Writes use dynamic partition overwrite: writing a batch again (a replayed
micro-batch) replaces that batch's segments and leaves the rest of the feed.
Nothing is ever collected to the driver or coalesced into one task.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainfeed.functions import FEED_BUCKET, FEED_BUCKET_COL, feed_bucket
from chainfeed.spec import INIT_LINE
from chainfeed.storage import cut_lineage

INIT_SEGMENT = "0-init"

# Largest list of sources with an INIT segment that is broadcast; a longer one is joined by shuffle.
MAX_BROADCAST_SOURCES = 1_000_000

# Digits of the largest bigint, so that no number is ever cut.
_PAD = 19


WIDTH_SETTING = "chainfeed.feed.segmentWidth"


class LeftoverLines(ValueError):
    """Writing a batch again would leave lines of its first run in the feed."""


def segment_width(spark: SparkSession) -> int:
    return int(spark.conf.get(WIDTH_SETTING, str(FEED_BUCKET)))


def block_segment(batch_id: int, bucket: str = FEED_BUCKET_COL):
    return F.concat(F.lit(f"1-{batch_id:0{_PAD}d}-"), F.lpad(F.col(bucket).cast("string"), _PAD, "0"))


def cluster_for_feed(df: DataFrame) -> DataFrame:
    """One row per (source_id, seq), clustered the way the feed sink needs it.

    Adds ``feed_bucket`` and removes landing copies (rows equal in source_id,
    seq are whole-row copies) with one hash shuffle on (source_id,
    feed_bucket), leaving each task's rows sorted by (source_id, feed_bucket,
    seq).  Keep ``feed_bucket`` on the rows that become lines and
    ``write_feed`` reuses this shuffle.  A bucket spans ``segment_width``
    consecutive seq values, so a hot source spreads over many tasks.
    """
    b = df.withColumn(FEED_BUCKET_COL, feed_bucket(segment_width(df.sparkSession)))
    return b.repartition("source_id", FEED_BUCKET_COL).dropDuplicates(["source_id", FEED_BUCKET_COL, "seq"])


def _write_segments(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("source_id", "segment").text(path))


def sources_with_init(spark: SparkSession, path: str) -> set[str]:
    """Sources whose INIT segment already exists in the feed folder (a directory listing)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return set()
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{path}/source_id=*/segment={INIT_SEGMENT}"))
    out = set()
    for status in found or []:
        name = status.getPath().getParent().getName()
        out.add(unquote(name.split("=", 1)[1]))
    return out


def next_batch(spark: SparkSession, path: str) -> int:
    """The first batch number above all batches in the feed folder (a directory listing)."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/source_id=*/segment=1-*")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    numbers = [int(s.getPath().getName().split("-")[1]) for s in fs.globStatus(hpath) or []]
    return max(numbers, default=-1) + 1


def write_init(spark: SparkSession, sources: DataFrame, path: str) -> None:
    """Write the INIT segment for each source in ``sources`` that has none yet."""
    have = sources_with_init(spark, path)
    todo = sources.select("source_id").distinct()
    if have:
        known = spark.createDataFrame([(s,) for s in sorted(have)], "source_id string")
        if len(have) <= MAX_BROADCAST_SOURCES:
            known = F.broadcast(known)
        todo = todo.join(known, "source_id", "left_anti")
    init = todo.select("source_id", F.lit(INIT_SEGMENT).alias("segment"), F.lit(INIT_LINE).alias("value"))
    _write_segments(init.select("value", "source_id", "segment"), path)


def _bucketed(lines: DataFrame) -> DataFrame:
    if FEED_BUCKET_COL in lines.columns:
        return lines
    return lines.withColumn(FEED_BUCKET_COL, feed_bucket(segment_width(lines.sparkSession)))


def refuse_leftovers(lines: DataFrame, path: str, batch_id: int) -> None:
    """Raise ``LeftoverLines`` if batch ``batch_id`` has segments that ``lines`` would not replace.

    Nothing that an earlier run wrote is ever removed, so a run with fewer
    lines, say after a source changed from skip to halt, needs a new folder.
    """
    spark = lines.sparkSession
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/source_id=*/segment=1-{batch_id:0{_PAD}d}-*")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [(unquote(s.getPath().getParent().getName().split("=", 1)[1]), s.getPath().getName().split("=", 1)[1])
             for s in fs.globStatus(hpath) or []]
    if found:
        old = spark.createDataFrame(found, "source_id string, segment string")
        new = _bucketed(lines).select("source_id", block_segment(batch_id).alias("segment")).distinct()
        left = old.join(new, ["source_id", "segment"], "left_anti").first()
        if left:
            raise LeftoverLines(f"{path}: segment {left['segment']} of {left['source_id']} comes from an earlier run "
                                f"of batch {batch_id} and has no lines in this one; write to a new folder")


def ordered_segments(lines: DataFrame, batch_id: int = 0) -> DataFrame:
    """The rows ``write_feed`` writes: (value, source_id, segment), in file order within each task."""
    lines = _bucketed(lines)
    in_bucket = Window.partitionBy("source_id", FEED_BUCKET_COL).orderBy("seq")
    seg = lines.select(F.col("line").alias("value"), "source_id", block_segment(batch_id).alias("segment"),
                       F.row_number().over(in_bucket).alias("_pos"))
    return seg.sortWithinPartitions("source_id", "segment", "_pos").select("value", "source_id", "segment")


def write_feed(lines: DataFrame, path: str, batch_id: int = 0, sources: DataFrame | None = None) -> None:
    """Write block lines (source_id, seq, line[, feed_bucket]) as the segments of batch ``batch_id``.

    ``sources``: sources that must have an INIT line even without blocks.
    The sources of ``lines`` always get one.
    """
    spark = lines.sparkSession
    if sources is None:
        sources = lines.select("source_id")
    else:
        sources = sources.select("source_id").unionByName(lines.select("source_id"))
    write_init(spark, sources, path)
    _write_segments(ordered_segments(lines, batch_id), path)


def _with_positions(df: DataFrame, group_cols, max_splits: int = 1_000_000) -> DataFrame:
    """Number rows 0, 1, ... per group in (segment, file, offset, line) order.

    Each input split keeps its line order inside one task, so a split's rows
    are consecutive in ``monotonically_increasing_id``.  The numbered lines are
    written to the checkpoint folder, because a second scan of the files may
    split them in another way.  Only the per-split counts (one row per split)
    meet in a window.  Part files count by their number, not by their name.
    """
    keyed = df.select("*", F.col("_metadata.file_path").alias("_file"),
                      F.col("_metadata.file_block_start").alias("_start"),
                      F.monotonically_increasing_id().alias("_mid"))
    keyed = cut_lineage(keyed.withColumn(
        "_part", F.regexp_extract("_file", r"/part-(\d+)[^/]*$", 1).cast("bigint")))
    split_key = [*group_cols, "segment", "_part", "_file", "_start"]
    splits = keyed.groupBy(*split_key).agg(F.min("_mid").alias("_mid0"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*group_cols).orderBy("segment", "_part", "_file", "_start") \
        .rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_base", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    splits = cut_lineage(splits)
    if splits.limit(max_splits + 1).count() <= max_splits:
        splits = F.broadcast(splits)
    return keyed.join(splits, split_key).withColumn(
        "position", (F.col("_base") + F.col("_mid") - F.col("_mid0")).cast("bigint"))


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """A written feed as (source_id, position, line), INIT at position 0."""
    df = (spark.read.schema("value string, source_id string, segment string")
          .option("basePath", path).text(path))
    return _with_positions(df, ["source_id"]).select("source_id", "position", F.col("value").alias("line"))


def read_feed_lines(spark: SparkSession, path: str) -> DataFrame:
    """The block lines of a written feed as (source_id, segment, line), without positions.

    A plain scan of the text files for jobs that count lines rather than
    order them; INIT segments are pruned from the scan by their folder name.
    """
    df = (spark.read.schema("value string, source_id string, segment string")
          .option("basePath", path).text(path))
    return df.where(F.col("segment") != F.lit(INIT_SEGMENT)).select(
        "source_id", "segment", F.col("value").alias("line"))


def write_merged_feed(lines: DataFrame, path: str, order_cols) -> None:
    """One feed for all sources, as a single writer would emit it.

    The order is global, so the lines are range-partitioned on ``order_cols``
    (sampled boundaries, no single task) and written as ordered part files
    after an INIT segment: ``<path>/segment=0-init`` then ``<path>/segment=1-lines``.
    """
    spark = lines.sparkSession
    init = spark.createDataFrame([(INIT_LINE,)], "value string")
    init.write.mode("overwrite").text(f"{path}/segment={INIT_SEGMENT}")
    body = lines.orderBy(*order_cols).select(F.col("line").alias("value"))
    body.write.mode("overwrite").text(f"{path}/segment=1-lines")


def read_merged_feed(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.schema("value string, segment string").option("basePath", path).text(path)
    return _with_positions(df, []).select("position", F.col("value").alias("line"))
