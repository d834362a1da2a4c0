"""Jobs over the progress log of a stopped feed (``feed_commits``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainfeed.plans.common import commits, messages, small_table
from chainfeed.sources.landed import distinct_rows
from chainfeed.spec import BLOCK_TOPIC


def resume_point_table(log: DataFrame) -> DataFrame:
    """Per source: resume_seq (largest committed last_seq), batches, last commit, repeated rows."""
    return log.groupBy("source_id").agg(
        F.max("last_seq").alias("resume_seq"),
        F.countDistinct("batch_id").alias("batches"),
        F.max("committed_at").alias("last_commit"),
        (F.count(F.lit(1)) - F.countDistinct("batch_id")).alias("duplicate_commits"),
    )


def resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source with commits: where a restarted feed resumes, and its commit history."""
    return resume_point_table(commits(spark, data_dir))


def commit_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits whose seq range runs backwards or overlaps the previous batch's range.

    The log has one row per micro-batch, so a window per source stays small.
    """
    log = distinct_rows(commits(spark, data_dir).select("source_id", "batch_id", "first_seq", "last_seq"))
    w = Window.partitionBy("source_id").orderBy("batch_id")
    prev_last = F.lag("last_seq").over(w)
    flagged = log.select(
        "source_id", "batch_id",
        F.when(F.col("first_seq") > F.col("last_seq"), F.lit("reversed"))
        .when(prev_last.isNotNull() & (F.col("first_seq") <= prev_last), F.lit("overlap")).alias("problem"))
    return flagged.where(F.col("problem").isNotNull())


def uncommitted_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: what a restarted feed still has to deliver beyond its last commit."""
    resume = small_table(commits(spark, data_dir).groupBy("source_id").agg(F.max("last_seq").alias("resume_seq")))
    m = distinct_rows(messages(spark, data_dir).select("source_id", "seq", "topic", "received_at"))
    m = m.join(resume, "source_id", "left")
    pending = F.col("resume_seq").isNull() | (F.col("seq") > F.col("resume_seq"))
    return m.groupBy("source_id").agg(
        F.max("resume_seq").alias("resume_seq"),
        F.count(F.when(pending, 1)).alias("pending_messages"),
        F.count(F.when(pending & (F.col("topic") == F.lit(BLOCK_TOPIC)), 1)).alias("pending_blocks"),
        F.min(F.when(pending, F.col("received_at"))).alias("oldest_pending"),
    )


# SQL statements of the same results, over the landed tables as views.
RESUME_POINTS_SQL = """
SELECT source_id, max(last_seq) AS resume_seq, count(DISTINCT batch_id) AS batches,
       max(committed_at) AS last_commit, count(*) - count(DISTINCT batch_id) AS duplicate_commits
FROM feed_commits GROUP BY source_id
"""

COMMIT_RANGE_CHECK_SQL = """
SELECT source_id, batch_id, problem FROM (
  SELECT source_id, batch_id,
         CASE WHEN first_seq > last_seq THEN 'reversed'
              WHEN first_seq <= lag(last_seq) OVER (PARTITION BY source_id ORDER BY batch_id) THEN 'overlap'
         END AS problem
  FROM (SELECT DISTINCT source_id, batch_id, first_seq, last_seq FROM feed_commits))
WHERE problem IS NOT NULL
"""

UNCOMMITTED_BACKLOG_SQL = """
WITH r AS (SELECT source_id, max(last_seq) AS resume_seq FROM feed_commits GROUP BY source_id),
m AS (SELECT DISTINCT source_id, seq, topic, received_at FROM node_messages)
SELECT m.source_id, max(r.resume_seq) AS resume_seq,
       count(*) FILTER (WHERE r.resume_seq IS NULL OR m.seq > r.resume_seq) AS pending_messages,
       count(*) FILTER (WHERE (r.resume_seq IS NULL OR m.seq > r.resume_seq) AND m.topic = 'SaveBlock')
         AS pending_blocks,
       min(m.received_at) FILTER (WHERE r.resume_seq IS NULL OR m.seq > r.resume_seq) AS oldest_pending
FROM m LEFT JOIN r USING (source_id)
GROUP BY m.source_id
"""
