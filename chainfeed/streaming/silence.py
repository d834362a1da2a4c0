"""Alerts for sources that have stopped sending, while they are silent.

The clock is the latest ``received_at`` of any source, so reading old messages again
raises the alerts that their own time did.  Each micro-batch writes::

    stretches/batch_id=<n>/   times during which a source kept sending
    last_seen/batch_id=<n>/   the newest message of each source so far
    alerts/batch_id=<n>/      alerts that this micro-batch raised (is_open) or closed

A micro-batch only adds stretches, so its cost doesn't grow with the history.  A
message that is read late, or a copy, adds one that fills or lies beside the others
when ``silences`` puts them in order.  A repeated micro-batch starts from what the one
before it wrote and replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainfeed.operators.sequence import running_maxes_before
from chainfeed.storage import batch_ids
from chainfeed.streaming.feed_stream import _latest_snapshot, _overwrite

STRETCHES = "source_id string, first_at timestamp, last_at timestamp"
LAST_SEEN = "source_id string, last_at timestamp"
SILENCES = "source_id string, silent_from timestamp, back_at timestamp"

# Microseconds of one source whose stretches a task puts in order: a day.
DAY = 86_400_000_000


def _micros(silence_s: float) -> int:
    if silence_s <= 0:
        raise ValueError(f"silence_s must be above 0, not {silence_s}")
    return round(silence_s * 1_000_000)


def _silent(last_seen: DataFrame, silence: int) -> DataFrame:
    """Sources whose last message lies too long before the newest of all."""
    newest = last_seen.agg(F.max(F.unix_micros("last_at"))).first()[0]
    return last_seen.where(F.lit(newest) - F.unix_micros("last_at") > silence) \
        .select("source_id", F.col("last_at").alias("silent_from"))


class SilenceBatch:
    """foreachBatch body over messages (source_id, received_at)."""

    def __init__(self, out: str, silence_s: float):
        self.out, self.silence = out.rstrip("/"), _micros(silence_s)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, out = batch.sparkSession, self.out
        # Messages of one slot are too close together for a silence between them.
        slot = F.floor(F.unix_micros("received_at") / self.silence)
        _overwrite(batch.groupBy("source_id", slot.alias("slot"))
                   .agg(F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at")).drop("slot"),
                   f"{out}/stretches/batch_id={batch_id}")
        seen = spark.read.schema(STRETCHES).parquet(f"{out}/stretches/batch_id={batch_id}").drop("first_at")
        before = _latest_snapshot(spark, f"{out}/last_seen", batch_id)
        if before is None:
            before = spark.createDataFrame([], LAST_SEEN)
        _overwrite(seen.unionByName(before).groupBy("source_id").agg(F.max("last_at").alias("last_at")),
                   f"{out}/last_seen/batch_id={batch_id}")
        now = _silent(spark.read.schema(LAST_SEEN).parquet(f"{out}/last_seen/batch_id={batch_id}"), self.silence)
        was = _silent(before, self.silence)
        key = ["source_id", "silent_from"]
        raised = now.join(was, key, "left_anti").withColumn("is_open", F.lit(True))
        closed = was.join(now, key, "left_anti").withColumn("is_open", F.lit(False))
        _overwrite(raised.unionByName(closed), f"{out}/alerts/batch_id={batch_id}")


def silences(spark: SparkSession, out: str, silence_s: float) -> DataFrame:
    """Every silence up to the last complete micro-batch; ``back_at`` is NULL while it lasts."""
    silence = _micros(silence_s)
    done = max(batch_ids(spark, f"{out}/last_seen"), default=None)
    if done is None:
        return spark.createDataFrame([], SILENCES)
    stretches = spark.read.schema(f"{STRETCHES}, batch_id bigint").parquet(f"{out}/stretches") \
        .where(F.col("batch_id") <= done).withColumn("at", F.unix_micros("first_at"))
    ended = running_maxes_before(stretches, "source_id", "at", {"silent_from": "last_at"}, DAY) \
        .where(F.col("at") - F.unix_micros("silent_from") > silence) \
        .select("source_id", "silent_from", F.col("first_at").alias("back_at"))
    last_seen = spark.read.schema(LAST_SEEN).parquet(f"{out}/last_seen/batch_id={done}")
    return ended.unionByName(_silent(last_seen, silence).withColumn("back_at", F.lit(None).cast("timestamp")))


def start_silence_alerts(messages: DataFrame, out: str, checkpoint: str, silence_s: float, trigger=None):
    """Watch a message stream; any message counts, whatever its topic or payload."""
    return (messages.select("source_id", "received_at").writeStream.foreachBatch(SilenceBatch(out, silence_s))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())
