"""The live feed of final blocks: each block of a chain once, as soon as it is proven final.

A delivery proves all blocks on its block's branch final whose number is at most its
``final_num``.  Since a final block's ancestors are final too, a micro-batch looks only at
blocks that are still open.  It writes::

    arrived/batch_id=<n>/   accepted deliveries with their payloads
    final/batch_id=<n>/     blocks that became final, with their lines
    feed/                   the same lines as feed files, each chain standing as one source
    alerts/batch_id=<n>/    numbers for which two blocks are final
    open/batch_id=<n>/      deliveries of all blocks that are not final yet
    wanted/batch_id=<n>/    parents of final blocks that nobody has delivered: final once they arrive

A repeated micro-batch starts from what the one before it wrote and replaces its own output.
Blocks that lost a fork stay open for good, in case a later delivery builds on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainfeed.functions import DEC20, hex_lower
from chainfeed.operators.blocks import decode_blocks, project_blocks, render_feed
from chainfeed.operators.branches import finality_times, has_place
from chainfeed.sinks.feed import write_feed
from chainfeed.sources.landed import MESSAGE_KEY, filter_block_topic, unique_messages
from chainfeed.spec import WireSpec
from chainfeed.storage import cut_lineage, path_exists
from chainfeed.streaming.feed_stream import _latest_snapshot, _overwrite

BLOCK = ["chain", "block_num", "block_hash"]
BLOCK_SCHEMA = "chain string, block_num decimal(20,0), block_hash binary"
FINAL_SCHEMA = f"{BLOCK_SCHEMA}, source_id string, seq bigint, line string"
ARRIVED_SCHEMA = f"{BLOCK_SCHEMA}, source_id string, seq bigint, received_at timestamp, parent_num decimal(20,0), " \
                 "parent_hash binary, final_num decimal(20,0), block_ts decimal(20,0), payload binary"


class FinalFeedBatch:
    """foreachBatch body over messages; ``chains`` (source_id, chain) names the sources that count."""

    def __init__(self, spec: WireSpec, out: str, chains: DataFrame):
        spec.validate()
        self.spec, self.out, self.chains = spec, out.rstrip("/"), chains

    def _final_before(self, batch_id: int, near: DataFrame) -> DataFrame:
        """Blocks that earlier micro-batches wrote as final, in the range of ``near`` and one number below."""
        spark, path = near.sparkSession, f"{self.out}/final"
        low, high = near.agg(F.min("block_num"), F.max("block_num")).first()
        if low is None or not path_exists(spark, path):
            return spark.createDataFrame([], BLOCK_SCHEMA)
        found = spark.read.schema(f"{BLOCK_SCHEMA}, batch_id bigint").parquet(path).where(F.col("batch_id") < batch_id)
        return cut_lineage(found.where(F.col("block_num").between(F.lit(low - 1).cast(DEC20), F.lit(high).cast(DEC20)))
                           .select(*BLOCK))

    def _arrive(self, batch: DataFrame, batch_id: int) -> DataFrame:
        msgs = unique_messages(filter_block_topic(batch, self.spec).select(*MESSAGE_KEY, "received_at", "payload"))
        blocks = project_blocks(decode_blocks(msgs, self.spec), extra=("received_at",)).where(has_place())
        path = f"{self.out}/arrived/batch_id={batch_id}"
        _overwrite(blocks.join(self.chains, "source_id").drop("header_type"), path)
        return batch.sparkSession.read.schema(ARRIVED_SCHEMA).parquet(path).select(
            *BLOCK, *MESSAGE_KEY, "received_at", "parent_hash", "final_num", F.lit(batch_id).cast("bigint").alias("arrived_in"))

    def _write_lines(self, rows: DataFrame, fresh: DataFrame, batch_id: int) -> None:
        """One line per block of ``fresh``, from its first delivery."""
        spark, place = rows.sparkSession, ["arrived_in", *MESSAGE_KEY]
        chosen = cut_lineage(rows.join(fresh, BLOCK).groupBy(*BLOCK).agg(F.min(F.struct(*place)).alias("first")).select("first.*"))
        batches = [r[0] for r in chosen.select("arrived_in").distinct().collect()]
        payloads = spark.read.schema(f"{ARRIVED_SCHEMA}, batch_id bigint").parquet(f"{self.out}/arrived") \
            .where(F.col("batch_id").isin(batches)).withColumnRenamed("batch_id", "arrived_in")
        path = f"{self.out}/final/batch_id={batch_id}"
        _overwrite(render_feed(payloads.join(chosen, place, "left_semi"), keep=(*BLOCK, *MESSAGE_KEY)), path)
        lines = spark.read.schema(FINAL_SCHEMA).parquet(path)
        write_feed(lines.select(F.col("chain").alias("source_id"), F.col("block_num").alias("seq"), "line"),
                   f"{self.out}/feed", batch_id=batch_id)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, out = batch.sparkSession, self.out
        rows = self._arrive(batch, batch_id)
        done = self._final_before(batch_id, rows)
        waiting = _latest_snapshot(spark, f"{out}/open", batch_id)
        if waiting is not None:
            rows = rows.unionByName(waiting)
        wanted = _latest_snapshot(spark, f"{out}/wanted", batch_id)
        if wanted is None:
            wanted = spark.createDataFrame([], BLOCK_SCHEMA)
        # A block that a final one builds on, or that is final already, proves itself and what lies below it.
        proven = done.unionByName(wanted).distinct().withColumn("proven", F.lit(True))
        final_num = F.when(F.col("proven"), F.greatest("final_num", "block_num")).otherwise(F.col("final_num"))
        rows = cut_lineage(rows.join(proven, BLOCK, "left").withColumn("final_num", final_num).drop("proven"))
        fresh = cut_lineage(finality_times(rows).select(*BLOCK).join(done, BLOCK, "left_anti"))
        self._write_lines(rows, fresh, batch_id)

        final = cut_lineage(fresh.unionByName(done).unionByName(self._final_before(batch_id, fresh)).distinct())
        _overwrite(final.join(fresh.select("chain", "block_num").distinct(), ["chain", "block_num"])
                   .groupBy("chain", "block_num").agg(F.sort_array(F.collect_set(hex_lower("block_hash"))).alias("hashes"))
                   .where(F.size("hashes") > 1), f"{out}/alerts/batch_id={batch_id}")
        parents = rows.join(final, BLOCK, "left_semi").where(F.col("block_num") > 0).select(
            "chain", (F.col("block_num") - 1).cast(DEC20).alias("block_num"), F.col("parent_hash").alias("block_hash"))
        _overwrite(wanted.unionByName(parents).distinct().join(final, BLOCK, "left_anti"), f"{out}/wanted/batch_id={batch_id}")
        _overwrite(rows.join(final, BLOCK, "left_anti"), f"{out}/open/batch_id={batch_id}")


def final_blocks(spark: SparkSession, out: str) -> DataFrame:
    """All blocks that the feed in ``out`` has delivered: the block, the delivery it was taken from, and its line."""
    if not path_exists(spark, f"{out}/final"):
        return spark.createDataFrame([], FINAL_SCHEMA)
    return spark.read.schema(FINAL_SCHEMA).parquet(f"{out}/final/batch_id=*")


def observer_lags(spark: SparkSession, out: str) -> DataFrame:
    """How far each observer trails the first one, per final block that it should have delivered.

    An observer should deliver the final blocks between its own smallest and largest
    number.  ``received_at`` and ``lag_s`` are NULL for a block that it never delivered.
    """
    if not path_exists(spark, f"{out}/final"):
        return spark.createDataFrame([], "source_id string, block_num decimal(20,0), block_hash binary, "
                                         "received_at timestamp, lag_s double")
    arrived = spark.read.schema(ARRIVED_SCHEMA).parquet(f"{out}/arrived/batch_id=*")
    ranges = arrived.groupBy("chain", "source_id").agg(F.min("block_num").alias("low"), F.max("block_num").alias("high"))
    own = arrived.groupBy(*BLOCK, "source_id").agg(F.min("received_at").alias("received_at"))
    first = own.groupBy(*BLOCK).agg(F.min("received_at").alias("first_at"))
    expected = final_blocks(spark, out).select(*BLOCK).join(first, BLOCK).join(ranges, "chain") \
        .where(F.col("block_num").between(F.col("low"), F.col("high")))
    lag = (F.unix_micros("received_at") - F.unix_micros("first_at")) / 1e6
    return expected.join(own, [*BLOCK, "source_id"], "left").select(
        "source_id", "block_num", "block_hash", "received_at", lag.alias("lag_s"))


def start_final_feed(messages: DataFrame, spec: WireSpec, out: str, checkpoint: str, chains: DataFrame, trigger=None):
    return (messages.writeStream.foreachBatch(FinalFeedBatch(spec, out, chains))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())
