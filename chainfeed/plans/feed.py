"""Feed jobs: from landed messages or raw frames to per-source feed files.

Every job decodes the block messages once (one ``mapInArrow`` pass) and
removes landing copies with the one shuffle the feed sink needs anyway
(``cluster_for_feed``: hash on source and seq bucket, sorted by seq).  That
decoded table is cached because several outputs read it; the cache keeps its
partitioning visible to Catalyst, so the feed is written without shuffling the
payloads a second time.  The cache is released before a job returns; the
returned lines are rendered from the typed table the job wrote.  Outputs go
under ``out_dir`` (a fresh folder under ``spark.checkpoint.dir`` when none is
given):

    feed/                      per-source feed files (see ``chainfeed.sinks.feed``)
    typed/                     typed blocks of the delivered messages
    rejects/                   quarantined block messages with error code and raw bytes
    audit/                     number and hash of each delivered block (batch job)
    bad_frames/                frames that could not be unwrapped (frames job)
    recovery/typed/, switches/ blocks delivered after a halt, and the policy switch
    resume_plans/batch_id=N/   what a resumed run starts from
    resume/batch_id=N/typed/, rejects/   blocks and rejected messages of a resumed run
    commits/                   progress records
    new_types/typed/           blocks delivered once their header type was registered

Per-source state (policy, first bad seq, resume point) has one row per source
and is broadcast after its size is checked; the message rows are never
shuffled by source alone.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainfeed.functions import DEC20, FEED_BUCKET_COL, block_day, hex_lower, num_text
from chainfeed.operators.blocks import audit_blocks, decode_blocks, project_blocks, rejected, render_feed
from chainfeed.operators.policy import (
    HALT,
    SKIP,
    apply_error_policy,
    delivered_flag,
    first_bad,
    policy_of,
)
from chainfeed.plans.common import (
    FeedInput,
    decode_messages,
    frames,
    load_spec,
    messages,
    observers,
    policies,
    small_table,
)
from chainfeed.sinks.feed import (
    cluster_for_feed,
    next_batch,
    read_feed,
    read_feed_lines,
    read_merged_feed,
    refuse_leftovers,
    write_feed,
    write_merged_feed,
)
from chainfeed.sources.envelopes import check_formats, decode_envelopes
from chainfeed.sources.landed import COMMITS_SCHEMA, filter_block_topic, read_commits, read_messages, table_path
from chainfeed.spec import BAD_ENVELOPE, BAD_HEADER, UNKNOWN_HEADER_TYPE, HeaderLayout, WireSpec
from chainfeed.storage import batch_ids, cut_lineage, fresh_dir, keep_for_reuse, path_exists, recorded_once


def _out(spark, out_dir, name):
    return (out_dir or fresh_dir(spark, name)).rstrip("/")


def _decoded_with_payload(spark, data_dir, spec, msgs=None):
    """Decoded block messages with payload, copies removed, clustered for the feed, cached."""
    msgs = msgs if msgs is not None else messages(spark, data_dir)
    blocks = filter_block_topic(msgs, spec).select("source_id", "seq", "payload")
    return keep_for_reuse(cluster_for_feed(decode_blocks(blocks, spec)))


def _lines(blocks: DataFrame) -> DataFrame:
    """Feed lines of typed blocks, keeping the feed bucket when the blocks carry it."""
    keep = ["source_id", "seq"] + ([FEED_BUCKET_COL] if FEED_BUCKET_COL in blocks.columns else [])
    return render_feed(blocks, keep=keep)


def _deliver(decoded: DataFrame, pols: DataFrame) -> DataFrame:
    bad = small_table(first_bad(decoded))
    return apply_error_policy(decoded, pols, bad)


def _write_typed_and_feed(delivered: DataFrame, typed_path: str, feed_path: str, batch_id: int = 0,
                          sources: DataFrame | None = None, audit_path: str | None = None) -> DataFrame:
    """Write typed blocks (and audit), then the feed from the cached rows.

    Returns (source_id, seq, line) rendered from the written typed table, so
    the result does not depend on the cache the caller releases afterwards.
    """
    spark = delivered.sparkSession
    refuse_leftovers(delivered, feed_path, batch_id)
    delivered.drop(FEED_BUCKET_COL).write.mode("overwrite").parquet(typed_path)
    typed_back = spark.read.parquet(typed_path)
    if audit_path:
        audit_blocks(typed_back).write.mode("overwrite").parquet(audit_path)
    write_feed(_lines(delivered), feed_path, batch_id=batch_id, sources=sources)
    return render_feed(typed_back)


def block_feed_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     table: str = "node_messages", spec: WireSpec | None = None,
                     decoded: DataFrame | None = None) -> DataFrame:
    """The block feed of all landed messages under each source's error policy.

    Writes feed, typed blocks, rejects and audit; returns (source_id, seq, line)
    of the delivered block messages.  ``table`` names the message table and
    ``spec`` replaces the registry of ``data_dir``.  A caller that goes on with the
    decoded messages of ``table`` passes them as ``decoded`` and releases them itself.
    """
    spec = spec or load_spec(spark, data_dir)
    out = _out(spark, out_dir, "feed-batch")
    msgs = read_messages(spark, table_path(data_dir, table))
    own = decoded is None
    if own:
        decoded = _decoded_with_payload(spark, data_dir, spec, msgs)
    try:
        flagged = _deliver(decoded, policies(spark, data_dir))
        result = _write_typed_and_feed(project_blocks(flagged.where("delivered")), f"{out}/typed", f"{out}/feed",
                                       sources=msgs.select("source_id").distinct(), audit_path=f"{out}/audit")
        rejected(decoded).write.mode("overwrite").parquet(f"{out}/rejects")
        return result
    finally:
        if own:
            decoded.unpersist()


def block_feed_skip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Backfill: every accepted block message becomes a line, whatever the source's policy.

    Writes feed, typed blocks and rejects.
    """
    spec = load_spec(spark, data_dir)
    out = _out(spark, out_dir, "feed-skip")
    msgs = messages(spark, data_dir)
    decoded = _decoded_with_payload(spark, data_dir, spec, msgs)
    try:
        result = _write_typed_and_feed(project_blocks(decoded), f"{out}/typed", f"{out}/feed",
                                       sources=msgs.select("source_id").distinct())
        rejected(decoded).write.mode("overwrite").parquet(f"{out}/rejects")
        return result
    finally:
        decoded.unpersist()


def _outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """source_id, seq and error of each block message, written to the checkpoint folder."""
    decoded = decode_messages(messages(spark, data_dir), load_spec(spark, data_dir))
    return cut_lineage(decoded.select("source_id", "seq", "error"))


def error_policy_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per block message: the source's policy and whether the message is delivered."""
    decoded = _outcomes(spark, data_dir)
    return _deliver(decoded, policies(spark, data_dir)).select("source_id", "seq", "policy", "delivered")


def halt_table(decoded: DataFrame, pols: DataFrame) -> DataFrame:
    """Halting sources with a bad block message: where, why, delivered and withheld counts."""
    bad = small_table(first_bad(decoded).join(pols, "source_id", "left")
                      .where(policy_of() == F.lit(HALT)).drop("policy"))
    ok = decoded.where(F.col("error").isNull()).select("source_id", "seq").join(bad, "source_id", "inner")
    counts = ok.groupBy("source_id").agg(
        F.count(F.when(F.col("seq") < F.col("first_bad_seq"), 1)).alias("delivered"),
        F.count(F.when(F.col("seq") > F.col("first_bad_seq"), 1)).alias("withheld"))
    return bad.join(counts, "source_id", "left").select(
        "source_id", "first_bad_seq", F.col("first_error").alias("error"),
        F.coalesce("delivered", F.lit(0)).cast("bigint").alias("delivered"),
        F.coalesce("withheld", F.lit(0)).cast("bigint").alias("withheld"))


def halt_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each halting source: first bad seq, its error, good blocks before and withheld after."""
    decoded = _outcomes(spark, data_dir)
    return halt_table(decoded, policies(spark, data_dir))


def halted_recovery_feed(spark: SparkSession, data_dir: str, feed_dir: str | None = None) -> DataFrame:
    """Restart halted sources under skip and append the blocks the halt withheld.

    ``feed_dir`` is the output folder of an earlier ``block_feed_batch`` run; when
    None, that run is made first, from the same decoded messages.  Appends a new
    batch to each halted source's feed (no second INIT) and records the policy
    switch under ``switches/``.
    Running it again on the same folder writes the same batch again.
    """
    out = _out(spark, feed_dir, "feed-recovery")
    spec = load_spec(spark, data_dir)
    decoded = _decoded_with_payload(spark, data_dir, spec)
    try:
        if feed_dir is None:
            block_feed_batch(spark, data_dir, out, spec=spec, decoded=decoded)
        halts = small_table(halt_table(decoded, policies(spark, data_dir)).select("source_id", "first_bad_seq"))
        withheld = decoded.where(F.col("error").isNull()).join(halts, "source_id", "inner") \
            .where(F.col("seq") > F.col("first_bad_seq"))
        # The switches are recorded first: they name the batch that a repeated run writes again.
        if path_exists(spark, f"{out}/switches/_SUCCESS"):
            batch_id = spark.read.parquet(f"{out}/switches").agg(F.max("batch_id")).first()[0]
        else:
            batch_id = None
        if batch_id is None:
            batch_id = next_batch(spark, f"{out}/feed")
            halts.select("source_id", "first_bad_seq", F.lit(HALT).alias("from_policy"), F.lit(SKIP).alias("to_policy"),
                         F.lit(batch_id).cast("bigint").alias("batch_id"), F.current_timestamp().alias("switched_at")) \
                .write.mode("append").parquet(f"{out}/switches")
        result = _write_typed_and_feed(project_blocks(withheld), f"{out}/recovery/typed", f"{out}/feed", batch_id=batch_id)
        return result
    finally:
        decoded.unpersist()


def progress_log(spark: SparkSession, data_dir: str, out: str, earlier_log: str | None = "feed_commits") -> DataFrame:
    """Commits of the stopped feed in ``data_dir`` and of the runs that continued it in ``out``."""
    logs = [table_path(data_dir, earlier_log)] if earlier_log else []
    if path_exists(spark, f"{out}/commits"):
        logs.append(f"{out}/commits")
    log = spark.createDataFrame([], COMMITS_SCHEMA)
    for path in logs:
        log = log.unionByName(read_commits(spark, path))
    return log


def free_batch(spark: SparkSession, log: DataFrame, out: str) -> int:
    """A batch number above all those in the progress log and in the feed files."""
    committed = log.agg(F.max("batch_id")).first()[0]
    return max(next_batch(spark, f"{out}/feed"), 0 if committed is None else committed + 1)


def interrupted_resume(spark: SparkSession, out: str) -> int | None:
    """Batch number of the last resumed run, if that stopped before its commits were written."""
    begun = [n for n in batch_ids(spark, f"{out}/resume_plans")
             if path_exists(spark, f"{out}/resume_plans/batch_id={n}/_SUCCESS")]
    if begun and not path_exists(spark, f"{out}/commits/run=resume-{max(begun)}/_SUCCESS"):
        return max(begun)
    return None


def block_feed_resume(spark: SparkSession, data_dir: str, feed_dir: str | None = None,
                      source: FeedInput = FeedInput()) -> DataFrame:
    """Continue a stopped feed after each source's last committed seq.

    Only messages above the resume point are processed; the halt policy looks
    at those messages only.  Appends to ``feed_dir/feed`` (INIT only for sources
    that have none), quarantines what was rejected, and records one new commit per
    source under ``commits/``, which a later resume of the same folder continues from.

    Before anything else, the run writes down its batch number, resume points and
    policies under ``resume_plans/``.  A run that follows an interrupted one takes
    these up again, so its lines replace those that the first one left.
    """
    out = _out(spark, feed_dir, "feed-resume")
    spec = source.current_spec(spark, data_dir)
    log = progress_log(spark, data_dir, out, source.earlier_log)
    batch_id = interrupted_resume(spark, out)
    if batch_id is None:
        batch_id = free_batch(spark, log, out)
    points = log.groupBy("source_id").agg(F.max("last_seq").alias("resume_seq"), F.max("batch_id").alias("last_batch"))
    plan = small_table(recorded_once(
        points.join(source.current_policies(spark, data_dir), "source_id", "full_outer"),
        f"{out}/resume_plans/batch_id={batch_id}"))
    msgs = source.messages(spark, data_dir)
    pending = msgs.join(plan.select("source_id", "resume_seq"), "source_id", "left") \
        .where(F.col("resume_seq").isNull() | (F.col("seq") > F.col("resume_seq"))).select(*msgs.columns)
    decoded = _decoded_with_payload(spark, data_dir, spec, pending)
    try:
        bad = small_table(first_bad(decoded))
        flagged = apply_error_policy(decoded, plan.select("source_id", "policy"), bad)
        rejected(flagged.where((F.col("policy") == F.lit(SKIP)) | (F.col("seq") <= F.col("first_bad_seq")))) \
            .write.mode("overwrite").parquet(f"{out}/resume/batch_id={batch_id}/rejects")
        result = _write_typed_and_feed(project_blocks(flagged.where("delivered")),
                                       f"{out}/resume/batch_id={batch_id}/typed", f"{out}/feed", batch_id=batch_id,
                                       sources=pending.select("source_id").distinct())
    finally:
        decoded.unpersist()
    progress = pending.groupBy("source_id").agg(F.min("seq").alias("first_seq"), F.max("seq").alias("max_seq"))
    progress = progress.join(bad.select("source_id", "first_bad_seq"), "source_id", "left").join(plan, "source_id", "left")
    halted = (policy_of() == F.lit(HALT)) & F.col("first_bad_seq").isNotNull()
    new_commits = progress.select(
        "source_id",
        (F.coalesce(F.col("last_batch"), F.lit(-1)) + 1).cast("bigint").alias("batch_id"),
        "first_seq",
        F.when(halted, F.col("first_bad_seq") - 1).otherwise(F.col("max_seq")).alias("last_seq"),
        F.current_timestamp().alias("committed_at"),
    ).where(F.col("last_seq") >= F.col("first_seq"))
    new_commits.write.mode("overwrite").parquet(f"{out}/commits/run=resume-{batch_id}")
    return result


def new_header_type_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         new_types: list[HeaderLayout] | None = None) -> DataFrame:
    """Register header types and deliver the blocks that a feed lacked for want of them.

    Writes the feed of ``hub_messages`` under the registry as it is, then
    appends, as a batch of its own, what the same feed delivers with
    ``new_types`` registered too: blocks with a new tag, and under halt also good
    blocks behind a stop that the new types lift.  The quarantine is written
    anew with what is still rejected.  ``new_types`` defaults to
    ``ShardHeaderV3``, laid out like ``ShardHeaderV2``.  Returns the appended
    lines.  Run again in the same folder, it writes the same two batches again.
    """
    out = _out(spark, out_dir, "feed-new-types")
    spec = load_spec(spark, data_dir)
    if new_types is None:
        new_types = [replace(known, header_type="ShardHeaderV3") for known in spec.layouts
                     if known.header_type == "ShardHeaderV2"]
    block_feed_batch(spark, data_dir, out, table="hub_messages", spec=spec)
    free = spark.createDataFrame([(next_batch(spark, f"{out}/feed"),)], "batch_id bigint")
    batch_id = recorded_once(free, f"{out}/new_types/batch").first()["batch_id"]
    larger = spec.with_layouts([*spec.layouts, *new_types])
    decoded = _decoded_with_payload(spark, data_dir, larger,
                                    read_messages(spark, table_path(data_dir, "hub_messages")))
    try:
        # One decoding tells both outcomes: a new tag used to be an error by itself.
        lacked = F.coalesce(F.col("header_type").isin([t.header_type for t in new_types]), F.lit(False)) \
            & (F.col("error").isNull() | (F.col("error") == F.lit(BAD_HEADER)))
        before = decoded.withColumn("error", F.when(lacked, F.lit(UNKNOWN_HEADER_TYPE)).otherwise(F.col("error")))
        stops = small_table(first_bad(before).select("source_id", F.col("first_bad_seq").alias("old_stop")))
        flagged = _deliver(decoded, policies(spark, data_dir)).join(stops, "source_id", "left")
        had = ~lacked & delivered_flag(first_bad_seq="old_stop")
        rejected(decoded).write.mode("overwrite").parquet(f"{out}/rejects")
        return _write_typed_and_feed(project_blocks(flagged.where(F.col("delivered") & ~had)),
                                     f"{out}/new_types/typed", f"{out}/feed", batch_id=batch_id)
    finally:
        decoded.unpersist()


def _frame_blocks(spark, data_dir, spec, frame_df=None):
    """Decoded block messages unwrapped from frames, plus unreadable frames as bad rows."""
    obs = observers(spark, data_dir)
    check_formats(obs)
    formats = small_table(obs.select("source_id", "frame_format"))
    fr = frame_df if frame_df is not None else frames(spark, data_dir)
    env = decode_envelopes(fr, formats, spec, keep=("source_id", "seq"))
    return frame_decoded(env, spec)


def frame_decoded(env: DataFrame, spec) -> DataFrame:
    """Block messages of unwrapped frames, decoded, with bad_envelope rows kept as errors."""
    good = filter_block_topic(env.where(F.col("error").isNull()), spec).select("source_id", "seq", "payload")
    decoded = decode_blocks(good, spec)
    bad = env.where(F.col("error").isNotNull()).select("source_id", "seq", "payload", "error")
    bad_rows = bad.select(
        "source_id", "seq", "payload",
        *[F.lit(None).cast(decoded.schema[c].dataType).alias(c)
          for c in decoded.columns if c not in ("source_id", "seq", "payload", "error")],
        "error")
    return decoded.unionByName(bad_rows)


def block_feed_from_frames(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The block feed straight from raw websocket frames under each source's policy.

    Unreadable frames are quarantined as bad_envelope (with the raw frame) and
    count as bad block messages for the halt policy, whatever their topic.
    """
    spec = load_spec(spark, data_dir)
    out = _out(spark, out_dir, "feed-frames")
    fr = frames(spark, data_dir)
    decoded = keep_for_reuse(cluster_for_feed(_frame_blocks(spark, data_dir, spec, fr)))
    try:
        rejected(decoded.where(F.col("error") != F.lit(BAD_ENVELOPE))).write.mode("overwrite") \
            .parquet(f"{out}/rejects")
        bad_frames = fr.join(decoded.where(F.col("error") == F.lit(BAD_ENVELOPE)).select("source_id", "seq", "error"),
                             ["source_id", "seq"], "inner")
        bad_frames.write.mode("overwrite").parquet(f"{out}/bad_frames")
        flagged = _deliver(decoded, policies(spark, data_dir))
        return _write_typed_and_feed(project_blocks(flagged.where("delivered")), f"{out}/typed", f"{out}/feed",
                                     sources=fr.select("source_id").distinct())
    finally:
        decoded.unpersist()


def feed_readback(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the skip-policy feed per source and read it back in the order an ingester sees it."""
    out = _out(spark, out_dir, "feed-readback")
    block_feed_skip(spark, data_dir, out)
    return read_feed(spark, f"{out}/feed")


def _lines_per_day(lines: DataFrame, name: str) -> DataFrame:
    # Field 8 of a BLOCK line is the block time in epoch seconds.
    ts = F.element_at(F.split(F.col("line"), " ", -1), 8).cast(DEC20)
    return lines.select("source_id", block_day(ts).alias("day")).groupBy("source_id", "day") \
        .agg(F.count(F.lit(1)).alias(name))


def feed_gaps(lines: DataFrame, feed_path: str) -> DataFrame:
    """Per source and UTC day of block time: lines meant for the feed versus lines in its files.

    ``lines`` holds (source_id, line) of the lines a job wrote to the feed at
    ``feed_path``.  Both sides are partial aggregates of one row per source and
    day, so a hot source costs no more than a cold one.
    """
    intended = _lines_per_day(lines, "accepted").alias("a")
    written = _lines_per_day(read_feed_lines(lines.sparkSession, feed_path), "lines").alias("w")
    joined = intended.join(written, (F.col("a.source_id") == F.col("w.source_id"))
                           & F.col("a.day").eqNullSafe(F.col("w.day")), "full_outer")
    accepted = F.coalesce(F.col("a.accepted"), F.lit(0)).cast("bigint")
    found = F.coalesce(F.col("w.lines"), F.lit(0)).cast("bigint")
    return joined.select(F.coalesce(F.col("a.source_id"), F.col("w.source_id")).alias("source_id"),
                         F.coalesce(F.col("a.day"), F.col("w.day")).alias("day"),
                         accepted.alias("accepted"), found.alias("lines"), (accepted - found).alias("missing"))


def feed_gap_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per source and UTC day of block time: accepted blocks versus lines found in the feed files.

    Writes the skip-policy feed, then counts its BLOCK lines as written against
    the lines the job meant to write, by the block time each line carries.
    ``missing`` (accepted minus lines) is zero for a whole feed; anything else
    means lines were lost or repeated between the writer and the files an
    ingester reads.
    """
    out = _out(spark, out_dir, "feed-gaps")
    return feed_gaps(block_feed_skip(spark, data_dir, out), f"{out}/feed")


LINE_CHECKS = ["line_break", "field_count", "numbers", "hashes", "payload"]


def roundtrip_failures(typed_blocks: DataFrame, lines: DataFrame | None = None,
                       keep=("source_id", "seq"), with_sound: bool = False) -> DataFrame:
    """Checks of each feed line against its typed block: one row per failing check.

    ``lines`` (source_id, seq, line) is joined to the blocks by key; when it is
    None, ``typed_blocks`` already carries a ``line`` column, and no join (or
    shuffle) is needed.  Rows with an ``error`` have no block to compare with and
    fail as ``payload``.  ``with_sound`` adds one row with a NULL check for each
    line that passes.
    """
    t = typed_blocks if lines is None else typed_blocks.join(lines, ["source_id", "seq"], "inner")
    parts = F.split(F.col("line"), " ", -1)

    def field(i):
        return F.element_at(parts, i)

    def differs(a, b):
        return ~F.coalesce(a.eqNullSafe(b), F.lit(False))

    checks = F.array_compact(F.array(
        F.when(F.col("line").contains("\r") | F.col("line").contains("\n"), F.lit("line_break")),
        F.when((F.size(parts) != 9) | differs(field(1), F.lit("FIRE")) | differs(field(2), F.lit("BLOCK")),
               F.lit("field_count")),
        F.when(differs(field(3), num_text("block_num")) | differs(field(5), num_text("parent_num"))
               | differs(field(7), num_text("final_num")) | differs(field(8), num_text("block_ts")),
               F.lit("numbers")),
        F.when(differs(field(4), hex_lower("block_hash")) | differs(field(6), hex_lower("parent_hash")),
               F.lit("hashes")),
        F.when(differs(F.expr("try_to_binary(element_at(split(line, ' ', -1), 9), 'base64')"), F.col("payload")),
               F.lit("payload")),
    ))
    if "error" in t.columns:
        checks = F.when(F.col("error").isNotNull(), F.array(F.lit("payload"))).otherwise(checks)
    return t.select(*keep, (F.explode_outer if with_sound else F.explode)(checks).alias("check"))


def written_line_failures(feed_path: str, spec, spark: SparkSession, with_sound: bool = False) -> DataFrame:
    """Checks of the lines in a feed's files, each against the block its own payload decodes to.

    Lines are split from the files at line feeds, and read and decoded once.
    Returns source_id, line and check; see ``roundtrip_failures`` for ``with_sound``.
    """
    lines = read_feed_lines(spark, feed_path)
    encoded = F.expr("try_to_binary(element_at(split(line, ' ', -1), 9), 'base64')")
    # Rows of a feed file carry no seq; the decoder only passes the column on.
    decoded = decode_blocks(lines.select("source_id", F.lit(0).cast("bigint").alias("seq"), "line",
                                         encoded.alias("payload")), spec)
    blocks = project_blocks(decoded, extra=("line", "error"), with_rejected=True)
    return roundtrip_failures(blocks, keep=("source_id", "line"), with_sound=with_sound)


def feed_roundtrip_check(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines of the written skip feed that do not parse back to their block and payload bytes.

    Writes the feed, reads its files and checks every line.  A failing line is
    reported under the source and seq of the block it was written for; a line
    that was written for none has no seq.  A block without a line is reported as
    ``payload``.
    """
    out = _out(spark, out_dir, "feed-roundtrip")
    meant = block_feed_skip(spark, data_dir, out)
    return compare_feed(meant, f"{out}/feed", load_spec(spark, data_dir))


def compare_feed(meant: DataFrame, feed_path: str, spec) -> DataFrame:
    """source_id, seq and check of written lines that fail, and of meant lines that are missing.

    ``meant`` has source_id, seq and line.  Lines are compared by digest and
    count, so only digests are shuffled.
    """
    digest = F.sha2("line", 256).alias("digest")
    wanted = meant.groupBy("source_id", digest).agg(F.min("seq").alias("seq"), F.count("*").alias("wanted"))
    # Equal lines fail the same checks, so each of these counts is zero or the number of such lines.
    found = written_line_failures(feed_path, spec, meant.sparkSession, with_sound=True).groupBy("source_id", digest).agg(
        F.count_if(F.col("check").isNull()).alias("sound"),
        *[F.count_if(F.col("check") == F.lit(c)).alias(c) for c in LINE_CHECKS])
    missing = F.greatest(F.lit(0), "sound", *LINE_CHECKS) < F.col("wanted")
    failed = F.array_compact(F.array(F.when(missing, F.lit("payload")),
                                     *[F.when(F.col(c) > 0, F.lit(c)) for c in LINE_CHECKS]))
    return wanted.join(found, ["source_id", "digest"], "full_outer") \
        .select("source_id", "seq", F.explode(failed).alias("check")).distinct()


def merged_feed_order(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One feed for all sources through a single logical writer, in landing order.

    Lines of delivered blocks (each source's policy) are ordered by
    (received_at, source_id, seq), range-partitioned and written as ordered part
    files after one INIT line; the result is read back as (position, line).
    """
    spec = load_spec(spark, data_dir)
    out = _out(spark, out_dir, "feed-merged")
    decoded = cut_lineage(decode_messages(messages(spark, data_dir), spec, extra=("received_at",), payload=True))
    flagged = _deliver(decoded, policies(spark, data_dir))
    blocks = project_blocks(flagged.where("delivered"), extra=("received_at",))
    lines = render_feed(blocks, keep=("source_id", "seq", "received_at"))
    write_merged_feed(lines, f"{out}/merged", ["received_at", "source_id", "seq"])
    return read_merged_feed(spark, f"{out}/merged")

