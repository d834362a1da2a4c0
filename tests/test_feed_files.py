"""Frames and feed files in cases that the landed tables do not hold."""

import base64
import glob
import os
from dataclasses import replace

import pytest
from pyspark.sql import DataFrameWriter

from chainfeed.operators.blocks import decode_blocks
from chainfeed.plans import feed
from chainfeed.plans.common import load_spec
from chainfeed.sinks.feed import (
    LeftoverLines,
    next_batch,
    read_feed,
    read_feed_lines,
    read_merged_feed,
    refuse_leftovers,
    write_feed,
)
from chainfeed.sources.envelopes import decode_envelopes
from chainfeed.spec import default_spec

GOOD = b'{"payload":"aGk=","topic":"SaveBlock","version":3}'


def _unwrap(spark, frames):
    table = spark.createDataFrame([("s", i, bytearray(f)) for i, f in enumerate(frames)],
                                  "source_id string, seq bigint, frame binary")
    formats = spark.createDataFrame([("s", "json")], "source_id string, frame_format string")
    return decode_envelopes(table, formats, default_spec()).orderBy("seq").collect()


def test_malformed_json_frames_are_refused(spark):
    """Deliberately corrupted frames, made up for the test."""
    rows = _unwrap(spark, [
        GOOD,
        GOOD.replace(b"SaveBlock", b"Save\xffBlock"),
        GOOD + GOOD,
        GOOD + b"," + GOOD,
        GOOD + b" text}",
        GOOD + b"] {}",
        GOOD.replace(b'"', b"'"),
        GOOD.replace(b"aGk=", b"aGk"),
        GOOD.replace(b"aGk=", b"aG k="),
        b'{"topic":"a"}],"frames":[{"topic":"other"}',
        b'{"topic":"a"}],"complete":true,"more":[{"topic":"other"}',
        b'{"topic":"a"}]} {"frames":[{"topic":"other"}',
        b'{"x":NaN,"topic":"t"}',
        b'{"x":-Infinity,"topic":"t"}',
        b'{"topic":"t",}',
        b" \n" + GOOD + b"\t",
    ])
    assert [r["error"] for r in rows] == [None, *["bad_envelope"] * 14, None]
    assert bytes(rows[0]["payload"]) == b"hi" and rows[-1]["version"] == 3


def test_large_json_frames_are_read_whole(spark):
    payload = os.urandom(16_000_000)
    frame = b'{"topic":"SaveBlock","payload":"' + base64.b64encode(payload) + b'"}'
    row, = _unwrap(spark, [frame])
    assert row["error"] is None and bytes(row["payload"]) == payload


def test_segments_keep_their_order_for_the_largest_positions(spark, scratch_dir):
    """Positions made up to be as large as nanosecond clocks."""
    seqs = [6 * 10**16 + i * 65_536 for i in range(12)] + [2**63 - 1]
    lines = spark.createDataFrame([("s", n, f"L{i:02d}") for i, n in enumerate(seqs)],
                                  "source_id string, seq bigint, line string")
    write_feed(lines, scratch_dir + "/feed", batch_id=3)
    found = read_feed(spark, scratch_dir + "/feed").orderBy("position").collect()
    assert [r["line"] for r in found[1:]] == [f"L{i:02d}" for i in range(13)]
    assert next_batch(spark, scratch_dir + "/feed") == 4


def test_a_batch_is_not_written_again_over_lines_that_would_stay(spark, small, scratch_dir):
    feed.block_feed_skip(spark, small, scratch_dir)
    before = _written(spark, scratch_dir)
    lines = feed.block_feed_skip(spark, small, scratch_dir)
    source = lines.agg({"source_id": "max"}).first()[0]
    with pytest.raises(LeftoverLines, match="new folder"):
        refuse_leftovers(lines.where(lines.source_id != source), scratch_dir + "/feed", 0)
    assert _written(spark, scratch_dir) == before


def test_segments_follow_the_width_of_the_session(spark, small, scratch_dir):
    spark.conf.set("chainfeed.feed.segmentWidth", "64")
    try:
        want = feed.block_feed_skip(spark, small, scratch_dir).collect()
    finally:
        spark.conf.unset("chainfeed.feed.segmentWidth")
    segments = {(r["source_id"], int(r["segment"].rsplit("-", 1)[1]))
                for r in read_feed_lines(spark, scratch_dir + "/feed").collect()}
    assert segments == {(r["source_id"], r["seq"] // 64) for r in want}
    assert _written(spark, scratch_dir) == sorted(r["line"] for r in want)


def test_positions_do_not_depend_on_how_files_are_split(spark, scratch_dir):
    lines = spark.range(5000).selectExpr("'s' source_id", "id seq", "concat('line ', id) line")
    write_feed(lines, scratch_dir + "/feed")
    found = read_feed(spark, scratch_dir + "/feed")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        rows = found.orderBy("position").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert [(r["position"], r["line"]) for r in rows[1:]] == [(i + 1, f"line {i}") for i in range(5000)]


def test_part_files_are_read_by_number(spark, scratch_dir):
    for segment, part, line in (("0-init", 0, "INIT"), ("1-lines", 99_999, "a"), ("1-lines", 100_000, "b")):
        folder = f"{scratch_dir}/merged/segment={segment}"
        os.makedirs(folder, exist_ok=True)
        with open(f"{folder}/part-{part:05d}-x.txt", "w") as file:
            file.write(line + "\n")
    rows = read_merged_feed(spark, scratch_dir + "/merged").orderBy("position").collect()
    assert [r["line"] for r in rows] == ["INIT", "a", "b"]


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def _written(spark, out):
    return sorted(r["line"] for r in read_feed_lines(spark, out + "/feed").collect())


def test_recovery_after_a_new_feed_decodes_the_messages_once(spark, small, monkeypatch):
    decoded, cached = [], spark.sparkContext._jsc.getPersistentRDDs().size()
    monkeypatch.setattr(feed, "decode_blocks", lambda *args: decoded.append(args) or decode_blocks(*args))
    recovered = feed.halted_recovery_feed(spark, small).select("source_id", "seq", "line")
    assert len(decoded) == 1 and spark.sparkContext._jsc.getPersistentRDDs().size() <= cached
    delivered = feed.block_feed_batch(spark, small)
    everything = feed.block_feed_skip(spark, small)
    assert recovered.count() and sorted(recovered.unionByName(delivered).collect()) == sorted(everything.collect())


def test_a_second_resume_delivers_nothing_again(spark, small, scratch_dir):
    first = feed.block_feed_resume(spark, small, scratch_dir).count()
    assert first > 0 and len(_written(spark, scratch_dir)) == first
    assert feed.block_feed_resume(spark, small, scratch_dir).count() == 0
    assert len(_written(spark, scratch_dir)) == first


@pytest.fixture()
def stop_after(monkeypatch):
    """Run a job and stop it once it has written a given number of tables."""
    real = {name: getattr(DataFrameWriter, name) for name in ("parquet", "text")}

    def run(job, writes):
        done = []

        def counted(name):
            def write(self, *args, **kwargs):
                if len(done) == writes:
                    raise OSError("stopped")
                real[name](self, *args, **kwargs)
                done.append(name)
            return write

        for name in real:
            monkeypatch.setattr(DataFrameWriter, name, counted(name))
        try:
            job()
        except OSError:
            return True
        finally:
            for name, method in real.items():
                monkeypatch.setattr(DataFrameWriter, name, method)
        return False

    return run


def _stopped_everywhere(spark, stop_after, job, scratch_dir, start=0):
    """Stop ``job`` after each of its writes and run it again: the feed is that of one whole run."""
    job(scratch_dir + "/whole")
    want, writes = _written(spark, scratch_dir + "/whole"), start
    while True:
        out = f"{scratch_dir}/stopped-{writes}"
        stopped = stop_after(lambda: job(out), writes)
        job(out)
        assert _written(spark, out) == want
        if not stopped:
            return writes
        writes += 1


def test_registering_a_type_again_repeats_no_line(spark, small, scratch_dir, stop_after):
    # Only the last tables hold lines of the new type.
    _stopped_everywhere(spark, stop_after, lambda out: feed.new_header_type_feed(spark, small, out), scratch_dir, start=9)
    assert spark.read.parquet(scratch_dir + "/whole/new_types/typed").count() > 0


def test_a_changed_byte_in_a_feed_file_is_reported(spark, small, scratch_dir):
    meant = feed.block_feed_skip(spark, small, scratch_dir)
    spec = load_spec(spark, small)
    assert feed.compare_feed(meant, scratch_dir + "/feed", spec).count() == 0
    path = sorted(glob.glob(scratch_dir + "/feed/source_id=*/segment=1-*/part-*"))[0]
    with open(path, "rb") as file:
        fields = file.read().split(b" ")
    # The first line's block hash, deliberately corrupted for the test.
    fields[3] = (b"0" if fields[3][:1] != b"0" else b"1") + fields[3][1:]
    checksum = os.path.join(os.path.dirname(path), f".{os.path.basename(path)}.crc")
    with open(path, "wb") as file:
        file.write(b" ".join(fields))
    os.remove(checksum)
    found = feed.compare_feed(meant, scratch_dir + "/feed", spec).collect()
    assert {r["check"] for r in found} == {"hashes", "payload"}


def test_lost_repeated_and_unreadable_lines_are_told_apart(spark, small, scratch_dir):
    spec = load_spec(spark, small)
    lines = [tuple(r) for r in feed.block_feed_skip(spark, small).orderBy("source_id", "seq").limit(6).collect()]
    # A source without a name, and a line that was meant twice.
    lines += [(None, 7, lines[0][2]), (*lines[0][:1], 9_000, lines[0][2])]
    meant = spark.createDataFrame(lines, "source_id string, seq bigint, line string")
    source = lines[0][0]
    assert {line[0] for line in lines[:6]} == {source}

    # Made up for the test: payloads that hold no block, a wrong number beside a wrong hash, and spare lines.
    head = lines[3][2].rsplit(" ", 1)[0]
    changed = lines[4][2].split(" ")
    changed[2], changed[3] = "999999999", "00"
    written = [lines[0][2], lines[1][2], lines[1][2], f"{head} AAAA", f"{head} ?", " ".join(changed), lines[5][2]]
    folder = f"{scratch_dir}/feed/source_id={source}/segment=1-0-0"
    os.makedirs(folder)
    with open(f"{folder}/part-00000.txt", "w") as file:
        file.write("\n".join(written) + "\n")

    found = feed.compare_feed(meant, f"{scratch_dir}/feed", spec)
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == {
        (source, lines[0][1], "payload"), (source, lines[2][1], "payload"), (source, lines[3][1], "payload"),
        (source, lines[4][1], "payload"), (None, 7, "payload"),
        (source, None, "payload"), (source, None, "numbers"), (source, None, "hashes")}
    # Every line is read from the files once and decoded once.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1 and plan.count("Relation [value") == 1


def test_registering_a_type_delivers_exactly_what_the_feed_lacked(spark, data_root, scratch_dir):
    small = os.path.join(data_root, "sf0.01")
    spec = load_spec(spark, small)
    known = next(t for t in spec.layouts if t.header_type == "ShardHeaderV2")
    larger = spec.with_layouts([*spec.layouts, replace(known, header_type="ShardHeaderV3")])

    def lines(frame):
        return {tuple(r) for r in frame.select("source_id", "seq", "line").collect()}

    earlier = lines(feed.block_feed_batch(spark, small, table="hub_messages"))
    after = lines(feed.block_feed_batch(spark, small, table="hub_messages", spec=larger))
    added = lines(feed.new_header_type_feed(spark, small, scratch_dir))
    assert added and added == after - earlier and earlier <= after
    assert _written(spark, scratch_dir) == sorted(line for _, _, line in after)
    assert feed.new_header_type_feed(spark, small, new_types=[]).count() == 0
