"""The live feed across stops, failures and restarts, and files with other columns than declared."""

import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import brute
from chainfeed.plans import feed
from chainfeed.sinks.feed import read_feed
from chainfeed.sources.landed import SchemaMismatch, read_messages


def expected(folder):
    """Progress per source, and the lines delivered, by a plain reading of the tables."""
    start, blocks, policies = {}, brute.block_messages(folder), brute.policies(folder)
    for row in brute.load(folder, "feed_commits"):
        start[row["source_id"]] = max(start.get(row["source_id"], -1), row["last_seq"])
    seqs = {}
    for row in brute.load(folder, "node_messages"):
        seqs.setdefault(row["source_id"], set()).add(row["seq"])
    found, keys = {}, set()
    for source, all_seqs in seqs.items():
        new = sorted(n for n in all_seqs if n > start.get(source, -1))
        bad = [n for n in new if (source, n) in blocks and blocks[source, n]["error"] is not None]
        held = bad[0] if bad and policies.get(source, "halt") == "halt" else None
        done = [n for n in new if held is None or n < held]
        good = [(source, n) for n in done if (source, n) in blocks and blocks[source, n]["error"] is None]
        keys.update(good)
        found[source] = (start.get(source), done[-1] if done else start.get(source), len(good), held)
    return found, keys


def check(spark, progress, out, folder):
    want, keys = expected(folder)
    assert {r["source_id"]: tuple(r)[1:] for r in progress.collect()} == want
    typed = spark.read.parquet(f"{out}/resume/batch_id=*/typed").select("source_id", "seq").collect()
    assert sorted(map(tuple, typed)) == sorted(keys)
    lines = read_feed(spark, f"{out}/feed").collect()
    assert len(lines) == len(keys) + len({r["source_id"] for r in lines})
    assert {r["position"] for r in lines if r["line"] == brute.INIT} == {0}


def test_every_file_of_a_folder_is_checked(spark, data_root, scratch_dir):
    table = pq.read_table(os.path.join(data_root, "sf0.001", "node_messages.parquet")).slice(0, 20)
    pq.write_table(table, f"{scratch_dir}/a.parquet")
    pq.write_table(table, f"{scratch_dir}/b.parquet", use_deprecated_int96_timestamps=True)
    assert read_messages(spark, scratch_dir).count() == 40
    for name, other in {
        "lacks payload": table.drop_columns(["payload"]),
        "other type": table.set_column(1, "seq", table["seq"].cast(pa.int32())),
        "one more": table.append_column("note", table["topic"]),
    }.items():
        folder = f"{scratch_dir}/{name}"
        os.makedirs(folder)
        pq.write_table(table, f"{folder}/a.parquet")
        pq.write_table(other, f"{folder}/z.parquet")
        with pytest.raises(SchemaMismatch, match="z.parquet"):
            read_messages(spark, folder)
