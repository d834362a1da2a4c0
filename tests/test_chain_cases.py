"""Chain views on a small hand-built history with overlapping observers and a fork.

Everything here is made up for the test: two observers of shard-0 deliver
blocks 1..5, where height 3 has two competing blocks (h3 on the chain, h3x a
fork loser), and observer A never delivers height 3.

    h1 <- h2 <- h3 <- h4 <- h5        (h1's parent h0 was never delivered)
                \\- h3x

    A: h1, h2, h4, h5
    B: h2, h3, h3x, h4
"""

import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from google.protobuf import message_factory

from chainfeed.plans import chains
from chainfeed.spec import _pool_from, default_spec

T0 = 1_700_000_000
HASH = {name: name.encode() for name in ("h0", "h1", "h2", "h3", "h3x", "h4", "h5", "c1", "c2", "c3")}
BLOCKS = {  # hash: (number, parent)
    "h1": (1, "h0"), "h2": (2, "h1"), "h3": (3, "h2"), "h3x": (3, "h2"), "h4": (4, "h3"), "h5": (5, "h4"),
    "c1": (9, "c2"), "c2": (10, "c1"), "c3": (11, "c2"),
}
DELIVERIES = {"obs-a": ["h1", "h2", "h4", "h5"], "obs-b": ["h2", "h3", "h3x", "h4"]}


def _payload(classes, name):
    block_cls, data_cls, header_cls = classes
    num, parent = BLOCKS[name]
    header = header_cls(nonce=num, prev_hash=HASH[parent], timestamp=T0 + 6 * num).SerializeToString()
    data = data_cls(header_bytes=header, header_type="ShardHeaderV1", header_hash=HASH[name])
    return block_cls(block_data=data, highest_final_nonce=num - 1).SerializeToString()


def _write_history(d, deliveries, chain_of):
    spec = default_spec()
    pool = _pool_from(spec.descriptor_set)
    classes = [message_factory.GetMessageClass(pool.FindMessageTypeByName(spec.full_name(n)))
               for n in ("Block", "BlockData", "HeaderV1")]
    utc = datetime.timezone.utc
    rows = []
    for source, names in deliveries.items():
        for seq, name in enumerate(names):
            at = datetime.datetime.fromtimestamp(T0 + 6 * BLOCKS[name][0] + 1 + seq, utc)
            rows.append((source, seq, at, "SaveBlock", 1, _payload(classes, name)))
    ts = pa.timestamp("us", tz="UTC")
    pq.write_table(pa.table({
        "source_id": [r[0] for r in rows], "seq": pa.array([r[1] for r in rows], pa.int64()),
        "received_at": pa.array([r[2] for r in rows], ts), "topic": [r[3] for r in rows],
        "version": pa.array([r[4] for r in rows], pa.int64()), "payload": pa.array([r[5] for r in rows], pa.binary()),
    }), d / "node_messages.parquet")
    now = datetime.datetime.fromtimestamp(T0, utc)
    sources = sorted(chain_of)
    pq.write_table(pa.table({
        "source_id": sources, "chain": [chain_of[x] for x in sources],
        "shard_id": pa.array([0 for _ in sources], pa.int64()), "host": sources,
        "frame_format": ["json" for _ in sources], "halt_on_error": [False for _ in sources],
        "registered_at": pa.array([now for _ in sources], ts),
    }), d / "observers.parquet")
    path = pa.list_(pa.int32())
    pq.write_table(pa.table({
        "header_type": ["ShardHeaderV1"], "message_name": ["HeaderV1"], "nonce_path": pa.array([[1]], path),
        "prev_hash_path": pa.array([[2]], path), "timestamp_path": pa.array([[3]], path),
    }), d / "header_layouts.parquet")
    return str(d)


@pytest.fixture(scope="module")
def history(tmp_path_factory):
    return _write_history(tmp_path_factory.mktemp("chain-cases"), DELIVERIES,
                          {"obs-a": "shard-0", "obs-b": " SHARD-0"})


@pytest.fixture(scope="module")
def cyclic_history(tmp_path_factory):
    # Made-up corrupted parent links: c1 and c2 name each other as parent.
    return _write_history(tmp_path_factory.mktemp("chain-cycle"), {"obs-c": ["c1", "c2", "c3"]},
                          {"obs-c": "shard-1"})


def test_fork_is_found(spark, history):
    got = [tuple(r) for r in chains.fork_candidates(spark, history).collect()]
    assert got == [("shard-0", 3, 2, 1)]


def test_tip_and_walk_skip_the_fork_loser(spark, history):
    tips = [tuple(r) for r in chains.chain_tips(spark, history).collect()]
    assert tips == [("shard-0", 5, HASH["h5"].hex(), 1, T0 + 30)]
    walk = sorted((r["depth"], r["block_num"], r["hash_hex"]) for r in chains.canonical_chain(spark, history).collect())
    assert walk == [(0, 5, HASH["h5"].hex()), (1, 4, HASH["h4"].hex()), (2, 3, HASH["h3"].hex()),
                    (3, 2, HASH["h2"].hex()), (4, 1, HASH["h1"].hex())]


def test_union_counts_each_block_once(spark, history):
    got = {r["hash_hex"]: (r["block_num"], r["deliveries"], r["sources"], r["first_source"])
           for r in chains.chain_block_union(spark, history).collect()}
    assert got == {
        HASH["h1"].hex(): (1, 1, 1, "obs-a"), HASH["h2"].hex(): (2, 2, 2, "obs-b"),
        HASH["h3"].hex(): (3, 1, 1, "obs-b"), HASH["h3x"].hex(): (3, 1, 1, "obs-b"),
        HASH["h4"].hex(): (4, 2, 2, "obs-a"), HASH["h5"].hex(): (5, 1, 1, "obs-a"),
    }


def test_observer_misses_a_block_its_chain_delivered(spark, history):
    got = {r["source_id"]: (r["min_num"], r["max_num"], r["delivered"], r["chain_blocks"], r["missing"])
           for r in chains.observer_block_misses(spark, history).collect()}
    assert got == {"obs-a": (1, 5, 4, 5, 1), "obs-b": (2, 4, 3, 3, 0)}


def test_walk_stops_before_a_repeated_hash(spark, cyclic_history):
    walk = sorted((r["depth"], r["block_num"], r["hash_hex"])
                  for r in chains.canonical_chain(spark, cyclic_history).collect())
    assert walk == [(0, 11, HASH["c3"].hex()), (1, 10, HASH["c2"].hex()), (2, 9, HASH["c1"].hex())]
