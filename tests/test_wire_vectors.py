"""Exact feed lines for hand-built blocks, and the error of each malformed payload."""

import base64

import pytest
from pyspark.sql import functions as F

from chainfeed.operators.blocks import decode_blocks, project_blocks, render_feed
from chainfeed.spec import HeaderLayout, default_spec

LAYOUTS = [
    HeaderLayout("ShardHeaderV1", "HeaderV1", (1,), (2,), (3,)),
    HeaderLayout("ShardHeaderV2", "HeaderV2", (1, 1), (1, 2), (1, 3)),
    HeaderLayout("MetaHeader", "HeaderMeta", (1,), (5,), (4,)),
]

# Small blocks (hashes "hash", "prev hash", 0xabcd, ...) and the lines that the feed format asks for;
# the last field is the base64 of the block message itself.
EXPECTED = [
    "FIRE BLOCK 1 68617368 0 707265762068617368 0 100 "
    "CiYKDwgBEglwcmV2IGhhc2gYZBINU2hhcmRIZWFkZXJWMRoEaGFzaA==",
    "FIRE BLOCK 0 68617368 0  0 100 ChkKAhhkEg1TaGFyZEhlYWRlclYxGgRoYXNo",
    "FIRE BLOCK 7 abcd 6 00ef 3 130 CiAKCwoJCAcSAgDvGIIBEg1TaGFyZEhlYWRlclYyGgKrzRAD",
    "FIRE BLOCK 7 abcd 6 00ef 9 130 ChsKCQgHIIIBKgIA7xIKTWV0YUhlYWRlchoCq80QCQ==",
    "FIRE BLOCK 18446744073709551615 68617368 18446744073709551614 707265762068617368 "
    "18446744073709551615 18446744073709551615 "
    "CjgKIQj///////////8BEglwcmV2IGhhc2gY////////////ARINU2hhcmRIZWFkZXJWMRoEaGFzaBD///////////8B",
]


def _messages(spark, payloads):
    rows = [("s", i, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "source_id string, seq bigint, payload binary")


def test_exact_lines(spark):
    spec = default_spec(LAYOUTS)
    payloads = [base64.b64decode(e.rsplit(" ", 1)[1]) for e in EXPECTED]
    lines = render_feed(project_blocks(decode_blocks(_messages(spark, payloads), spec)))
    got = [r["line"] for r in lines.orderBy("seq").collect()]
    assert got == EXPECTED
    assert all("\r" not in g and "\n" not in g for g in got)


def test_unknown_fields_survive(spark):
    spec = default_spec(LAYOUTS)
    block = base64.b64decode(EXPECTED[0].rsplit(" ", 1)[1])
    with_body = block + bytes([0x7A, 3]) + b"xyz"  # field 15, 3 bytes
    line = render_feed(project_blocks(decode_blocks(_messages(spark, [with_body]), spec))).first()["line"]
    assert base64.b64decode(line.rsplit(" ", 1)[1]) == with_body
    assert line.rsplit(" ", 1)[0] == EXPECTED[0].rsplit(" ", 1)[0]


# Malformed payloads made up for the test.
@pytest.mark.parametrize("payload,error", [
    (None, "missing_block_data"),
    (b"", "missing_block_data"),
    (bytes([0x10, 0x01]), "missing_block_data"),
    (b"not a block", "bad_payload"),
    (bytes([0x0A, 0x00]), "unknown_header_type"),
    (bytes([0x0A, 0x0C, 0x0A, 0x01, 0x08, 0x12, 0x07]) + b"unknown", "unknown_header_type"),
    (bytes([0x0A, 0x12, 0x0A, 0x01, 0x08, 0x12, 0x0D]) + b"ShardHeaderV1", "bad_header"),
    (bytes([0x0A, 0x12, 0x0A, 0x01, 0x08, 0x12, 0x0D]) + b"shardheaderv1", "unknown_header_type"),
])
def test_first_error(spark, payload, error):
    spec = default_spec(LAYOUTS)
    got = decode_blocks(_messages(spark, [payload]), spec).first()["error"]
    assert got == error


def test_empty_header_bytes_decode_to_zero(spark):
    spec = default_spec(LAYOUTS)
    payload = bytes([0x0A, 0x0F, 0x12, 0x0D]) + b"ShardHeaderV1"
    row = decode_blocks(_messages(spark, [payload]), spec).first()
    assert row["error"] is None and row["nonce"] == 0 and row["prev_hash"] == bytearray() and row["block_ts"] == 0


def test_line_fields_property(spark):
    """Many generated blocks per job: nine fields, no CR/LF, last field decodes to the input."""
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from chainfeed.operators.wire import BlockDecoder

    spec = default_spec(LAYOUTS)
    dec = BlockDecoder(spec)
    header_cls = dec.layouts["ShardHeaderV1"][0]
    block_cls = dec.block_cls

    def build(nonce, prev, ts, final, h, body):
        header = header_cls(nonce=nonce, prev_hash=prev, timestamp=ts).SerializeToString()
        blk = block_cls(highest_final_nonce=final)
        blk.block_data.header_bytes = header
        blk.block_data.header_type = "ShardHeaderV1"
        blk.block_data.header_hash = h
        return blk.SerializeToString() + (bytes([0x7A, len(body)]) + body if body else b"")

    u64 = st.integers(min_value=0, max_value=2**64 - 1)
    item = st.tuples(u64, st.binary(max_size=40), u64, u64, st.binary(max_size=40), st.binary(max_size=100))

    @settings(max_examples=5, deadline=None)
    @given(st.lists(item, min_size=1, max_size=60))
    def check(items):
        payloads = [build(*it) for it in items]
        lines = render_feed(project_blocks(decode_blocks(_messages(spark, payloads), spec)))
        got = {r["seq"]: r["line"] for r in lines.collect()}
        assert len(got) == len(items)
        for i, (nonce, prev, ts, final, h, _) in enumerate(items):
            parts = got[i].split(" ")
            assert len(parts) == 9 and "\r" not in got[i] and "\n" not in got[i]
            assert parts[2] == str(nonce) and parts[3] == h.hex() and parts[5] == prev.hex()
            assert parts[4] == str(max(nonce - 1, 0)) and parts[6] == str(final) and parts[7] == str(ts)
            assert base64.b64decode(parts[8]) == payloads[i]

    check()


def test_registry_refuses_unknown_message():
    with pytest.raises(Exception):
        default_spec([HeaderLayout("X", "NoSuchMessage", (1,), (2,), (3,))])


def test_topic_filter_is_exact(spark):
    spec = default_spec(LAYOUTS)
    from chainfeed.sources.landed import filter_block_topic

    df = spark.createDataFrame([("SaveBlock",), ("saveblock",), ("SaveBlock ",), (None,)], "topic string")
    assert [r["topic"] for r in filter_block_topic(df, spec).collect()] == ["SaveBlock"]
    assert df.where(F.col("topic").isNull()).count() == 1
