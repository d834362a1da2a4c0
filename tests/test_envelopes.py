"""Frame unwrapping against Python's json and base64, and the frame-fed feed."""

import base64
import binascii
import json
import os

import pytest

import brute
from chainfeed.plans import feed, messages
from chainfeed.sources.envelopes import UnknownFrameFormat, check_formats, decode_envelopes
from chainfeed.spec import default_spec


def _py_unwrap(fmt, frame, dec):
    if frame is None:
        return (None, None, None, "bad_envelope")
    if fmt == "proto":
        return dec.decode(frame)
    try:
        obj = json.loads(bytes(frame).decode("utf-8").strip())
        if not isinstance(obj, dict):
            raise ValueError
        p = obj.get("payload")
        payload = None if p is None else base64.b64decode(p, validate=True)
    except (ValueError, binascii.Error, UnicodeDecodeError):
        return (None, None, None, "bad_envelope")
    v = obj.get("version")
    return (obj.get("topic"), 0 if v is None else v, payload, None)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_envelope_decode_matches_python(spark, data_root, sf):
    from chainfeed.operators.wire import EnvelopeDecoder

    d = os.path.join(data_root, sf)
    dec = EnvelopeDecoder(default_spec())
    fmt = {o["source_id"]: o["frame_format"] for o in brute.load(d, "observers")}
    want = {(f["source_id"], f["seq"]): _py_unwrap(fmt.get(f["source_id"]), f["frame"], dec)
            for f in brute.load(d, "ws_frames")}
    got = {(r["source_id"], r["seq"]): (r["topic"], r["version"], None if r["payload"] is None else bytes(r["payload"]),
                                         r["error"])
           for r in messages.envelope_decode(spark, d).collect()}
    assert got == want


def test_json_edge_cases(spark):
    spec = default_spec()
    # Frames made up for the test: escapes, white space, extra keys, bad base64, truncation.
    frames = [
        (0, b' {"payload":"aGk=","topic":"Save\\u0042lock","version":3} '),
        (1, b'{"payload":"aGk",'),
        (2, b'{"payload":"de*B==","topic":"x"}'),
        (3, b'[1,2]'),
        (4, b'{"topic":"x","payload":null}'),
        (5, b'{"payload":"aGk=", "extra": {"a":1}, "topic":"SaveBlock"}'),
        (6, b''),
        (7, None),
    ]
    df = spark.createDataFrame([("j", q, f) for q, f in frames], "source_id string, seq bigint, frame binary")
    formats = spark.createDataFrame([("j", "json")], "source_id string, frame_format string")
    got = {r["seq"]: (r["topic"], r["version"], r["payload"], r["error"])
           for r in decode_envelopes(df, formats, spec).collect()}
    assert got[0] == ("SaveBlock", 3, bytearray(b"hi"), None)
    assert got[4] == ("x", 0, None, None)
    assert got[5] == ("SaveBlock", 0, bytearray(b"hi"), None)
    for q in (1, 2, 3, 6, 7):
        assert got[q] == (None, None, None, "bad_envelope")


def test_unknown_format_fails_before_reading(spark):
    obs = spark.createDataFrame([("a", "json"), ("b", "xml")], "source_id string, frame_format string")
    with pytest.raises(UnknownFrameFormat):
        check_formats(obs)


def test_frames_feed_matches_model(spark, data_root, scratch_dir):
    d = os.path.join(data_root, "sf0.001")
    from chainfeed.operators.wire import EnvelopeDecoder

    dec = EnvelopeDecoder(default_spec())
    lay = brute.layouts(d)
    fmt = {o["source_id"]: o["frame_format"] for o in brute.load(d, "observers")}
    rows = {}
    for f in brute.load(d, "ws_frames"):
        topic, _, payload, err = _py_unwrap(fmt.get(f["source_id"]), f["frame"], dec)
        key = (f["source_id"], f["seq"])
        if err is not None:
            rows[key] = {"error": err}
        elif topic == brute.TOPIC:
            rows[key] = {**brute.decode(payload, lay), "payload": payload}
    want = brute.feed_lines(rows, brute.policies(d))
    got = {(r["source_id"], r["seq"]): r["line"] for r in feed.block_feed_from_frames(spark, d, scratch_dir).collect()}
    assert got == want


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_shard_merge_keeps_every_delivery(spark, data_root, sf):
    from collections import Counter

    from chainfeed.operators.wire import EnvelopeDecoder

    d = os.path.join(data_root, sf)
    dec = EnvelopeDecoder(default_spec())
    fmt = {o["source_id"]: o["frame_format"] for o in brute.load(d, "observers")}
    landed = {(m["source_id"], m["seq"]): (m["topic"], m["version"],
                                           None if m["payload"] is None else bytes(m["payload"]), None)
              for m in brute.load(d, "node_messages")}
    want = Counter((s, q, *v) for (s, q), v in landed.items())
    want.update((f["source_id"], f["seq"], *_py_unwrap(fmt.get(f["source_id"]), f["frame"], dec))
                for f in brute.load(d, "ws_frames"))
    got = Counter((r["source_id"], r["seq"], r["topic"], r["version"],
                   None if r["payload"] is None else bytes(r["payload"]), r["error"])
                  for r in messages.shard_merge(spark, d).collect())
    assert got == want


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_frame_error_counts(spark, data_root, sf):
    from chainfeed.operators.wire import EnvelopeDecoder

    d = os.path.join(data_root, sf)
    dec = EnvelopeDecoder(default_spec())
    fmt = {o["source_id"]: o["frame_format"] for o in brute.load(d, "observers")}
    want = {}
    for f in brute.load(d, "ws_frames"):
        _, _, payload, error = _py_unwrap(fmt.get(f["source_id"]), f["frame"], dec)
        row = want.setdefault(f["source_id"], [fmt.get(f["source_id"]), 0, 0, 0])
        row[1] += 1
        row[2] += error is not None
        row[3] += error is None and payload is None
    got = {r["source_id"]: [r["format"], r["frames"], r["bad_envelopes"], r["null_payloads"]]
           for r in messages.frame_error_counts(spark, d).collect()}
    assert got == want
