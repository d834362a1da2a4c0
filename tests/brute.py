"""Plain-Python model of the feed, written independently of the library.

It walks the protobuf wire format by hand (no protobuf package, no Spark) and
computes expected results row by row, for comparison with the Spark jobs on
small tables.
"""

from __future__ import annotations

import base64

import duckdb

INIT = "FIRE INIT 1.0 type.googleapis.com/proto.OutportBlock"
TOPIC = "SaveBlock"
U64 = (1 << 64) - 1


class Malformed(Exception):
    pass


def _varint(b, i):
    shift = value = 0
    while True:
        if i >= len(b):
            raise Malformed("truncated varint")
        x = b[i]
        i += 1
        value |= (x & 0x7F) << shift
        shift += 7
        if not x & 0x80:
            return value & U64, i
        if shift >= 70:
            raise Malformed("varint too long")


def fields(b, i=0, end_group=None):
    """List of (number, wire_type, value); groups are skipped whole."""
    out = []
    while i < len(b):
        key, i = _varint(b, i)
        number, wt = key >> 3, key & 7
        if number == 0:
            raise Malformed("field 0")
        if wt == 0:
            v, i = _varint(b, i)
        elif wt == 1:
            if i + 8 > len(b):
                raise Malformed("truncated fixed64")
            v, i = b[i:i + 8], i + 8
        elif wt == 2:
            n, i = _varint(b, i)
            if i + n > len(b):
                raise Malformed("truncated bytes")
            v, i = b[i:i + n], i + n
        elif wt == 5:
            if i + 4 > len(b):
                raise Malformed("truncated fixed32")
            v, i = b[i:i + 4], i + 4
        elif wt == 3:
            _, i = fields(b, i, end_group=number)
            continue
        elif wt == 4:
            if end_group == number:
                return out, i
            raise Malformed("unexpected end group")
        else:
            raise Malformed("bad wire type")
        out.append((number, wt, v))
    if end_group is not None:
        raise Malformed("unterminated group")
    return out, i


def parse(b):
    return fields(bytes(b))[0]


def last(fs, number, wt, default):
    vals = [v for n, w, v in fs if n == number and w == wt]
    return vals[-1] if vals else default


def sub(fs, number):
    """Embedded message: occurrences merge, which equals parsing their concatenation."""
    parts = [v for n, w, v in fs if n == number and w == 2]
    return None if not parts else b"".join(parts)


# Message layouts by name: field number -> kind.
MESSAGES = {
    "HeaderV1": {1: "u64", 2: "bytes", 3: "u64"},
    "HeaderV2": {1: ("msg", "HeaderV1")},
    "HeaderMeta": {1: "u64", 4: "u64", 5: "bytes"},
}


def check_message(name, b):
    """Parse ``b`` as message ``name`` and all its nested messages; raise when malformed."""
    fs = parse(b)
    for number, kind in MESSAGES[name].items():
        if isinstance(kind, tuple):
            inner = sub(fs, number)
            if inner is not None:
                check_message(kind[1], inner)
    return fs


def read_path(name, b, path):
    fs = parse(b)
    kind = MESSAGES[name][path[0]]
    if isinstance(kind, tuple):
        inner = sub(fs, path[0])
        return read_path(kind[1], inner if inner is not None else b"", path[1:])
    if kind == "u64":
        return last(fs, path[0], 0, 0)
    return bytes(last(fs, path[0], 2, b""))


def decode(payload, layouts):
    """dict with the decoder's columns for one block message."""
    r = dict(payload_ok=None, has_block_data=None, header_type=None, block_hash=None, final_num=None,
             type_known=None, header_ok=None, nonce=None, prev_hash=None, block_ts=None, error=None)
    try:
        fs = parse(payload or b"")
        data = sub(fs, 1)
        dfs = parse(data) if data is not None else None
        tag = None
        if dfs is not None:
            tag = bytes(last(dfs, 2, 2, b"")).decode("utf-8")
    except (Malformed, UnicodeDecodeError):
        r.update(payload_ok=False, error="bad_payload")
        return r
    r.update(payload_ok=True, final_num=last(fs, 2, 0, 0), has_block_data=data is not None)
    if data is None:
        r["error"] = "missing_block_data"
        return r
    r.update(header_type=tag, block_hash=bytes(last(dfs, 3, 2, b"")))
    layout = layouts.get(tag)
    r["type_known"] = layout is not None
    if layout is None:
        r["error"] = "unknown_header_type"
        return r
    header = bytes(last(dfs, 1, 2, b""))
    name, nonce_path, prev_path, ts_path = layout
    try:
        check_message(name, header)
    except Malformed:
        r.update(header_ok=False, error="bad_header")
        return r
    r.update(header_ok=True, nonce=read_path(name, header, nonce_path),
             prev_hash=read_path(name, header, prev_path), block_ts=read_path(name, header, ts_path))
    return r


def line(r, payload):
    parent = 0 if r["nonce"] == 0 else r["nonce"] - 1
    return " ".join(["FIRE", "BLOCK", str(r["nonce"]), r["block_hash"].hex(), str(parent), r["prev_hash"].hex(),
                     str(r["final_num"]), str(r["block_ts"]), base64.b64encode(payload).decode()])


def load(data_dir, table):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    cur = con.execute(f"SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, row)) for row in cur.fetchall()]


def layouts(data_dir):
    return {r["header_type"]: (r["message_name"], list(r["nonce_path"]), list(r["prev_hash_path"]),
                               list(r["timestamp_path"])) for r in load(data_dir, "header_layouts")}


def block_messages(data_dir):
    """{(source_id, seq): row} of block messages, copies removed, with decoded columns."""
    lay = layouts(data_dir)
    out = {}
    for m in load(data_dir, "node_messages"):
        if m["topic"] != TOPIC:
            continue
        key = (m["source_id"], m["seq"])
        if key in out:
            continue
        payload = bytes(m["payload"]) if m["payload"] is not None else None
        out[key] = {**m, "payload": payload, **decode(payload, lay)}
    return out


def policies(data_dir):
    return {o["source_id"]: ("skip" if o["halt_on_error"] is False else "halt")
            for o in load(data_dir, "observers")}


def first_bad(rows):
    bad = {}
    for (s, q), r in rows.items():
        if r["error"] is not None and (s not in bad or q < bad[s][0]):
            bad[s] = (q, r["error"])
    return bad


def feed_lines(rows, pols=None):
    """{(source_id, seq): line} under skip (pols None) or the given policies."""
    bad = first_bad(rows) if pols is not None else {}
    out = {}
    for (s, q), r in rows.items():
        if r["error"] is not None:
            continue
        if pols is not None and pols.get(s, "halt") == "halt" and s in bad and q > bad[s][0]:
            continue
        out[(s, q)] = line(r, r["payload"])
    return out
