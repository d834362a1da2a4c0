"""Exports of several node releases against a walk of the raw bytes by field number."""

import duckdb
from brute import fields

from chainfeed.plans.exports import decoded_exports


def _at(data, path, default):
    for number in path:
        found = [v for n, _, v in fields(data)[0] if n == number]
        if not found:
            return default
        data = found[-1]
    return int.from_bytes(data, "little") if isinstance(default, int) and isinstance(data, bytes) else data


def _expected(release, payload):
    def block(column, default):
        return _at(payload, release[column], default)

    layout = {t["header_type"].encode(): t for t in release["header_types"]}[block("header_type_path", b"")]
    header = block("header_bytes_path", b"")
    return (_at(header, layout["nonce_path"], 0), block("block_hash_path", b"").hex(),
            _at(header, layout["prev_hash_path"], b"").hex(), block("final_num_path", 0),
            _at(header, layout["timestamp_path"], 0))


def test_each_release_is_decoded_by_its_own_schema(spark, data_root):
    d = f"{data_root}/sf0.01"
    releases = {r["schema_id"]: r for r in duckdb.read_parquet(f"{d}/wire_schemas.parquet").to_arrow_table().to_pylist()}
    messages = {(r["source_id"], r["seq"]): r
                for r in duckdb.read_parquet(f"{d}/node_exports.parquet").to_arrow_table().to_pylist()}
    blocks = {k for k, r in messages.items()
              if r["schema_id"] not in releases or r["topic"] == releases[r["schema_id"]]["block_topic"]}
    rows = decoded_exports(spark, d).collect()
    assert {(r["source_id"], r["seq"]) for r in rows} == blocks and len(rows) == len(blocks)
    accepted = [r for r in rows if r["error"] is None]
    assert {r["schema_id"] for r in accepted} == set(releases)
    for r in accepted:
        got = (int(r["block_num"]), r["hash_hex"], r["parent_hex"], int(r["final_num"]), int(r["block_ts"]))
        assert got == _expected(releases[r["schema_id"]], messages[r["source_id"], r["seq"]]["payload"])
    assert {r["error"] for r in rows if r["schema_id"] not in releases} <= {"unknown_schema"}
