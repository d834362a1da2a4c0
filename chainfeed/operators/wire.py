"""Per-row protobuf decoding, run inside Arrow batches on the executors.

Spark has no protobuf reader without an extra jar, so the two decoders here are
the only Python in the data path.  They are called through ``mapInArrow``: each
task builds the message classes once from the descriptor bytes in the spec and
then walks its Arrow batches, appending typed columns to the input columns.
Everything around them (filters, joins, windows, sinks) stays in the JVM.
"""

from __future__ import annotations

import pyarrow as pa
from google.protobuf import message_factory
from google.protobuf.message import DecodeError

from chainfeed.spec import (
    BAD_HEADER,
    BAD_PAYLOAD,
    MISSING_BLOCK_DATA,
    UNKNOWN_HEADER_TYPE,
    UNKNOWN_SCHEMA,
    WireSpec,
    _pool_from,
)

DEC20 = pa.decimal128(20, 0)

# Columns appended by the block decoder, with their Spark types.
BLOCK_FIELDS = [
    ("payload_ok", "boolean"),
    ("has_block_data", "boolean"),
    ("header_type", "string"),
    ("block_hash", "binary"),
    ("final_num", "decimal(20,0)"),
    ("type_known", "boolean"),
    ("header_ok", "boolean"),
    ("nonce", "decimal(20,0)"),
    ("prev_hash", "binary"),
    ("block_ts", "decimal(20,0)"),
    ("error", "string"),
]
_BLOCK_ARROW = [pa.bool_(), pa.bool_(), pa.string(), pa.binary(), DEC20, pa.bool_(), pa.bool_(),
                DEC20, pa.binary(), DEC20, pa.string()]

# Columns produced by the envelope decoder.
ENVELOPE_FIELDS = [("topic", "string"), ("version", "bigint"), ("payload", "binary"), ("error", "string")]

_cache: dict = {}


class _Path:
    """Field names along a field-number path, and the leaf's default value."""

    def __init__(self, desc, numbers):
        self.names = []
        fd = None
        for number in numbers:
            fd = desc.fields_by_number[number]
            self.names.append(fd.name)
            desc = fd.message_type
        self.default = fd.default_value if fd.message_type is None else None

    def get(self, msg):
        names = self.names
        for name in names[:-1]:
            if not msg.HasField(name):
                return self.default
            msg = getattr(msg, name)
        return getattr(msg, names[-1])

    def present(self, msg):
        for name in self.names:
            if not msg.HasField(name):
                return None
            msg = getattr(msg, name)
        return msg


class BlockDecoder:
    def __init__(self, spec: WireSpec):
        pool = _pool_from(spec.descriptor_set)

        def cls(name):
            return message_factory.GetMessageClass(pool.FindMessageTypeByName(spec.full_name(name)))

        self.block_cls = cls(spec.block_message)
        block = self.block_cls.DESCRIPTOR
        self.block_data = _Path(block, spec.block_data_path)
        self.final_nonce = _Path(block, spec.final_nonce_path)
        data = block
        for number in spec.block_data_path:
            data = data.fields_by_number[number].message_type
        self.header_bytes = _Path(data, spec.header_bytes_path)
        self.header_type = _Path(data, spec.header_type_path)
        self.header_hash = _Path(data, spec.header_hash_path)
        self.layouts = {}
        for layout in spec.layouts:
            header_cls = cls(layout.message_name)
            desc = header_cls.DESCRIPTOR
            self.layouts[layout.header_type] = (
                header_cls,
                _Path(desc, layout.nonce_path),
                _Path(desc, layout.prev_hash_path),
                _Path(desc, layout.timestamp_path),
            )

    def decode(self, payload):
        """One row of the appended columns for one payload (bytes or None)."""
        if payload:
            try:
                block = self.block_cls.FromString(payload)
            except DecodeError:
                return (False, None, None, None, None, None, None, None, None, None, BAD_PAYLOAD)
        else:
            block = self.block_cls()
        final_num = self.final_nonce.get(block)
        data = self.block_data.present(block)
        if data is None:
            return (True, False, None, None, final_num, None, None, None, None, None, MISSING_BLOCK_DATA)
        header_type = self.header_type.get(data)
        block_hash = self.header_hash.get(data)
        layout = self.layouts.get(header_type)
        if layout is None:
            return (True, True, header_type, block_hash, final_num, False, None, None, None, None,
                    UNKNOWN_HEADER_TYPE)
        header_cls, nonce, prev_hash, ts = layout
        try:
            header = header_cls.FromString(self.header_bytes.get(data))
        except DecodeError:
            return (True, True, header_type, block_hash, final_num, True, False, None, None, None, BAD_HEADER)
        return (True, True, header_type, block_hash, final_num, True, True,
                nonce.get(header), prev_hash.get(header), ts.get(header), None)


class EnvelopeDecoder:
    def __init__(self, spec: WireSpec):
        pool = _pool_from(spec.descriptor_set)
        self.cls = message_factory.GetMessageClass(
            pool.FindMessageTypeByName(spec.full_name(spec.envelope_message)))
        desc = self.cls.DESCRIPTOR
        self.payload = _Path(desc, spec.envelope_payload_path)
        self.topic = _Path(desc, spec.envelope_topic_path)
        self.version = _Path(desc, spec.envelope_version_path)

    def decode(self, frame):
        if frame is None:
            return (None, None, None, "bad_envelope")
        try:
            env = self.cls.FromString(frame)
        except DecodeError:
            return (None, None, None, "bad_envelope")
        return (self.topic.get(env), self.version.get(env), self.payload.get(env), None)


def _decoder(kind, spec: WireSpec):
    key = (kind, spec)
    dec = _cache.get(key)
    if dec is None:
        dec = (BlockDecoder if kind == "block" else EnvelopeDecoder)(spec)
        _cache[key] = dec
    return dec


def _column(batch, name):
    return batch.column(batch.schema.get_field_index(name))


def _with_blocks(batch, rows):
    """``batch`` with the block columns of ``rows`` appended."""
    cols = list(zip(*rows)) if rows else [[] for _ in BLOCK_FIELDS]
    arrays = [pa.array(list(c), type=t) for c, t in zip(cols, _BLOCK_ARROW)]
    return pa.RecordBatch.from_arrays(list(batch.columns) + arrays,
                                      names=list(batch.schema.names) + [n for n, _ in BLOCK_FIELDS])


def block_batches(spec: WireSpec, payload_col: str = "payload"):
    """mapInArrow function: appends the block columns to every batch."""

    def run(batches):
        dec = _decoder("block", spec)
        for batch in batches:
            yield _with_blocks(batch, [dec.decode(p) for p in _column(batch, payload_col).to_pylist()])

    return run


def release_batches(releases: dict[str, WireSpec]):
    """mapInArrow function: as ``block_batches``, each row by the release that its schema_id names."""

    def run(batches):
        decoders = {name: _decoder("block", spec) for name, spec in releases.items()}
        unknown = (None,) * (len(BLOCK_FIELDS) - 1) + (UNKNOWN_SCHEMA,)
        for batch in batches:
            pairs = zip(_column(batch, "schema_id").to_pylist(), _column(batch, "payload").to_pylist())
            yield _with_blocks(batch, [decoders[name].decode(payload) if name in decoders else unknown
                                       for name, payload in pairs])

    return run


def envelope_batches(spec: WireSpec, keep, format_col: str = "format", frame_col: str = "frame"):
    """mapInArrow function: unwraps the protobuf frames of each batch.

    Rows whose format is ``proto`` get proto_topic, proto_version, proto_payload
    and proto_error; other rows get NULLs and keep their frame for the JSON path.
    """

    def run(batches):
        dec = _decoder("envelope", spec)
        types = [pa.string(), pa.int64(), pa.binary(), pa.string()]
        empty = (None, None, None, None)
        for batch in batches:
            formats = _column(batch, format_col).to_pylist()
            frames = _column(batch, frame_col).to_pylist()
            rows = [dec.decode(f) if fmt == "proto" else empty for fmt, f in zip(formats, frames)]
            cols = list(zip(*rows)) if rows else [[] for _ in ENVELOPE_FIELDS]
            arrays = [pa.array(list(c), type=t) for c, t in zip(cols, types)]
            json_frames = pa.array([f if fmt != "proto" else None for fmt, f in zip(formats, frames)],
                                   type=pa.binary())
            kept = [_column(batch, k) for k in keep]
            yield pa.RecordBatch.from_arrays(
                kept + [json_frames] + arrays,
                names=list(keep) + [frame_col] + ["proto_" + n for n, _ in ENVELOPE_FIELDS])

    return run
