"""Wire description of the messages the feed reads.

A node exports protobuf messages whose schemas live outside this library.  A
``WireSpec`` carries everything the decoders need to know about them: a
serialized ``FileDescriptorSet``, the names of the envelope and block messages,
the field-number paths to the fields the feed reads, the block topic, and the
registry of header layouts (one per header type).

The registry normally comes from the ``header_layouts`` table, so registering a
new header version is a row insert, not a code change.  ``default_descriptor_set``
builds the descriptor of the documented layout; users with other schemas pass
their own descriptor bytes.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from google.protobuf import descriptor_pb2

# Topic of the messages that carry a saved block.
BLOCK_TOPIC = "SaveBlock"

# First line of every feed: protocol version and the type URL of the block message.
INIT_LINE = "FIRE INIT 1.0 type.googleapis.com/proto.OutportBlock"

# Prefix of every block line.
BLOCK_PREFIX = "FIRE BLOCK"

# Error codes, in the order the checks are applied.
BAD_PAYLOAD = "bad_payload"
MISSING_BLOCK_DATA = "missing_block_data"
UNKNOWN_HEADER_TYPE = "unknown_header_type"
BAD_HEADER = "bad_header"
BAD_ENVELOPE = "bad_envelope"
UNKNOWN_SCHEMA = "unknown_schema"
ERROR_ORDER = (BAD_PAYLOAD, MISSING_BLOCK_DATA, UNKNOWN_HEADER_TYPE, BAD_HEADER)

FRAME_FORMATS = ("json", "proto")


@dataclass(frozen=True)
class HeaderLayout:
    """Where one header type keeps nonce, previous hash and timestamp."""

    header_type: str
    message_name: str
    nonce_path: tuple[int, ...]
    prev_hash_path: tuple[int, ...]
    timestamp_path: tuple[int, ...]


@dataclass(frozen=True)
class WireSpec:
    descriptor_set: bytes
    package: str
    # Empty where messages arrive without an envelope.
    envelope_message: str = "Envelope"
    block_message: str = "Block"
    # Paths are field numbers, outermost first.
    envelope_payload_path: tuple[int, ...] = (1,)
    envelope_topic_path: tuple[int, ...] = (2,)
    envelope_version_path: tuple[int, ...] = (3,)
    block_data_path: tuple[int, ...] = (1,)
    final_nonce_path: tuple[int, ...] = (2,)
    # Inside the block data message.
    header_bytes_path: tuple[int, ...] = (1,)
    header_type_path: tuple[int, ...] = (2,)
    header_hash_path: tuple[int, ...] = (3,)
    block_topic: str = BLOCK_TOPIC
    layouts: tuple[HeaderLayout, ...] = field(default_factory=tuple)

    def full_name(self, message: str) -> str:
        return f"{self.package}.{message}" if self.package else message

    def with_layouts(self, layouts) -> "WireSpec":
        spec = replace(self, layouts=tuple(layouts))
        spec.validate()
        return spec

    @property
    def header_types(self) -> list[str]:
        return [layout.header_type for layout in self.layouts]

    def validate(self) -> None:
        """Fail on the driver, before any data is read, if the spec is unusable."""
        if not self.block_topic:
            raise ValueError("the block topic must not be empty")
        seen = set()
        pool = _pool_from(self.descriptor_set)
        for message in filter(None, (self.envelope_message, self.block_message)):
            pool.FindMessageTypeByName(self.full_name(message))
        for layout in self.layouts:
            if layout.header_type in seen:
                raise ValueError(f"header type {layout.header_type!r} registered twice")
            seen.add(layout.header_type)
            desc = pool.FindMessageTypeByName(self.full_name(layout.message_name))
            for path in (layout.nonce_path, layout.prev_hash_path, layout.timestamp_path):
                _check_path(desc, path)
        block = pool.FindMessageTypeByName(self.full_name(self.block_message))
        data = _check_path(block, self.block_data_path)
        _check_path(block, self.final_nonce_path)
        for path in (self.header_bytes_path, self.header_type_path, self.header_hash_path):
            _check_path(data.message_type, path)


def _pool_from(descriptor_set: bytes):
    from google.protobuf import descriptor_pool

    pool = descriptor_pool.DescriptorPool()
    files = descriptor_pb2.FileDescriptorSet.FromString(descriptor_set)
    for proto in files.file:
        pool.Add(proto)
    return pool


def _check_path(desc, path):
    if not path:
        raise ValueError("a field path must not be empty")
    fd = None
    for i, number in enumerate(path):
        if desc is None:
            raise ValueError(f"path {list(path)} steps into a scalar field")
        fd = desc.fields_by_number.get(number)
        if fd is None:
            raise ValueError(f"message {desc.full_name} has no field {number} (path {list(path)})")
        desc = fd.message_type if i < len(path) - 1 else None
    return fd


def default_descriptor_set(package: str = "chainwire") -> bytes:
    """Descriptor of the documented wire layout (proto3).

    Envelope: 1 payload bytes, 2 topic string, 3 version uint32.
    Block: 1 block_data BlockData, 2 highest_final_nonce uint64.
    BlockData: 1 header_bytes bytes, 2 header_type string, 3 header_hash bytes.
    HeaderV1: 1 nonce uint64, 2 prev_hash bytes, 3 timestamp uint64.
    HeaderV2: 1 header HeaderV1.
    HeaderMeta: 1 nonce uint64, 4 timestamp uint64, 5 prev_hash bytes.
    """
    T = descriptor_pb2.FieldDescriptorProto
    f = descriptor_pb2.FileDescriptorProto(name=f"{package}.proto", package=package, syntax="proto3")

    def message(name, fields):
        m = f.message_type.add(name=name)
        for fname, number, ftype, type_name in fields:
            fd = m.field.add(name=fname, number=number, type=ftype, label=T.LABEL_OPTIONAL)
            if type_name:
                fd.type_name = f".{package}.{type_name}"

    message("Envelope", [("payload", 1, T.TYPE_BYTES, None), ("topic", 2, T.TYPE_STRING, None),
                         ("version", 3, T.TYPE_UINT32, None)])
    message("Block", [("block_data", 1, T.TYPE_MESSAGE, "BlockData"),
                      ("highest_final_nonce", 2, T.TYPE_UINT64, None)])
    message("BlockData", [("header_bytes", 1, T.TYPE_BYTES, None), ("header_type", 2, T.TYPE_STRING, None),
                          ("header_hash", 3, T.TYPE_BYTES, None)])
    message("HeaderV1", [("nonce", 1, T.TYPE_UINT64, None), ("prev_hash", 2, T.TYPE_BYTES, None),
                         ("timestamp", 3, T.TYPE_UINT64, None)])
    message("HeaderV2", [("header", 1, T.TYPE_MESSAGE, "HeaderV1")])
    message("HeaderMeta", [("nonce", 1, T.TYPE_UINT64, None), ("timestamp", 4, T.TYPE_UINT64, None),
                           ("prev_hash", 5, T.TYPE_BYTES, None)])
    return descriptor_pb2.FileDescriptorSet(file=[f]).SerializeToString()


def default_spec(layouts=()) -> WireSpec:
    spec = WireSpec(descriptor_set=default_descriptor_set(), package="chainwire", layouts=tuple(layouts))
    spec.validate()
    return spec


def layouts_from_rows(rows) -> list[HeaderLayout]:
    return [
        HeaderLayout(r["header_type"], r["message_name"], tuple(r["nonce_path"]),
                     tuple(r["prev_hash_path"]), tuple(r["timestamp_path"]))
        for r in rows
    ]


def release_spec(row) -> WireSpec:
    """The spec of one node release from its ``wire_schemas`` row.

    The row's paths start at the block message; those of the tag, header and
    hash must pass through the block data message.
    """
    data = tuple(row["block_data_path"])
    inside = {}
    for name, column in (("header_type_path", "header_type_path"), ("header_bytes_path", "header_bytes_path"),
                         ("header_hash_path", "block_hash_path")):
        path = tuple(row[column])
        if path[:len(data)] != data:
            raise ValueError(f"{row['schema_id']}: {column} {list(path)} lies outside the block data message")
        inside[name] = path[len(data):]
    spec = WireSpec(descriptor_set=bytes(row["descriptor_set"]), package="", envelope_message="",
                    block_message=row["block_message"], block_data_path=data,
                    final_nonce_path=tuple(row["final_num_path"]), block_topic=row["block_topic"], **inside)
    return spec.with_layouts(layouts_from_rows(row["header_types"]))
