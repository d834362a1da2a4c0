"""Unwrap raw websocket frames into messages (payload, topic, version).

Each observer stream declares its frame format.  ``json`` frames are parsed in
the JVM with ``from_json`` (escapes such as ``\\u0042`` are resolved, extra keys
ignored) and the base64 payload is decoded strictly, whatever its size.
``proto`` frames are ``Envelope`` messages, decoded in the same single
``mapInArrow`` pass that lets JSON frames through untouched, so the frames are
scanned once.  A frame that cannot be read keeps its row with
``error = 'bad_envelope'`` and NULL topic, version and payload.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from chainfeed.operators.wire import ENVELOPE_FIELDS, envelope_batches
from chainfeed.spec import BAD_ENVELOPE, FRAME_FORMATS, WireSpec

_JSON_SCHEMA = "frames array<struct<payload: string, topic: string, version: bigint>>, _corrupt string"


class UnknownFrameFormat(ValueError):
    pass


def check_formats(observers: DataFrame, max_rows: int = 1_000_000) -> None:
    """Refuse, before any frame is read, a registered format other than json or proto."""
    bad = (observers.where(~F.coalesce(F.col("frame_format").isin(*FRAME_FORMATS), F.lit(False)))
           .select("source_id", "frame_format").limit(20).collect())
    if bad:
        raise UnknownFrameFormat(
            "frame formats must be one of " + ", ".join(FRAME_FORMATS) + "; found "
            + ", ".join(f"{r['source_id']}={r['frame_format']!r}" for r in bad))


def _json_columns():
    """The parsed frame, whether it is unreadable, and its payload.

    Spark ignores what follows a complete value, so text after the object, or a
    second object, would pass.  The frame is therefore parsed as the only element
    of a list in an object that ends with a mark.  The mark's name is drawn anew
    for each plan: no frame can close the list early and write the mark itself.
    """
    frame = F.col("frame").cast("string")
    text = F.regexp_replace(frame, r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    mark = uuid.uuid4().hex
    wrapped = F.concat(F.lit('{"frames":['), text, F.lit(f'],"{mark}":true}}'))
    parsed = F.from_json(
        wrapped, _JSON_SCHEMA,
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false",
         "allowNonNumericNumbers": "false", "maxStringLen": str(2**31 - 1)})
    whole = F.json_object_keys(wrapped) == F.array(F.lit("frames"), F.lit(mark))
    encoded = F.col("_j.frames")[0]["payload"]
    strict = (F.length(encoded) % 4 == 0) & encoded.rlike(r"\A[A-Za-z0-9+/]*={0,2}\z")
    payload = F.when(strict, F.try_to_binary(encoded, F.lit("base64")))
    bad = (
        F.col("frame").isNull()
        | ~F.is_valid_utf8(frame)
        | ~text.startswith("{")
        | ~text.endswith("}")
        | F.col("_j").isNull()
        | F.col("_j._corrupt").isNotNull()
        | ~F.coalesce(whole, F.lit(False))
        | (F.size("_j.frames") != 1)
        | (encoded.isNotNull() & payload.isNull())
    )
    return parsed, bad, payload


def decode_envelopes(frames: DataFrame, formats: DataFrame, spec: WireSpec, keep=("source_id", "seq")) -> DataFrame:
    """One row per frame: the ``keep`` columns, format, topic, version, payload, error.

    ``formats`` maps source_id to frame_format (one row per source); frames of
    unregistered sources have no format and are unreadable.
    """
    spec.validate()
    keep = list(keep)
    with_format = frames.select(*keep, "frame").join(
        formats.select("source_id", F.col("frame_format").alias("format")), "source_id", "left")
    cols = [*keep, "format", "frame"]
    with_format = with_format.select(*cols)
    out_fields = [with_format.schema[c] for c in keep + ["format"]] + [StructField("frame", _parse_datatype_string("binary"))]
    out_fields += [StructField("proto_" + n, _parse_datatype_string(t)) for n, t in ENVELOPE_FIELDS]
    unwrapped = with_format.mapInArrow(envelope_batches(spec, keep + ["format"]), StructType(out_fields))
    parsed, json_bad, json_payload = _json_columns()
    unwrapped = unwrapped.withColumn("_j", parsed)
    is_json = F.col("format") == F.lit("json")
    is_proto = F.col("format") == F.lit("proto")
    bad = F.when(is_json, json_bad).when(is_proto, F.col("proto_error").isNotNull()).otherwise(F.lit(True))
    return unwrapped.select(
        *keep,
        "format",
        F.when(bad, None).when(is_json, F.col("_j.frames")[0]["topic"]).otherwise(F.col("proto_topic")).alias("topic"),
        F.when(bad, None).when(is_json, F.coalesce(F.col("_j.frames")[0]["version"], F.lit(0)))
        .otherwise(F.col("proto_version")).cast("bigint").alias("version"),
        F.when(bad, None).when(is_json, json_payload).otherwise(F.col("proto_payload")).alias("payload"),
        F.when(bad, F.lit(BAD_ENVELOPE)).alias("error"),
    )
