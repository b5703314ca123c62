"""Convert trace messages between nested dicts and protobuf or JSON, without the protobuf library."""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Iterator

# OTLP message schemas: field number -> (name, type, is_repeated).
FIELDS = {
    "traces": {1: ("resource_spans", "entry", True)},
    "entry": {1: ("resource", "resource", False), 2: ("scope_spans", "part", True)},
    "resource": {1: ("attributes", "pair", True)},
    "part": {1: ("scope", "scope", False), 2: ("spans", "span", True)},
    "scope": {1: ("name", "text", False)},
    "span": {
        1: ("trace_id", "hex", False),
        2: ("span_id", "hex", False),
        4: ("parent_span_id", "hex", False),
        5: ("name", "text", False),
        6: ("kind", "int", False),
        7: ("start_time_unix_nano", "fixed", False),
        8: ("end_time_unix_nano", "fixed", False),
        9: ("attributes", "pair", True),
        13: ("links", "link", True),
        15: ("status", "status", False),
    },
    "link": {1: ("trace_id", "hex", False), 2: ("span_id", "hex", False)},
    "status": {3: ("code", "int", False)},
    "pair": {1: ("key", "text", False), 2: ("value", "value", False)},
    "value": {
        1: ("string_value", "text", False),
        2: ("bool_value", "int", False),
        3: ("int_value", "int", False),
        4: ("double_value", "double", False),
    },
}
_STRUCT_FORMATS = {"fixed": "<q", "double": "<d"}
_WIRE_TYPES = {"int": 0, "fixed": 1, "double": 1}


def encode_varint(value: int) -> bytes:
    value %= 2**64
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + encode_varint(value >> 7)
    )


def encode_length_delimited(field_number: int, content: bytes) -> bytes:
    return encode_varint(field_number << 3 | 2) + encode_varint(len(content)) + content


def to_protobuf(message: dict, kind: str = "traces") -> bytes:
    """Encode a message as protobuf in dict order. Unrecognized keys become an unknown field."""
    fields_by_name = {
        name: (field_number, field_type)
        for field_number, (name, field_type, _) in FIELDS[kind].items()
    }
    return b"".join(
        _encode_field(*fields_by_name.get(name, (99, "text")), item)
        for name, value in message.items()
        for item in (value if isinstance(value, list) else [value])
        if item is not None
    )


def from_protobuf(data: bytes, kind: str = "traces") -> dict:
    """Decode a protobuf message. Raise ``ValueError`` unless all of ``data`` is valid."""
    message = {}
    for field_number, wire_type, raw in _iter_raw_fields(data):
        name, field_type, is_repeated = FIELDS[kind].get(
            field_number, (None, None, False)
        )
        if name and wire_type == _WIRE_TYPES.get(field_type, 2):
            value = _decode_field(field_type, raw)
            if is_repeated:
                message.setdefault(name, []).append(value)
            else:
                message[name] = value
    return message


def to_json(
    message: dict, quote_integers: bool = True, indent: int | None = None
) -> str:
    def convert(value: object, name: str = "") -> object:
        if isinstance(value, dict):
            return {
                _to_camel_case(key): convert(item, key) for key, item in value.items()
            }
        if isinstance(value, list):
            return [convert(item) for item in value]
        is_int64 = value is not None and name.endswith(("_nano", "int_value"))
        return str(value) if is_int64 and quote_integers else value

    return json.dumps(convert(message), indent=indent, ensure_ascii=quote_integers)


def from_json(text: str) -> dict:
    """Parse an OTLP JSON message.

    Raise ``ValueError`` unless ``text`` is a single object whose repeated fields are lists of objects.
    """

    def validate_and_normalize(fields: dict) -> dict:
        for name in ("resourceSpans", "scopeSpans", "spans", "attributes"):
            items = [] if fields.get(name) is None else fields[name]
            if not isinstance(items, list) or not all(
                isinstance(i, dict | None) for i in items
            ):
                raise ValueError(f"{name} is not a list of objects")
        return {
            re.sub("([A-Z])", r"_\1", name).lower(): value
            for name, value in fields.items()
        }

    message = json.loads(text, object_hook=validate_and_normalize)
    if not isinstance(message, dict):
        raise ValueError("not an object")
    return message


def _to_camel_case(name: str) -> str:
    return re.sub("_(.)", lambda match: match[1].upper(), name)


def _encode_field(field_number: int, field_type: str, value) -> bytes:
    if field_type == "int":
        return encode_varint(field_number << 3) + encode_varint(int(value))
    if field_type in _STRUCT_FORMATS:
        return encode_varint(field_number << 3 | 1) + struct.pack(
            _STRUCT_FORMATS[field_type], value
        )
    if field_type in FIELDS:
        return encode_length_delimited(field_number, to_protobuf(value, field_type))
    return encode_length_delimited(
        field_number, bytes.fromhex(value) if field_type == "hex" else value.encode()
    )


def _decode_field(field_type: str, raw):
    if field_type == "int":
        return raw - 2**64 if raw >= 2**63 else raw
    if field_type in _STRUCT_FORMATS:
        return struct.unpack(_STRUCT_FORMATS[field_type], raw)[0]
    if field_type in FIELDS:
        return from_protobuf(raw, field_type)
    return raw.hex() if field_type == "hex" else raw.decode()


def _iter_raw_fields(data: bytes) -> Iterator[tuple[int, int, int | bytes]]:
    offset = 0
    while offset < len(data):
        tag, offset = _read_varint(data, offset)
        field_number, wire_type = divmod(tag, 8)
        if not field_number or wire_type not in (0, 1, 2, 5):
            raise ValueError("bad tag")
        if wire_type == 0:
            value, offset = _read_varint(data, offset)
        else:
            size, offset = (
                _read_varint(data, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            value = data[offset : offset + size]
            offset = offset + size
        if offset > len(data):
            raise ValueError("cut off")
        yield field_number, wire_type, value


def _read_varint(data: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for index, byte in enumerate(data[offset : offset + 10]):
        value |= (byte & 127) << 7 * index
        if byte < 128:
            return value, offset + index + 1
    raise ValueError("unfinished number")
