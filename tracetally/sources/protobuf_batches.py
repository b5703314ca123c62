"""Decoding of protobuf payloads into nested Arrow columns, run in Python workers.

This module has no imports from the rest of the library and is pickled by value, so
executors need only ``protobuf`` and ``pyarrow``.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from functools import lru_cache
from operator import attrgetter

import pyarrow as pa

# Field names, numbers and types of the OTLP v1 trace messages. An asterisk marks a repeated field.
# A process sends the same resource in every message, so it is kept as bytes and parsed once.
OTLP_MESSAGES = {
    "TracesData": {"resource_spans": (1, "ResourceSpans*")},
    "ResourceSpans": {"resource": (1, "bytes*"), "scope_spans": (2, "ScopeSpans*")},
    "Resource": {"attributes": (1, "KeyValue*")},
    "ScopeSpans": {"scope": (1, "InstrumentationScope"), "spans": (2, "Span*")},
    "InstrumentationScope": {"name": (1, "string")},
    "Span": {
        "trace_id": (1, "bytes"),
        "span_id": (2, "bytes"),
        "parent_span_id": (4, "bytes"),
        "name": (5, "string"),
        "kind": (6, "int32"),
        "start_time_unix_nano": (7, "sfixed64"),
        "end_time_unix_nano": (8, "sfixed64"),
        "attributes": (9, "KeyValue*"),
        "links": (13, "Link*"),
        "status": (15, "Status"),
    },
    "Link": {
        "trace_id": (1, "bytes"),
        "span_id": (2, "bytes"),
        "attributes": (4, "KeyValue*"),
    },
    "Status": {"code": (3, "int32")},
    "KeyValue": {"key": (1, "string"), "value": (2, "AnyValue")},
    "AnyValue": {
        "string_value": (1, "string"),
        "bool_value": (2, "bool"),
        "int_value": (3, "int64"),
        "double_value": (4, "double"),
        "array_value": (5, "ArrayValue"),
        "kvlist_value": (6, "KeyValueList"),
        "bytes_value": (7, "bytes"),
    },
    "ArrayValue": {"values": (1, "AnyValue*")},
    "KeyValueList": {"values": (1, "KeyValue*")},
}
# Convert messages in chunks to bound the memory used by Python objects.
MESSAGES_PER_CHUNK = 512
RESOURCE_CACHE_SIZE = 50_000


def decode_batches(
    batches: Iterator[pa.RecordBatch], shape: pa.ListType | None, keys: Collection[str]
) -> Iterator[pa.RecordBatch]:
    """Decode the ``payload`` column, setting it to null wherever decoding succeeds.

    Unless ``shape`` is None, add a ``resource_spans`` column of that type, containing only the
    attributes whose key is in ``keys``.
    """
    try:
        from google.protobuf.message import DecodeError
    except ImportError as error:
        raise ImportError(
            "decoding protobuf topics needs the 'protobuf' package"
        ) from error
    classes = _build_message_classes()

    @lru_cache(RESOURCE_CACHE_SIZE)
    def parse_resource(*parts: bytes) -> tuple:
        return (
            _extract_attributes(
                classes["Resource"].FromString(b"".join(parts)).attributes, keys
            ),
        )

    def decode_payload(
        payload: bytes | None, builder: _ArrowColumnBuilder | None
    ) -> bytes | None:
        """Decode a message into ``builder``. Return the payload on failure, otherwise None."""
        try:
            entries = classes["TracesData"].FromString(payload or b"").resource_spans[:]
            resources, failed = [
                parse_resource(*entry.resource[:]) for entry in entries
            ], None
        except DecodeError:
            entries, resources, failed = [], [], payload
        if builder:
            builder.add(resources, entries)
        return failed

    for batch in batches:
        col_index = batch.schema.get_field_index("payload")
        for start in range(0, batch.num_rows, MESSAGES_PER_CHUNK):
            chunk = batch.slice(start, MESSAGES_PER_CHUNK)
            builder = None if shape is None else _ArrowColumnBuilder(shape, keys)
            failed = [
                decode_payload(payload, builder)
                for payload in chunk[col_index].to_pylist()
            ]
            chunk = chunk.set_column(
                col_index, "payload", pa.array(failed, chunk[col_index].type)
            )
            yield (
                chunk.append_column("resource_spans", builder.nested())
                if builder
                else chunk
            )


class _ArrowColumnBuilder:
    """Accumulates message fields in flat lists and builds a nested Arrow column from them.

    Values are copied out immediately, because protobuf slows down with many live objects.
    """

    def __init__(self, shape: pa.ListType, keys: Collection[str]):
        self._keys = keys
        self._entries_shape = shape
        self._scopes_shape = shape.value_type["scope_spans"].type
        self._spans_shape = self._scopes_shape.value_type["spans"].type
        self._wants_scope = "scope" in self._scopes_shape.value_type.names
        self._resources, self._scopes = [], []
        self._entry_ends = [0]
        self._scope_ends = [0]
        self._span_ends = [0]
        self._span_fields = {
            name: (attrgetter("status.code" if name == "status" else name), [])
            for name in self._spans_shape.value_type.names
        }

    def add(self, resources: Sequence[tuple], entries: Sequence) -> None:
        """Add one message's ``ResourceSpans`` entries and their corresponding resources."""
        spans, span_offset = [], self._span_ends[-1]
        for entry in entries:
            for scope in entry.scope_spans[:]:
                spans += scope.spans[:]
                self._span_ends.append(span_offset + len(spans))
                if self._wants_scope:
                    self._scopes.append((scope.scope.name,))
            self._scope_ends.append(len(self._span_ends) - 1)
        self._resources += resources
        self._entry_ends.append(len(self._resources))
        for getter, values in self._span_fields.values():
            values += map(getter, spans)

    def nested(self) -> pa.Array:
        """Build the ``resource_spans`` array for all messages added so far."""
        fields = {name: self._converted(name) for name in self._span_fields}
        spans = _build_list_array(self._spans_shape, self._span_ends, **fields)
        scopes = _build_list_array(
            self._scopes_shape, self._scope_ends, scope=self._scopes, spans=spans
        )
        return _build_list_array(
            self._entries_shape,
            self._entry_ends,
            resource=self._resources,
            scope_spans=scopes,
        )

    def _converted(self, name: str) -> list:
        _, values = self._span_fields[name]
        if name == "attributes":
            return [_extract_attributes(entries, self._keys) for entries in values]
        if name == "links":
            return [
                [(link.trace_id.hex(), link.span_id.hex()) for link in links]
                for links in values
            ]
        if name == "status":
            return [(code,) for code in values]
        return list(map(bytes.hex, values)) if name.endswith("_id") else values


def _build_message_classes() -> dict[str, type]:
    """Build the message classes at runtime, so that no generated code has to be installed."""
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

    proto = descriptor_pb2.FileDescriptorProto(name="otlp.proto", syntax="proto3")
    for message_name, fields in OTLP_MESSAGES.items():
        message = proto.message_type.add(name=message_name)
        for name, (number, declared_type) in fields.items():
            type_name = declared_type.rstrip("*")
            label = "LABEL_OPTIONAL" if type_name == declared_type else "LABEL_REPEATED"
            field = message.field.add(name=name, number=number, label=label)
            if type_name in OTLP_MESSAGES:
                field.type, field.type_name = field.TYPE_MESSAGE, f".{type_name}"
            else:
                field.type = field.Type.Value(f"TYPE_{type_name.upper()}")
        if message_name == "AnyValue":
            message.oneof_decl.add(name="value")
            for field in message.field:
                field.oneof_index = 0
    return message_factory.GetMessages([proto], descriptor_pool.DescriptorPool())


def _build_list_array(
    shape: pa.ListType, offsets: list[int], **fields: list | pa.Array
) -> pa.Array:
    """Build an Arrow list-of-structs array from list offsets and each field's flattened values."""
    columns = [pa.array(fields[field.name], field.type) for field in shape.value_type]
    structs = pa.StructArray.from_arrays(columns, fields=list(shape.value_type))
    return pa.ListArray.from_arrays(offsets, structs, shape)


def _extract_attributes(entries: Sequence, keys: Collection[str]) -> list[tuple]:
    return [
        (entry.key, {field.name: value for field, value in entry.value.ListFields()})
        for entry in entries[:]
        if entry.key in keys
    ]
