"""Tests for trace message decoding. The malformed payloads are synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.support.builders import at_ns, payload, make_topic_rows, trace_message
from tests.support.tables import make_dataframe, to_tuples
from tests.support.wire import encode_length_delimited, to_json, to_protobuf
from tracetally.jobs.ingest.decoding import dead_letters, build_span_table_ingestor
from tracetally.sources.messages import JSON, PROTOBUF, decode, extract_span_starts
from tracetally.sources.otlp import SPAN_FIELDS, Projection
from tracetally.sources.protobuf_batches import MESSAGES_PER_CHUNK

ENCODERS = {PROTOBUF: to_protobuf, JSON: to_json}


def starts(spark, *payloads: bytes) -> list[tuple]:
    messages_df = make_dataframe(
        spark, "otlp_messages", make_topic_rows(payloads)
    ).coalesce(1)
    return to_tuples(
        extract_span_starts(messages_df, PROTOBUF).select(
            "service", "start_ns", "rejected.reason"
        )
    )


def topic(spark, encoding: str, payloads: list):
    table_name = "otlp_messages" if encoding == PROTOBUF else "otlp_json_messages"
    return make_dataframe(spark, table_name, make_topic_rows(payloads))


def entry(*fields: bytes, span: bytes = b"") -> bytes:
    """Encode a message with one resource entry containing the given fields and a single span."""
    return encode_length_delimited(
        1,
        b"".join(fields) + encode_length_delimited(2, encode_length_delimited(2, span)),
    )


def resource(key: str, *values: dict) -> bytes:
    encoded_value = encode_length_delimited(
        2, b"".join(to_protobuf(value, "value") for value in values)
    )
    return encode_length_delimited(
        1,
        encode_length_delimited(
            1, encode_length_delimited(1, key.encode()) + encoded_value
        ),
    )


@pytest.mark.parametrize("encoding", ENCODERS)
def test_round_trip_preserves_all_fields(spark, encoding):
    values_by_type = {
        "string_value": 'é"',
        "int_value": -(2**63),
        "bool_value": False,
        "double_value": 0.1,
    }
    null_values = dict.fromkeys(values_by_type)
    attributes = [
        {"key": value_type, "value": null_values | {value_type: value}}
        for value_type, value in values_by_type.items()
    ]
    span_values = [
        "0a1b",
        "ff",
        "00",
        "GET /",
        3,
        2**63 - 1,
        -1,
        attributes,
        {"code": 2},
    ]
    scopes = [
        {"scope": {"name": "auto"}, "spans": [dict(zip(SPAN_FIELDS, span_values))]}
    ]
    resource_spans = [{"resource": {"attributes": attributes}, "scope_spans": scopes}]
    messages_df = topic(
        spark, encoding, [ENCODERS[encoding]({"resource_spans": resource_spans})]
    )
    decoded_df = decode(
        messages_df,
        encoding,
        Projection(tuple(SPAN_FIELDS), tuple(values_by_type), True),
    )
    assert to_tuples(decoded_df.select("resource_spans", "rejected")) == [
        (resource_spans, None)
    ]


def test_duplicate_fields_follow_protobuf_merge_rules(spark):
    service_resource = resource("service.name", {"string_value": "api"})
    duplicate_starts = b"".join(
        to_protobuf({"start_time_unix_nano": n}, "span") for n in (1, 2)
    )
    assert starts(
        spark,
        entry(service_resource, span=duplicate_starts),
        entry(service_resource, resource("host.name", {"string_value": "h"})),
        entry(resource("service.name", {"string_value": "api"}, {"int_value": 1})),
    ) == [("api", 2, None), ("api", 0, None), ("", 0, None)]


def test_corrupt_field_outside_projection_rejects_entire_message(spark):
    bad_name = encode_length_delimited(5, b"\xff")
    bad_attribute = encode_length_delimited(9, b"\x0a\x05ab")
    corrupt_entries = [
        entry(span=bad_name),
        entry(span=bad_attribute),
        entry(encode_length_delimited(1, b"\x0a")),
    ]
    actual = starts(spark, *(payload("api", 1) + suffix for suffix in corrupt_entries))
    assert [reason for *_, reason in actual] == ["undecodable"] * 3


def test_messages_stay_aligned_across_chunks_with_corrupt_and_large_payloads(spark):
    indices = range(2 * MESSAGES_PER_CHUNK + 1)
    payloads = [payload(str(n), n) if n % 7 else b"\xff" for n in indices]
    actual = starts(spark, *payloads, payload("huge", *range(20_000)))
    valid_rows = [row[:2] for row in actual if row[2] is None]
    assert valid_rows[:-20_000] == [(str(n), at_ns(n)) for n in indices if n % 7]
    assert valid_rows[-20_000:] == [("huge", at_ns(n)) for n in range(20_000)]


@pytest.mark.parametrize("encoding", ENCODERS)
def test_ingestion_partitions_spans_by_day_and_quarantines_invalid_messages(
    spark, folder, encoding
):
    valid_payload = ENCODERS[encoding](trace_message("api", 0, 86_400))
    messages_df = topic(spark, encoding, [valid_payload, valid_payload[:-1], None])
    ingestor = build_span_table_ingestor(messages_df, encoding, folder / "lenient")
    assert ingestor.write().count() == 2
    partitions = sorted(
        path.name for path in Path(ingestor.folder.path).glob("outcome=accepted/*")
    )
    assert partitions == ["day=2025-03-12", "day=2025-03-13"]
    quarantined_df = ingestor.quarantined().select("message_id", "payload", "reason")
    assert sorted(to_tuples(quarantined_df)) == [
        (1, valid_payload[:-1], "undecodable"),
        (2, None, "null"),
    ]
    with pytest.raises(Exception, match="strict mode"):
        build_span_table_ingestor(
            messages_df, encoding, folder / "strict", strict=True
        ).write()


def test_decodes_json_from_binary_payloads(spark):
    messages_df = make_dataframe(
        spark,
        "otlp_messages",
        make_topic_rows([to_json(trace_message("é", 1)).encode()]),
    )
    assert to_tuples(extract_span_starts(messages_df, JSON)) == [("é", at_ns(1), None)]


def test_rejects_unknown_encoding(spark):
    with pytest.raises(ValueError, match="encoding"):
        decode(topic(spark, PROTOBUF, []), "avro")


def test_json_type_mismatches_are_quarantined_regardless_of_projection(spark):
    def make_message(
        value: str = '"stringValue":"api"', span: str = '"startTimeUnixNano":"7"'
    ) -> str:
        attribute = '{"key":"service.name","value":{%s}}' % value
        entry_template = (
            '"resource":{"attributes":[%s]},"scopeSpans":[{"spans":[{%s}]}]'
        )
        return '{"resourceSpans":[{%s}]}' % (entry_template % (attribute, span))

    bad_values = [
        '"stringValue":123',
        '"stringValue":{"x":1}',
        '"intValue":2.0',
        '"boolValue":"true"',
    ]
    bad_timestamps = [
        "1741791600000000000.6",
        '"1,741,791,600"',
        f'"{2**64 - 1}"',
        "1e3",
        '" 7"',
        "true",
    ]
    bad_fields = [
        '"traceId":[1,2]',
        '"name":5',
        *(f'"startTimeUnixNano":{ts}' for ts in bad_timestamps),
    ]
    invalid_payloads = [
        *map(make_message, [*bad_values, '"doubleValue":true']),
        *(make_message(span=field) for field in bad_fields),
    ]
    valid_payloads = [
        make_message(),
        make_message(
            '"stringValue":null,"doubleValue":1', f'"startTimeUnixNano":{2**63 - 1}'
        ),
        make_message(
            '"doubleValue":"NaN"', '"startTimeUnixNano":null,"later":{"name":5}'
        ),
    ]
    messages_df = topic(spark, JSON, [*valid_payloads, *invalid_payloads])
    actual = to_tuples(
        extract_span_starts(messages_df, JSON).select(
            "service", "start_ns", "rejected.reason"
        )
    )
    assert actual[:3] == [("api", 7, None), ("", 2**63 - 1, None), ("", 0, None)]
    assert [reason for *_, reason in actual[3:]] == ["undecodable"] * len(
        invalid_payloads
    )
    assert [
        row.payload.decode() for row in dead_letters({JSON: messages_df}).collect()
    ] == invalid_payloads
