"""Tests for extracting configured paths from decoded spans, using synthetic data."""

from __future__ import annotations

import pytest

from tests.support.builders import make_topic_rows
from tests.support.tables import make_dataframe, to_tuples
from tests.support.wire import to_json, to_protobuf
from tracetally import ConfigError, GroupField, Measure, RollupSpec, span_rate_config
from tracetally.sources.messages import JSON, PROTOBUF
from tracetally.sources.otlp import START_TIME_PROJECTION
from tracetally.sources.span_records import SpanRecordReader

ENCODERS = {PROTOBUF: to_protobuf, JSON: lambda message: to_json(message).encode()}


def attributes(key: str, *values: dict) -> dict:
    return {"attributes": [{"key": key, "value": value} for value in values]}


def read(
    spark, encoding: str, spans: list[dict], group_paths: list[str], measure_path: str
) -> list[tuple]:
    resource = attributes("host.name", {"string_value": "h1"})
    message = {
        "resource_spans": [{"resource": resource, "scope_spans": [{"spans": spans}]}]
    }
    messages = make_dataframe(
        spark, "otlp_messages", make_topic_rows([ENCODERS[encoding](message)])
    )
    fields = tuple(GroupField(f"group_{n}", path) for n, path in enumerate(group_paths))
    reader = SpanRecordReader(RollupSpec(5, Measure("amount", measure_path), fields))
    return to_tuples(
        reader.of_messages(messages, encoding).drop("start_ns", "rejected")
    )


@pytest.mark.parametrize("encoding", ENCODERS)
def test_reads_set_and_unset_fields_and_resource_attributes(spark, encoding):
    times = {"start_time_unix_nano": 10, "end_time_unix_nano": 17}
    spans = [
        {"name": "GET /", "kind": 2, "status": {"code": 2}, **times},
        {**times, "end_time_unix_nano": 9},
        {"end_time_unix_nano": 9},
    ]
    group_paths = [
        "$.operation",
        "$.kind",
        "$.status_code",
        "$.resource['host.name']",
        "$.resource.x",
    ]
    default_row = ("", "0", "0", "h1", "_unknown", None)
    actual = read(spark, encoding, spans, group_paths, "$.duration_ns")
    assert actual == [
        ("GET /", "2", "2", "h1", "_unknown", 7),
        default_row,
        default_row,
    ]


@pytest.mark.parametrize("encoding", ENCODERS)
def test_reads_each_span_attribute_type_as_group_and_measure(spark, encoding):
    cases = [
        ([{"int_value": -3}], "-3", -3),
        ([{"int_value": 0}], "0", 0),
        ([{"string_value": "+42"}], "+42", 42),
        ([{"string_value": " 5"}], " 5", None),
        ([{"string_value": ""}], "", None),
        ([{"bool_value": False}], "false", None),
        ([{"int_value": 1}, {"double_value": 2.0}], "_unknown", None),
        ([], "_unknown", None),
    ]
    spans = [attributes("a.b", *values) for values, *_ in cases]
    path = "$.attributes['a.b']"
    assert read(spark, encoding, spans, [path], path) == [case[1:] for case in cases]


def test_span_rate_decodes_only_start_times(spark):
    assert (
        SpanRecordReader(span_rate_config().rollup).projection == START_TIME_PROJECTION
    )


@pytest.mark.parametrize(
    "path", ["$.attributes", "$.attributes[0]", "$.resource.a", "$.operation"]
)
def test_rejects_non_integer_measure_path(spark, path):
    with pytest.raises(ConfigError, match="a span's record"):
        SpanRecordReader(RollupSpec(5, Measure("amount", path)))
