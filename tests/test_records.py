"""Tests for parsing group values and measures from JSON records. Malformed inputs are synthetic."""

from __future__ import annotations

import pytest

from tests.support.builders import at_ns, record
from tests.support.odd_tables import INVALID_JSON_TEXTS
from tests.support.tables import make_dataframe, to_tuples
from tracetally import GroupField, Intake, Measure, RollupSpec
from tracetally.sources.records import RecordReader, read_records

COUNT_SPEC = RollupSpec(
    5, Measure("total", "$.count"), (GroupField("service", "$.service"),)
)
# Each case is (JSON value, expected group value, expected measure).
PARSING_CASES = [
    ("200", "200", 200),
    ('"200"', "200", 200),
    ('"+2"', "+2", 2),
    ('"0042"', "0042", 42),
    ("-9223372036854775808", "-9223372036854775808", -(2**63)),
    ("9007199254740993", "9007199254740993", 2**53 + 1),
    ("9223372036854775808", "9223372036854775808", None),
    ("1" * 45, "1" * 45, None),
    ('" 5 "', " 5 ", None),
    ('"5\\n"', "5\n", None),
    ('"2.5"', "2.5", None),
    ('"null"', "null", None),
    ('"[1]"', "[1]", None),
    ("true", "true", None),
    *((text, None, None) for text in ("2.5", "2.0", "1e2", "null", "[1]", "{}")),
]


@pytest.mark.parametrize(
    ("path", "body"), [("$.v", '{"v":%s}'), ("$.a[1]", '{"a":[0,%s]}')]
)
def test_parses_each_json_type_as_group_value_and_measure(spark, path, body):
    spec = RollupSpec(5, Measure("number", path), (GroupField("text", path),))
    records_df = make_dataframe(
        spark, "span_records", [{"body": body % text} for text, *_ in PARSING_CASES]
    )
    reader = RecordReader([spec])
    actual = to_tuples(reader.extract(records_df).select(*reader.columns(spec)))
    assert actual == [case[1:] for case in PARSING_CASES]


def test_record_must_be_single_complete_json_object(spark):
    malformed_texts = [
        '{}],"items":[{}',
        '{},{"end":true}]}',
        '{"a":NaN}',
        '{"a":01}',
        '{"a":"\t"}',
    ]
    valid_texts = [
        "{}",
        ' \n{"service": {"deep": [1, {}]}}\r\n',
        '{"x":"%s"}' % ("y" * 2_000_000),
    ]
    texts = [*INVALID_JSON_TEXTS, *malformed_texts, *valid_texts]
    records_df = make_dataframe(
        spark, "span_records", [{"body": text} for text in texts]
    )
    actual = to_tuples(
        RecordReader([COUNT_SPEC]).extract(records_df).select("is_object")
    )
    assert actual == [(text in valid_texts,) for text in texts]


def test_rejected_records_are_quarantined_unchanged_with_a_reason(spark, folder):
    invalid_by_reason = {
        "not_json": {**record(0), "body": "{"},
        "no_time": {**record(0), "event_ms": None},
        "bad_time": {**record(0), "event_ms": at_ns(0)},
        "bad_group": record(0, service=None),
        "bad_measure": record(0, count=2.5),
    }
    records_df = make_dataframe(
        spark, "span_records", [record(0), *invalid_by_reason.values()]
    )
    ingestor = Intake(read_records(records_df, COUNT_SPEC), folder / "intake")
    assert to_tuples(ingestor.write().select("service", "total")) == [("api", 2)]
    quarantined_rows = ingestor.quarantined().toArrow().to_pylist()
    assert {row.pop("reason"): row for row in quarantined_rows} == invalid_by_reason


def test_strict_ingestion_fails_only_on_rejected_records(spark, folder):
    def ingest(name: str, *rows: dict) -> int:
        parsed_df = read_records(
            make_dataframe(spark, "span_records", rows), COUNT_SPEC
        )
        return Intake(parsed_df, folder / name, strict=True).write().count()

    assert ingest("good", record(0), record(1)) == 2
    with pytest.raises(Exception, match="strict mode refuses its input: bad_measure"):
        ingest("bad", record(0), record(1, count="n/a"))
