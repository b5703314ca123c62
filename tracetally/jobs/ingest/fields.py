"""Preview the fields that rollups would extract from JSON span records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracetally.plans.rollup_spec import GroupField, Measure, RollupSpec
from tracetally.sinks.intake import Intake
from tracetally.sources.records import RecordReader
from tracetally.sources.rejection import build_rejected_column
from tracetally.sources.tables import read_table
from tracetally.storage import resolve_job_folder

_SERVICE = GroupField("service", "$.service")
_BYTES = Measure("bytes", "$.http.bytes")
REQUIRED_FIELDS = RollupSpec(60, _BYTES, (_SERVICE,))
OUTPUT_FIELDS = RollupSpec(
    60,
    _BYTES,
    (
        _SERVICE,
        GroupField("status", "$.http.status"),
        GroupField("cached", "$.http.cached"),
        GroupField("first_tag", "$.tags[0]"),
        GroupField("peer", "$['peer name']"),
    ),
)


def extract_fields(
    records: DataFrame, output_spec: RollupSpec, required_spec: RollupSpec
) -> DataFrame:
    """Extract the ``output_spec`` fields and validate each record against ``required_spec``."""
    reader = RecordReader([output_spec, required_spec])
    reason = reader.reason(required_spec)
    return reader.extract(records).select(
        "record_id",
        "is_object",
        *reader.columns(output_spec),
        reason.isNull().alias("accepted"),
        build_rejected_column(records.columns, reason),
    )


def record_field_extract(
    spark: SparkSession, data_dir: str, strict: bool = False, work_dir: str = ""
) -> DataFrame:
    """Extract group values and a strict integer measure per record; quarantine invalid records."""
    records = read_table(spark, data_dir, "span_records")
    fields = extract_fields(records, OUTPUT_FIELDS, REQUIRED_FIELDS)
    intake = Intake(
        fields, resolve_job_folder(spark, "record_fields", work_dir), strict
    )
    intake.write()
    return intake.everything()
