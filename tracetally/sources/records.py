"""Parsing of JSON records, one object per span, using the JSON paths in rollup specs."""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from tracetally.functions.clock import MAX_EPOCH_MS
from tracetally.functions.json_values import parse_values
from tracetally.plans.paths import JsonPath
from tracetally.plans.rollup_spec import RollupSpec
from tracetally.sources.rejection import build_rejected_column


class RecordReader:
    """Extracts the fields for any number of rollups from JSON records, parsing each record once.

    :meth:`extract` adds one typed column per distinct path. The other methods build expressions
    over those columns for a single rollup.
    """

    def __init__(self, specs: Iterable[RollupSpec], json_column: str = "body"):
        specs = list(specs)
        self._groups = _build_column_names(
            "text", (group.path for spec in specs for group in spec.groups)
        )
        self._measures = _build_column_names(
            "number", (spec.measure.path for spec in specs)
        )
        self._column = json_column

    def extract(self, df: DataFrame) -> DataFrame:
        """Add ``is_object`` and the extracted value columns to ``df``."""
        values = parse_values(col(self._column), self._groups, self._measures)
        parsed_df = df.withColumn("_values", values).select(*df.columns, "_values.*")
        return parsed_df.fillna({"is_object": False})

    def columns(self, spec: RollupSpec) -> list[Column]:
        """Return the rollup's group and measure columns, aliased to the names in ``spec``."""
        return [value.alias(name) for name, _, value in self._values(spec)]

    def reason(self, spec: RollupSpec) -> Column:
        """Return a record's rejection reason for this rollup, or null if the record is valid."""
        reason = when(~col("is_object"), "not_json").when(
            col("event_ms").isNull(), "no_time"
        )
        reason = reason.when(
            ~col("event_ms").between(-MAX_EPOCH_MS, MAX_EPOCH_MS), "bad_time"
        )
        for _, role, value in self._values(spec):
            reason = reason.when(value.isNull(), f"bad_{role}")
        return reason

    def _values(self, spec: RollupSpec) -> list[tuple[str, str, Column]]:
        path = spec.measure.path
        measure = (
            col(self._measures[JsonPath.parse(path)]) if path else lit(1).cast("long")
        )
        return [
            *(
                (g.name, "group", col(self._groups[JsonPath.parse(g.path)]))
                for g in spec.groups
            ),
            (spec.measure.name, "measure", measure),
        ]


def read_records(
    df: DataFrame, spec: RollupSpec, json_column: str = "body"
) -> DataFrame:
    """Replace ``json_column`` with the rollup's group and measure columns, plus ``rejected``.

    The records must have their event time in ``event_ms``.
    """
    reader = RecordReader([spec], json_column)
    rejected_col = build_rejected_column(df.columns, reader.reason(spec))
    parsed_df = reader.extract(df).select(
        *df.columns, *reader.columns(spec), rejected_col
    )
    return parsed_df.drop(json_column)


def _build_column_names(prefix: str, paths: Iterable[str]) -> dict[JsonPath, str]:
    """Name each column by a hash of its path, so stored columns survive config changes."""
    parsed_paths = (JsonPath.parse(path) for path in paths if path)
    return {
        path: f"{prefix}_{sha256(str(path).encode()).hexdigest()[:16]}"
        for path in parsed_paths
    }
