"""Decoding of protobuf and OTLP/JSON trace messages, for batch and streaming jobs."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial, reduce
from operator import and_

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    forall,
    is_variant_null,
    lit,
    schema_of_variant,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType
from pyspark.sql.pandas.types import to_arrow_type

from tracetally.functions.integers import parse_integer
from tracetally.functions.json_values import parse_object
from tracetally.sources import protobuf_batches
from tracetally.sources.otlp import START_TIME_PROJECTION, Projection, explode_spans
from tracetally.sources.rejection import REJECTED_COLUMN, build_rejected_column

cloudpickle.register_pickle_by_value(protobuf_batches)

PROTOBUF = "protobuf"
JSON = "json"
ENCODINGS = (PROTOBUF, JSON)

# OTLP/JSON schema. Spark would coerce any value to a string and round fractions to decimals, so
# strings and 64-bit numbers are read as variants, whose types can be validated.
_JSON_ATTRIBUTES_SCHEMA = """array<struct<key variant, value struct<
    stringValue variant, intValue variant, boolValue boolean, doubleValue variant>>>"""
_JSON_MESSAGE_SCHEMA = f"""resourceSpans array<struct<
    resource struct<attributes {_JSON_ATTRIBUTES_SCHEMA}>,
    scopeSpans array<struct<
        scope struct<name variant>,
        spans array<struct<
            traceId variant, spanId variant, parentSpanId variant, name variant, kind int,
            startTimeUnixNano variant, endTimeUnixNano variant,
            attributes {_JSON_ATTRIBUTES_SCHEMA}, status struct<code int>>>>>>>"""
_JSON_INTEGER_FIELDS = ("intValue", "startTimeUnixNano", "endTimeUnixNano")


def decode(
    messages: DataFrame,
    encoding: str,
    projection: Projection | None = START_TIME_PROJECTION,
) -> DataFrame:
    """Replace the ``payload`` column with ``resource_spans`` and ``rejected``.

    Invalid payloads are rejected with the reason ``'null'`` or ``'undecodable'`` and produce no
    spans, even if partially decodable. With ``projection=None``, payloads are only validated.
    """
    if encoding not in ENCODINGS:
        raise ValueError(
            f"encoding must be one of {', '.join(ENCODINGS)}, not {encoding!r}"
        )
    flagged_df = messages.withColumn("_was_null", col("payload").isNull())
    decoded_df = (_decode_protobuf if encoding == PROTOBUF else _decode_json)(
        flagged_df, projection
    )
    # Both decoders set the payload to null on success.
    reason = when(col("_was_null"), "null").when(
        col("payload").isNotNull(), "undecodable"
    )
    return decoded_df.select("*", build_rejected_column(messages.columns, reason)).drop(
        "payload", "_was_null"
    )


def extract_span_starts(messages: DataFrame, encoding: str) -> DataFrame:
    """Extract the columns needed for span rates: ``service``, ``start_ns`` and ``rejected``."""
    return explode_spans(decode(messages, encoding), [REJECTED_COLUMN]).select(
        "service", "start_ns", REJECTED_COLUMN
    )


def _decode_protobuf(messages: DataFrame, projection: Projection | None) -> DataFrame:
    schema = StructType(list(messages.schema.fields))
    arrow_type = None
    keys = frozenset()
    if projection:
        schema = schema.add("resource_spans", projection.data_type)
        arrow_type = to_arrow_type(projection.data_type)
        keys = frozenset(projection.attribute_keys)
    decoder = partial(protobuf_batches.decode_batches, shape=arrow_type, keys=keys)
    return messages.mapInArrow(decoder, schema.toNullable())


def _decode_json(messages: DataFrame, projection: Projection | None) -> DataFrame:
    """Decode JSON payloads, always parsing the full schema so all jobs reject the same ones."""

    def validate_and_project(message: Column) -> Column:
        result = lit(True)
        if projection:
            target_type = projection.data_type
            keys = projection.attribute_keys
            entries = _project_json_value(message["resourceSpans"], target_type, keys)
            result = struct(entries.alias("resource_spans"))
        return when(_is_well_typed(message, schema), result)

    text = col("payload").cast("string")
    schema = StructType.fromDDL(_JSON_MESSAGE_SCHEMA)
    return (
        messages.withColumn(
            "_content", parse_object(text, schema, validate_and_project)
        )
        .withColumn("payload", when(col("_content").isNull(), col("payload")))
        .select(*messages.columns, *(["_content.resource_spans"] if projection else []))
    )


def _is_well_typed(value: Column, shape: DataType, field_name: str = "") -> Column:
    """Check that every variant in a parsed value is null or has its field's expected type."""
    if isinstance(shape, ArrayType):
        return value.isNull() | forall(
            value, lambda x: _is_well_typed(x, shape.elementType)
        )
    if isinstance(shape, StructType):
        fields = (
            field for field in shape if "variant" in field.dataType.simpleString()
        )
        return reduce(
            and_, (_is_well_typed(value[f.name], f.dataType, f.name) for f in fields)
        )
    variant_type = schema_of_variant(value)
    if field_name in _JSON_INTEGER_FIELDS:
        is_valid = (
            variant_type.isin("STRING", "BIGINT")
            & parse_integer(value.cast("string")).isNotNull()
        )
    elif field_name == "doubleValue":
        is_valid = (variant_type != "BOOLEAN") & value.try_cast("double").isNotNull()
    else:
        is_valid = variant_type == "STRING"
    return value.isNull() | is_valid | is_variant_null(value)


def _project_json_value(
    value: Column, target_type: DataType, keys: Collection[str]
) -> Column:
    """Project a parsed JSON value onto ``target_type``, renaming its fields to snake_case."""
    if isinstance(target_type, ArrayType):
        if "key" in target_type.elementType.names:
            value = F.filter(
                value, lambda entry: entry["key"].cast("string").isin(*keys)
            )
        return transform(
            value, lambda item: _project_json_value(item, target_type.elementType, keys)
        )
    if isinstance(target_type, StructType):
        fields = (
            _project_json_value(
                value[_to_camel_case(field.name)], field.dataType, keys
            ).alias(field.name)
            for field in target_type
        )
        return when(value.isNotNull(), struct(*fields))
    return value.try_cast(target_type)


def _to_camel_case(name: str) -> str:
    first, *rest = name.split("_")
    return first + "".join(word.title() for word in rest)
