"""Strict JSON parsing and typed value extraction by JSON path."""

from __future__ import annotations

import secrets
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    from_json,
    get,
    get_json_object,
    lit,
    regexp_substr,
    schema_of_variant,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from tracetally.functions.integers import INTEGER_PATTERN, parse_integer
from tracetally.plans.paths import JsonPath

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
# The key is random so that input data cannot forge it.
_SENTINEL = f"m{secrets.token_hex(6)}"


def parse_object(
    text: Column, shape: StructType, extractor: Callable[[Column], Column]
) -> Column:
    """Parse ``text`` and apply ``extractor``; null unless it is one object matching ``shape``.

    Spark's parser stops after the first value and ignores trailing content. To detect that, the
    text is parsed as the first element of an array, followed by a sentinel. The sentinel is the
    second element only if the object is complete and has no trailing content.

    Returns a single-row generator expression. Predicates are not pushed through a generator, so
    the parse is not duplicated in each downstream filter.
    """
    element_schema = StructType(list(shape.fields)).add(_SENTINEL, BooleanType())
    wrapper_schema = (
        StructType()
        .add(_SENTINEL, ArrayType(element_schema))
        .add("broken", StringType())
    )
    wrapped = concat(
        lit(f'{{"{_SENTINEL}":['), text, lit(f',{{"{_SENTINEL}":true}}]}}')
    )

    def extract_if_valid(parsed: Column) -> Column:
        first = get(parsed[_SENTINEL], 0)
        second = get(parsed[_SENTINEL], 1)
        return when(
            parsed["broken"].isNull() & first.isNotNull() & second[_SENTINEL],
            extractor(first),
        )

    return explode(
        transform(
            array(from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS)),
            extract_if_valid,
        )
    )


def parse_values(
    text: Column, groups: Mapping[JsonPath, str], measures: Mapping[JsonPath, str]
) -> Column:
    """Extract multiple JSON paths in a single parse, into a struct with the given field names.

    Like :func:`parse_object`, returns a single-row generator, null unless ``text`` is an object.
    Only the top-level fields referenced by the paths are materialized.
    """
    root_keys = dict.fromkeys(path.steps[0] for path in (*groups, *measures))
    # Use positional aliases because JSON keys are case-sensitive and Spark field names are not.
    aliases = {
        name: f"m{index}"
        for index, name in enumerate(root_keys)
        if isinstance(name, str)
    }
    schema = StructType([StructField(name, VariantType()) for name in aliases])
    fields_ddl = "".join(f"{alias} variant, " for alias in aliases.values())

    def extract_values(fields: Column) -> Column:
        def resolve_path(path: JsonPath) -> _JsonPathValue:
            root_key, *remaining_steps = path.steps
            root = (
                fields[aliases[root_key]]
                if root_key in aliases
                else lit(None).cast("variant")
            )
            return _JsonPathValue(root, JsonPath(tuple(remaining_steps)))

        return struct(
            lit(True).alias("is_object"),
            *(
                resolve_path(path).as_group(text, path).alias(name)
                for path, name in groups.items()
            ),
            *(
                resolve_path(path).as_measure().alias(name)
                for path, name in measures.items()
            ),
        )

    def cast_and_extract(document: Column) -> Column:
        # Bind the cast to a lambda argument so it is evaluated once rather than once per path.
        return transform(
            array(document.cast(f"struct<{fields_ddl}mark boolean>")), extract_values
        )[0]

    return parse_object(text, schema, cast_and_extract)


class _JsonPathValue:
    """The JSON value at ``relative_path`` within the parsed variant ``root``."""

    def __init__(self, root: Column, relative_path: JsonPath):
        variant = (
            try_variant_get(root, str(relative_path), "variant")
            if relative_path.steps
            else root
        )
        self._kind = schema_of_variant(variant)
        self._string = try_variant_get(root, str(relative_path), "string")
        # For numbers and booleans, to_json is several times cheaper than Spark's cast.
        self._printed = to_json(variant)

    def as_group(self, text: Column, path: JsonPath) -> Column:
        """Return a string, integer or boolean value as a string, or null for other types."""
        # Fractions and integers beyond 64 bits parse to the same types, so check the JSON text.
        integer_text = regexp_substr(
            get_json_object(text, str(path)), lit(INTEGER_PATTERN)
        )
        return (
            when(self._kind == "STRING", self._string)
            .when(self._kind.isin("BIGINT", "BOOLEAN"), self._printed)
            .when(self._kind.rlike("^(DECIMAL|DOUBLE)"), integer_text)
        )

    def as_measure(self) -> Column:
        """Return a quoted or unquoted 64-bit integer as a long, or null for anything else."""
        unquoted = self._printed.try_cast("long")
        quoted = parse_integer(self._string)
        return when(self._kind == "BIGINT", unquoted).when(
            self._kind == "STRING", quoted
        )
