"""Profile the paths in JSON records to find candidate group and measure fields for a config."""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tracetally.functions.integers import parse_integer, sum_if
from tracetally.shipping import ship_library
from tracetally.sources.tables import read_table

_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z][A-Za-z0-9_]*")
_INTEGER_PATTERN = re.compile(rb"[+-]?[0-9]+")
_JSON_TYPE_NAMES = {dict: "object", list: "array", float: "number", type(None): "null"}
# Non-integer strings longer than this are hashed before the shuffle.
_HASH_THRESHOLD_BYTES = 64
_RECORDS_PER_CHUNK = 4096


def profile_paths(records: DataFrame, column: str = "body") -> DataFrame:
    """Count records, distinct values and parseable integers per JSON path and value type.

    Paths are not known in advance and can be nested to any depth, so each task traverses its
    records and pre-aggregates the counts. Spark then groups by value as well as path, which
    avoids skew even when a path appears in every record.
    """
    ship_library(records.sparkSession)
    schema = "path string, kind string, value binary, records bigint"
    value_counts = records.select(column).mapInArrow(_count_values, schema)
    supports_distinct_count = col("kind").isin("string", "integer", "boolean")
    is_measurable = parse_integer(col("value").cast("string")).isNotNull()
    return (
        value_counts.groupBy("path", "kind", "value")
        .agg(F.sum("records").alias("records"))
        .groupBy("path", "kind")
        .agg(
            F.sum("records").alias("record_count"),
            when(supports_distinct_count, count("*")).alias("distinct_values"),
            sum_if(is_measurable, "records").alias("measurable"),
        )
    )


def record_path_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every path in the JSON span records."""
    return profile_paths(read_table(spark, data_dir, "span_records"))


def _count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # NaN and Infinity are not valid JSON; parse_constant=int raises ValueError for both.
    decoder = json.JSONDecoder(parse_int=_parse_json_integer, parse_constant=int)
    for batch in batches:
        for offset in range(0, batch.num_rows, _RECORDS_PER_CHUNK):
            counts = Counter()
            for raw_json in (
                batch[0].slice(offset, _RECORDS_PER_CHUNK).drop_null().to_pylist()
            ):
                try:
                    record = decoder.decode(raw_json)
                except (ValueError, RecursionError):
                    continue
                if isinstance(record, dict):
                    counts.update(_values(record).items())
            if counts:
                typed_paths, values = zip(*counts)
                columns = [
                    *map(list, zip(*typed_paths)),
                    list(values),
                    list(counts.values()),
                ]
                yield pa.record_batch(columns, ["path", "kind", "value", "records"])


def _values(record: dict) -> dict[tuple[str, str], bytes]:
    """Flatten a record to ``{(path, type): value}``. Types with no distinct count get ``b""``."""
    flattened, containers = {}, [("$", record)]
    for parent_path, container in containers:
        for key, value in (
            container.items() if type(container) is dict else enumerate(container)
        ):
            path = parent_path + _format_path_segment(key)
            value_type = type(value)
            if value_type is str:
                flattened[path, "string"] = _hash_if_long(
                    value.encode(errors="surrogatepass")
                )
            elif value_type is int:
                flattened[path, "integer"] = b"%d" % value
            elif value_type is bool:
                flattened[path, "boolean"] = b"true" if value else b"false"
            else:
                flattened[path, _JSON_TYPE_NAMES[value_type]] = b""
                if value_type in (dict, list):
                    containers.append((path, value))
    return flattened


@lru_cache(maxsize=4096)
def _format_path_segment(key: str | int) -> str:
    if isinstance(key, int):
        return f"[{key}]"
    if _IDENTIFIER_PATTERN.fullmatch(key):
        return f".{key}"
    return f"['{key}']".encode(errors="replace").decode()


def _parse_json_integer(digits: str) -> int | float:
    return (
        int(digits)
        if len(digits) <= 20 and -(2**63) <= int(digits) < 2**63
        else float(digits)
    )


def _hash_if_long(value: bytes) -> bytes:
    skip_hashing = len(value) <= _HASH_THRESHOLD_BYTES or _INTEGER_PATTERN.fullmatch(
        value
    )
    return value if skip_hashing else b"#" + sha256(value).hexdigest().encode()
