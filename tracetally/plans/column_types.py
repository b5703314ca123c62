"""Column types supported in configs and their Spark storage types."""

from __future__ import annotations

import re
from dataclasses import dataclass

from tracetally.plans.errors import ConfigError

TIME = "time"
TEXT = "text"
INTEGER = "integer"
FLOAT = "float"


@dataclass(frozen=True)
class ColumnType:
    """A column's type category, Spark type, integer range and fractional-second precision."""

    kind: str
    spark_type: str
    lowest: int = 0
    highest: int = 0
    digits: int = 0


# Spark integer types by bit width. All are signed, so unsigned types use the next wider type.
_SPARK_INTEGERS = {
    8: "tinyint",
    16: "smallint",
    32: "int",
    64: "bigint",
    128: "decimal(20,0)",
}
_BIT_WIDTHS = (8, 16, 32, 64)

INTEGER_TYPES = {
    **{
        f"Int{bits}": ColumnType(
            INTEGER, _SPARK_INTEGERS[bits], -(2**bits) // 2, 2**bits // 2 - 1
        )
        for bits in _BIT_WIDTHS
    },
    **{
        f"UInt{bits}": ColumnType(INTEGER, _SPARK_INTEGERS[2 * bits], 0, 2**bits - 1)
        for bits in _BIT_WIDTHS
    },
}
COLUMN_TYPES = {
    "DateTime": ColumnType(TIME, "timestamp_ntz"),
    **{
        f"DateTime64({n})": ColumnType(TIME, "timestamp_ntz", digits=n)
        for n in range(10)
    },
    "String": ColumnType(TEXT, "string"),
    **INTEGER_TYPES,
    "Float32": ColumnType(FLOAT, "float"),
    "Float64": ColumnType(FLOAT, "double"),
}
# These wrappers only control database storage and have no effect on files.
_TYPE_WRAPPER_PATTERN = re.compile(r"(?:LowCardinality|Nullable)\((.*)\)")


def parse_column_type(declared_type: object) -> ColumnType:
    """Parse a declared column type, raising ``ConfigError`` if it is unknown."""
    type_name = declared_type if isinstance(declared_type, str) else ""
    while match := _TYPE_WRAPPER_PATTERN.fullmatch(type_name):
        type_name = match[1]
    if type_name not in COLUMN_TYPES:
        raise ConfigError("table", f"{declared_type!r} is not a known column type")
    return COLUMN_TYPES[type_name]
