"""Validate a config's ``orderBy`` expressions and translate them to Spark SQL.

Only the sort order matters, so timestamps are converted to microseconds in the table's local
time, which is independent of the session time zone.
"""

from __future__ import annotations

import ast
import re
from collections.abc import Mapping
from dataclasses import dataclass

from tracetally.plans.column_types import FLOAT, INTEGER, INTEGER_TYPES, TEXT, TIME
from tracetally.plans.errors import ConfigError
from tracetally.plans.names import quoted

_SECONDS_PER_UNIT = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}
_TRUNCATION_SECONDS = {
    "toDateTime": 1,
    "toStartOfSecond": 1,
    "toStartOfMinute": 60,
    "toStartOfFiveMinutes": 300,
    "toStartOfTenMinutes": 600,
    "toStartOfFifteenMinutes": 900,
    "toStartOfHour": 3600,
    "toStartOfDay": 86400,
    "toDate": 86400,
}
_CALENDAR_TRUNCATION_UNITS = {
    "toMonday": "week",
    "toStartOfMonth": "month",
    "toStartOfQuarter": "quarter",
    "toStartOfYear": "year",
}
_OPERATORS = {
    ast.Add: "+",
    ast.Sub: "-",
    ast.Mult: "*",
    ast.Div: "/",
    ast.Mod: "modulo",
}

_EPOCH_MICROS_SQL = (
    "(({0} - TIMESTAMP_NTZ '1970-01-01') div INTERVAL '0.000001' SECOND)"
)
_EPOCH_SECONDS_SQL = "(({0} - pmod({0}, 1000000)) div 1000000)"
_DATE_SQL = "CAST(timestampadd(MICROSECOND, {0}, TIMESTAMP_NTZ '1970-01-01') AS DATE)"
_YEAR_MONTH_SQL = f"(year({_DATE_SQL}) * 100L + month({_DATE_SQL}))"
_DECIMAL_CAST_SQL = "CAST({0} AS DECIMAL(38, 0))"

# Maps (function name, *argument kinds) to (result kind, Spark SQL template).
_FUNCTIONS = {
    **{
        (name, TIME): (TIME, f"({{0}} - pmod({{0}}, {seconds}000000))")
        for name, seconds in _TRUNCATION_SECONDS.items()
    },
    **{
        (name, TIME): (TIME, f"(unix_date(trunc({_DATE_SQL}, '{unit}')) * 86400000000)")
        for name, unit in _CALENDAR_TRUNCATION_UNITS.items()
    },
    ("toStartOfInterval", TIME, INTEGER): (
        TIME,
        "({0} - pmod({0}, nullif({1}, 0) * 1000000L))",
    ),
    ("toUnixTimestamp", TIME): (INTEGER, _EPOCH_SECONDS_SQL),
    ("toUnixTimestamp64Milli", TIME): (INTEGER, "(({0} - pmod({0}, 1000)) div 1000)"),
    ("toYYYYMM", TIME): (INTEGER, _YEAR_MONTH_SQL),
    ("toYYYYMMDD", TIME): (INTEGER, f"({_YEAR_MONTH_SQL} * 100 + day({_DATE_SQL}))"),
    ("toDayOfWeek", TIME): (INTEGER, f"(weekday({_DATE_SQL}) + 1)"),
    ("toHour", TIME): (INTEGER, "(pmod({0}, 86400000000) div 3600000000)"),
    ("toMinute", TIME): (INTEGER, "(pmod({0}, 3600000000) div 60000000)"),
    **{
        (f"to{name}", kind): (
            INTEGER,
            f"(pmod({int_sql} - ({target.lowest}), {target.highest - target.lowest + 1}) + ({target.lowest}))",
        )
        for name, target in INTEGER_TYPES.items()
        for kind, int_sql in (
            (INTEGER, _DECIMAL_CAST_SQL),
            (TIME, _DECIMAL_CAST_SQL.format(_EPOCH_SECONDS_SQL)),
            (FLOAT, "try_cast({0} - {0} % 1 AS DECIMAL(38, 0))"),
            (TEXT, "try_cast({0} AS DECIMAL(38, 0))"),
        )
    },
    **{
        (name, kind): (FLOAT, f"try_cast({{0}} AS {spark_type})")
        for name, spark_type in (("toFloat32", "FLOAT"), ("toFloat64", "DOUBLE"))
        for kind in (FLOAT, TEXT)
    },
    **{("toString", kind): (TEXT, "CAST({0} AS STRING)") for kind in (INTEGER, TEXT)},
    ("lower", TEXT): (TEXT, "lower({0})"),
    ("upper", TEXT): (TEXT, "upper({0})"),
    ("length", TEXT): (INTEGER, "octet_length({0})"),
    **{
        (op, INTEGER, INTEGER): (INTEGER, f"({_DECIMAL_CAST_SQL} {op} {{1}})")
        for op in "+-*"
    },
    **{(op, FLOAT, FLOAT): (FLOAT, f"(double({{0}}) {op} {{1}})") for op in "+-*"},
    **{
        (op, TIME, INTEGER): (TIME, f"({{0}} {op} bigint({{1}}) * 1000000)")
        for op in "+-"
    },
    ("-", TIME, TIME): (FLOAT, "(({0} - {1}) / 1000000)"),
    ("/", FLOAT, FLOAT): (FLOAT, "try_divide(double({0}), {1})"),
    ("modulo", INTEGER, INTEGER): (INTEGER, "try_mod({0}, {1})"),
    ("intDiv", INTEGER, INTEGER): (INTEGER, "({0} div nullif({1}, 0))"),
    ("negate", INTEGER): (INTEGER, f"(-{_DECIMAL_CAST_SQL})"),
    ("negate", FLOAT): (FLOAT, "(-{0})"),
    ("abs", INTEGER): (INTEGER, f"abs({_DECIMAL_CAST_SQL})"),
    ("abs", FLOAT): (FLOAT, "abs({0})"),
}
_INTERVAL_PATTERN = re.compile(
    rf"\bINTERVAL\s+([0-9]{{1,9}})\s+({'|'.join(_SECONDS_PER_UNIT)})S?\b", re.A | re.I
)
_COLUMN_PATTERN = re.compile(r"`([^`]+)`|\b([^\W\d]\w*)\b(?!\s*\()")
_MAX_SQL_LENGTH = 20_000


@dataclass(frozen=True)
class SortKey:
    """A column or expression to sort a table by."""

    expression: str
    descending: bool = False

    @classmethod
    def parse(cls, text: object, column_kinds: Mapping[str, str]) -> SortKey:
        """Parse and validate a sort key. Negating the whole expression means descending order."""
        if not isinstance(text, str):
            raise ConfigError("table", f"{text!r} is not a sort key")
        if text in column_kinds:
            return cls(text)
        text = text.strip()
        operand = text.removeprefix("-").lstrip()
        if operand != text and (
            operand in column_kinds
            or isinstance(_parse_key_ast(text, column_kinds), ast.UnaryOp)
        ):
            key = cls(operand, descending=True)
        else:
            key = cls(text)
        key.in_spark_sql(column_kinds)
        return key

    def in_spark_sql(self, column_kinds: Mapping[str, str]) -> tuple[str, str]:
        """Return the expression's kind and Spark SQL, raising on unknown columns or functions."""
        if self.expression in column_kinds:
            return _column(self.expression, column_kinds)
        return self._restated(
            _parse_key_ast(self.expression, column_kinds), column_kinds
        )

    def _restated(
        self, node: ast.expr, column_kinds: Mapping[str, str]
    ) -> tuple[str, str]:
        match node:
            case ast.Name(id=placeholder):
                return _column(list(column_kinds)[int(placeholder[1:])], column_kinds)
            case ast.Constant(value=int(number)) if number < 2**64:
                return INTEGER, str(number)
            case ast.Constant(value=float(number)):
                return FLOAT, f"double('{number}')"
            case ast.UnaryOp(op=ast.USub()):
                name, args = "negate", [node.operand]
            case ast.BinOp():
                name, args = _OPERATORS.get(type(node.op)), [node.left, node.right]
            case ast.Call(func=ast.Name(), keywords=[]):
                name, args = node.func.id, node.args
            case _:
                name, args = None, []
        translated_args = [self._restated(arg, column_kinds) for arg in args]
        arg_kinds = [kind for kind, _ in translated_args]
        promoted_kinds = [FLOAT if kind == INTEGER else kind for kind in arg_kinds]
        overload = _FUNCTIONS.get((name, *arg_kinds)) or _FUNCTIONS.get(
            (name, *promoted_kinds)
        )
        if (
            not overload
            or sum(len(sql) for _, sql in translated_args) > _MAX_SQL_LENGTH
        ):
            raise ConfigError(
                "table", f"{self.expression!r} is not a supported sort key"
            )
        kind, template = overload
        return kind, template.format(*(sql for _, sql in translated_args))


def _column(name: str, column_kinds: Mapping[str, str]) -> tuple[str, str]:
    return column_kinds[name], (
        _EPOCH_MICROS_SQL.format(quoted(name))
        if column_kinds[name] == TIME
        else quoted(name)
    )


def _parse_key_ast(text: str, column_kinds: Mapping[str, str]) -> ast.expr:
    """Parse a sort key as Python, rewriting intervals to seconds and columns to placeholders."""

    def to_placeholder(match: re.Match) -> str:
        name = match[1] or match[2]
        if name not in column_kinds:
            raise ConfigError(
                "table", f"{name!r} in the sort key {text!r} is not a column"
            )
        return f"(c{list(column_kinds).index(name)})"

    normalized = _INTERVAL_PATTERN.sub(
        lambda match: str(int(match[1]) * _SECONDS_PER_UNIT[match[2].lower()]), text
    )
    source = _COLUMN_PATTERN.sub(to_placeholder, normalized)
    try:
        return ast.parse(source, mode="eval").body
    except (SyntaxError, ValueError) as error:
        raise ConfigError("table", f"{text!r} is not a supported sort key") from error
