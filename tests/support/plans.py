"""Helpers for inspecting query plans."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def steps(df: DataFrame, operator_name: str) -> int:
    return len(
        re.findall(rf"^\(\d+\) {operator_name}", get_query_plan(df), re.MULTILINE)
    )
