"""Literals for nested types."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit
from pyspark.sql.types import ArrayType


def nested_literal(value: list, data_type: ArrayType | str) -> Column:
    """Build one literal from nested lists and dicts; ``lit`` creates an expression per element."""
    return from_json(lit(json.dumps(value)), data_type)
