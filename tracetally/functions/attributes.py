"""Lookups in OpenTelemetry attribute lists, which may contain duplicate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    get,
    lit,
    reverse,
    size,
    when,
)

# Resource attribute key for the service name, and the fallback label for a missing attribute.
SERVICE_KEY = "service.name"
UNKNOWN = "_unknown"


def get_last_entry(attributes: Column, key: str) -> Column:
    """Return the last ``(key, value)`` entry matching ``key`` exactly, or null if there is none."""
    reverse_position = array_position(reverse(attributes["key"]), key).cast("int")
    return get(attributes, size(attributes) - reverse_position)


def get_resource_label(attributes: Column, key: str) -> Column:
    """Return a resource attribute as a group label: '' if not a string, '_unknown' if missing."""
    entry = get_last_entry(attributes, key)
    string_value = coalesce(entry["value"]["string_value"], lit(""))
    return when(entry.isNull(), UNKNOWN).otherwise(string_value)


def coalesce_unknown(label: Column | str) -> Column:
    """Replace a null group label with '_unknown'."""
    return coalesce(label, lit(UNKNOWN))
