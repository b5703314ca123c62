"""Helpers for safely using configured names, which may contain any character."""

from __future__ import annotations

import re
from collections.abc import Iterable
from hashlib import sha256

_UNSAFE_IN_PATH = re.compile(r"\A[_.]|[^A-Za-z0-9_.-]")
_MAX_FOLDER_NAME = 120


def quoted(name: str) -> str:
    """Quote a column name with backticks so Spark reads it literally."""
    return "`" + name.replace("`", "``") + "`"


def make_unique_name(candidate: str, existing_names: Iterable[str]) -> str:
    """Append underscores to ``candidate`` until it is not in ``existing_names``, ignoring case."""
    existing_lower = {name.lower() for name in existing_names}
    while candidate.lower() in existing_lower:
        candidate += "_"
    return candidate


def folder_name(name: str) -> str:
    """Encode a name as a single, non-hidden path segment. Distinct names stay distinct."""
    escaped = _UNSAFE_IN_PATH.sub(lambda match: f"~{ord(match[0]):x}~", name)
    return (
        escaped
        if len(escaped) <= _MAX_FOLDER_NAME
        else sha256(escaped.encode()).hexdigest()
    )
