"""Exception raised for invalid rollup configurations."""

from __future__ import annotations


class ConfigError(ValueError):
    """An invalid rollup configuration. ``status`` is a short, stable error code."""

    def __init__(self, status: str, detail: str):
        super().__init__(f"{status}: {detail}")
        self.status = status
