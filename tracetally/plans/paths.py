"""JSONPath expressions that select a single value from a record."""

from __future__ import annotations

import re
from dataclasses import dataclass

from tracetally.plans.errors import ConfigError

_STEP_PATTERN = re.compile(r"\.([\w-]+)|\['([^']+)'\]|\[([0-9]{1,9})\]")
_PATH_PATTERN = re.compile(rf"\$(?:{_STEP_PATTERN.pattern})+")


@dataclass(frozen=True)
class JsonPath:
    """A sequence of object keys and array indices, starting at the record's root."""

    steps: tuple[str | int, ...]

    @classmethod
    def parse(cls, text: object) -> JsonPath:
        """Parse ``$`` followed by ``.name``, ``['name']`` or ``[n]`` steps.

        Wildcards, filters and deep scans are rejected because they return lists, not single values.
        """
        if not isinstance(text, str) or not _PATH_PATTERN.fullmatch(text):
            raise ConfigError(
                "path", f"{text!r} is not $ followed by .name, ['name'] or [n] steps"
            )
        return cls(
            tuple(
                key or quoted_key or int(index)
                for key, quoted_key, index in _STEP_PATTERN.findall(text)
            )
        )

    def __str__(self) -> str:
        return "$" + "".join(
            f"[{s}]" if isinstance(s, int) else f"['{s}']" for s in self.steps
        )
