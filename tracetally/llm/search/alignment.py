"""Word-level alignment of a benchmark item against a document span."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple


class MatchEvidence(NamedTuple):
    """Overlap metrics between a benchmark item and a document span."""

    in_order: float
    coverage: float
    has_answer: bool


class BenchmarkItem:
    """A benchmark item's words, per-word weights and answer words."""

    def __init__(
        self, words: Sequence[int], weights: Sequence[float], answer: Sequence[int]
    ):
        self._length = len(words)
        self._answer = list(answer)
        self._weights = dict(zip(words, weights))
        self._total_weight = sum(self._weights.values())
        self._places: dict[int, int] = {}
        for position, word in enumerate(words):
            self._places[word] = self._places.get(word, 0) | 1 << position

    def evidence(self, span: list[int]) -> MatchEvidence:
        """Score a span by in-order word fraction, weighted coverage and answer presence."""
        shared_words = self._weights.keys() & span
        return MatchEvidence(
            in_order=self.common_subsequence(span) / self._length,
            coverage=sum(self._weights[word] for word in shared_words)
            / self._total_weight,
            has_answer=self._has_answer(span),
        )

    def common_subsequence(self, span: Sequence[int]) -> int:
        """Return the longest common subsequence length, using Hyyro's bit-parallel recurrence."""
        unmatched = full_mask = (1 << self._length) - 1
        for position_mask in filter(None, map(self._places.get, span)):
            matches = unmatched & position_mask
            unmatched = (unmatched + matches | unmatched - matches) & full_mask
        return self._length - unmatched.bit_count()

    def _has_answer(self, span: list[int]) -> bool:
        answer = self._answer
        starts = (position for position, word in enumerate(span) if word == answer[0])
        return any(span[start : start + len(answer)] == answer for start in starts)
