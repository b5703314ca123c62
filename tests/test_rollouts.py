"""Tests for detecting regressions between service versions, using synthetic counts."""

from __future__ import annotations

from tests.support.tables import to_tuples
from tracetally.jobs.metrics.rollouts import compare_versions

COLUMNS = ["window_start", "service", "environment", "version", "span_count", "errors"]


def get_regression_flags(spark, *counts: tuple[int, str, int, int]) -> dict[str, bool]:
    rows = [(window, "api", "prod", *rest) for window, *rest in counts]
    comparison_df = compare_versions(spark.createDataFrame(rows, COLUMNS))
    return dict(to_tuples(comparison_df.select("version", "regressed")))


def test_flags_version_with_higher_error_rate_than_concurrent_version(spark):
    assert get_regression_flags(spark, (0, "old", 900, 9), (0, "new", 100, 9)) == {
        "old": False,
        "new": True,
    }


def test_outage_late_in_rollout_is_not_attributed_to_new_version(spark):
    baseline = [(0, "old", 900, 9), (0, "new", 100, 1)]
    outage = [(1, "old", 100, 50), (1, "new", 900, 450), (2, "new", 1000, 900)]
    assert get_regression_flags(spark, *baseline, *outage) == {
        "old": False,
        "new": False,
    }


def test_single_failed_span_is_not_flagged_as_regression(spark):
    assert get_regression_flags(spark, (0, "old", 900, 0), (0, "new", 1, 1)) == {
        "old": False,
        "new": False,
    }
