"""Validate a job's result against an independent reference."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tests.support.by_hand import REFERENCE_IMPLEMENTATIONS
from tests.support.promises import PROPERTY_CHECKS
from tests.support.tables import assert_same_rows, assert_same_table, run_sql
from tracetally.jobs.catalog import Job, load_equivalent_sql


def assert_job_result(job: Job, result: DataFrame, data_dir: str) -> None:
    """Compare the result with the job's SQL or Python reference, or else run property checks."""
    if statement := load_equivalent_sql(job):
        assert_same_table(result, run_sql(data_dir, statement))
    elif job.__name__ in REFERENCE_IMPLEMENTATIONS:
        assert_same_rows(result, REFERENCE_IMPLEMENTATIONS[job.__name__](data_dir))
    else:
        PROPERTY_CHECKS[job.__name__](result.toArrow(), data_dir)
