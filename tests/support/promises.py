"""Property checks for jobs with more than one valid result. Each is named after its job."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa

from tests.support.tables import assert_same_rows, read_rows, run_sql, to_tuples

Check = Callable[[pa.Table, str], None]
PROPERTY_CHECKS: dict[str, Check] = {}

_SERVICE_SQL = "coalesce(service, '_unknown')"
_START_TIME_SQL = "make_timestamp(start_ns // 1000)"


def promise(check: Check) -> Check:
    PROPERTY_CHECKS[check.__name__] = check
    return check


@promise
def approx_duration_quantiles(result: pa.Table, data_dir: str) -> None:
    """Check that every quantile estimate is within 0.5% of the target rank."""
    sql = f"""SELECT date_trunc('hour', {_START_TIME_SQL}), {_SERVICE_SQL}, list_sort(list(end_ns - start_ns))
        FROM spans WHERE start_ns > 0 AND start_ns <= end_ns GROUP BY ALL"""
    exact = {row[:2]: row[2] for row in to_tuples(run_sql(data_dir, sql))}
    assert_same_rows(
        result.select(range(3)), [(*key, len(exact[key])) for key in exact]
    )
    for hour, service, count, *estimates in to_tuples(result):
        assert estimates == sorted(estimates)
        for permille, estimate in zip((500, 950, 990), estimates, strict=True):
            min_rank = max((permille - 5) * count // 1000, 1)
            max_rank = min(-(-(permille + 5) * count // 1000), count)
            assert (
                exact[hour, service][min_rank - 1]
                <= estimate
                <= exact[hour, service][max_rank - 1]
            )


@promise
def approx_distinct_traces(result: pa.Table, data_dir: str) -> None:
    """Check that span counts are exact and trace counts are within the larger of 5% and 2."""
    sql = f"""SELECT size, time_bucket(to_seconds(size), {_START_TIME_SQL}), {_SERVICE_SQL}, count(*),
            count(DISTINCT trace_id)
        FROM (SELECT *, unnest([3600, 86400]) AS size FROM spans)
        WHERE start_ns > 0 AND trace_id IS NOT NULL GROUP BY ALL"""
    exact = {row[:4]: row[4] for row in to_tuples(run_sql(data_dir, sql))}
    assert_same_rows(result.select(range(4)), exact)
    for *key, estimate in to_tuples(result):
        assert abs(estimate - exact[*key]) <= max(2, 0.05 * exact[*key])


@promise
def approx_heavy_tenants(result: pa.Table, data_dir: str) -> None:
    """Check that all tenants with at least 1% of the daily total are reported, and none below 0.5%.

    The error of each count must not exceed 0.5% of the daily total.
    """
    sql = f"""SELECT {_START_TIME_SQL}::DATE AS day,
            [a FOR a IN attributes IF a.key = 'tenant.id'][-1].value AS tenant,
            count(*), (sum(count(*)) OVER (PARTITION BY day))::BIGINT
        FROM spans WHERE start_ns > 0 AND tenant IS NOT NULL GROUP BY day, tenant"""
    exact = {row[:2]: row[2:] for row in to_tuples(run_sql(data_dir, sql))}
    reported = {row[:2]: row[2:] for row in to_tuples(result)}
    assert len(reported) == len(result)
    assert {
        key for key, (count, total) in exact.items() if 100 * count >= total
    } <= set(reported)
    for key, (estimate, day_total) in reported.items():
        count, total = exact[key]
        assert (
            day_total == total and 200 * abs(estimate - count) <= total <= 200 * count
        )


@promise
def sampled_span_counts(result: pa.Table, data_dir: str) -> None:
    """Check that estimates are within five standard deviations under trace-level sampling."""
    sql = f"""SELECT service, sum(spans)::BIGINT, sqrt(sum(spans * spans)) FROM (
            SELECT {_SERVICE_SQL} AS service, trace_id, count(*) AS spans
            FROM spans WHERE trace_id IS NOT NULL GROUP BY ALL) GROUP BY ALL"""
    trace_size_norms = {row[:2]: row[2] for row in to_tuples(run_sql(data_dir, sql))}
    assert_same_rows(result.select(range(2)), trace_size_norms)
    for service, count, sampled, estimate in to_tuples(result):
        assert (
            estimate == 10 * sampled
            and abs(estimate - count) <= 15 * trace_size_norms[service, count]
        )


@promise
def target_table_shards(result: pa.Table, data_dir: str) -> None:
    """Check that no row is lost and shards are balanced, overall and for the busiest service."""
    stored = [tuple(row.values()) for row in read_rows(data_dir, "stored_rollups")]
    assert_same_rows(result.drop_columns("shard"), stored)
    service_counts = Counter(service for _, service, _ in stored)
    for services in (service_counts, dict(service_counts.most_common(1))):
        shard_sizes = Counter(
            shard for shard, _, service, _ in to_tuples(result) if service in services
        )
        mean_size = shard_sizes.total() / 8
        assert set(shard_sizes) <= set(range(8))
        assert all(
            abs(shard_sizes[shard] - mean_size) <= 1 + 5 * math.sqrt(mean_size)
            for shard in range(8)
        )


@promise
def rate_forecast(result: pa.Table, data_dir: str) -> None:
    """Check that the error on the holdout day is at most 1.2 times an hourly-mean baseline's."""
    holdout_day = datetime(2025, 3, 14)
    training, actual = defaultdict(Counter), Counter()
    for row in read_rows(data_dir, "stored_rollups"):
        if datetime(2025, 3, 1) <= row["ts"] < holdout_day:
            training[row["service"]][row["ts"].hour] += row["cnt"]
        elif row["ts"].date() == holdout_day.date():
            actual[row["service"], row["ts"].hour] += row["cnt"]
    hourly_totals = [
        (s, holdout_day + timedelta(hours=h), actual[s, h])
        for s in training
        for h in range(24)
    ]
    assert_same_rows(result.select(range(3)), hourly_totals)
    rows = to_tuples(result)
    assert all(0 <= forecast < math.inf for *_, forecast in rows)
    error = math.hypot(*(forecast - total for *_, total, forecast in rows))
    baseline_error = math.hypot(
        *(training[s][time.hour] / 13 - total for s, time, total, _ in rows)
    )
    assert error <= 1.2 * baseline_error, f"{error} against {baseline_error}"


@promise
def service_load_clusters(result: pa.Table, data_dir: str) -> None:
    """Check that clustering converged and costs no more than grouping by six-hour peak bucket."""
    totals = defaultdict(lambda: np.zeros(24, dtype=np.int64))
    for row in read_rows(data_dir, "stored_rollups"):
        if row["ts"].year >= 1971 and row["cnt"] > 0:
            totals[row["service"]][row["ts"].hour] += row["cnt"]
    service_stats = [
        (name, int(hourly.sum()), int(hourly.argmax()))
        for name, hourly in totals.items()
    ]
    assert_same_rows(result.select(range(3)), service_stats)
    if not service_stats:
        return
    profiles = np.array(
        [totals[service] / total for service, total, *_ in to_tuples(result)]
    )

    def compute_squared_distances(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distances = {
            n: ((profiles - profiles[labels == n].mean(0)) ** 2).sum(1)
            for n in set(labels)
        }
        return np.array([distances[n][row] for row, n in enumerate(labels)]), np.min(
            [*distances.values()], 0
        )

    assigned_distances, nearest_distances = compute_squared_distances(
        result["cluster"].to_numpy()
    )
    assert set(result["cluster"].to_pylist()) <= {0, 1, 2, 3}
    assert (
        assigned_distances.sum()
        <= compute_squared_distances(result["peak_hour"].to_numpy() // 6)[0].sum()
        + 1e-12
    )
    assert np.all(assigned_distances <= nearest_distances + 1e-9)


@promise
def rate_anomaly_detection(result: pa.Table, data_dir: str) -> None:
    """Check that anomalies are distinct stored windows labeled with the correct direction.

    On a full-size table, they must also be present but rare.
    """
    sql = """SELECT service, time_bucket(INTERVAL 5 SECOND, ts), sum(cnt)::BIGINT
        FROM stored_rollups GROUP BY ALL"""
    windows = set(to_tuples(run_sql(data_dir, sql)))
    flagged = set(to_tuples(result.select(range(3))))
    assert flagged <= windows and len(flagged) == len(result) <= len(windows) / 4
    assert len(windows) < 1000 or 0 < len(flagged) <= len(windows) / 30
    for _, _, rate, expected, _, direction in to_tuples(result):
        assert direction == ("high" if rate > expected else "low")


@promise
def operation_name_templates(result: pa.Table, data_dir: str) -> None:
    """Check that each operation name maps to one template, with any trailing numeric ID replaced."""
    sql = f"SELECT {_SERVICE_SQL}, coalesce(operation, ''), count(*) FROM spans GROUP BY ALL"
    assert_same_rows(result.drop_columns("template"), to_tuples(run_sql(data_dir, sql)))
    for _, operation, template, _ in to_tuples(result):
        assert template == re.sub(
            r"/[0-9]+$", "/{id}", operation
        ), f"{operation} as {template}"
