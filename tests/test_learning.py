"""Tests that the models and sketches recover known patterns from synthetic data."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timedelta
from itertools import product
from random import Random

from tests.support.answers import assert_job_result
from tests.support.builders import span
from tests.support.by_hand import group_by
from tests.support.tables import make_dataframe, to_tuples, write_tables
from tracetally.jobs.estimates import sketches
from tracetally.jobs.estimates.sampling import sample_traces
from tracetally.jobs.learning.clusters import cluster_profiles, build_load_profiles
from tracetally.jobs.learning.forecast import fit_seasonality, forecast_day
from tracetally.jobs.learning.templates import learn_templates

START = datetime(2025, 2, 1)
SATURDAY = datetime(2025, 3, 1)


def baseline_rate(ts: datetime, peak_hour: int = 12) -> float:
    daily_factor = 1.2 + math.cos((ts.hour - peak_hour) * math.pi / 12)
    return 200 * daily_factor * (0.3 if ts.weekday() >= 5 else 1)


def rates(service: str, start: datetime, days: int, peak_hour: int = 12) -> list[dict]:
    """Generate four rollup rows per hour, each within 10% of the baseline rate."""
    rng = Random(f"{service}{start}")
    timestamps = (start + timedelta(minutes=15 * n) for n in range(days * 96))
    noisy_rates = {
        ts: baseline_rate(ts, peak_hour) * rng.uniform(0.9, 1.1) for ts in timestamps
    }
    return [
        {"ts": ts, "service": service, "cnt": round(rate)}
        for ts, rate in noisy_rates.items()
    ]


def test_forecast_handles_weekends_and_service_churn_and_ignores_outliers_and_future_data(
    spark,
):
    rollups = [
        *rates("steady", START, 28),
        *rates("late", START + timedelta(days=14), 14),
        *rates("retired", START, 20),
        {"ts": START + timedelta(days=2, hours=12), "service": "steady", "cnt": 10**6},
        {"ts": SATURDAY, "service": "steady", "cnt": 10**9},
    ]
    model = fit_seasonality(
        make_dataframe(spark, "stored_rollups", rollups), START, SATURDAY
    )

    def get_forecast_ratios(day: datetime) -> dict[str, float]:
        noon = day.replace(hour=12)
        rows = to_tuples(forecast_day(model, day))
        return {
            service: value / (4 * baseline_rate(noon))
            for service, ts, value in rows
            if ts == noon
        }

    monday_ratios = get_forecast_ratios(SATURDAY + timedelta(days=2))
    assert (
        0.9 < monday_ratios["steady"] < 1.1
        and 0.9 < monday_ratios["late"] < 1.1
        and monday_ratios["retired"] == 0
    )
    # A forecast based on the mean of all days would be 2.7 times too high.
    assert 0.9 < get_forecast_ratios(SATURDAY)["steady"] < 1.3


def test_services_with_similar_load_profiles_share_a_cluster(spark):
    # Each pair of peak hours straddles a boundary of the initial cluster assignment.
    peak_hours = {"night": (23, 0), "dawn": (5, 6), "noon": (11, 12), "dusk": (17, 18)}
    rollups = [
        row
        for profile, (early, late) in peak_hours.items()
        for n, peak_hour in enumerate([early, late, late, late])
        for row in rates(f"{profile} {n}", START, 7, peak_hour)
    ]
    clustered_df = cluster_profiles(
        build_load_profiles(make_dataframe(spark, "stored_rollups", rollups))
    )
    clusters = group_by(
        to_tuples(clustered_df.select("cluster", "service")), lambda row: row[0]
    )
    profiles = sorted(
        [service.split()[0] for _, service in members] for members in clusters.values()
    )
    assert profiles == sorted([profile] * 4 for profile in peak_hours)


def test_templates_replace_ids_and_preserve_routes_versions_and_status_codes(spark):
    usernames = ["".join(letters) for letters in product("abcde", repeat=3)]
    expected = {
        **{
            f"GET /v2/orders/{n}/items/{n}": "GET /v2/orders/{id}/items/{id}"
            for n in range(40)
        },
        **{f"GET /users/{username}": "GET /users/{id}" for username in usernames},
        "job 123e4567-e89b-12d3-a456-426614174000 done": "job {id} done",
    }
    static_names = [
        "GET /users/me",
        "GET /v2/orders/list/items/all",
        "HTTP 200",
        "HTTP 404",
        "",
        "é / !",
    ]
    names = [*expected, *static_names * 30]
    templates_df = learn_templates(
        make_dataframe(spark, "spans", [span(0, operation=name) for name in names])
    )
    actual = dict(to_tuples(templates_df.select("operation", "template")))
    assert actual == expected | {name: name for name in static_names}


def test_sketch_error_bounds_hold_when_group_exceeds_capacity(spark, tmp_path):
    rng = Random(0)
    frequent_tenants = ["large"] * 20_000 + ["just enough"] * 600 + ["too small"] * 299
    tenants = frequent_tenants + [str(n) for n in range(60_000 - len(frequent_tenants))]
    rng.shuffle(tenants)
    spans = [
        span(0, trace_id=str(rng.randrange(50_000)), attributes=[("tenant.id", tenant)])
        for tenant in tenants
    ]
    for row in spans:
        row["end_ns"] = row["start_ns"] + int(rng.lognormvariate(15, 2))
    data_dir = write_tables(tmp_path, spans=spans)
    for job in (
        sketches.approx_duration_quantiles,
        sketches.approx_distinct_traces,
        sketches.approx_heavy_tenants,
    ):
        assert_job_result(job, job(spark, data_dir), data_dir)


def test_sampling_keeps_complete_traces_regardless_of_row_order(spark):
    rows = [span(n, trace_id=f"t{n % 1000}") for n in range(3000)]

    def count_sampled_spans(spans: list[dict]) -> Counter:
        sampled_df = sample_traces(make_dataframe(spark, "spans", spans), one_in=10)
        return Counter(to_tuples(sampled_df.select("trace_id", "weight")))

    span_counts = count_sampled_spans(rows)
    assert (
        span_counts == count_sampled_spans(rows[::-1]) and 60 < len(span_counts) < 140
    )
    assert {(weight, size) for (_, weight), size in span_counts.items()} == {(10, 3)}
