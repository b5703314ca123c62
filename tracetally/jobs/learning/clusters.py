"""Cluster services by their daily load profile."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    avg,
    col,
    count_if,
    floor,
    lit,
    struct,
    transform,
    zip_with,
)

from tracetally.functions.constants import nested_literal
from tracetally.operators.stored_rates import dated, totals_by
from tracetally.sources.tables import read_table
from tracetally.storage import create_intermediate_folder, materialize

HOURS_PER_DAY = 24

Centroid = Sequence[float]


def build_load_profiles(stored_rates: DataFrame) -> DataFrame:
    """Return each service's ``total``, ``peak_hour`` and ``profile`` of 24 hourly load shares."""
    by_hour = col("by_hour")
    return (
        dated(stored_rates)
        .filter(col("cnt") > 0)
        .groupBy("service", F.hour("ts").alias("hour"))
        .agg(F.sum("cnt").alias("total"))
        .groupBy("service")
        .agg(
            F.sum("total").alias("total"),
            totals_by(col("hour"), HOURS_PER_DAY).alias("by_hour"),
        )
        .select(
            "service",
            "total",
            (array_position(by_hour, array_max(by_hour)) - 1)
            .cast("int")
            .alias("peak_hour"),
            transform(by_hour, lambda hour_total: hour_total / col("total")).alias(
                "profile"
            ),
        )
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add a ``cluster`` column using k-means, with one centroid aggregation per iteration.

    The initial assignment buckets services by peak hour. No iteration increases the cost, so the
    result is never worse than that baseline. Spark ML's k-means cannot guarantee this because it
    does not accept initial centroids. Iteration stops when no service is reassigned.
    """
    assignment = floor(col("peak_hour") * num_clusters / HOURS_PER_DAY).cast("int")
    centroids, _ = _compute_centroids(profiles, assignment, assignment)
    while 0 < len(centroids) < num_clusters:
        farthest = F.max(struct(array_min(_squared_distances(centroids)), "profile"))
        centroids.append(profiles.agg(farthest["profile"]).first()[0])
    while centroids:
        new_assignment = _nearest_centroid(centroids)
        centroids, num_reassigned = _compute_centroids(
            profiles, new_assignment, assignment
        )
        if not num_reassigned:
            break
        assignment = new_assignment
    return profiles.withColumn("cluster", assignment)


def _compute_centroids(
    profiles: DataFrame, cluster: Column, previous_cluster: Column
) -> tuple[list[Centroid], int]:
    """Return the mean profile of each ``cluster`` and the number of reassigned services."""
    mean_profile = array(*(avg(col("profile")[hour]) for hour in range(HOURS_PER_DAY)))
    cluster_stats = sorted(
        profiles.select(
            "profile", cluster.alias("cluster"), previous_cluster.alias("before")
        )
        .groupBy("cluster")
        .agg(
            mean_profile.alias("centre"),
            count_if(col("cluster") != col("before")).alias("moved"),
        )
        .collect()
    )
    # Round so that floating-point summation order cannot prevent convergence.
    centroids = [[round(share, 12) for share in row.centre] for row in cluster_stats]
    return centroids, sum(row.moved for row in cluster_stats)


def _squared_distances(centroids: Sequence[Centroid]) -> Column:
    def squared_distance(centroid: Column) -> Column:
        squared_diffs = zip_with("profile", centroid, lambda x, y: F.pow(x - y, 2))
        return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)

    return transform(
        nested_literal(centroids, "array<array<double>>"), squared_distance
    )


def _nearest_centroid(centroids: Sequence[Centroid]) -> Column:
    candidates = transform(
        _squared_distances(centroids), lambda dist, i: struct(dist, i.alias("number"))
    )
    return array_min(candidates)["number"]


def service_load_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group services into four clusters by daily load, for capacity planning and alerting."""
    profiles = build_load_profiles(read_table(spark, data_dir, "stored_rollups"))
    materialized_profiles = materialize(
        profiles, create_intermediate_folder(spark, "profiles")
    )
    return cluster_profiles(materialized_profiles).drop("profile")
