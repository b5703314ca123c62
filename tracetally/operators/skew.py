"""Skew detection and salted joins for groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tracetally.storage import create_intermediate_folder, materialize_with_count

# Groups above this row limit are split across tasks. The limit can be overridden per session.
GROUP_LIMIT_SETTING = "spark.tracetally.maxGroupRows"
MAX_GROUP_ROWS = 250_000
# Maximum number of key hashes to broadcast, at about 12 bytes each.
MAX_BROADCAST_KEYS = 500_000
# Expected sample count for a group at the limit, which estimates its size to within about 7%.
_SAMPLES_AT_LIMIT = 200
# Skewed groups get one salt bucket per sampled row, up to this cap. Many small buckets balance well.
_MAX_BUCKETS = 2**17
# In a many-to-many join, the cost per key is the product of both sides' row counts. Use a much
# lower skew threshold, and coarser buckets because each bucket replicates the other side.
_MANY_TO_MANY_DIVISOR = 25
_SAMPLES_PER_COARSE_BUCKET = 100


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a group is split across tasks."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(MAX_GROUP_ROWS)))


def broadcast_if_small(keys: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint to a key hash table if its upper bound ``max_rows`` is small enough."""
    return broadcast(keys) if max_rows <= MAX_BROADCAST_KEYS else keys


class SkewedGroups:
    """Groups of ``keys`` that are too large for a single task. Falsy if there are none.

    Sizes are estimated from a random sample of key hashes, so very little data is shuffled. The
    estimates only affect how work is distributed, not the results.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], both_sides: bool = False):
        divisor = _MANY_TO_MANY_DIVISOR if both_sides else 1
        row_limit = max(1, get_max_group_rows(rows.sparkSession) // divisor)
        sample_threshold = min(row_limit, _SAMPLES_AT_LIMIT)
        self._keys = list(keys)
        sampled = rows.select(*keys).sample(sample_threshold / row_limit, seed=0)
        counts = sampled.groupBy(xxhash64(*keys).alias("_group")).count()
        samples_per_bucket = (
            min(sample_threshold, _SAMPLES_PER_COARSE_BUCKET) if both_sides else 1
        )
        num_buckets = least(
            F.ceil(col("count") / samples_per_bucket), lit(_MAX_BUCKETS)
        ).cast("int")
        is_skewed = col("count") > sample_threshold
        unskewed_stats = Observation()
        counts = counts.observe(
            unskewed_stats, F.sum(when(~is_skewed, col("count"))).alias("probes")
        )
        skewed = counts.filter(is_skewed).select("_group", num_buckets.alias("_pieces"))
        skewed, self._count = materialize_with_count(
            skewed, create_intermediate_folder(rows.sparkSession, "groups")
        )
        self._groups = broadcast_if_small(skewed, self._count)
        self._tasks_outside = ceil(
            (unskewed_stats.get["probes"] or 0) / sample_threshold
        )

    def __bool__(self) -> bool:
        return self._count > 0

    def inside(self, rows: DataFrame) -> DataFrame:
        """Return the rows in skewed groups."""
        return self._match(rows, "left_semi")

    def outside(self, rows: DataFrame) -> DataFrame:
        """Return the rows in unskewed groups."""
        return self._match(rows, "left_anti") if self else rows

    def dealt_outside(self, rows: DataFrame) -> DataFrame:
        """Repartition unskewed rows by key into partitions of roughly the group row limit.

        By default, partitions grow with the table: Spark never exceeds the session's shuffle
        partition count, and coalesces by compressed size, which is far below the memory needed
        for sorting and grouping.
        """
        rows = self.outside(rows)
        if self._tasks_outside <= 1:
            return rows.repartition(*self._keys)
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        return rows.repartition(max(self._tasks_outside, parallelism), *self._keys)

    def look_up(
        self, rows: DataFrame, lookup: DataFrame, salt_by: Column | str
    ) -> DataFrame:
        """Left-join ``lookup`` to ``rows`` on the keys, salting only the skewed groups.

        Skewed groups are bucketed by a hash of ``salt_by``, with lookup rows replicated per bucket.
        """
        if not self:
            return rows.join(lookup, self._keys, "left")
        left, right = self.salted(rows, lookup, salt_by, "_salt")
        return left.join(right, [*self._keys, "_salt"], "left").drop("_salt")

    def salted(
        self,
        rows: DataFrame,
        other_rows: DataFrame,
        salt_by: Column | str,
        salt_col: str,
    ) -> list[DataFrame]:
        """Add ``salt_col``, hashing ``rows`` into buckets and replicating ``other_rows`` to each."""
        num_buckets = coalesce("_pieces", lit(1))
        hashed_salt = pmod(xxhash64(salt_by), num_buckets).cast("int")
        exploded_salts = explode(sequence(lit(0), num_buckets - 1))
        return [
            self._match(side, "left")
            .withColumn(salt_col, salt)
            .drop("_group", "_pieces")
            for side, salt in ((rows, hashed_salt), (other_rows, exploded_salts))
        ]

    def _match(self, rows: DataFrame, how: str) -> DataFrame:
        return rows.join(self._groups, xxhash64(*self._keys) == col("_group"), how)


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner-join two DataFrames, salting join keys that are skewed on either or both sides.

    A key that is skewed on both sides is split across every pair of left and right salt buckets.
    """
    left_skew, right_skew = (
        SkewedGroups(side, keys, both_sides=True) for side in (left, right)
    )
    left_row = struct(*left.columns)
    right_row = struct(*right.columns)
    salt_cols = []
    if left_skew:
        salt_cols.append("_left_salt")
        left, right = left_skew.salted(left, right, left_row, salt_cols[-1])
    if right_skew:
        salt_cols.append("_right_salt")
        right, left = right_skew.salted(right, left, right_row, salt_cols[-1])
    return left.join(right, [*keys, *salt_cols]).drop(*salt_cols)
