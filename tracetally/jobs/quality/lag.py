"""Measure ingestion lag: the time from a span's end to its arrival."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exists,
    lit,
    shiftright,
    when,
)

from tracetally.functions.clock import to_epoch_ms, ns_to_ms
from tracetally.functions.integers import divide_toward_zero, sum_if
from tracetally.operators.spans import labelled
from tracetally.sources.tables import read_table

PERCENTILES = (50, 95, 99)
# Lags are ranked in blocks of 2**16 milliseconds, which bounds what one task has to sort.
_BLOCK_BITS = 16


def compute_lag_percentiles(
    spans: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute exact nearest-rank percentiles of ingestion lag per service.

    To avoid sorting a service's rows, count them per millisecond of lag and sum those counts per
    block. The block totals locate each target rank, and only those blocks are sorted.
    """
    lag, rows = col("lag_ms"), col("rows")
    # A non-nullable join key adds no null filter, so both sides of the join share one scan.
    non_null_lag = coalesce(
        to_epoch_ms(col("received_at")) - ns_to_ms("end_ns"), lit(0)
    )
    histogram = (
        labelled(spans)
        .filter((col("end_ns") > 0) & col("received_at").isNotNull())
        .groupBy("service", non_null_lag.alias("lag_ms"))
        .agg(count("*").alias("rows"))
        .withColumn("block", shiftright(lag, _BLOCK_BITS))
    )
    service_window = Window.partitionBy("service")
    ranks = {p: divide_toward_zero(col("row_count") * p + 99, 100) for p in percentiles}
    target_blocks = (
        histogram.groupBy("service", "block")
        .agg(
            F.sum(rows).alias("rows"),
            F.max(lag).alias("max_ms"),
            sum_if(lag > 10_000, "rows").alias("over_10s"),
        )
        .withColumns(
            {
                "row_count": F.sum(rows).over(service_window),
                "max_ms": F.max("max_ms").over(service_window),
                "over_10s": F.sum("over_10s").over(service_window),
                "before": F.sum(rows).over(service_window.orderBy("block")) - rows,
            }
        )
        .filter(
            exists(
                array(*ranks.values()), lambda n: (n - col("before")).between(1, rows)
            )
        )
        .drop("rows")
    )
    block_window = Window.partitionBy("service", "block").orderBy(lag)
    percentile_aggs = {
        f"p{p}_ms": F.min(when(col("upto") >= rank, lag)) for p, rank in ranks.items()
    }
    return (
        histogram.join(target_blocks, ["service", "block"])
        .withColumn("upto", col("before") + F.sum(rows).over(block_window))
        .groupBy("service", "row_count", "max_ms", "over_10s")
        .agg(*(expr.alias(name) for name, expr in percentile_aggs.items()))
        .select("service", "row_count", *percentile_aggs, "max_ms", "over_10s")
    )


def ingest_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact ingestion lag percentiles per service to identify slow exporters."""
    return compute_lag_percentiles(read_table(spark, data_dir, "spans"))
