"""Reconcile stored rates against the archived topic and backfill them from it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tracetally.functions.clock import bucket_start
from tracetally.jobs.maintenance.layout import create_rate_table
from tracetally.jobs.span_rate.job import rollup_spans
from tracetally.jobs.span_rate.replays import ARCHIVED_PERIOD
from tracetally.operators.stored_rates import between
from tracetally.plans.job_config import span_rate_config
from tracetally.plans.rollup_spec import RATE_WINDOW_SECONDS
from tracetally.plans.table_spec import TableColumn
from tracetally.sources.messages import PROTOBUF
from tracetally.sources.rejection import accepted
from tracetally.sources.span_records import SpanRecordReader
from tracetally.sources.tables import read_table


def recompute_rates(messages: DataFrame, encoding: str = PROTOBUF) -> DataFrame:
    """Recompute the rate job's ``ts``, ``service``, ``cnt`` rows as if no data arrived late."""
    spec = span_rate_config().rollup
    records = accepted(
        SpanRecordReader(spec).of_messages(messages.select("payload"), encoding)
    )
    return rollup_spans(records.filter("start_ns > 0"), spec).toDF(
        "ts", "service", "cnt"
    )


def target_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert rates recomputed from the archived topic; ``origin`` records each row's source."""
    stored_rates = read_table(spark, data_dir, "stored_rollups").withColumn(
        "origin", lit("stored")
    )
    table = create_rate_table(
        stored_rates, TableColumn("origin", "LowCardinality(String)")
    )
    recomputed_rates = recompute_rates(read_table(spark, data_dir, "otlp_messages"))
    table.upsert(
        recomputed_rates.withColumn("origin", lit("recomputed")),
        span_rate_config().rollup,
    )
    table.reclaim()
    return table.rows()


def reconcile(
    stored_rates: DataFrame,
    recomputed_rates: DataFrame,
    since: datetime,
    until: datetime,
) -> DataFrame:
    """Compare rates per window and service, using one aggregation instead of an outer join."""
    combined_rates = stored_rates.withColumnRenamed("cnt", "stored").unionByName(
        recomputed_rates.withColumnRenamed("cnt", "recomputed"),
        allowMissingColumns=True,
    )
    match_status = (
        when(col("stored").isNull(), "missing")
        .when(col("recomputed").isNull(), "extra")
        .when(col("stored") == col("recomputed"), "equal")
        .otherwise("differs")
    )
    return (
        between(combined_rates, since, until)
        .withColumn("window_start", bucket_start("ts", RATE_WINDOW_SECONDS))
        .groupBy("window_start", "service")
        .agg(F.sum("stored").alias("stored"), F.sum("recomputed").alias("recomputed"))
        .withColumn("verdict", match_status)
    )


def target_table_reconcile(
    spark: SparkSession,
    data_dir: str,
    period: tuple[datetime, datetime] = ARCHIVED_PERIOD,
) -> DataFrame:
    """Find windows that are missing, double-counted or incomplete because of restarts."""
    recomputed_rates = recompute_rates(read_table(spark, data_dir, "otlp_messages"))
    return reconcile(
        read_table(spark, data_dir, "stored_rollups"), recomputed_rates, *period
    )
