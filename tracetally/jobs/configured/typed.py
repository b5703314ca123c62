"""Store the same rollup with different column types to compare their range and precision."""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tracetally.jobs.configured.rollups import ConfiguredRollups
from tracetally.plans.column_types import FLOAT, ColumnType
from tracetally.plans.errors import ConfigError
from tracetally.plans.job_config import JobConfig, load_bundled_json
from tracetally.sources.tables import read_table
from tracetally.storage import resolve_job_folder

MEASURE_TYPES = "UInt32,UInt64,Float32"
_WORD_BASE = 2**32


def status_bytes_config(measure_type: str) -> JobConfig:
    """Build a config for response bytes per minute, service and status, as ``measure_type``."""
    raw_config = load_bundled_json("status_bytes")
    raw_config["dbFields"][-1]["type"] = measure_type
    config = JobConfig.from_json(json.dumps(raw_config))
    if config.connection.host:
        raise ConfigError("table", "these tables are kept in files, not at db.host")
    return config


def declared_column_types(
    spark: SparkSession,
    data_dir: str,
    measure_types: str = MEASURE_TYPES,
    strict: bool = False,
    work_dir: str = "",
) -> DataFrame:
    """Store response bytes with millisecond times, numeric statuses and several measure types.

    Rejected records and groups that do not fit a table's column types are quarantined, or
    fail the job in ``strict`` mode.
    """
    configs = dict(enumerate(map(status_bytes_config, measure_types.split(","))))
    rollups = ConfiguredRollups(
        configs, resolve_job_folder(spark, "typed", work_dir), strict
    )
    records = read_table(spark, data_dir, "span_records")
    rollups.backfill(records.filter(col("event_ms").isNull() | (col("event_ms") > 0)))

    dfs = []
    for table in rollups.tables.values():
        measure = table.spec.columns[-1]
        stored_df = table.rows().withColumn(
            "bytes", _to_exact_decimal(col("bytes"), measure.stored_as)
        )
        dfs.append(stored_df.select(lit(measure.type).alias("measure_type"), "*"))
    return reduce(DataFrame.union, dfs)


def _to_exact_decimal(value: Column, column_type: ColumnType) -> Column:
    """Convert a whole number to an exact decimal. Casting a float directly would lose digits."""
    if column_type.kind == FLOAT:
        high = (value / _WORD_BASE).cast("long")
        low = (value.cast("double") % _WORD_BASE).cast("long")
        value = high.cast("decimal(19,0)") * _WORD_BASE + low
    return value.try_cast("decimal(20,0)")
