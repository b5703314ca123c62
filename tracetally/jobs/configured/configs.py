"""Loading and validation of the rollup config table."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, count_if, inline, lit, struct

from tracetally.plans.errors import ConfigError
from tracetally.plans.job_config import JobConfig, read_config
from tracetally.plans.rollup_spec import RollupSpec
from tracetally.sources.records import RecordReader
from tracetally.sources.tables import read_table

log = logging.getLogger(__name__)

# Configs that share a pass over the records become one query plan, which must stay small.
CONFIGS_PER_PASS = 32


@dataclass
class ConfigSet:
    """Valid configs, errors for invalid configs, and warnings for both, by ``config_id``."""

    valid: dict[int, JobConfig] = field(default_factory=dict)
    faulty: dict[int, ConfigError] = field(default_factory=dict)
    remarks: list[tuple[int, str]] = field(default_factory=list)


def load_configs(configs: DataFrame) -> ConfigSet:
    """Parse and validate configs. Checks and runs share this, so an 'ok' config always runs."""
    config_set = ConfigSet()
    for config_id, body in configs.select("config_id", "body").toLocalIterator():
        try:
            config, issues = read_config(body)
        except ConfigError as error:
            config_set.faulty[config_id] = error
            config_set.remarks.append((config_id, f"is skipped: {error}"))
            continue
        config_set.valid[config_id] = config
        config_set.remarks += [
            (config_id, f"runs with a default instead: {issue}") for issue in issues
        ]
        if config.connection.host:
            config_set.remarks.append(
                (config_id, "is written to files, not to its db.host")
            )
    for warning in config_set.remarks:
        log.warning("config %d %s", *warning)
    return config_set


def batch_config_ids(config_ids: Iterable[int]) -> list[list[int]]:
    """Split config IDs into batches, each processed in a single pass over the records."""
    sorted_ids = sorted(config_ids)
    starts = range(0, len(sorted_ids), CONFIGS_PER_PASS)
    return [sorted_ids[start : start + CONFIGS_PER_PASS] for start in starts]


def check_configs(configs: DataFrame, records: DataFrame) -> DataFrame:
    """Return each config's status and, if it is 'ok', its usable and rejected record counts."""
    config_set = load_configs(configs)
    null_counts = pa.nulls(len(config_set.faulty), pa.int64())
    error_columns = {
        "config_id": pa.array(config_set.faulty, pa.int64()),
        "status": pa.array(
            [error.status for error in config_set.faulty.values()], pa.string()
        ),
        "usable": null_counts,
        "rejected": null_counts,
    }
    count_dfs = (
        _count_valid_records(
            {config_id: config_set.valid[config_id].rollup for config_id in config_ids},
            records,
        )
        for config_ids in batch_config_ids(config_set.valid)
    )
    return reduce(
        DataFrame.union,
        count_dfs,
        configs.sparkSession.createDataFrame(pa.table(error_columns)),
    )


def rollup_config_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every rollup config and count the records it would accept or reject."""
    return check_configs(
        read_table(spark, data_dir, "rollup_configs"),
        read_table(spark, data_dir, "span_records"),
    )


def _count_valid_records(specs: dict[int, RollupSpec], records: DataFrame) -> DataFrame:
    reader = RecordReader(specs.values())
    summaries = []
    for config_id, spec in specs.items():
        valid_count = count_if(reader.reason(spec).isNull())
        counts = valid_count.alias("usable"), (count("*") - valid_count).alias(
            "rejected"
        )
        summaries.append(struct(lit(config_id).cast("long"), lit("ok"), *counts))
    return (
        reader.extract(records)
        .agg(array(*summaries).alias("lines"))
        .select(inline("lines"))
    )
