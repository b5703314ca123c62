"""Run multiple rollup configs over the same JSON records.

Parsing is by far the most expensive step, so it is shared: each record is parsed into typed
columns once per batch of configs, and each config then aggregates only the columns it needs.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from datetime import UTC, datetime
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    lit,
    map_filter,
    map_from_arrays,
    map_values,
    raise_error,
    size,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from tracetally.functions.clock import to_epoch_ms, to_local_timestamp
from tracetally.jobs.configured.configs import load_configs, batch_config_ids
from tracetally.operators.rollup import EVENT_COUNT_COL, partial_rollup, rollup
from tracetally.plans.job_config import JobConfig
from tracetally.plans.names import quoted
from tracetally.plans.rollup_spec import RollupSpec
from tracetally.session import CONCURRENT_WRITER_SETTINGS, overriding
from tracetally.sinks.loads import LoadTables
from tracetally.sinks.target import TargetTable
from tracetally.sources.records import RecordReader
from tracetally.sources.tables import SCHEMAS, read_table, stream_table
from tracetally.storage import Folder, resolve_job_folder, create_empty_df
from tracetally.streaming.closing import WindowCloser
from tracetally.streaming.guard import is_future_event
from tracetally.streaming.runner import StreamRunner, finish

MAX_CONCURRENT_WRITES = 8
_COMBINED_ROLLUP_SCHEMA = "config_id bigint, timestamp timestamp_ntz, group_values array<string>, measure bigint"


class ConfiguredRollups:
    """Runs rollup configs, writing each to ``<warehouse>/config_id=<id>/<table>``.

    Records rejected by a config are quarantined, or fail the run in ``strict`` mode.
    """

    def __init__(
        self, configs: Mapping[int, JobConfig], warehouse: Folder, strict: bool = False
    ):
        self.warehouse = warehouse
        self.configs = dict(configs)
        self.strict = strict
        self.tables = {
            config_id: TargetTable.create(
                warehouse / f"config_id={config_id}", config.table, strict
            )
            for config_id, config in configs.items()
        }
        self._intake = LoadTables(warehouse / "intake", "outcome")
        self._partials = LoadTables(warehouse / "partials", "config")

    def backfill(self, records: DataFrame) -> None:
        """Compute and upsert all windows for every config, leaving other stored rows unchanged."""
        self._intake = LoadTables(self.warehouse.new_child("intake"), "outcome")

        @inheritable_thread_target(records.sparkSession)
        def upsert_rollup(config_id: int, events: DataFrame) -> None:
            spec = self.configs[config_id].rollup
            self.tables[config_id].upsert(
                rollup(events, spec).select(*spec.row_columns), spec
            )

        with ThreadPoolExecutor(MAX_CONCURRENT_WRITES) as pool:
            for config_ids in batch_config_ids(self.configs):
                with self._parsed(records, config_ids, "archive") as events_by_config:
                    list(
                        pool.map(
                            upsert_rollup, events_by_config, events_by_config.values()
                        )
                    )

    def start(self, records: DataFrame, runner: StreamRunner) -> list[StreamingQuery]:
        """Start streaming queries that insert each config's windows once, when they close.

        One query parses records and writes partial aggregates. Each config has its own downstream
        query, and therefore its own watermark. Only positive event times are aggregated.
        """
        closers = {
            config_id: WindowCloser(
                config.rollup,
                self._partials,
                str(config_id),
                runner.branch(f"config_id={config_id}"),
            )
            for config_id, config in self.configs.items()
        }

        def process_batch(batch_df: DataFrame, load_id: str) -> None:
            for config_ids in batch_config_ids(self.configs):
                with self._parsed(batch_df, config_ids, load_id) as events_by_config:
                    counts = self._land(events_by_config, load_id)
                for config_id in config_ids:
                    closers[config_id].landed(
                        load_id, counts[f"{config_id}"], counts[f"{config_id}_ahead"]
                    )

        queries = [
            runner.upstream(runner.branch("parse").start(records, process_batch))
        ]
        for config_ids in batch_config_ids(self.configs):
            config_queries = [
                closers[config_id].start(self.tables[config_id].insert)
                for config_id in config_ids
            ]
            if runner.trigger_seconds is None:
                finish(config_queries)
            queries += config_queries
        return queries

    def rows(self) -> DataFrame:
        """Union all tables as ``config_id``, ``timestamp``, ``group_values`` and ``measure``."""
        dfs = [create_empty_df(self.warehouse.spark, _COMBINED_ROLLUP_SCHEMA)]
        for config_id, table in self.tables.items():
            _, *groups, measure = (
                col(quoted(name)) for name in table.spec.column_names
            )
            timestamp = to_local_timestamp(to_epoch_ms(table.time), utc_offset_hours=0)
            group_values = array(*(group.cast("string") for group in groups))
            dfs.append(
                table.read().select(
                    lit(config_id), timestamp, group_values, measure.cast("long")
                )
            )
        return _union_balanced(dfs)

    def quarantined(
        self, config_id: int, schema: str = SCHEMAS["span_records"]
    ) -> DataFrame:
        """Return the records rejected by a config, with their original body and the ``reason``."""
        quarantine_schema = StructType.fromDDL(
            f"record struct<{schema}>, reasons map<bigint, string>"
        )
        reason = try_element_at("reasons", lit(config_id).cast("long")).alias("reason")
        rejected_df = self._intake.read("quarantined", quarantine_schema).select(
            "record.*", reason
        )
        return rejected_df.filter(col("reason").isNotNull())

    @contextmanager
    def _parsed(
        self, records: DataFrame, config_ids: Sequence[int], load_id: str
    ) -> Iterator[dict[int, DataFrame]]:
        """Parse records and yield the valid events for each config in ``config_ids``.

        A single write stages the typed values until the context exits and persists rejected records.
        """
        spark = records.sparkSession
        specs = {config_id: self.configs[config_id].rollup for config_id in config_ids}
        reader = RecordReader(specs.values())
        outcomes_df = _extract_values_and_rejects(records, reader, specs, self.strict)
        schema = outcomes_df.drop("record", "reasons", "outcome").schema
        time_cols = [
            name for name in ("event_ms", "received_at") if name in schema.names
        ]
        with ExitStack() as stack:
            with overriding(spark, CONCURRENT_WRITER_SETTINGS):
                partitions = stack.enter_context(self._intake.staged(outcomes_df))
            if "quarantined" in partitions:
                self._intake.publish(
                    "quarantined",
                    partitions["quarantined"],
                    f"{load_id}-{config_ids[0]}",
                )
            paths = [partitions["parsed"].path] if partitions else []
            parsed_df = spark.read.schema(schema).parquet(*paths)
            valid_dfs = {
                config_id: parsed_df.filter(reader.reason(specs[config_id]).isNull())
                for config_id in config_ids
            }
            yield {
                config_id: valid_dfs[config_id].select(
                    *time_cols, *reader.columns(specs[config_id])
                )
                for config_id in config_ids
            }

    def _land(
        self, events_by_config: Mapping[int, DataFrame], load_id: str
    ) -> dict[str, int]:
        """Store all configs' partial aggregates in one write and return event counts per table."""
        dfs, table_names = [], []
        for config_id, events in events_by_config.items():
            config = self.configs[config_id]
            is_future = is_future_event(
                col("event_ms"), "received_at", config.max_ahead_seconds
            )
            table_name = when(is_future, f"{config_id}_ahead").otherwise(f"{config_id}")
            routed_df = events.filter(col("event_ms") > 0).withColumn(
                "config", table_name
            )
            dfs.append(partial_rollup(routed_df, config.rollup, "config"))
            table_names += [f"{config_id}", f"{config_id}_ahead"]
        partials_df = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs
        )
        return self._partials.add_counted(
            partials_df, load_id, EVENT_COUNT_COL, table_names
        )


def configured_rollups_backfill(
    spark: SparkSession, data_dir: str, work_dir: str = ""
) -> DataFrame:
    """Run every valid config over all span records, each into its own table."""
    rollups = _load_valid_rollups(spark, data_dir, work_dir)
    rollups.backfill(read_table(spark, data_dir, "span_records"))
    return rollups.rows()


def configured_rollups_stream(
    spark: SparkSession, data_dir: str, work_dir: str = ""
) -> DataFrame:
    """Run every valid config over the stream of span records, each into its own table."""
    rollups = _load_valid_rollups(spark, data_dir, work_dir)
    runner = StreamRunner(rollups.warehouse / "checkpoint")
    finish(rollups.start(stream_table(spark, data_dir, "span_records"), runner))
    return rollups.rows()


def _load_valid_rollups(
    spark: SparkSession, data_dir: str, work_dir: str
) -> ConfiguredRollups:
    configs = load_configs(read_table(spark, data_dir, "rollup_configs"))
    warehouse = resolve_job_folder(spark, "configured", work_dir)
    report = "".join(
        f"{config_id}\t{warning}\n" for config_id, warning in configs.remarks
    )
    warehouse.remember(f"config_remarks/{datetime.now(UTC):%Y%m%dT%H%M%S}.tsv", report)
    return ConfiguredRollups(configs.valid, warehouse)


def _extract_values_and_rejects(
    records: DataFrame,
    reader: RecordReader,
    specs: Mapping[int, RollupSpec],
    strict: bool,
) -> DataFrame:
    """Emit a row of typed values per record, plus a row with the raw ``record`` if rejected."""
    extracted_df = reader.extract(records)
    reasons_by_config = map_from_arrays(
        lit(list(specs)).cast("array<bigint>"),
        array(*map(reader.reason, specs.values())),
    )
    validated_df = extracted_df.withColumn(
        "reasons", map_filter(reasons_by_config, lambda _, reason: reason.isNotNull())
    )
    error_message = concat(
        lit("strict mode refuses its input: "), map_values("reasons")[0]
    )
    if_rejected = (
        raise_error(error_message) if strict else lit(["parsed", "quarantined"])
    )
    outcomes = when(size("reasons") > 0, if_rejected).otherwise(lit(["parsed"]))
    is_parsed = col("outcome") == "parsed"
    return validated_df.withColumn("outcome", explode(outcomes)).select(
        *(
            when(is_parsed, col(name)).alias(name)
            for name in extracted_df.drop("body").columns
        ),
        when(~is_parsed, struct(*records.columns)).alias("record"),
        when(~is_parsed, col("reasons")).alias("reasons"),
        "outcome",
    )


def _union_balanced(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames as a balanced tree to avoid quadratic query planning time."""
    mid = len(dfs) // 2
    return (
        _union_balanced(dfs[:mid]).union(_union_balanced(dfs[mid:])) if mid else dfs[0]
    )
