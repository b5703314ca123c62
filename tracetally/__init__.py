"""Windowed rollups of OpenTelemetry traces on Apache Spark."""

from tracetally.operators.rollup import rollup, tumble
from tracetally.plans.errors import ConfigError
from tracetally.plans.job_config import JobConfig, span_rate_config
from tracetally.plans.rollup_spec import GroupField, Measure, RollupSpec
from tracetally.plans.sort_keys import SortKey
from tracetally.plans.table_spec import TableColumn, TableSpec
from tracetally.session import build_session
from tracetally.sinks.intake import Intake
from tracetally.sinks.target import TargetTable
from tracetally.storage import Folder, releasing_interim_tables
from tracetally.streaming.runner import StreamRunner, finish

__all__ = [
    "ConfigError",
    "Folder",
    "GroupField",
    "Intake",
    "JobConfig",
    "Measure",
    "RollupSpec",
    "SortKey",
    "StreamRunner",
    "TableColumn",
    "TableSpec",
    "TargetTable",
    "build_session",
    "finish",
    "releasing_interim_tables",
    "rollup",
    "span_rate_config",
    "tumble",
]
