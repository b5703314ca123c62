"""Command-line interface."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path
from types import NoneType

from tracetally.jobs.catalog import Job, discover_jobs
from tracetally.jobs.maintenance.ageing import compact, expire
from tracetally.jobs.span_rate.job import SpanRateJob
from tracetally.jobs.span_rate.live import TRIGGER_SECONDS, start_live
from tracetally.plans.errors import ConfigError
from tracetally.plans.job_config import JobConfig, span_rate_config
from tracetally.session import build_session
from tracetally.sinks.database import DatabaseTable
from tracetally.sinks.target import TargetTable
from tracetally.sources.messages import ENCODINGS, PROTOBUF
from tracetally.sources.topics import DEFAULT_TOPIC, KafkaTopic
from tracetally.storage import Folder, releasing_interim_tables
from tracetally.streaming.runner import finish

PASSWORD_ENV_VAR = "TRACETALLY_DB_PASSWORD"
_CONFIG_HELP = "a JSON config (default: the span rate)"
# argparse settings keyed by the type of an option's default. Jobs use tuples only for lists of
# timestamps, and None only for a config or a disabled limit.
_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    NoneType: {"type": int},
    str: {},
    datetime: {"type": datetime.fromisoformat},
    tuple: {"type": datetime.fromisoformat, "nargs": "+"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options.command(options)
    except ConfigError as error:
        print(f"invalid config: {error}", file=sys.stderr)
        return 2
    return 0


def _list(options: argparse.Namespace) -> None:
    """List the built-in jobs."""
    for name, job in sorted(discover_jobs().items()):
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    """Run a built-in job on a folder of input tables."""
    job_kwargs = {name: getattr(options, name) for name in _defaults(options.job)}
    if getattr(options, "config", None):
        job_kwargs["config"] = _load_config(options)
    with releasing_interim_tables():
        result = options.job(build_session(), options.data, **job_kwargs)
        if options.output:
            result.write.parquet(options.output)
        else:
            result.show()


def _check(options: argparse.Namespace) -> None:
    """Validate a config and print its table definition."""
    config = _load_config(options)
    if config.connection.host:
        print(
            ";\n".join(
                DatabaseTable(config.table, config.connection).create_statements()
            )
        )
    else:
        print(config.table.to_json())


def _live(options: argparse.Namespace) -> None:
    """Run a streaming rollup of a Kafka topic until stopped."""
    job = _build_span_rate_job(options)
    spark = build_session()
    topic = KafkaTopic(options.brokers, options.topic, dict(options.kafka_option))
    records = topic.stream(spark, from_latest=not options.from_earliest)
    finish(
        start_live(
            job, records, Folder(spark, options.checkpoint), options.trigger_seconds
        )
    )


def _backfill(options: argparse.Namespace) -> None:
    """Backfill the days covered by an archived topic."""
    job = _build_span_rate_job(options)
    intake = job.backfill(build_session().read.parquet(options.archive), options.period)
    print(
        f"{intake.quarantined().count()} messages quarantined in {intake.folder.path}"
    )


def _files(options: argparse.Namespace) -> None:
    """List a table's current data folders for use with any Parquet reader."""
    print(*_open_target_table(_load_config(options), options).current(), sep="\n")


def _expire(options: argparse.Namespace) -> None:
    """Apply a table's TTL, and list the folders that can now be deleted."""
    table = _open_target_table(_load_config(options), options)
    expire(table, options.now)
    print(*table.superseded(), sep="\n")


def _compact(options: argparse.Namespace) -> None:
    """Merge the rows of each window, and list the folders that can now be deleted."""
    config = _load_config(options)
    table = _open_target_table(config, options)
    compact(table, config.rollup, options.day)
    print(*table.superseded(), sep="\n")


def _load_config(options: argparse.Namespace) -> JobConfig:
    if not options.config:
        return span_rate_config()
    config = JobConfig.from_json(options.config.read_text(encoding="utf-8"))
    password = os.environ.get(PASSWORD_ENV_VAR, config.connection.password)
    return replace(config, connection=replace(config.connection, password=password))


def _build_span_rate_job(options: argparse.Namespace) -> SpanRateJob:
    config = _load_config(options)
    warehouse = Folder(build_session(), options.warehouse)
    return SpanRateJob(config, warehouse, options.encoding, options.strict)


def _open_target_table(config: JobConfig, options: argparse.Namespace) -> TargetTable:
    return TargetTable.open(
        Folder(build_session(), options.warehouse) / config.table.folder_name
    )


def _defaults(job: Job) -> dict[str, object]:
    """Return the defaults of the optional job parameters that can be set from the CLI."""
    parameters = inspect.signature(job).parameters.values()
    non_config_params = (
        parameter for parameter in parameters if parameter.name != "config"
    )
    return {
        p.name: p.default
        for p in non_config_params
        if type(p.default) in _ARGPARSE_KWARGS_BY_TYPE
    }


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.set_defaults(job=job)
    parser.add_argument("--data", required=True, help="the folder of input tables")
    parser.add_argument(
        "--output", help="a new folder for the result (default: show some rows)"
    )
    if "config" in inspect.signature(job).parameters:
        parser.add_argument("--config", type=Path, help=_CONFIG_HELP)
    for name, default in _defaults(job).items():
        option = f"--{name.replace('_', '-')}"
        parser.add_argument(
            option, default=default, **_ARGPARSE_KWARGS_BY_TYPE[type(default)]
        )


def _build_parser() -> argparse.ArgumentParser:
    config_parser = argparse.ArgumentParser(add_help=False)
    config_parser.add_argument("--config", type=Path, help=_CONFIG_HELP)
    table_parser = argparse.ArgumentParser(add_help=False, parents=[config_parser])
    table_parser.add_argument(
        "--warehouse", required=True, help="the shared folder for tables"
    )
    message_parser = argparse.ArgumentParser(add_help=False, parents=[table_parser])
    message_parser.add_argument("--encoding", choices=ENCODINGS, default=PROTOBUF)
    message_parser.add_argument(
        "--strict", action="store_true", help="fail on a bad message"
    )

    parser = argparse.ArgumentParser(
        prog="tracetally", description="Roll trace spans up."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        command.set_defaults(command=handler)
        return command

    add_command("list", _list)
    job_subparsers = add_command("run", _run).add_subparsers(
        required=True, metavar="job"
    )
    for name, job in discover_jobs().items():
        _add_job_options(job_subparsers.add_parser(name, description=job.__doc__), job)
    add_command("check", _check, config_parser)
    command = add_command("live", _live, message_parser)
    command.add_argument(
        "--brokers", required=True, help="host:port of the Kafka brokers"
    )
    command.add_argument("--topic", default=DEFAULT_TOPIC)
    command.add_argument("--checkpoint", required=True, help="where progress is kept")
    command.add_argument("--trigger-seconds", type=float, default=TRIGGER_SECONDS)
    command.add_argument(
        "--from-earliest", action="store_true", help="read the history too"
    )
    command.add_argument(
        "--kafka-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
    )
    command = add_command("backfill", _backfill, message_parser)
    command.add_argument(
        "--archive", required=True, help="a Parquet table with a payload column"
    )
    command.add_argument(
        "--period",
        type=datetime.fromisoformat,
        nargs=2,
        metavar=("SINCE", "UNTIL"),
        help="replace all rows of this period on the table's clock, and no others",
    )
    add_command("files", _files, table_parser)
    command = add_command("expire", _expire, table_parser)
    command.add_argument(
        "--now",
        type=datetime.fromisoformat,
        required=True,
        help="the time on the table's clock",
    )
    command = add_command("compact", _compact, table_parser)
    command.add_argument(
        "--day",
        type=date.fromisoformat,
        action="append",
        help="a day to compact (default: all)",
    )
    return parser
