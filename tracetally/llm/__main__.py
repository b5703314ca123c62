"""Run one corpus query over a folder of tables: ``python -m tracetally.llm``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from tracetally.jobs.catalog import get_module_jobs
from tracetally.llm import queries
from tracetally.session import build_session
from tracetally.storage import releasing_interim_tables


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query selected on the command line and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m tracetally.llm", description=queries.__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in get_module_jobs(queries).items():
        subparser = subparsers.add_parser(name, help=query.__doc__)
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data", required=True, help="the folder of input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        if "work_dir" in inspect.signature(query).parameters:
            subparser.add_argument(
                "--work-dir", default="", help="a new folder for its files"
            )
    options = vars(parser.parse_args(argv))
    query, data_dir, output_dir = (
        options.pop(name) for name in ("query", "data", "output")
    )
    with releasing_interim_tables():
        query(build_session(), data_dir, **options).write.parquet(output_dir)


if __name__ == "__main__":
    main()
