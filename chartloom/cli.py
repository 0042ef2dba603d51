"""Command-line interface: `chartloom JOB INPUT [options]`. A job's keyword arguments are exposed as options."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path
from types import UnionType
from typing import get_args, get_origin

from chartloom import catalog
from chartloom.session import build_session

# Keyword arguments for `add_argument`, keyed by the option's type annotation.
_ARGPARSE_KWARGS_BY_TYPE = {
    str: {},
    int: {"type": int},
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat, "metavar": "DATE"},
    datetime: {"type": datetime.fromisoformat, "metavar": "TIME"},
    Sequence: {"nargs": "*"},
    Mapping: {
        "type": lambda path: json.loads(Path(path).read_text(encoding="utf-8")),
        "metavar": "JSON_FILE",
    },
}


def build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, derived from the job's signature and docstring."""
    parser = argparse.ArgumentParser(
        prog="chartloom", description="Run a data job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        summary = inspect.getdoc(job)
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.set_defaults(job=job)
        _, source, *options = inspect.signature(job).parameters.values()
        command.add_argument("source", metavar=source.name.upper())
        command.add_argument(
            "--save",
            metavar="PATH",
            help="write the result as Parquet instead of showing it",
        )
        for option in options:
            arg_type = (
                get_args(option.annotation)[0]
                if isinstance(option.annotation, UnionType)
                else option.annotation
            )
            help_text = (
                None
                if isinstance(option.default, Mapping | None)
                else f"default: {option.default}"
            )
            kwargs = _ARGPARSE_KWARGS_BY_TYPE[get_origin(arg_type) or arg_type]
            command.add_argument(
                f"--{option.name.replace('_', '-')}",
                default=argparse.SUPPRESS,
                help=help_text,
                **kwargs,
            )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Run the job specified on the command line, then save or show its result."""
    options = vars(build_parser(jobs or catalog.jobs()).parse_args(argv))
    job = options.pop("job")
    source = options.pop("source")
    output_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("chartloom").setLevel(logging.INFO)
    result = job(build_session(), source, **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=40)
