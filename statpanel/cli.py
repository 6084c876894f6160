"""Run a job on a source. "statpanel JOB --help" describes a job and its options."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from types import UnionType
from typing import Any, Literal, get_args, get_origin

from statpanel.catalog import JOBS
from statpanel.session import build_session
from statpanel.storage import files
from statpanel.storage.csv import write_csv
from statpanel.storage.parquet import write_table
from statpanel.storage.workspace import temporary_workspace

WRITERS = {"parquet": write_table, "csv": write_csv}

_CONVERTERS = {int: int, float: float, str: str, date: date.fromisoformat}


def _add_cli_option(
    parser: argparse.ArgumentParser, name: str, kind: Any, default: Any
) -> None:
    """Add a CLI option for a parameter, or one per field for a dataclass. Mappings are skipped."""
    flag = "--" + name.replace("_", "-")
    common_kwargs = {"default": default, "help": "default: %(default)s"}
    if dataclasses.is_dataclass(kind):
        for field in dataclasses.fields(kind):
            _add_cli_option(
                parser, field.name, field.type, getattr(default, field.name)
            )
    elif kind is bool:
        parser.add_argument(flag, action="store_true")
    elif get_origin(kind) is Literal:
        parser.add_argument(flag, choices=get_args(kind), **common_kwargs)
    elif get_origin(kind) is Sequence:
        parser.add_argument(
            flag, type=_CONVERTERS[get_args(kind)[0]], nargs="+", **common_kwargs
        )
    elif get_origin(kind) is UnionType:
        _add_cli_option(parser, name, get_args(kind)[0], default)
    elif kind in _CONVERTERS:
        parser.add_argument(flag, type=_CONVERTERS[kind], **common_kwargs)


def setting(text: str) -> tuple[str, str]:
    """Parse ``KEY=VALUE`` into a key-value pair."""
    key, value = text.split("=", 1)
    return key, value


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading session and source."""
    return list(inspect.signature(job).parameters.values())[2:]


def build_parser(jobs: Sequence[Callable] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, generated from its docstring and signature."""
    parser = argparse.ArgumentParser(prog="statpanel", description=__doc__)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in jobs:
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            job.__name__, help=summary, description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "source", help="the folder to read, or the service's address"
        )
        for param in _get_job_parameters(job):
            if param.name == "output":
                subparser.add_argument("output", help="the folder for the job's tables")
            else:
                _add_cli_option(subparser, param.name, param.annotation, param.default)
        subparser.add_argument(
            "--save", metavar="PATH", help="a new folder for the returned rows"
        )
        subparser.add_argument(
            "--format", choices=WRITERS, default="parquet", help="for --save"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
        subparser.add_argument(
            "--conf",
            type=setting,
            action="append",
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
    return parser


def _build_job_kwargs(args: argparse.Namespace) -> dict[str, Any]:
    """Build the job's keyword arguments, reconstructing dataclasses from their fields."""
    arg_values = vars(args)
    kwargs = {}
    for param in _get_job_parameters(args.job):
        if dataclasses.is_dataclass(param.annotation):
            fields = dataclasses.fields(param.annotation)
            kwargs[param.name] = param.annotation(
                *(arg_values[field.name] for field in fields)
            )
        elif param.name in arg_values:
            kwargs[param.name] = arg_values[param.name]
    return kwargs


def main(argv: Sequence[str] | None = None, jobs: Sequence[Callable] = JOBS) -> None:
    """Run the job named on the command line, then show or save its result."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("statpanel").setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf or ()))
    if args.save and files.exists(spark, args.save):
        raise SystemExit(
            f"statpanel: {args.save} exists already; --save needs a new path"
        )
    with temporary_workspace(spark):
        result = args.job(spark, args.source, **_build_job_kwargs(args))
        if args.save:
            WRITERS[args.format](result, args.save)
        else:
            result.show(truncate=40)
