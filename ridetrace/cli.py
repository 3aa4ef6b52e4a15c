"""Command-line interface. Arguments and help come from each function's signature and docstring."""

import argparse
import inspect
import json
from collections.abc import Sequence
from datetime import date, datetime
from types import NoneType, UnionType
from typing import Literal, get_args, get_origin

from pyspark.sql import SparkSession

from ridetrace import catalog
from ridetrace.session import build_session

_PREVIEW_ROWS = 40
_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the job or query named in ``argv``, then preview the result or write it as Parquet."""
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    output = arguments.pop("output", None)
    result = command(
        spark or build_session(f"ridetrace {command.__name__}"), **arguments
    )
    if output:
        result.write.parquet(output)
    else:
        result.show(_PREVIEW_ROWS, truncate=60)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one per query, nested under ``query``."""
    parser = argparse.ArgumentParser(prog="ridetrace")
    job_subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in catalog.discover_jobs().values():
        _add_command(job_subparsers, job)
    query_parser = job_subparsers.add_parser(
        "query", help="Answer a question from a folder of tables."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="QUERY")
    for function in catalog.queries().values():
        _add_command(query_subparsers, function).add_argument(
            "--output",
            help="a new folder for the whole result as Parquet, instead of a preview",
        )
    return parser


def _add_command(
    subparsers: argparse.Action, function: catalog.Command
) -> argparse.ArgumentParser:
    description = inspect.getdoc(function).replace("``", "")
    parser = subparsers.add_parser(
        function.__name__.replace("_", "-"),
        help=description.splitlines()[0],
        description=description,
    )
    parser.set_defaults(command=function)
    for name, parameter in list(inspect.signature(function).parameters.items())[1:]:
        options = _get_argument_options(parameter.annotation)
        if parameter.default is parameter.empty:
            options["required"] = True
        else:
            options["default"] = parameter.default
        parser.add_argument(f"--{name.replace('_', '-')}", **options)
    return parser


def _get_argument_options(annotation: type) -> dict:
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if origin is UnionType:
        return _get_argument_options(
            next(arg for arg in type_args if arg is not NoneType)
        )
    if origin is Literal:
        return {"choices": type_args}
    if origin is dict:
        return {"type": json.loads, "metavar": "JSON"}
    if origin in (list, Sequence):
        return {**_get_argument_options(type_args[0]), "nargs": "+"}
    return {"type": _PARSERS.get(annotation, annotation)}
