"""Command-line interface: ``python -m ringtally <command> [options]``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass
from datetime import date, datetime
from types import NoneType
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame

from ringtally.catalog import PACKAGES, get_package_queries
from ringtally.commands import COMMANDS
from ringtally.session import build_session

_ARG_PARSERS = {
    str: str,
    int: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}
_MAX_DISPLAY_ROWS = 40


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Run a command. DataFrames are shown or written to Parquet; other results print as JSON."""
    options = vars((parser or build_parser()).parse_args(argv))
    function = options.pop("function")
    output = options.pop("output", None)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ringtally").setLevel(logging.INFO)

    result = function(build_session(), **options)
    if isinstance(result, DataFrame) and output:
        result.write.parquet(output)
    elif isinstance(result, DataFrame):
        result.show(_MAX_DISPLAY_ROWS)
    elif result is not None:
        print(json.dumps(result, default=_as_json))


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand per job, and one under ``query`` per built-in query."""
    parser = argparse.ArgumentParser(
        prog="ringtally", description="Call-centre analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        add_subcommand(subparsers, command.__name__.replace("_", "-"), command)
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query on a data folder."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="name")
    for package in PACKAGES:
        for name, function in get_package_queries(package).items():
            add_subcommand(query_subparsers, name, function)
    return parser


def add_subcommand(subparsers, name: str, function: Callable) -> None:
    """Register a function as a subcommand, with an option for each parameter after the session."""
    description = inspect.getdoc(function)
    summary = description.splitlines()[0].replace("%", "%%")
    parser = subparsers.add_parser(name, help=summary, description=description)
    parser.set_defaults(function=function)
    signature = inspect.signature(function)
    _session, *parameters = signature.parameters.values()
    for parameter in parameters:
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}", **_get_argument_kwargs(parameter)
        )
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--output", help="a new folder to write all rows to, as Parquet"
        )


def _get_argument_kwargs(parameter: inspect.Parameter) -> dict:
    param_type = parameter.annotation
    if param_type is bool:
        return {"action": "store_true"}
    if NoneType in get_args(param_type):
        param_type = get_args(param_type)[0]
    if get_origin(param_type) is Literal:
        kwargs = {"choices": get_args(param_type)}
    elif get_origin(param_type) is list:
        kwargs = {"nargs": "+"}
    else:
        kwargs = {"type": _ARG_PARSERS[param_type]}
    if parameter.default is parameter.empty:
        return kwargs | {"required": True}
    return kwargs | {
        "default": parameter.default,
        "help": f"default: {parameter.default}",
    }


def _as_json(value) -> dict | str:
    return asdict(value) if is_dataclass(value) else str(value)
