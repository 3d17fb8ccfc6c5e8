"""CLI that exposes each function in `commands` as a subcommand, with its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime
from types import NoneType
from typing import get_args

from pyspark.sql import SparkSession

from hailmark.commands import COMMANDS
from hailmark.queries import get_all_queries, get_parameter_defaults, get_description
from hailmark.session import build_session


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    declared_type, help_text = get_args(parameter.annotation)
    if declared_type is bool:
        parser.add_argument(flag, action="store_true", help=help_text)
        return
    if declared_type == Sequence[str]:
        parser.add_argument(flag, action="append", default=[], help=help_text)
        return
    (value_type,) = set(get_args(declared_type) or [declared_type]) - {NoneType}
    parse = datetime.fromisoformat if value_type is datetime else value_type
    if parameter.default is parameter.empty:
        parser.add_argument(flag, type=parse, required=True, help=help_text)
    else:
        suffix = "" if parameter.default is None else " (default: %(default)s)"
        parser.add_argument(
            flag, type=parse, default=parameter.default, help=help_text + suffix
        )


def _format_query_list() -> str:
    lines = ["queries:"]
    for name, query in get_all_queries().items():
        lines.append(f"  {name:27}{get_description(query)}")
        lines += (
            f"{'':31}--param {key}={value}"
            for key, value in get_parameter_defaults(query).items()
        )
    return "\n".join(lines)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subparser per command."""
    parser = argparse.ArgumentParser(
        prog="hailmark", description="Ride-hailing trip analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=get_description(function),
            description=inspect.getdoc(function),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _, *options = inspect.signature(function).parameters.values()
        for parameter in options:
            _add_option(subparser, parameter)
    subparsers.choices["query"].epilog = _format_query_list()
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed."""
    options = vars(build_parser().parse_args(argv))
    name = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("hailmark").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"hailmark {name}")
    COMMANDS[name](spark, **options)
