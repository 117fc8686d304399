"""Command-line interface: ``python -m hintlens QUERY DATA [options]`` runs any named query.

Options are generated from each query's keyword parameters to keep the CLI in sync with the library.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields
from typing import get_args

from pyspark.sql import DataFrame

from hintlens.operators.milestones import PICKS
from hintlens.plans.catalog import discover_queries
from hintlens.scope import UNBOUNDED, Bounds, Scope
from hintlens.session import build_session

MAX_DISPLAY_ROWS = 200

Queries = Mapping[str, Callable[..., DataFrame]]


def parse_bounds(text: str) -> Bounds:
    """Parse ``5``, ``1:10``, ``8:``, ``:3`` or ``all`` as inclusive bounds."""
    if text == "all":
        return UNBOUNDED
    low, colon, high = text.partition(":")
    if not colon:
        return int(text), int(text)
    return int(low) if low else None, int(high) if high else None


def parse_binding(text: str) -> tuple[str, str]:
    """Parse a ``NAME=VALUE`` pair."""
    name, value = text.split("=", 1)
    return name, value


def _get_query_options(query: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(query).parameters.values())[2:]


def _add_option(parser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    flag = "--" + option.name.replace("_", "-")
    default = option.default
    if option.name == "scope":
        for field in fields(Scope):
            parser.add_argument(
                f"--{field.name}",
                type=parse_bounds,
                default=getattr(default, field.name),
                help="N, LOW:HIGH, LOW:, :HIGH or all (default %(default)s)",
            )
    elif option.name == "args":
        parser.add_argument(
            flag, type=parse_binding, nargs="*", default=[], metavar="NAME=VALUE"
        )
    elif option.name == "pick":
        parser.add_argument(flag, choices=PICKS, default=default)
    else:
        option_type = (
            get_args(option.annotation)[0] if default is None else type(default)
        )
        parser.add_argument(flag, type=option_type, default=default)


def build_parser(queries: Queries | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per query, defaulting to all discovered queries."""
    parser = argparse.ArgumentParser(
        prog="hintlens", description="Run a query on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in (queries or discover_queries()).items():
        summary = inspect.getdoc(query).splitlines()[0]
        subparser = subparsers.add_parser(
            name, help=summary.replace("%", "%%"), description=summary
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "data", help="the folder of tables, one table, or a folder of files"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="write all rows to a new Parquet table"
        )
        subparser.add_argument(
            "--show", type=int, default=MAX_DISPLAY_ROWS, help="rows to print otherwise"
        )
        for option in _get_query_options(query):
            _add_option(subparser, option)
    return parser


def _value(args: argparse.Namespace, name: str):
    if name == "scope":
        return Scope(args.weeks, args.problems, args.parts)
    return dict(args.args) if name == "args" else getattr(args, name)


def main(argv: Sequence[str] | None = None, queries: Queries | None = None) -> None:
    """Run a query and print or save the result. Job logs go to stderr."""
    args = build_parser(queries).parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("hintlens").setLevel(logging.INFO)
    options = {
        option.name: _value(args, option.name)
        for option in _get_query_options(args.query)
    }
    result: DataFrame = args.query(build_session(), args.data, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=False)
