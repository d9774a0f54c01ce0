"""Shared helpers for CLI commands."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skylag.session import build_session
from skylag.sinks.store import Store

AddParser = Callable[..., ArgumentParser]


def summary(function: Callable) -> str:
    """Return the first line of a function's docstring."""
    return inspect.getdoc(function).splitlines()[0]


def add_command(
    add_parser: AddParser,
    name: str,
    handler: Callable[[Namespace], None],
    needs_store: bool = True,
) -> ArgumentParser:
    """Register a subcommand, using its handler's docstring as the help text."""
    parser = add_parser(
        name, help=summary(handler), description=inspect.getdoc(handler)
    )
    parser.set_defaults(run=handler)
    if needs_store:
        parser.add_argument("--store", required=True, help="where the tables are kept")
    return parser


def session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def open_store(args: Namespace) -> Store:
    return Store(session(), args.store)


def print_rows(df: DataFrame, args: Namespace) -> None:
    df.show(args.rows, truncate=False)


def add_out_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--out",
        help="write the whole result to this new Parquet folder instead of printing",
    )


def output_result(result_df: DataFrame, args: Namespace) -> None:
    """Write the result as Parquet if --out is set; otherwise print its first rows."""
    if args.out:
        result_df.write.parquet(args.out)
    else:
        print_rows(result_df, args)
