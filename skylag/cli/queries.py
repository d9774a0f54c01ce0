"""Commands for listing, describing and running named queries."""

from __future__ import annotations

import inspect
from argparse import Namespace

from skylag.catalog import QUERIES, QUERIES_BY_CATEGORY, requires_store
from skylag.cli.common import (
    AddParser,
    add_out_option,
    add_command,
    output_result,
    session,
    summary,
)
from skylag.sinks.store import Store


def list_queries(args: Namespace) -> None:
    """List the named queries by category."""
    for category, queries in QUERIES_BY_CATEGORY.items():
        print(category)
        for query in queries:
            print(f"  {query.__name__}: {summary(query)}")


def describe_query(args: Namespace) -> None:
    """Describe a named query's purpose and output."""
    print(inspect.getdoc(QUERIES[args.name]))


def run_query(args: Namespace) -> None:
    """Run a named query against the tables in a data directory."""
    query, spark = QUERIES[args.name], session()
    if args.keep and requires_store(query):
        output_result(
            query(spark, args.data, Store(spark, f"{args.keep}/{args.name}")), args
        )
    else:
        output_result(query(spark, args.data), args)


def add_commands(add_parser: AddParser) -> None:
    add_command(add_parser, "list", list_queries, needs_store=False)

    parser = add_command(add_parser, "describe", describe_query, needs_store=False)
    parser.add_argument("name", choices=QUERIES, metavar="NAME")

    parser = add_command(add_parser, "query", run_query, needs_store=False)
    parser.add_argument("name", choices=QUERIES, metavar="NAME")
    parser.add_argument("--data", required=True, help="folder of input tables")
    parser.add_argument(
        "--keep",
        metavar="FOLDER",
        help="keep the query's tables and progress in FOLDER/NAME",
    )
    add_out_option(parser)
