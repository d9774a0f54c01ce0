"""Command-line interface. Each module registers one group of subcommands."""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

import skylag
from skylag.cli import loads, lookups, queries, streams


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="skylag", description=skylag.__doc__)
    parser.add_argument("--rows", type=int, default=50, help="most rows to print")
    parser.add_argument(
        "--verbose", action="store_true", help="log every commit to a store"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in (queries, streams, loads, lookups):
        module.add_commands(subparsers.add_parser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(skylag.__name__).setLevel(
        logging.INFO if args.verbose else logging.WARNING
    )
    args.run(args)
