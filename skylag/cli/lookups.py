"""Commands that read from a store. They are safe to run while a job is writing to it."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame

from skylag.catalog import TABLES
from skylag.cli.common import (
    AddParser,
    add_out_option,
    add_command,
    output_result,
    open_store,
    print_rows,
    session,
)
from skylag.plans import legs, serving
from skylag.plans.counters import COUNTERS_BY_NAME
from skylag.plans.snapshots import IMPORTED_LEGS, SNAPSHOTS_BY_NAME
from skylag.streaming import trips

LEG_SOURCES = ("streamed", "imported", "best")


def show_top(args: Namespace) -> None:
    """Show the top-ten ranking for an airport or route."""
    question = COUNTERS_BY_NAME[args.question]
    if len(args.codes) != len(question.group):
        raise SystemExit(
            f"{question.name} is looked up by {' and '.join(question.group)}"
        )
    if args.counters and args.snapshot:
        raise SystemExit(
            "--snapshot needs the --store that snapshots were imported into"
        )
    if args.snapshot:
        means_df = serving.filter_group(
            question,
            open_store(args).read(SNAPSHOTS_BY_NAME[args.question].table),
            args.codes,
        )
        print_rows(
            serving.rank_means(
                question, means_df, worst_first=args.snapshot == "worst"
            ).orderBy("rank"),
            args,
        )
    else:
        counters_df = (
            session().read.parquet(args.counters)
            if args.counters
            else open_store(args).read(question.table)
        )
        print_rows(serving.look_up_ranking(question, counters_df, *args.codes), args)


def _load_candidate_offers(requests: DataFrame, args: Namespace) -> legs.SearchResult:
    if args.legs:
        return legs.search_candidates(requests, session().read.parquet(args.legs))
    if args.among == "imported":
        return legs.search_candidates(requests, open_store(args).read(IMPORTED_LEGS))
    return trips.search_stored_candidates(open_store(args), requests)


def show_trip(args: Namespace) -> None:
    """Show flight options for a trip from X to Z via Y."""
    request_df = legs.requests_from_arguments(
        session(), [f"{args.x}:{args.y}:{args.z}"], args.date
    )
    if args.store and args.among == "best":
        print_rows(
            trips.look_up_best_legs(open_store(args), request_df).drop("request_id"),
            args,
        )
        return
    options_df, unmatched_df = _load_candidate_offers(request_df, args)
    if unmatched_row := unmatched_df.first():
        raise SystemExit(f"nothing to offer: {unmatched_row.status}")
    print_rows(options_df.drop("request_id").orderBy("leg", "rank"), args)


def answer_trips(args: Namespace) -> None:
    """Find flight options for a table of trip requests and print the unmatched requests."""
    requests_df = legs.parse_requests(session().read.parquet(args.requests))
    if args.store and args.among == "best":
        output_result(trips.look_up_best_legs(open_store(args), requests_df), args)
        return
    options_df, unmatched_df = _load_candidate_offers(requests_df, args)
    output_result(options_df, args)
    print_rows(unmatched_df.orderBy("request_id"), args)


def show_table(args: Namespace) -> None:
    """Show the first rows of a stored table in key order, or list the store's tables."""
    store = open_store(args)
    if not args.table:
        for name in store.table_names():
            print(f"{name}: {TABLES[name].schema}")
        return
    table = TABLES[args.table]
    df = store.read(table)
    print_rows(df.orderBy(*table.key) if table.key else df, args)


def run_sql(args: Namespace) -> None:
    """Run a Spark SQL statement against the tables in a store."""
    store = open_store(args)
    for name in store.table_names():
        store.read(TABLES[name]).createOrReplaceTempView(name)
    output_result(store.spark.sql(args.statement), args)


def _add_store_or_table(parser: ArgumentParser, option: str, description: str) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--store", help="where the tables are kept")
    source_group.add_argument(option, help=description)


def add_commands(add_parser: AddParser) -> None:
    parser = add_command(add_parser, "top", show_top, needs_store=False)
    _add_store_or_table(parser, "--counters", "a plain Parquet table of counters")
    parser.add_argument("question", choices=COUNTERS_BY_NAME)
    parser.add_argument(
        "codes",
        nargs="+",
        metavar="AIRPORT",
        help="the origin, and for a route the dest",
    )
    parser.add_argument(
        "--snapshot",
        choices=["best", "worst"],
        help="rank the imported means, not the counters",
    )

    trip_parser = add_command(add_parser, "trip", show_trip, needs_store=False)
    for stop in legs.TRIP_KEY:
        trip_parser.add_argument(stop, metavar=stop.upper())
    trip_parser.add_argument("date", help="M/D/YYYY, the day of the first leg")
    batch_parser = add_command(add_parser, "trips", answer_trips, needs_store=False)
    batch_parser.add_argument(
        "--requests", required=True, help="Parquet table of trip requests"
    )
    add_out_option(batch_parser)
    for parser in (trip_parser, batch_parser):
        _add_store_or_table(parser, "--legs", "a plain Parquet table of stored legs")
        parser.add_argument(
            "--among",
            choices=LEG_SOURCES,
            default=LEG_SOURCES[0],
            help="which legs of the store",
        )

    add_command(add_parser, "show", show_table).add_argument(
        "table", nargs="?", choices=sorted(TABLES), metavar="TABLE"
    )

    parser = add_command(add_parser, "sql", run_sql)
    parser.add_argument("statement")
    add_out_option(parser)
