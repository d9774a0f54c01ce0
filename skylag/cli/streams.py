"""Commands that start long-running streaming jobs on the flight feed."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from datetime import date

from skylag.cli.common import (
    AddParser,
    add_command,
    open_store,
    print_rows,
    session,
    summary,
)
from skylag.functions.dates import DAY_NAMES
from skylag.plans.counters import COUNTERS_BY_NAME
from skylag.plans.legs import TRIP_KEY, parse_requests, requests_from_arguments
from skylag.plans.rankings import (
    AIRPORT_QUESTION,
    CARRIER_QUESTION,
    OVERALL_QUESTIONS,
    build_weekday_question,
)
from skylag.plans.snapshots import SNAPSHOTS_BY_NAME
from skylag.sources.feed import FILE_FORMATS
from skylag.streaming import archives, counters, monitors, rankings, trips
from skylag.streaming.runner import StreamJob, Subscription

SIMPLE_JOBS = {
    "all-counters": counters.start_all_counters,
    "leaderboard": rankings.start_daily_leaderboard,
    "busiest-routes": rankings.start_busiest_routes,
    "best-legs": trips.start_best_legs,
    "daily-delays": monitors.start_daily_delays,
    "carrier-windows": monitors.start_carrier_windows,
    "episodes": monitors.start_delay_episodes,
    "feed-lag": monitors.start_feed_lag,
    "archive": archives.start_message_archive,
    "latest-reports": archives.start_latest_reports,
    "files": archives.start_file_loader,
}
TRIP_JOBS = {
    "trip-candidates": trips.start_trip_candidates,
    "trip-itineraries": trips.start_trip_itineraries,
}


def run_stream(args: Namespace) -> None:
    """Run a streaming job on the flight feed until it is stopped."""
    subscription = Subscription(
        args.source,
        args.checkpoint,
        args.interval,
        args.batch_size,
        args.until_caught_up,
        args.format,
    )
    job: StreamJob = args.start(
        subscription, open_store(args), *args.job_arguments(args)
    )
    job.wait()


def _ranking_arguments(args: Namespace) -> tuple:
    first_day_index = DAY_NAMES.index(args.day_one)
    weekday_question = build_weekday_question(
        DAY_NAMES[first_day_index:] + DAY_NAMES[:first_day_index]
    )
    questions = {
        question.name: question
        for question in (AIRPORT_QUESTION, CARRIER_QUESTION, weekday_question)
    }
    return questions[args.question], lambda ranking_df: print_rows(ranking_df, args)


def _counter_arguments(args: Namespace) -> tuple:
    return COUNTERS_BY_NAME[args.question], (
        session().read.parquet(args.start_from) if args.start_from else None
    )


def _snapshot_arguments(args: Namespace) -> tuple:
    return SNAPSHOTS_BY_NAME[args.question], args.landing, args.keep


def _cutover_arguments(args: Namespace) -> tuple:
    return (
        session().read.text(args.files, recursiveFileLookup=True).toDF("line"),
        args.cutover,
    )


def _validate_trip(text: str) -> str:
    if len(text.split(":")) < len(TRIP_KEY):
        raise ArgumentTypeError(f"a trip is written X:Y:Z, not {text}")
    return text


def _trip_arguments(args: Namespace) -> tuple:
    if args.requests:
        return (parse_requests(session().read.parquet(args.requests)),)
    if args.start is trips.start_trip_itineraries and not args.date:
        raise SystemExit("itineraries need --date or --requests")
    return (requests_from_arguments(session(), args.trips, args.date),)


def add_commands(add_parser: AddParser) -> None:
    subparsers = add_command(
        add_parser, "stream", run_stream, needs_store=False
    ).add_subparsers(required=True, metavar="JOB")

    def add_job(
        name: str,
        start_job: Callable,
        build_args: Callable[[Namespace], tuple] = lambda args: (),
    ) -> ArgumentParser:
        parser = subparsers.add_parser(
            name, help=summary(start_job), description=inspect.getdoc(start_job)
        )
        parser.set_defaults(start=start_job, job_arguments=build_args)
        parser.add_argument(
            "--source", required=True, help="kafka://host:port/topic, or a folder"
        )
        parser.add_argument(
            "--format",
            choices=FILE_FORMATS,
            default=Subscription.file_format,
            help="of a folder",
        )
        parser.add_argument(
            "--checkpoint", required=True, help="where the job keeps its progress"
        )
        parser.add_argument(
            "--store", required=True, help="where the job keeps its tables"
        )
        parser.add_argument(
            "--interval", default=Subscription.interval, help="time between batches"
        )
        parser.add_argument(
            "--batch-size", type=int, help="most messages, or files, in one batch"
        )
        parser.add_argument(
            "--until-caught-up",
            action="store_true",
            help="end when the backlog has been read",
        )
        return parser

    parser = add_job("ranking", rankings.start_live_ranking, _ranking_arguments)
    parser.add_argument(
        "question", choices=[question.name for question in OVERALL_QUESTIONS]
    )
    parser.add_argument(
        "--day-one",
        choices=DAY_NAMES,
        default=DAY_NAMES[0],
        help="the day that senders number 1",
    )

    parser = add_job("counters", counters.start_counters, _counter_arguments)
    parser.add_argument("question", choices=COUNTERS_BY_NAME)
    parser.add_argument("--start-from", help="Parquet table of earlier counters")

    parser = add_job(
        "snapshots", counters.start_snapshot_publisher, _snapshot_arguments
    )
    parser.add_argument("question", choices=SNAPSHOTS_BY_NAME)
    parser.add_argument(
        "--landing", required=True, help="folder that receives the numbered folders"
    )
    parser.add_argument(
        "--keep",
        type=int,
        metavar="N",
        help="remove all but the newest N of this run's snapshots",
    )

    parser = add_job("cutover", rankings.start_after_backfill, _cutover_arguments)
    parser.add_argument("--files", required=True, help="folder of monthly text files")
    parser.add_argument(
        "--cutover", required=True, type=date.fromisoformat, help="YYYY-MM-DD"
    )

    for name, start_job in TRIP_JOBS.items():
        parser = add_job(name, start_job, _trip_arguments)
        parser.add_argument("trips", nargs="*", type=_validate_trip, metavar="X:Y:Z")
        parser.add_argument(
            "--date", help="M/D/YYYY, the day of the first leg; itineraries need it"
        )
        parser.add_argument(
            "--requests",
            help="Parquet table of trip requests, in place of trips and date",
        )

    for name, start_job in SIMPLE_JOBS.items():
        add_job(name, start_job)
