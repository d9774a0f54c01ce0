"""Commands for loading, exporting and compacting the tables in a store."""

from __future__ import annotations

import time
from argparse import Namespace

from skylag.catalog import TABLES
from skylag.cli.common import AddParser, add_command, open_store, session, summary
from skylag.plans import counters, ingest, snapshots
from skylag.plans.counters import COUNTERS_BY_NAME
from skylag.plans.snapshots import SNAPSHOTS_BY_NAME
from skylag.sources.landing import QUIET_PERIOD_SECONDS, LandingFolders
from skylag.sources.text_files import read_new_text_files, read_text_files

LOADERS = {
    "flights": ingest.load_files,
    "quoted": ingest.load_quoted_files,
    "months": ingest.reissue_months,
    "counters": counters.rebuild_counters,
}


def run_load(args: Namespace) -> None:
    """Load a directory of monthly text files."""
    store = open_store(args)
    if args.target == "flights":
        lines_df = read_new_text_files(
            store.spark, args.files, store.read(ingest.LOADED_FILES)
        )
    else:
        lines_df = read_text_files(store.spark, args.files)
    LOADERS[args.target](lines_df, store)


def run_merge(args: Namespace) -> None:
    """Merge unprocessed text files into a counter table."""
    question = COUNTERS_BY_NAME[args.question]
    store = open_store(args)
    lines_df = read_new_text_files(
        store.spark, args.files, counters.counted_files(question, store)
    )
    counters.merge_files(question, lines_df, store)


def run_import(args: Namespace) -> None:
    """Import pending CSV directories from a landing area."""
    landing = LandingFolders(session(), args.landing, args.quiet)
    store = open_store(args)
    while True:
        if args.kind in SNAPSHOTS_BY_NAME:
            snapshots.import_snapshot(SNAPSHOTS_BY_NAME[args.kind], landing, store)
        else:
            snapshots.import_legs(landing, store)
        if not args.every:
            return
        time.sleep(args.every)


def run_export(args: Namespace) -> None:
    """Publish a counter table's mean delays as the next snapshot directory."""
    publisher = snapshots.SnapshotPublisher(
        session(), SNAPSHOTS_BY_NAME[args.question], args.landing
    )
    print(publisher.publish_counters(open_store(args)))


def run_compact(args: Namespace) -> None:
    """Compact fragmented partitions in a store. Stop the job writing to the store first."""
    store = open_store(args)
    for name in store.table_names():
        store.compact(TABLES[name])


def add_commands(add_parser: AddParser) -> None:
    parser = add_command(add_parser, "load", run_load)
    target_help = " ".join(
        f"{name}: {summary(loader)}" for name, loader in LOADERS.items()
    )
    parser.add_argument("target", choices=LOADERS, help=target_help)
    parser.add_argument("--files", required=True, help="folder of monthly text files")

    parser = add_command(add_parser, "merge", run_merge)
    parser.add_argument("question", choices=COUNTERS_BY_NAME)
    parser.add_argument("--files", required=True, help="folder of monthly text files")

    parser = add_command(add_parser, "import", run_import)
    parser.add_argument("kind", choices=[*SNAPSHOTS_BY_NAME, "legs"])
    parser.add_argument(
        "--landing", required=True, help="folder that holds the numbered folders"
    )
    parser.add_argument(
        "--every", type=float, metavar="SECONDS", help="keep looking for new folders"
    )
    quiet_help = (
        "how long a folder without _SUCCESS must be unchanged to count as finished"
    )
    parser.add_argument(
        "--quiet",
        type=float,
        default=QUIET_PERIOD_SECONDS,
        metavar="SECONDS",
        help=quiet_help,
    )

    parser = add_command(add_parser, "export", run_export)
    parser.add_argument("question", choices=SNAPSHOTS_BY_NAME)
    parser.add_argument(
        "--landing", required=True, help="folder that receives the numbered folder"
    )

    add_command(add_parser, "compact", run_compact)
