"""Test that streaming results are independent of batch boundaries, restarts and replays."""

from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from skylag.definitions import library_definitions
from skylag.plans import ingest
from skylag.plans.counters import ORIGIN_CARRIER, ORIGIN_DEST, ROUTE_CARRIER
from skylag.plans.legs import read_requests, requests_from_arguments
from skylag.plans.rankings import AIRPORT_QUESTION, CARRIER_QUESTION, WEEKDAY_QUESTION
from skylag.plans.snapshots import ORIGIN_CARRIER_SNAPSHOT, read_latest_snapshots
from skylag.sinks.store import Store
from skylag.sources.landing import LandingFolders
from skylag.sources.tables import read_table
from skylag.streaming import archives, counters, monitors, rankings, trips
from skylag.streaming.intake import FEED_REJECTS
from skylag.streaming.runner import Subscription
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    HEADER,
    BASE_TIMESTAMP,
    assert_tables_equal,
    write_feed_file,
    flight_line,
    make_df,
    make_message,
    rows,
    run_sql,
    write_files,
)


def make_constant_args_factory(*args):
    return lambda spark, data_dir: args


def requests(spark, data_dir):
    return (read_requests(spark, data_dir),)


def baseline(spark, data_dir):
    return read_table(spark, data_dir, "flight_files"), date(2024, 3, 1)


def make_table_reader(table, *excluded_columns):
    return lambda store, *_: store.read(table).drop(*excluded_columns)


def overall_ranking(store, question):
    return question.ranking(store.read(rankings.LIFETIME_TOTALS))


# Definition name -> (job start function, factory for its extra arguments, result reader).
JOBS = {
    "stream_top_airports": (
        rankings.start_live_ranking,
        make_constant_args_factory(AIRPORT_QUESTION),
        overall_ranking,
    ),
    "stream_top_carriers": (
        rankings.start_live_ranking,
        make_constant_args_factory(CARRIER_QUESTION),
        overall_ranking,
    ),
    "stream_weekday_ranking": (
        rankings.start_live_ranking,
        make_constant_args_factory(WEEKDAY_QUESTION),
        overall_ranking,
    ),
    "stream_backfill_cutover": (
        rankings.start_after_backfill,
        baseline,
        lambda store, *_: rankings.read_cutover_totals(store),
    ),
    "stream_daily_leaderboard": (
        rankings.start_daily_leaderboard,
        make_constant_args_factory(),
        make_table_reader(rankings.LEADERBOARD),
    ),
    "stream_origin_carrier_ranking": (
        counters.start_counters,
        make_constant_args_factory(ORIGIN_CARRIER),
        lambda store, question: question.ranking(store.read(question.table)),
    ),
    "stream_all_counters": (
        counters.start_all_counters,
        make_constant_args_factory(),
        counters.all_counters,
    ),
    "trip_candidates_without_ids": (
        trips.start_trip_candidates,
        requests,
        make_table_reader(trips.CANDIDATES, "leg_id"),
    ),
    "stream_trip_options": (
        trips.start_trip_candidates,
        lambda spark, data_dir: (
            read_requests(spark, data_dir),
            trips.DATED_LEG_LINE_RULE,
        ),
        lambda store, requests_df, _: trips.search_stored_candidates(
            store, requests_df
        ).options,
    ),
    "stream_trip_itineraries": (
        trips.start_trip_itineraries,
        requests,
        make_table_reader(trips.ITINERARIES),
    ),
    "stream_best_legs": (
        trips.start_best_legs,
        make_constant_args_factory(),
        make_table_reader(trips.BEST_LEGS),
    ),
    "stream_daily_airport_delays": (
        monitors.start_daily_delays,
        make_constant_args_factory(),
        monitors.daily_delays,
    ),
    "stream_sliding_carrier_delays": (
        monitors.start_carrier_windows,
        make_constant_args_factory(),
        monitors.carrier_windows,
    ),
    "stream_delay_episodes": (
        monitors.start_delay_episodes,
        make_constant_args_factory(),
        make_table_reader(monitors.EPISODES),
    ),
    "stream_feed_lag": (
        monitors.start_feed_lag,
        make_constant_args_factory(),
        monitors.feed_hours,
    ),
    "stream_dedup_messages": (
        archives.start_message_archive,
        make_constant_args_factory(),
        make_table_reader(archives.MESSAGE_ARCHIVE),
    ),
    "upsert_latest_flight_reports": (
        archives.start_latest_reports,
        make_constant_args_factory(),
        make_table_reader(archives.LATEST_REPORTS, "logged_at"),
    ),
}


class CrashingStore(Store):
    """Store that fails after committing a micro-batch but before Spark checkpoints it, forcing a replay."""

    def commit(self, *changes, mark=None):
        super().commit(*changes, mark=mark)
        if mark:
            raise RuntimeError("power cut")


@pytest.fixture
def feed(tmp_path):
    (tmp_path / "feed").mkdir()
    return tmp_path / "feed"


@pytest.fixture
def subscription(feed, tmp_path):
    return Subscription(
        str(feed), str(tmp_path / "progress"), batch_size=1, until_caught_up=True
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql_after_crash_and_replay(
    spark, odd_dir, feed, subscription, tmp_path, side_by_side, name
):
    messages = generate_edge_case_tables()["flight_feed"]
    sorted_messages = sorted(messages[300:], key=lambda row: row[3])
    for batch in (messages[:300], [], sorted_messages[300:], sorted_messages[:300]):
        write_feed_file(feed, batch)

    def check_job(name):
        start_job, make_args, read_result = JOBS[name]
        args = make_args(spark, odd_dir)
        path = str(tmp_path / name)
        job_subscription = replace(subscription, checkpoint=f"{path}/progress")
        with pytest.raises(StreamingQueryException, match="power cut"):
            start_job(job_subscription, CrashingStore(spark, path), *args).wait()
        start_job(
            job_subscription,
            Store(spark, path, fold_after=2, retention_seconds=0),
            *args,
        ).wait()
        assert_tables_equal(
            read_result(Store(spark, path), *args),
            run_sql(library_definitions()[name], odd_dir),
        )

    side_by_side(check_job)


def test_live_ranking_is_emitted_and_queryable_after_each_batch(
    spark, feed, subscription, store
):
    emitted = []
    live_subscription = replace(
        subscription, until_caught_up=False, interval="100 milliseconds"
    )
    job = rankings.start_live_ranking(
        live_subscription,
        store,
        AIRPORT_QUESTION,
        lambda ranking_df: emitted.append(ranking_df.first().airport),
    )
    try:
        for batch in (
            [make_message(1, flight_line()), make_message(2, None)],
            [make_message(3, flight_line(5, origin="BBB"))],
        ):
            write_feed_file(feed, batch)
            job.query.processAllAvailable()
        assert [query.id for query in spark.streams.active] == [job.query.id]
    finally:
        job.stop()
    assert emitted == ["AAA", "BBB"]
    assert rows(spark.sql("SELECT entry, total FROM airports_totals")) == [
        ("AAA", 1),
        ("BBB", 3),
    ]
    assert rows(store.read(FEED_REJECTS).select("msg_id", "reason")) == [
        (2, "null_line")
    ]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_text_files_can_be_used_as_stream_source(feed, subscription, store):
    write_files(
        feed,
        {
            "a.txt": [HEADER, flight_line(dep_delay=4)],
            "b.txt": [flight_line(dep_delay=4), "cut,off"],
        },
    )
    counters.start_counters(
        replace(subscription, file_format="text"), store, ORIGIN_CARRIER
    ).wait()
    assert rows(store.read(ORIGIN_CARRIER.table)) == [("AAA", "C1", 8, 2)]
    assert rows(store.read(FEED_REJECTS).select("reason", "line")) == [
        ("header", HEADER),
        ("short", "cut,off"),
    ]


def test_text_source_preserves_duplicate_lines_and_line_order(
    spark, feed, subscription, tmp_path
):
    lines = (
        [flight_line()] * 3
        + [""] * 3000
        + [flight_line(flight_no=i // 2) for i in range(200)]
    )
    write_files(feed, {"a.txt": lines})
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 300)
    store = Store(session, str(tmp_path / "store"))
    archives.start_message_archive(
        replace(subscription, file_format="text"), store
    ).wait()
    assert [
        line
        for _, line in rows(
            store.read(archives.MESSAGE_ARCHIVE).select("msg_id", "line")
        )
    ] == lines


def test_bigint_overflow_does_not_fail_job_or_affect_other_keys(
    feed, subscription, store
):
    max_bigint = 2**63 - 1
    write_feed_file(
        feed,
        [make_message(1, flight_line(dep_delay=max_bigint))] * 2
        + [make_message(2, flight_line(dest="CCC", dep_delay=7))],
    )
    write_feed_file(
        feed,
        [
            make_message(3, flight_line(dep_delay=max_bigint)),
            make_message(4, flight_line(dep_delay=5)),
        ],
    )
    counters.start_counters(subscription, store, ORIGIN_DEST).wait()
    assert rows(ORIGIN_DEST.ranking(store.read(ORIGIN_DEST.table))) == [
        ("AAA", "BBB", None, 4, (3 * max_bigint + 5) / 4, 2),
        ("AAA", "CCC", 7, 1, 7.0, 1),
    ]


def test_rejected_messages_are_excluded_from_aggregates(feed, subscription, store):
    write_feed_file(
        feed,
        [make_message(1, flight_line(dep_delay=2**63 - 1), hours=999)] * 2
        + [make_message(2, flight_line(dep_delay=8))],
    )
    monitors.start_daily_delays(subscription, store).wait()
    assert rows(monitors.daily_delays(store)) == [
        ("AAA", BASE_TIMESTAMP.date(), 1, 8, 8.0)
    ]


def test_each_batch_publishes_cumulative_means(
    spark, feed, subscription, store, tmp_path
):
    for msg_id, delay in enumerate([10, 0]):
        write_feed_file(feed, [make_message(msg_id, flight_line(dep_delay=delay))])
    landing_dir = str(tmp_path / "landing")
    counters.start_snapshot_publisher(
        subscription, store, ORIGIN_CARRIER_SNAPSHOT, landing_dir
    ).wait()
    snapshots = read_latest_snapshots(
        spark, ORIGIN_CARRIER_SNAPSHOT, LandingFolders(spark, landing_dir), 3
    )
    assert list(map(rows, snapshots)) == [
        [("AAA", "C1", 5.0)],
        [("AAA", "C1", 10.0)],
        [],
    ]


def test_initial_counters_are_seeded_only_once(spark, feed, subscription, store):
    seed_df = make_df(
        spark,
        [("AAA", "BBB", "C1", 100, 10), ("OLD", "KEY", "", None, None)],
        "route_carrier_counters",
    )
    for msg_id in (1, 2):
        write_feed_file(feed, [make_message(msg_id, flight_line(arr_delay=3))])
        counters.start_counters(subscription, store, ROUTE_CARRIER, seed_df).wait()
    assert rows(store.read(ROUTE_CARRIER.table)) == [
        ("AAA", "BBB", "C1", 106, 12),
        ("OLD", "KEY", "", 0, 0),
    ]


def test_restart_with_different_cutover_date_raises(spark, subscription, store):
    lines_df = make_df(spark, [], "flight_files")
    rankings.start_after_backfill(
        subscription, store, lines_df, date(2024, 3, 1)
    ).wait()
    with pytest.raises(ValueError, match="2024-03-01"):
        rankings.start_after_backfill(subscription, store, lines_df, date(2024, 4, 1))


def test_late_report_merges_two_stored_episodes(feed, subscription, store):
    write_feed_file(
        feed,
        [
            make_message(1, flight_line(dep_delay=60), hours=0),
            make_message(2, flight_line(dep_delay=90), hours=4),
        ],
    )
    monitors.start_delay_episodes(subscription, store).wait()
    assert store.read(monitors.EPISODES).count() == 2

    write_feed_file(feed, [make_message(3, flight_line(dep_delay=70), hours=2)])
    monitors.start_delay_episodes(subscription, store).wait()
    assert rows(store.read(monitors.EPISODES)) == [
        ("AAA", BASE_TIMESTAMP, BASE_TIMESTAMP + timedelta(hours=4), 3, 90)
    ]


def test_daily_window_allows_three_days_of_lateness(feed, subscription, store):
    write_feed_file(feed, [make_message(1, flight_line(), hours=96)])
    write_feed_file(feed, [make_message(2, flight_line(dep_delay=8), hours=95.99)])
    monitors.start_daily_delays(subscription, store).wait()
    assert rows(monitors.daily_delays(store)) == [
        ("AAA", BASE_TIMESTAMP.date(), 1, 8, 8.0)
    ]
    assert rows(store.read(FEED_REJECTS).select("msg_id", "reason", "line")) == [
        (1, "too_late", flight_line())
    ]


def test_best_legs_writes_only_flights_with_lower_delay(
    spark, feed, subscription, store
):
    for msg_id, delay in enumerate([5, 9, 5, 2]):
        write_feed_file(feed, [make_message(msg_id, flight_line(arr_delay=delay))])
    trips.start_best_legs(subscription, store).wait()
    best_legs_df = store.read(trips.BEST_LEGS)
    assert rows(best_legs_df.select("delay")) == [(2,)]
    assert rows(spark.read.parquet(*best_legs_df.inputFiles()).select("delay")) == [
        (2,),
        (5,),
    ]


def test_no_candidates_are_stored_without_trip_requests(
    spark, feed, subscription, store
):
    write_feed_file(feed, [make_message(1, flight_line())])
    trips.start_trip_candidates(
        subscription, store, requests_from_arguments(spark, [])
    ).wait()
    assert store.read(trips.CANDIDATES).isEmpty()


def assert_routes_within_error_bounds(result_df, data_dir):
    sql = """
        SELECT f[4], f[5], count(*) FROM (SELECT string_split(line, ',') AS f FROM flight_feed)
        WHERE len(f) >= 5 AND f[4] <> 'Origin' GROUP BY ALL
    """
    exact_counts = {
        (origin, dest): flights
        for origin, dest, flights in rows(run_sql(sql, data_dir))
    }
    total = sum(exact_counts.values())
    estimates = {(origin, dest): counts for origin, dest, *counts in rows(result_df)}
    assert {
        route for route in exact_counts if exact_counts[route] >= total / 500
    } <= estimates.keys()
    for route, counts in estimates.items():
        assert exact_counts[route] >= total / 1000
        assert counts == [pytest.approx(exact_counts[route], abs=total / 1000), total]
    return len(exact_counts)


def test_busiest_routes_stay_within_error_bounds(spark, data_dir):
    assert_routes_within_error_bounds(
        rankings.stream_approx_busiest_routes(spark, data_dir), data_dir
    )


def test_busiest_routes_stay_within_error_bounds_across_batches(
    spark, sample_dir, feed, subscription, store
):
    messages = rows(run_sql("FROM flight_feed", sample_dir))
    for offset in range(4):
        write_feed_file(feed, messages[offset::4])
    rankings.start_busiest_routes(subscription, store, capacity=1000).wait()
    route_count = assert_routes_within_error_bounds(
        rankings.get_busiest_routes(store), sample_dir
    )
    assert store.read(rankings.ROUTE_SUMMARY).count() <= 1000 < route_count


def test_files_are_loaded_exactly_once_after_checkpoint_loss(
    feed, subscription, store, tmp_path
):
    write_files(feed, {"a.txt": [HEADER, flight_line(), ""]})
    archives.start_file_loader(subscription, store).wait()
    write_files(
        feed,
        {
            "b/part-0": [flight_line(flight_date="2024-02-02")],
            "b/part-1": [flight_line(flight_date="?")],
        },
    )
    archives.start_file_loader(
        replace(subscription, checkpoint=str(tmp_path / "new progress")), store
    ).wait()

    assert rows(store.read(ingest.LOADED_FILES)) == [
        ("a.txt", 1, 1, 1, date(2024, 1, 1), date(2024, 1, 1)),
        ("b/part-0", 0, 0, 1, date(2024, 2, 2), date(2024, 2, 2)),
        ("b/part-1", 0, 0, 1, None, None),
    ]
    loaded_df = store.read(ingest.FLIGHTS).select("file_name", "line_no")
    assert rows(loaded_df) == [("a.txt", 2), ("b/part-0", 1), ("b/part-1", 1)]
