"""Check that loads are idempotent and that incremental loads produce the same tables as full loads."""

from datetime import date

from skylag.plans import audits, counters, ingest
from skylag.plans.counters import ORIGIN_DEST, ROUTE_CARRIER
from tests.support import (
    HEADER,
    make_file_rows,
    flight_line,
    make_df,
    make_history_df,
    make_message,
    rows,
)

JANUARY_FILES = {
    "flights_2024_1_001.txt": [
        HEADER,
        flight_line(dep_delay=5),
        flight_line(dep_delay=5),
        flight_line(10),
    ]
}
FEBRUARY_FILES = {
    "flights_2024_2_001.txt": [
        flight_line(flight_date="2024-02-01", arr_delay=7),
        flight_line(flight_date="2023-12-31"),
    ]
}


def files(spark, contents):
    return make_df(spark, make_file_rows(contents), "flight_files")


def test_each_file_is_loaded_once_without_data_loss(spark, store):
    for batch in (
        JANUARY_FILES,
        JANUARY_FILES | FEBRUARY_FILES,
        JANUARY_FILES | FEBRUARY_FILES,
    ):
        ingest.load_files(files(spark, batch), store)
    assert rows(store.read(ingest.FLIGHTS).select("flight_month", "line_no")) == [
        ("2023-12", 2),
        ("2024-01", 2),
        ("2024-01", 3),
        ("2024-02", 1),
    ]
    assert rows(store.read(ingest.FILE_REJECTS).select("line_no", "reason")) == [
        (1, "header"),
        (4, "short"),
    ]


def test_reissue_overwrites_only_affected_months(spark, store):
    days = (None, date(2023, 12, 5), date(2024, 1, 9))
    initial_history = make_history_df(
        spark, [{"flight_date": day, "arr_delay": 1} for day in days]
    )
    for _ in range(2):
        ingest.initialize_history(initial_history, store)
        ingest.reissue_months(files(spark, JANUARY_FILES | FEBRUARY_FILES), store)
        assert rows(ingest.summarize_history_by_month(store)) == [
            ("2023-12", 1, 1, 0),
            ("2024-01", 2, 0, 1),
            ("2024-02", 1, 7, 0),
            ("unknown", 1, 1, 0),
        ]
    assert rows(store.read(ingest.REISSUE_REJECTS).select("reason")) == [
        ("header",),
        ("short",),
        ("wrong_month",),
    ]


def test_each_file_is_counted_once_per_counter_table(spark, store):
    counters.seed_counters(
        ORIGIN_DEST,
        make_df(spark, [("AAA", "BBB", None, 10)], "origin_dest_counters"),
        store,
    )
    for batch in (FEBRUARY_FILES, JANUARY_FILES | FEBRUARY_FILES, JANUARY_FILES):
        counters.merge_files(ORIGIN_DEST, files(spark, batch), store)
    counters.merge_files(ROUTE_CARRIER, files(spark, JANUARY_FILES), store)
    assert rows(store.read(ORIGIN_DEST.table)) == [("AAA", "BBB", 10, 14)]
    assert rows(store.read(ROUTE_CARRIER.table)) == [("AAA", "BBB", "C1", 0, 3)]


def test_rebuild_overwrites_counters_and_processed_file_log(spark, store):
    counters.merge_files(ORIGIN_DEST, files(spark, FEBRUARY_FILES), store)
    counters.rebuild_counters(files(spark, JANUARY_FILES), store)
    assert rows(store.read(ORIGIN_DEST.table)) == [("AAA", "BBB", 10, 2)]
    assert rows(
        store.read(counters.COUNTER_REJECTS).filter("reason = 'short'").select("job")
    ) == [
        ("origin_carrier",),
        ("origin_dest",),
    ]
    counters.merge_files(
        ORIGIN_DEST, files(spark, JANUARY_FILES | FEBRUARY_FILES), store
    )
    assert rows(store.read(ORIGIN_DEST.table)) == [("AAA", "BBB", 10, 4)]


def test_lines_missing_from_feed_are_stored_for_replay(spark, store):
    line = flight_line(dep_delay=5)
    audits.reconcile_feed(
        files(spark, JANUARY_FILES),
        make_df(spark, [make_message(1, line)] * 2, "flight_feed"),
        store,
    )
    assert rows(store.read(audits.MISSING_LINES)) == [
        (date(2024, 1, 1), flight_line(10), 1),
        (date(2024, 1, 1), line, 1),
    ]
