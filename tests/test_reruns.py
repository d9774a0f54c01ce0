"""Check that named queries with a persistent store are idempotent and incremental, so they can be scheduled."""

from pathlib import Path

import pytest

from skylag.catalog import QUERIES, TABLES
from skylag.sinks.store import Store
from skylag.sources.tables import table_path
from tests.support import (
    assert_tables_equal,
    write_feed_file,
    flight_line,
    make_message,
    rows,
)

# The tables that each query persists to its store.
PERSISTED_TABLES = {
    "ingest_flight_files": ["flights", "loaded_files", "rejected_lines"],
    "replace_history_months": ["history", "reissued_months", "rejected_reissue_lines"],
    "merge_files_into_counters": [
        "counted_files",
        "origin_dest_counters",
        "uncounted_lines",
    ],
    "import_route_carrier_snapshot": [
        "handled_folders",
        "rejected_csv_lines",
        "route_carrier_means",
    ],
    "import_leg_folders": ["handled_folders", "imported_legs", "rejected_csv_lines"],
    "stream_top_airports": ["lifetime_totals", "rejected_messages"],
    "stream_trip_options": [
        "rejected_messages",
        "trip_candidates",
        "unanswered_requests",
    ],
    "audit_feed_loss": ["missing_lines"],
}


@pytest.mark.parametrize("name", PERSISTED_TABLES)
def test_rerun_on_same_input_is_idempotent(
    spark, odd_dir, tmp_path, side_by_side, name
):
    def assert_idempotent(name):
        first_result = QUERIES[name](
            spark, odd_dir, Store(spark, str(tmp_path / name))
        ).toArrow()
        store = Store(spark, str(tmp_path / name))
        assert_tables_equal(QUERIES[name](spark, odd_dir, store), first_result)
        assert store.table_names() == PERSISTED_TABLES[name]
        assert not any(
            store.read(TABLES[table]).isEmpty() for table in PERSISTED_TABLES[name]
        )

    side_by_side(assert_idempotent)


def test_rerun_reads_only_new_feed_files(spark, store, tmp_path):
    feed_dir = Path(table_path(tmp_path, "flight_feed"))
    query = QUERIES["stream_origin_dest_ranking"]
    write_feed_file(feed_dir, [make_message(1, flight_line(dep_delay=10))])
    assert rows(query(spark, str(tmp_path), store)) == [("AAA", "BBB", 10, 1, 10.0, 1)]
    write_feed_file(feed_dir, [make_message(2, flight_line(dep_delay=20))])
    assert rows(query(spark, str(tmp_path), store)) == [("AAA", "BBB", 30, 2, 15.0, 1)]
