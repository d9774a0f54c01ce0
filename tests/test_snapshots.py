"""Test snapshot import and publishing against a real filesystem."""

import pytest

from skylag.filesystem import Folder
from skylag.plans import snapshots
from skylag.plans.snapshots import (
    ORIGIN_CARRIER_SNAPSHOT,
    ROUTE_CARRIER_SNAPSHOT,
    SnapshotPublisher,
    import_legs,
    import_snapshot,
)
from skylag.sources.landing import LandingFolders
from tests.support import make_df, rows, write_files


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "landing area"


@pytest.fixture
def landed(spark, inbox):
    """Return a function that writes files to the landing area, with a _SUCCESS marker per folder by default."""

    def write_landing_files(files, finished=True, **options):
        success_markers = {
            f"{name.partition('/')[0]}/_SUCCESS": [] for name in files if finished
        }
        return LandingFolders(
            spark, write_files(inbox, files | success_markers), **options
        )

    return write_landing_files


@pytest.fixture
def import_means(landed, store):
    def run_import(files, **options):
        import_snapshot(ORIGIN_CARRIER_SNAPSHOT, landed(files, **options), store)
        return rows(store.read(ORIGIN_CARRIER_SNAPSHOT.table))

    return run_import


@pytest.fixture
def import_flights(landed, store):
    def run_import(files, **options):
        import_legs(landed(files, **options), store)
        return rows(store.read(snapshots.IMPORTED_LEGS).select("leg_id", "flightno"))

    return run_import


def make_leg_line(leg_id, flight_no):
    return f"{leg_id},{flight_no},AAA,BBB,C1,2024-01-01,900,0"


def test_latest_snapshot_overwrites_table(import_means, store):
    assert import_means({}) == []
    assert import_means(
        {
            "group2_1.9/part-0": ["OLD,1,C1"],
            "group2_1.10/part-0": ["AAA,1,C1", "AAA,2,C1", "BBB,3,C1"],
            "group2_1.10/part-1": ["BBB,4,C1", "BBB,nan,C1", "short"],
            "group2_1.10/trace.log": ["LOG,5,C1"],
            "group2_1.tmp11/part-0": ["TMP,6,C1"],
        }
    ) == [("AAA", "C1", 2.0), ("BBB", "C1", 4.0)]
    assert rows(
        store.read(snapshots.LANDING_REJECTS).select("file_name", "line_no", "reason")
    ) == [
        ("part-1", 2, "bad_delayavg"),
        ("part-1", 3, "field_count"),
    ]
    assert import_means({"group2_1.12/_SUCCESS": []}) == []


def test_processed_stale_and_incomplete_folders_are_not_imported(
    import_means, inbox, store
):
    initial_rows = import_means({"group2_1.5/part-0": ["AAA,1,C1"]})
    assert import_means({"group2_1.5/part-0": ["EDITED,1,C1"]}) == initial_rows
    assert import_means({"group2_1.4/part-0": ["STALE,1,C1"]}) == initial_rows
    assert (
        import_means(
            {"group2_1.6/part-0": ["HALF,1,C1"], "group2_1.6/_temporary/part-1": []}
        )
        == initial_rows
    )
    assert rows(store.read(snapshots.PROCESSED_FOLDERS).select("snapshot_no")) == [
        (4,),
        (5,),
    ]
    assert len(list(inbox.iterdir())) == 3


def test_legs_are_upserted_and_late_folder_does_not_overwrite_newer_rows(
    spark, import_flights, store
):
    stale_row = ("leftover", *[None] * 11)
    store.save(
        snapshots.IMPORTED_LEGS,
        make_df(spark, [stale_row], snapshots.IMPORTED_LEGS.schema),
    )
    first_batch = {
        "group3_2.9/part-0": [make_leg_line("a", 9), make_leg_line("b", 9)],
        "group3_2.10/part-0": [make_leg_line("a", 10), make_leg_line("", 10)],
    }
    assert import_flights(first_batch) == [("a", 10), ("b", 9)]
    expected = [("a", 10), ("b", 11), ("c", 8)]
    out_of_order_batch = {
        "group3_2.8/part-0": [make_leg_line("a", 8), make_leg_line("c", 8)],
        "group3_2.11/part-0": [make_leg_line("b", 11)],
    }
    assert import_flights(out_of_order_batch) == expected
    assert import_flights({}) == expected
    assert rows(store.read(snapshots.LANDING_REJECTS).select("reason")) == [
        ("bad_leg_id",)
    ]


def test_snapshot_is_not_imported_until_success_marker_exists(import_means, inbox):
    initial_rows = import_means({"group2_1.1/part-0": ["AAA,1,C1"]})
    (inbox / "group2_1.2").mkdir()
    assert import_means({}, quiet_seconds=0) == initial_rows
    assert (
        import_means({"group2_1.2/part-0": ["BBB,2,C1"]}, finished=False)
        == initial_rows
    )
    assert import_means({"group2_1.2/part-1": ["CCC,3,C1"]}) == [
        ("BBB", "C1", 2.0),
        ("CCC", "C1", 3.0),
    ]


@pytest.mark.parametrize(
    "options", [{}, {"finished": False, "quiet_seconds": 0}], ids=["marked", "quiet"]
)
def test_late_arriving_leg_file_in_processed_folder_is_imported(
    import_flights, store, options
):
    assert import_flights(
        {"group3_2.1/part-0": [make_leg_line("a", 1), "short"]}, **options
    ) == [("a", 1)]
    assert import_flights(
        {"group3_2.1/part-1": [make_leg_line("b", 2)]}, **options
    ) == [("a", 1), ("b", 2)]
    assert rows(store.read(snapshots.LANDING_REJECTS).select("line")) == [("short",)]


def test_publisher_lists_landing_area_once_and_deletes_only_its_own_snapshots(
    spark, inbox, monkeypatch
):
    write_files(inbox, {"group2_1.7/part-0": [], "notes/part-0": []})
    list_calls, original_names = [], Folder.names
    monkeypatch.setattr(
        Folder,
        "names",
        lambda folder: list_calls.append(folder) or original_names(folder),
    )
    publisher = SnapshotPublisher(spark, ORIGIN_CARRIER_SNAPSHOT, str(inbox), keep=2)
    for _ in range(4):
        publisher.publish(
            make_df(spark, [("AAA", "C1", 1.0)], ORIGIN_CARRIER_SNAPSHOT.table.schema)
        )
    assert len(list_calls) == 1
    assert sorted(path.name for path in inbox.iterdir()) == [
        "group2_1.10",
        "group2_1.11",
        "group2_1.7",
        "notes",
    ]


def test_round_trip_preserves_leading_byte_order_mark_in_code(spark, inbox, store):
    means = [("\ufeffA", f"C{i}", 1.0) for i in range(5)]
    table = ORIGIN_CARRIER_SNAPSHOT.table
    publisher = SnapshotPublisher(spark, ORIGIN_CARRIER_SNAPSHOT, str(inbox))
    publisher.publish(make_df(spark, means, table.schema).repartition(2))
    import_snapshot(ORIGIN_CARRIER_SNAPSHOT, LandingFolders(spark, str(inbox)), store)
    assert rows(store.read(table)) == means


def test_publish_and_import_round_trip_is_lossless(spark, inbox, store):
    means = [
        ("", " B\t", '"C"', 1 / 3),
        ("A", "", "", 1e-13 / 3),
        ("A", "B", "C", 0.0),
        ("É\\", "B", "C", 2.0**63),
    ]
    write_files(
        inbox,
        {
            "group2_3.99/part-0": [],
            "group2_3.tmp500/part-0": [],
            "group2_1.700/part-0": [],
        },
    )
    table = ROUTE_CARRIER_SNAPSHOT.table
    snapshot_dir = SnapshotPublisher(spark, ROUTE_CARRIER_SNAPSHOT, str(inbox)).publish(
        make_df(spark, means, table.schema)
    )
    assert snapshot_dir.endswith("/group2_3.100")

    import_snapshot(ROUTE_CARRIER_SNAPSHOT, LandingFolders(spark, str(inbox)), store)
    assert rows(store.read(table)) == means


def test_failed_publish_leaves_no_partial_snapshot(spark, inbox):
    failing_df = spark.range(1).selectExpr(
        "'A' AS origin",
        "'C' AS carrier",
        "double(raise_error('disk full')) AS delayavg",
    )
    with pytest.raises(Exception, match="disk full"):
        SnapshotPublisher(spark, ORIGIN_CARRIER_SNAPSHOT, str(inbox)).publish(
            failing_df
        )
    assert not list(inbox.glob("*group2_1*"))
