from dataclasses import replace

from skylag.plans.draining import (
    LANDING,
    TARGETS,
    ingest_landing_folders,
    landing_ingest_report,
)
from skylag.plans.snapshots import LANDING_REJECTS
from tests.support import make_df, rows


def test_completed_folders_are_ingested_once_before_cleanup(spark, store):
    targets = {
        kind: replace(table, name=f"own_{table.name}")
        for kind, table in TARGETS.items()
    }

    def add_landing_files(files):
        lines = [
            (*path.split("/"), line_no, line)
            for path in files
            for line_no, line in enumerate(files[path] or [""], 1)
        ]
        store.commit(LANDING.add(make_df(spark, lines, LANDING.schema)))

    def make_leg_line(leg_id, flightno):
        return f"{leg_id},{flightno},AAA,BBB,C1,2024-01-01,900,0"

    add_landing_files(
        dict.fromkeys(
            f"{folder}/_SUCCESS"
            for folder in ("group2_1.1", "group2_1.2", "group3_2.2", "notes")
        )
    )
    add_landing_files(
        {
            "group2_1.1/part": ["OLD,1,C1"],
            "group2_1.2/part": ["A,1,C1", "A,2,C1", "bad"],
            "group2_1.3/part": ["B,3,C1"],
        }
    )
    add_landing_files(
        {
            "group3_2.1/part-0": [make_leg_line("a", 1)],
            "group3_2.2/part-0": [make_leg_line("a", 2)],
        }
    )
    ingest_landing_folders(store, targets=targets, clear=False)
    assert not any(
        cleared for *_, cleared in rows(landing_ingest_report(store, targets=targets))
    )

    add_landing_files(
        {"group3_2.1/part-1": [make_leg_line("b", 1)], "group3_2.1/_SUCCESS": None}
    )
    ingest_landing_folders(store, targets=targets)
    assert rows(landing_ingest_report(store, targets=targets)) == [
        ("group2_1.1", "superseded", 0, True),
        ("group2_1.2", "imported", 1, True),
        ("group2_1.3", "waiting", 0, False),
        ("group3_2.1", "imported", 1, True),
        ("group3_2.2", "imported", 1, True),
        ("notes", "foreign", 0, False),
    ]
    assert rows(store.read(LANDING)) == [
        ("group2_1.3", "part", 1, "B,3,C1"),
        ("notes", "_SUCCESS", 1, ""),
    ]
    assert rows(store.read(targets["group2_1"])) == [("A", "C1", 2.0)]
    assert rows(store.read(targets["group3_2"]).select("leg_id", "flightno")) == [
        ("a", 2),
        ("b", 1),
    ]
    assert rows(store.read(LANDING_REJECTS).select("line")) == [("bad",)]
