"""End-to-end CLI tests, from input files and feed messages to printed results."""

import re
from pathlib import Path

import pytest

from skylag.catalog import QUERIES
from skylag.cli import main
from tests.support import (
    write_feed_file,
    flight_line,
    make_message,
    write_files,
    write_tables,
)


@pytest.fixture
def run(spark, capsys):
    def invoke_cli(*args):
        main(list(map(str, args)))
        return capsys.readouterr().out

    return invoke_cli


def parse_output_column(output, column_name):
    header, *rows = (
        [cell.strip() for cell in line.split("|")]
        for line in output.splitlines()
        if "|" in line
    )
    return [row[header.index(column_name)] for row in rows]


def test_lists_all_queries_with_descriptions(run):
    assert re.findall(r"^  (\w+): \w", run("list"), re.MULTILINE) == list(QUERIES)
    assert "missing_lines" in run("describe", "audit_feed_loss")


def test_all_queries_are_documented():
    query_docs = (Path(__file__).parent.parent / "docs" / "queries.md").read_text()
    assert re.findall(r"^\| `(\w+)`", query_docs, re.MULTILINE) == list(QUERIES)


def test_query_prints_results_or_writes_parquet(spark, run, sample_dir, tmp_path):
    assert (
        len(
            parse_output_column(
                run("query", "report_top_airports", "--data", sample_dir), "rank"
            )
        )
        == 10
    )
    run("query", "preview_counters", "--data", sample_dir, "--out", tmp_path / "out")
    assert spark.read.parquet(str(tmp_path / "out")).count() == 10


def test_keep_option_persists_queryable_tables(run, odd_dir, tmp_path):
    run("query", "quarantine_feed_lines", "--data", odd_dir, "--keep", tmp_path)
    store_args = ["--store", tmp_path / "quarantine_feed_lines"]
    assert run("show", *store_args).startswith("quarantine: msg_id bigint")
    sql_output = run(
        "sql",
        "SELECT DISTINCT reason FROM quarantine WHERE job = 'trips' ORDER BY 1",
        *store_args
    )
    assert parse_output_column(sql_output, "reason") == ["header", "null_line", "short"]


def test_batch_pipeline_ranks_carriers_from_counters_and_snapshot(run, tmp_path):
    input_dir = write_files(
        tmp_path / "files",
        {"a.txt": [flight_line(carrier="SLOW", dep_delay=9), flight_line()]},
    )
    store_args = ["--store", tmp_path / "store"]
    landing_args = ["--landing", tmp_path / "landing"]
    run("load", "counters", "--files", input_dir, *store_args)
    write_files(tmp_path / "files", {"b.txt": [flight_line()]})
    run("merge", "origin_carrier", "--files", input_dir, *store_args)
    assert parse_output_column(
        run("top", "origin_carrier", "AAA", *store_args), "carrier"
    ) == ["C1", "SLOW"]
    assert parse_output_column(
        run("show", "origin_carrier_counters", *store_args), "total"
    ) == ["2", "1"]

    run("export", "origin_carrier", *store_args, *landing_args)
    run("import", "origin_carrier", *store_args, *landing_args)
    assert parse_output_column(
        run("top", "origin_carrier", "AAA", "--snapshot", "worst", *store_args),
        "carrier",
    ) == ["SLOW", "C1"]


def test_top_and_trip_read_parquet_tables_directly(run, tmp_path):
    counters = [("AAA", "BBB", "SLOW", 9, 1), ("AAA", "BBB", "C1", 9, 2)]
    stored_legs = [("a", 7, "AAA", "BBB", "C1", "2024-01-01", 900, 0)]
    write_tables(
        tmp_path, {"route_carrier_counters": counters, "stored_legs": stored_legs}
    )
    top_args = [
        "top",
        "--counters",
        tmp_path / "route_carrier_counters.parquet",
        "route_carrier",
        "AAA",
    ]
    assert parse_output_column(run(*top_args, "BBB"), "carrier") == ["C1", "SLOW"]
    with pytest.raises(SystemExit, match="origin and dest"):
        run(*top_args)
    trip_output = run(
        "trip",
        "AAA",
        "BBB",
        "CCC",
        "1/1/2024",
        "--legs",
        tmp_path / "stored_legs.parquet",
    )
    assert parse_output_column(trip_output, "flightno") == ["7"]


def test_streaming_jobs_produce_rankings_and_trips(spark, run, tmp_path):
    second_leg = flight_line(
        origin="BBB", dest="CCC", flight_date="2024-01-03", dep_time=1300, flight_no=2
    )
    write_feed_file(
        tmp_path / "feed", [make_message(1, flight_line()), make_message(2, second_leg)]
    )

    def stream(job, *args, folder=None):
        store_dir = tmp_path / (folder or job)
        path_args = [
            "--source",
            tmp_path / "feed",
            "--checkpoint",
            store_dir / "progress",
            "--store",
            store_dir,
        ]
        return run("stream", job, *args, *path_args, "--until-caught-up")

    assert parse_output_column(stream("ranking", "airports"), "airport") == [
        "BBB",
        "AAA",
        "CCC",
    ]
    assert parse_output_column(
        stream("ranking", "weekdays", "--day-one", "MON", folder="weekdays"), "dow"
    ) == ["MON"]

    stream("best-legs")
    best_trip_output = run(
        "trip",
        "--store",
        tmp_path / "best-legs",
        "AAA",
        "BBB",
        "CCC",
        "1/1/2024",
        "--among",
        "best",
    )
    assert parse_output_column(best_trip_output, "second_flightno") == ["2"]

    stream("trip-candidates", "AAA:BBB:CCC")
    trip_args = ["trip", "--store", tmp_path / "trip-candidates", "AAA", "BBB", "CCC"]
    assert parse_output_column(run(*trip_args, "1/1/2024"), "flightno") == ["1", "2"]
    with pytest.raises(SystemExit, match="no_first_leg"):
        run(*trip_args, "1/2/2024")

    write_tables(
        tmp_path, {"trip_requests": [(1, "AAA:BBB:CCC", "1/1/2024"), (2, "AAA", None)]}
    )
    path_args = ["--store", tmp_path / "trip-candidates", "--out", tmp_path / "options"]
    assert parse_output_column(
        run("trips", "--requests", tmp_path / "trip_requests.parquet", *path_args),
        "status",
    ) == ["invalid"]
    assert spark.read.parquet(str(tmp_path / "options")).count() == 2
