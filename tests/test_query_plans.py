"""Check physical plans for the optimizations that keep jobs efficient at scale, such as pruning and pushdown."""

import re

import pytest
from pyspark.sql import functions as F

from skylag.catalog import QUERIES
from skylag.plans import ingest
from skylag.plans.counters import ROUTE_CARRIER
from skylag.plans.legs import requests_from_arguments
from skylag.plans.serving import look_up_ranking
from skylag.sources.flight_lines import JOB_RULES, filter_valid
from skylag.sources.tables import read_table
from skylag.streaming.trips import CANDIDATES, search_stored_candidates
from tests.support import get_physical_plan


def get_scanned_columns(plan):
    return [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("backfill_overall_rankings", ["line"]),
        ("report_top_airports", ["origin", "dest"]),
        ("route_delay_percentiles", ["origin", "dest", "arr_delay"]),
        (
            "best_round_trips",
            ["record_id", "flight_date", "origin", "dest", "arr_delay", "dep_time"],
        ),
    ],
)
def test_large_table_is_scanned_once_with_column_pruning(
    spark, sample_dir, name, columns
):
    scans = get_scanned_columns(get_physical_plan(QUERIES[name](spark, sample_dir)))
    assert [scan for scan in scans if "airport" not in scan] == [columns]


def test_line_is_split_once_across_multiple_predicates(spark, sample_dir):
    flights_df = filter_valid(
        JOB_RULES["origin_carrier"].parse(read_table(spark, sample_dir, "flight_feed"))
    )
    assert (
        get_physical_plan(
            flights_df.filter("dep_delay > 0").select("origin", "carrier")
        ).count("split(")
        == 1
    )


def test_lookup_pushes_down_filters_and_ranking_limits_groups_before_shuffle(
    spark, sample_dir
):
    counters_df = read_table(spark, sample_dir, "route_carrier_counters")
    assert "EqualTo(origin,AAA), EqualTo(dest,BBB)" in get_physical_plan(
        look_up_ranking(ROUTE_CARRIER, counters_df, "AAA", "BBB")
    )
    assert "row_number(), 10, Partial" in get_physical_plan(
        ROUTE_CARRIER.ranking(counters_df)
    )


def test_month_filter_prunes_flight_table_partitions(spark, sample_dir, store):
    ingest.load_files(read_table(spark, sample_dir, "flight_files"), store)
    february_df = store.read(ingest.FLIGHTS).filter(F.col("flight_month") == "2024-02")
    assert re.search(r"PartitionFilters: .*= 2024-02", get_physical_plan(february_df))


def test_trip_search_prunes_partitions_and_pushes_down_route_and_date_filters(
    spark, sample_dir, store, stored_plans
):
    store.commit(CANDIDATES.add(read_table(spark, sample_dir, "stored_legs")))
    search_stored_candidates(
        store, requests_from_arguments(spark, ["AAA:BBB:CCC"], "4/3/2023")
    )
    assert re.search(r"PartitionFilters: .*= 2023-04", stored_plans[-1])
    for pushed_filter in (
        "In(flight_date, [2023-04-03,2023-04-05])",
        "In(origin, [AAA,BBB])",
        "In(dest, [BBB,CCC])",
    ):
        assert pushed_filter in stored_plans[-1]


@pytest.mark.parametrize(
    "name",
    [
        "trip_itineraries",
        "best_itinerary_per_request",
        "best_stopovers",
        "multi_stop_tours",
    ],
)
def test_request_date_range_is_pushed_down_to_history_scan(
    spark, sample_dir, stored_plans, name
):
    plans = "".join(
        [get_physical_plan(QUERIES[name](spark, sample_dir)), *stored_plans]
    )
    scans = re.findall(r"flight_history.parquet\]\nPushedFilters: (.*)", plans)
    assert scans and all(
        "GreaterThanOrEqual(flight_date" in scan
        and "LessThanOrEqual(flight_date" in scan
        for scan in scans
    )
