"""Check that recommendations use only flights before the trip and are backtested on the month of the trip."""

from datetime import date, timedelta

import pytest

from skylag.plans.legs import requests_from_arguments
from skylag.plans.recommendations import (
    backtest_trip_recommendations,
    recommend,
    recommend_trip_flights,
    backtest_recommendations,
)
from skylag.sources.tables import read_table
from tests.support import make_history_df, rows

MONDAY, TUESDAY, WEDNESDAY = (date(2023, 8, day) for day in (7, 8, 9))


def make_weekly_flights(start_date, weeks=20, **fields):
    return [
        {"flight_date": start_date + timedelta(weeks=week), **fields}
        for week in range(weeks)
    ]


def requests(spark, *trips):
    return requests_from_arguments(spark, trips, "1/8/2024")


def test_recommends_active_service_on_matching_weekday_without_future_data(spark):
    flights = [
        *make_weekly_flights(
            MONDAY, carrier="BEST", arr_delay=10, dep_time=1210, dep_delay=20
        ),
        *make_weekly_flights(MONDAY, carrier="LATE", arr_delay=40),
        *make_weekly_flights(MONDAY, 5, carrier="CANCELS"),
        *make_weekly_flights(
            MONDAY + timedelta(weeks=15), 5, carrier="CANCELS", arr_delay=None
        ),
        *make_weekly_flights(MONDAY, carrier="AFTERNOON", dep_time=1300),
        *make_weekly_flights(TUESDAY, carrier="TUESDAYS"),
        *make_weekly_flights(MONDAY - timedelta(weeks=52), carrier="WITHDRAWN"),
        *make_weekly_flights(date(2024, 1, 8), carrier="FUTURE"),
        *make_weekly_flights(
            WEDNESDAY,
            origin="BBB",
            dest="CCC",
            carrier="NIGHT",
            arr_delay=5,
            dep_time=10,
            dep_delay=30,
        ),
    ]
    result_df = recommend(
        requests(spark, "AAA:BBB:CCC", "AAA:BBB:DDD", "DDD:BBB:CCC", "A:B"),
        make_history_df(spark, flights),
    )
    columns = [
        "request_id",
        "status",
        "first_carrier",
        "first_planned_time",
        "second_planned_time",
        "expected_delay",
    ]
    assert rows(result_df.select(*columns)) == [
        (1, "ok", "BEST", 1150, 2340, pytest.approx(15)),
        (2, "no_second_leg", "BEST", 1150, None, None),
        (3, "no_first_leg", None, None, 2340, None),
        (4, "invalid", None, None, None, None),
    ]


def test_new_service_delay_is_estimated_from_same_hour_on_other_routes(spark):
    flights = [
        *make_weekly_flights(MONDAY, origin="FAR", dep_time=600, arr_delay=10),
        *make_weekly_flights(
            MONDAY, origin="FAR", dep_time=1100, arr_delay=50, flight_no=2
        ),
        *make_weekly_flights(
            date(2023, 12, 18), 1, dep_time=600, arr_delay=10, flight_no=6
        ),
        *make_weekly_flights(
            date(2023, 12, 18), 1, dep_time=1100, arr_delay=0, flight_no=11
        ),
    ]
    result_df = recommend(
        requests(spark, "AAA:BBB:CCC"), make_history_df(spark, flights)
    )
    assert rows(result_df.select("first_flight_no", "first_expected_delay")) == [
        (6, pytest.approx(10))
    ]


def test_backtest_compares_recommendation_with_route_baseline_for_same_month(spark):
    january = date(2024, 1, 1)
    flights = [
        *make_weekly_flights(MONDAY, carrier="GOOD", arr_delay=4),
        *make_weekly_flights(MONDAY, carrier="POOR", arr_delay=30),
        *make_weekly_flights(january, 3, carrier="GOOD", arr_delay=8),
        *make_weekly_flights(january, 1, carrier="POOR", arr_delay=40),
        *make_weekly_flights(
            january, 1, carrier="AFTERNOON", arr_delay=90, dep_time=1300
        ),
        *make_weekly_flights(
            WEDNESDAY, origin="BBB", dest="CCC", carrier="GONE", dep_time=1300
        ),
        *make_weekly_flights(
            january, 1, origin="BBB", dest="CCC", carrier="NEW", dep_time=1300
        ),
    ]
    assert rows(
        backtest_recommendations(
            requests(spark, "AAA:BBB:CCC"), make_history_df(spark, flights)
        )
    ) == [
        (january, 1, 1, 1, pytest.approx(4), 8, 16, 0, 0),
        (january, 2, 1, 0, None, None, None, None, None),
    ]


def test_long_delays_are_not_capped_and_cancellations_are_counted_separately(spark):
    january = date(2024, 1, 1)
    requests_df = requests(spark, "AAA:BBB:CCC")
    flights = [
        *make_weekly_flights(MONDAY, arr_delay=600),
        *make_weekly_flights(january, 3, arr_delay=600),
        *make_weekly_flights(january, 1, arr_delay=None),
    ]
    backtest_df = backtest_recommendations(requests_df, make_history_df(spark, flights))
    assert rows(backtest_df) == [(january, 1, 1, 1, 600, 600, 600, 0.25, 0.25)]
    result_df = recommend(
        requests_df,
        make_history_df(
            spark,
            flights + make_weekly_flights(MONDAY, carrier="TWO HOURS", arr_delay=120),
        ),
    )
    assert rows(result_df.select("first_carrier", "first_expected_delay")) == [
        ("TWO HOURS", 120)
    ]


@pytest.mark.parametrize(
    ("minutes", "expected"), [(10, ("CANCELS", 0, 0.5)), (120, ("LATE", 20, 0))]
)
def test_cancellation_penalty_is_configurable(spark, minutes, expected):
    flights = [
        flight
        for delay in (0, None)
        for flight in make_weekly_flights(MONDAY, carrier="CANCELS", arr_delay=delay)
    ]
    flights += make_weekly_flights(MONDAY, carrier="LATE", arr_delay=20)
    result_df = recommend(
        requests(spark, "AAA:BBB:CCC"), make_history_df(spark, flights), minutes
    )
    assert rows(
        result_df.select("first_carrier", "first_expected_delay", "first_cancel_chance")
    ) == [expected]


def test_recommendation_uses_all_flights_before_travel_date(spark):
    flights = [
        {"flight_date": date(2023, 12, 30) + timedelta(days=day)} for day in range(20)
    ]
    result_df = recommend(
        requests(spark, "AAA:BBB:CCC"), make_history_df(spark, flights)
    )
    assert rows(result_df.select("first_past_flights")) == [(9,)]


def test_recommendations_beat_random_baseline_out_of_sample(spark, large_sample_dir):
    backtest_pdf = (
        backtest_trip_recommendations(spark, large_sample_dir).toArrow().to_pandas()
    )
    actual, baseline = (
        (backtest_pdf[column] * backtest_pdf.flown).sum()
        for column in ("actual_delay", "route_delay")
    )
    assert backtest_pdf.flown.sum() > 100
    assert actual < baseline


def test_returns_one_row_per_request(spark, data_dir):
    request_ids_df = read_table(spark, data_dir, "trip_requests").select("request_id")
    assert rows(recommend_trip_flights(spark, data_dir).select("request_id")) == rows(
        request_ids_df
    )


def test_backtest_delays_are_non_null_exactly_when_recommended_service_flew(
    spark, data_dir
):
    for _, _, recommended, flown, *delays, _, _ in rows(
        backtest_trip_recommendations(spark, data_dir)
    ):
        assert 0 <= flown <= recommended
        assert [delay is not None for delay in delays] == [flown > 0] * 3
