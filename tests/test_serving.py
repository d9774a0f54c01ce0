from datetime import date

import pytest

from skylag.plans import connections, legs
from skylag.plans.counters import ORIGIN_CARRIER, ROUTE_CARRIER
from skylag.plans.rankings import lifetime_totals, build_weekday_question
from skylag.plans.serving import look_up_ranking
from tests.support import flight_line, make_df, make_history_df, rows

FIRST_DAY = date(2024, 1, 1)
THIRD_DAY = date(2024, 1, 3)


def test_origin_ranking_breaks_ties_by_code_and_sorts_null_means_last(spark):
    records = [
        ("AAA", "ZERO", 5, 0),
        ("AAA", "C2", 2, 1),
        ("AAA", "C1", 4, 2),
        ("AAA", "C3", 1, 1),
        ("BBB", "C4", 0, 1),
    ]
    counters_df = make_df(spark, records, "origin_carrier_counters")
    assert [
        row.carrier
        for row in look_up_ranking(ORIGIN_CARRIER, counters_df, "AAA").collect()
    ] == ["C3", "C1", "C2", "ZERO"]
    assert look_up_ranking(ORIGIN_CARRIER, counters_df, "AAA' OR ''='").isEmpty()


def test_route_lookup_requires_origin_and_dest_in_order(spark):
    counters_df = make_df(
        spark,
        [("AAA", "BBB", "OUT", 1, 1), ("BBB", "AAA", "BACK", 1, 1)],
        "route_carrier_counters",
    )
    assert rows(
        look_up_ranking(ROUTE_CARRIER, counters_df, "BBB", "AAA").select("carrier")
    ) == [("BACK",)]
    with pytest.raises(ValueError, match="origin and dest"):
        look_up_ranking(ROUTE_CARRIER, counters_df, "AAA")


def test_weekday_numbering_can_start_on_monday(spark):
    question = build_weekday_question(["MON", "TUE", "WED", "THU", "FRI", "SAT", "SUN"])
    lines_df = make_df(
        spark,
        zip([flight_line(dow_num=1, arr_delay=4), flight_line(dow_num=8)]),
        "line string",
    )
    assert rows(question.ranking(lifetime_totals(lines_df, question))) == [
        ("MON", 4.0, 1)
    ]


def test_second_leg_requires_first_leg_and_unanswered_requests_are_reported(spark):
    records = [
        ("a", 1, "AAA", "BBB", "C1", "2024-01-01", 1500, 0),
        *(
            (f"b{day}", day, "BBB", "CCC", "C1", f"2024-01-0{day}", 1500, 0)
            for day in (2, 3, 4)
        ),
    ]
    candidates_df = make_df(spark, records, "stored_legs")
    requests_df = legs.requests_from_arguments(
        spark, ["AAA:BBB:CCC", "DDD:BBB:CCC", "AAA-BBB-CCC"], "1/1/2024"
    )
    options_df, unanswered_df = legs.search_candidates(requests_df, candidates_df)
    assert rows(options_df.select("request_id", "leg", "flightno")) == [
        (1, 1, 1),
        (1, 2, 3),
    ]
    assert rows(unanswered_df) == [(2, "no_first_leg"), (3, "invalid")]
    assert legs.search_candidates(
        requests_df, candidates_df, check_times=True
    ).options.isEmpty()


def test_shared_route_matches_first_leg_before_noon_and_second_leg_after_noon(spark):
    flights_df = make_history_df(
        spark, [{"dep_time": dep_time} for dep_time in (1159, 1200, 1201, None)]
    )
    requests_df = legs.requests_from_arguments(spark, ["AAA:BBB:CCC", "DDD:AAA:BBB"])
    assert rows(
        legs.match_flights_to_trips(requests_df, flights_df).select(
            "x", "leg", "dep_time"
        )
    ) == [
        ("AAA", 1, 0),
        ("AAA", 1, 1159),
        ("DDD", 2, 1201),
    ]


def test_looks_up_precomputed_itinerary_by_trip_and_date(spark, store):
    second_leg = {
        "origin": "BBB",
        "dest": "CCC",
        "flight_date": THIRD_DAY,
        "dep_time": 1300,
        "arr_delay": 2,
    }
    connections.precompute_itineraries(
        make_history_df(spark, [{"arr_delay": 9}, {"arr_delay": 1}, second_leg]), store
    )
    assert rows(
        connections.look_up_itinerary(store, "AAA", "BBB", "CCC", FIRST_DAY)
    ) == [("AAA", "BBB", "CCC", FIRST_DAY, 2, 3, 3)]
    assert connections.look_up_itinerary(
        store, "AAA", "BBB", "CCC", THIRD_DAY
    ).isEmpty()
