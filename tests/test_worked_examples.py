"""Small hand-computed cases covering ties, nulls and boundaries that a query and its reference SQL could both get wrong."""

from datetime import date, timedelta

import pytest

from skylag.catalog import QUERIES
from tests.support import (
    HEADER,
    BASE_TIMESTAMP,
    make_file_rows,
    flight_line,
    make_history_rows,
    make_message,
    rows,
    write_tables,
)


def day(day_of_year):
    """Return the date for a day of the year in 2024, where day 1 is Monday, January 1."""
    return date(2024, 1, 1) + timedelta(days=day_of_year - 1)


def timestamp_at_hour(hour_offset):
    return BASE_TIMESTAMP + timedelta(hours=hour_offset)


def flown(columns, *flights):
    """Build a flight_history input table with sequential record IDs starting at 1."""
    return {
        "flight_history": make_history_rows(
            dict(zip(columns.split(), flight, strict=True)) for flight in flights
        )
    }


def make_feed_input(*messages):
    return {"flight_feed": [make_message(*message_args) for message_args in messages]}


def make_file_input(*lines):
    return {"flight_files": make_file_rows({"a.txt": lines})}


TRIPS = flown(
    "flight_date origin dest dep_time arr_delay",
    (day(1), "X", "Y", 1159, 5),
    (day(1), "X", "Y", None, 5),
    (day(1), "X", "Y", 1200, 0),
    (day(3), "Y", "Z", 1200, 0),
    (day(3), "Y", "Z", 1201, 10),
    (day(3), "Y", "Z", 2400, -4),
    (day(2), "Y", "Z", 1500, 0),
    (day(1), "X", "W", 600, None),
    (day(3), "W", "Z", 1300, 5),
    (day(3), "W", "X", 1300, 6),
    (day(3), "Y", "X", 1300, 1),
    (day(5), "X", "Y", 700, 2),
    (day(7), "Y", "Z", 1900, 1),
    (day(5), "Z", "V", 1201, 30),
) | {
    "trip_requests": [
        (1, "X:Y:Z", "1/1/2024"),
        (2, "X:Y:Z", "1/3/2024"),
        (3, "X:Y:V", "01/05/2024"),
        (4, "X:Y", "1/1/2024"),
        (5, "X:Y:Z", "2/30/2024"),
    ]
}

# Query name -> (input tables, expected rows).
CASES = {
    "report_top_airports": (
        flown("origin dest", ("B", "A"), ("A", None), (None, "B"), ("", "a"))
        | {"airports": [("A", "Alder")]},
        [
            ("", None, 1, 0, 1, 3),
            ("A", "Alder", 1, 1, 2, 1),
            ("B", None, 1, 1, 2, 2),
            ("a", None, 0, 1, 1, 4),
        ],
    ),
    "report_top_carriers": (
        flown(
            "flight_date arr_delay",
            (day(1), 99),
            (day(2), 8),
            (day(4), None),
            (day(5), 4),
            (None, 99),
        )
        | {"carriers": [("C1", day(2), "Old"), ("C1", day(5), None)]},
        [("C1", day(2), "Old", 2, 4.0, 1), ("C1", day(5), None, 1, 4.0, 2)],
    ),
    "compare_delay_definitions": (
        flown(
            "carrier arr_delay",
            ("A", 12),
            ("A", -12),
            ("A", None),
            ("B", 4),
            ("C", None),
            (None, 1),
        ),
        [
            ("A", 3, 2, 4.0, 6.0, 0.0, 2, 2, 1),
            ("B", 1, 1, 4.0, 4.0, 4.0, 3, 1, 2),
            ("C", 1, 0, 0.0, None, None, 1, 3, 3),
        ],
    ),
    "monthly_carrier_standings": (
        flown(
            "flight_date carrier arr_delay",
            (day(31), "B", 6),
            (day(61), "A", 12),
            (day(62), "A", -1),
            (None, "A", 0),
        ),
        [
            (day(1), "B", 1, 1, 6.0, 1, None),
            (day(61), "A", 2, 2, 6.0, 1, None),
            (day(61), "B", 0, 1, 6.0, 2, 1),
        ],
    ),
    "route_delay_rollup": (
        flown(
            "carrier dep_delay arr_delay", ("*", 4, None), ("C1", -2, 6), (None, 9, 9)
        ),
        [
            ("all", "*", "*", "*", 2, 2.0, 3.0),
            ("carrier", "AAA", "BBB", "*", 1, 4.0, 0.0),
            ("carrier", "AAA", "BBB", "C1", 1, 0.0, 6.0),
            ("origin", "AAA", "*", "*", 2, 2.0, 3.0),
            ("route", "AAA", "BBB", "*", 2, 2.0, 3.0),
        ],
    ),
    "carrier_delay_against_peers": (
        flown(
            "dest carrier arr_delay",
            ("P", "A", 10),
            ("P", "A", 20),
            ("P", "B", None),
            ("Q", "B", 6),
            ("Q", "C", 3),
            ("R", "A", 99),
        ),
        [
            ("A", 1, 2, 15.0, 0.0, None),
            ("B", 2, 2, 3.0, 9.0, 1 / 3),
            ("C", 1, 1, 3.0, 6.0, 0.5),
        ],
    ),
    "best_times_to_depart": (
        flown(
            "dow_num dep_time dep_delay",
            (2, 2400, 4),
            (2, 59, None),
            (1, 2359, 2),
            (1, 1160, 0),
            (8, 900, 0),
            (1, 2401, 0),
        ),
        [("AAA", 1, 23, 1, 2.0, 1), ("AAA", 2, 0, 2, 2.0, 2)],
    ),
    "rolling_airport_delay": (
        flown(
            "flight_date dep_delay",
            (day(1), 30),
            (day(1), 0),
            (day(7), 3),
            (day(8), 7),
            (day(30), None),
        ),
        [
            ("AAA", day(1), 2, 15.0, 15.0, None),
            ("AAA", day(7), 1, 3.0, 11.0, 15.0),
            ("AAA", day(8), 1, 7.0, 5.0, 11.0),
            ("AAA", day(30), 1, 0.0, 0.0, 5.0),
        ],
    ),
    "route_delay_percentiles": (
        flown("arr_delay", *zip([-5, -5, -5, -5, -1, 2, 3, 4, 50, 600, None])),
        [("AAA", "BBB", 10, -1, 50, 600, 600)],
    ),
    "late_departure_streaks": (
        flown(
            "flight_date dep_time dep_delay",
            (day(9), 900, 20),
            (day(1), 900, 15),
            (day(2), None, 0),
            (day(9), 900, 14),
            (day(9), 900, 60),
        ),
        [(2, "AAA", "C1", day(1), day(9), 2, 35)],
    ),
    "quarantine_feed_lines": (
        make_feed_input(
            (1, flight_line(11)),
            (1, flight_line(11)),
            (2, flight_line(12)),
            (3, flight_line(arr_delay="?")),
        ),
        [
            *(
                (1, job, "short", 11, 2, flight_line(11))
                for job in ("origin_carrier", "origin_dest", "weekdays")
            ),
            (2, "weekdays", "short", 12, 1, flight_line(12)),
        ],
    ),
    "profile_numeric_fields": (
        make_feed_input(
            (
                1,
                flight_line(
                    flight_no=2**63,
                    arr_delay="-0",
                    dep_time="",
                    dep_delay="-1.5",
                    dow_num="1\n",
                ),
            ),
            (
                2,
                flight_line(
                    flight_no=2**63 - 1,
                    arr_delay=-7,
                    dep_time="",
                    dep_delay="5.",
                    dow_num=" 1",
                ),
            ),
            (3, HEADER),
            (4, flight_line(13)),
        ),
        [
            ("C1", "arr_delay", "negative", 2, 1.0),
            ("C1", "dep_delay", "decimal", 1, 0.5),
            ("C1", "dep_delay", "other", 1, 0.5),
            ("C1", "dep_time", "blank", 2, 1.0),
            ("C1", "dow_num", "other", 2, 1.0),
            ("C1", "flight_no", "digits", 1, 0.5),
            ("C1", "flight_no", "overflow", 1, 0.5),
        ],
    ),
    "audit_feed_loss": (
        make_file_input(HEADER, *[flight_line()] * 3)
        | make_feed_input(
            (1, flight_line()),
            (1, flight_line()),
            (2, flight_line() + "\n"),
            (3, flight_line(flight_date=day(2))),
        ),
        [(day(1), 3, 2, 2, 1)],
    ),
    "audit_message_gaps": (
        make_feed_input(
            (7, None, 1), (-1, "", 5), (1, None, 2), (2, None, 3), (2, None, 3)
        ),
        [
            (0, 0, 1, timestamp_at_hour(5), timestamp_at_hour(2)),
            (3, 6, 4, timestamp_at_hour(3), timestamp_at_hour(1)),
        ],
    ),
    "audit_replay_inflation": (
        make_feed_input(
            *[(1, flight_line(dep_delay=12))] * 2,
            (2, flight_line(dep_delay=-3)),
            (3, flight_line(dest="C", dep_delay=6)),
        ),
        [("AAA", "BBB", 3, 2, 8.0, 6.0, 2, 1), ("AAA", "C", 1, 1, 6.0, 6.0, 1, 2)],
    ),
    "audit_counter_totals": (
        {
            "origin_carrier_counters": [
                ("A", "C1", 0, 2),
                ("A", "C2", 0, 3),
                ("B", "C1", 0, None),
                ("C", "C1", 0, 4),
            ],
            "origin_dest_counters": [
                ("A", "B", None, 5),
                ("B", "A", 0, 0),
                ("C", "A", 0, 1),
            ],
            "route_carrier_counters": [("A", "B", "C1", 0, 5)],
        },
        [
            ("A", 5, 5, 5, 0, True),
            ("B", 0, 0, None, 0, False),
            ("C", 4, 1, None, 4, False),
        ],
    ),
    "audit_weekday_codes": (
        make_file_input(
            HEADER,
            *[flight_line()] * 3,
            flight_line(flight_date="2023-02-29"),
            flight_line(dow_num=8),
            flight_line(13),
        ),
        [("INV", "MON", 1, 1.0), ("SUN", "INV", 1, 0.25), ("SUN", "MON", 3, 0.75)],
    ),
    "audit_unknown_codes": (
        flown(
            "flight_date origin carrier",
            (day(1), " bbb", "C1"),
            (day(3), " bbb", None),
            (None, "BBB\t", "c1"),
        )
        | {"airports": [("BBB", None)], "carriers": [("C1", day(99), None)]},
        [
            ("carrier", "c1", 1, None, None, "C1"),
            ("origin", " bbb", 2, day(1), day(3), "BBB"),
            ("origin", "BBB\t", 1, None, None, None),
        ],
    ),
    "consolidate_flight_sources": (
        flown(
            "flight_no carrier arr_delay",
            (1, " c1", -4),
            (2, "C1", 3),
            (3, "C1", 1),
            (3, "C1", None),
            (4, '""', 0),
        )
        | make_file_input(
            HEADER, flight_line(flight_no="02", origin='"aaa"', dest="", arr_delay=3)
        )
        | make_feed_input(
            (9, flight_line(arr_delay=7), 1),
            *[(8, flight_line(arr_delay="NA", dep_delay=-2), 2)] * 2,
        ),
        [
            (day(1), "C1", 1, "AAA", "BBB", None, -2, "feed", 3, True),
            (day(1), "C1", 2, "AAA", None, 3, 0, "files", 2, False),
            (day(1), "C1", 3, "AAA", "BBB", None, 0, "history", 2, False),
        ],
    ),
    "trip_itineraries": (
        TRIPS,
        [(1, 1, 5, 15, 3), (1, 1, 6, 5, 1), (1, 2, 5, 15, 4), (1, 2, 6, 5, 2)],
    ),
    "best_itinerary_per_request": (
        TRIPS,
        [
            (1, "ok", 1, 6, 5),
            (2, "no_first_leg", None, None, None),
            (3, "no_second_leg", None, None, None),
            (4, "invalid", None, None, None),
            (5, "invalid", None, None, None),
        ],
    ),
    "best_stopovers": (TRIPS, [(1, "W", 5, 1, False), (1, "Y", 5, 2, True)]),
    "nearest_feasible_trip_date": (
        TRIPS,
        [(1, day(1), 0, 5), (2, day(5), 2, 3), (3, None, None, None)],
    ),
    "multi_stop_tours": (
        TRIPS,
        [
            (1, 1, "W", 0),
            (1, 1, "Y", 5),
            (1, 2, "X", 6),
            (1, 2, "Z", 5),
            (1, 3, "V", 35),
            (3, 1, "Y", 2),
            (3, 2, "Z", 3),
        ],
    ),
    "best_round_trips": (TRIPS, [("X", day(1), "W", 8, 10, 6, 2)]),
    "stopover_itinerary_counts": (
        TRIPS,
        [
            ("W", day(1), 2, 2, 2, 5.5),
            ("Y", day(1), 6, 2, 4, 52 / 6),
            ("Y", day(5), 1, 1, 1, 3.0),
        ],
    ),
    "best_itineraries_all_trips": (
        TRIPS,
        [
            ("X", "W", "X", day(1), 8, 10, 6),
            ("X", "W", "Z", day(1), 8, 9, 5),
            ("X", "Y", "X", day(1), 1, 11, 6),
            ("X", "Y", "Z", day(1), 1, 6, 5),
            ("X", "Y", "Z", day(5), 12, 13, 3),
        ],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(spark, tmp_path, side_by_side, name):
    def check_query(name):
        tables, expected = CASES[name]
        (tmp_path / name).mkdir()
        assert rows(QUERIES[name](spark, write_tables(tmp_path / name, tables))) == [
            tuple(
                pytest.approx(value) if isinstance(value, float) else value
                for value in row
            )
            for row in expected
        ]

    side_by_side(check_query)
