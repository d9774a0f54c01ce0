from datetime import date
from random import Random

import pytest

from skylag.catalog import QUERIES
from skylag.definitions import library_definitions
from skylag.plans.schedules import (
    TIMETABLE,
    count_missed_connections,
    find_rebookings,
    build_timetable,
)
from tests.support import (
    assert_tables_equal,
    make_file_rows,
    flight_line,
    make_df,
    make_history_df,
    rows,
    run_sql,
    count_shuffled_rows,
    write_tables,
)


def january(day):
    return date(2024, 1, day)


def lines(spark, *flights):
    return make_df(
        spark,
        make_file_rows({"a": [flight_line(**flight) for flight in flights]}),
        "flight_files",
    )


def test_timetable_has_one_row_per_period_with_same_planned_time(spark):
    flights = [
        {"flight_date": january(1), "dep_time": 1111},
        {"flight_date": january(1), "dep_time": 10, "dep_delay": 30},
        {"flight_date": january(3), "dep_time": 2335, "dep_delay": -5},
        {"flight_date": january(4), "dep_time": 1160},
        {"flight_date": january(8), "dep_time": 2400, "dep_delay": 1460},
        {"flight_date": january(9), "dep_time": 900},
        {"flight_date": january(28), "dep_time": 2340},
    ]
    assert [
        row[4:]
        for row in rows(
            TIMETABLE.typed(build_timetable(make_history_df(spark, flights)))
        )
    ] == [
        (january(1), january(8), 2340, 3, "13"),
        (january(9), january(9), 900, 1, "2"),
        (january(28), january(28), 2340, 1, "7"),
    ]


def test_connection_window_has_inclusive_bounds_and_spans_midnight(spark):
    def make_onward_flight(planned, dep_delay=0, dest="CCC"):
        route = {"flight_date": january(2), "origin": "BBB", "dest": dest}
        return route | {"planned": planned, "dep_delay": dep_delay, "landed": "1200"}

    inbound_due_at_2350 = {"planned": "2200", "landed": "0010", "arr_delay": 20}
    onward_flights = [
        *map(make_onward_flight, ["0019", "0020", "0250", "0251"]),
        make_onward_flight("0020", 20),
        make_onward_flight("0100", dest="AAA"),
    ]
    lines_df = lines(spark, inbound_due_at_2350, inbound_due_at_2350, *onward_flights)
    assert rows(count_missed_connections(lines_df)) == [("BBB", january(1), 6, 2)]
    assert rows(count_missed_connections(lines_df, 29, 29)) == [
        ("BBB", january(1), 2, 2)
    ]


@pytest.mark.parametrize("copies", [0, 1000])
def test_missed_connections_shuffle_size_is_linear_in_distinct_flights(spark, copies):
    flights = [
        {
            "origin": origin,
            "dest": dest,
            "planned": f"{hour:02}{minute:02}",
            "landed": f"{hour + 2:02}{minute:02}",
        }
        for origin, dest in [("AAA", "BBB"), ("BBB", "AAA"), ("BBB", "CCC")]
        for hour in range(20)
        for minute in range(0, 60, 7)
    ]
    assert (
        0
        < count_shuffled_rows(
            count_missed_connections(lines(spark, *flights, *flights[:1] * copies))
        )
        < 6 * len(flights)
    )


def test_cancelled_flight_is_rebooked_on_next_actual_departure(spark):
    lines_df = lines(
        spark,
        {"planned": "1000", "dep_time": ""},
        {"planned": "1005", "dep_delay": -6},
        {"planned": "0900", "dep_delay": 60},
        {"planned": "1000", "dep_delay": "NA"},
        {"planned": "1001", "dep_time": ""},
        {"planned": "2400", "flight_date": january(3)},
        {"planned": "0001", "flight_date": january(3), "dep_time": ""},
    )
    assert rows(
        find_rebookings(lines_df).select("line_no", "next_line_no", "wait_minutes")
    ) == [
        (1, 3, 0),
        (5, 6, 2279),
        (7, None, None),
    ]


@pytest.mark.parametrize("name", ["missed_connections", "rebook_cancelled_flights"])
def test_query_matches_sql_definition_on_skewed_data(spark, tmp_path, many_tasks, name):
    rng = Random(2)
    # The invalid times and delays are synthetic test data.
    times = [f"{hour:02}{minute:02}" for hour in range(24) for minute in (0, 1, 30, 59)]
    times += ["2400", "2401", "0960", "900", ""]
    delays = [*range(-31, 200, 10), 0, 0, 30, "", "1.0", "9" * 9, "9" * 10]
    choices = {
        "flight_date": ["1969-12-31", "1970-01-01", "bad"],
        **dict.fromkeys(["origin", "dest"], ["AAA", "AAA", "BBB", "", "Origin"]),
        **dict.fromkeys(["planned", "landed"], times),
        **dict.fromkeys(["arr_delay", "dep_delay"], delays),
        "dep_time": ["", 900, 900],
    }
    flights = [
        flight_line(**{field: rng.choice(values) for field, values in choices.items()})
        for _ in range(2000)
    ]
    hot_key_flights = [
        flight_line(flight_date="1970-01-01", planned="0100", dep_time="")
    ] * 900
    input_dir = write_tables(
        tmp_path,
        {
            "flight_files": make_file_rows(
                {"a": flights, "b": flights[:300] + hot_key_flights}
            )
        },
    )
    assert_tables_equal(
        QUERIES[name](spark, input_dir), run_sql(library_definitions()[name], input_dir)
    )
