from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from skylag.functions import dates, text
from skylag.functions.delays import delay_aggregates, mean_delay
from tests.support import make_df, rows

CASES = {
    text.digits_or_zero: {
        "7": 7,
        "007": 7,
        "0" * 30 + "7": 7,
        str(2**63 - 1): 2**63 - 1,
        **dict.fromkeys(
            [
                str(2**63),
                "-5",
                "+5",
                "5.00",
                " 7",
                "12\n",
                "\N{SUPERSCRIPT TWO}",
                "",
                None,
            ],
            0,
        ),
    },
    text.signed_int: {
        "-2147483648": -(2**31),
        "012": 12,
        **dict.fromkeys(["2147483648", "+1", "1.0", "-", ""]),
    },
    text.plain_decimal: {
        "-3.25": -3.25,
        "4": 4.0,
        **dict.fromkeys(["nan", "1e3", ".5", "5.", "+1", " 1", "1d"]),
    },
    text.padded_decimal: {
        " +3.5 ": 3.5,
        "-7": -7.0,
        **dict.fromkeys(["\t7", "- 7", "NA", ""]),
    },
    text.number_form: {
        "": "blank",
        "007": "digits",
        "9" * 20: "overflow",
        "-5": "negative",
        "-5.0": "decimal",
        "5\n": "other",
        "+5": "other",
    },
    text.strip_white_space: {
        "\N{NO-BREAK SPACE}\t A A\r\N{IDEOGRAPHIC SPACE}": "A A",
        " \n": "",
        "Åà ": "Åà",
    },
    text.tidy_code: {" ab ": "AB", "\tab": "\tAB", "éß": "éß"},
    dates.iso_date: {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date.min,
        "1582-10-10": date(1582, 10, 10),
        **dict.fromkeys(
            [
                "2023-02-29",
                "0000-01-01",
                "2024-3-7",
                " 2024-03-07",
                "2024-03-07\n",
                "2024-03-07T1",
            ]
        ),
    },
    dates.us_date: {
        "3/7/2024": date(2024, 3, 7),
        "03/07/0024": date(24, 3, 7),
        **dict.fromkeys(
            [
                "13/1/2024",
                "2/30/2024",
                "3/7/24",
                "3/7/0000",
                "003/7/2024",
                "3/7/2024 ",
                "2024-03-07",
            ]
        ),
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_strings_are_parsed_strictly(spark, function):
    df = make_df(spark, zip(CASES[function]), "value string")
    assert dict(rows(df.select("value", function(F.col("value"))))) == CASES[function]


def test_out_of_range_day_numbers_are_invalid(spark):
    expected = {None: "INV", 0: "INV", 1: "SUN", 7: "SAT", 8: "INV", 2**32 + 1: "INV"}
    df = make_df(spark, zip(expected), "day bigint")
    assert dict(rows(df.select("day", dates.day_name(F.col("day"))))) == expected


def test_hour_of_day_is_null_for_invalid_times(spark):
    expected = {-1: None, 0: 0, 59: 0, 1160: None, 2359: 23, 2400: 0, 2401: None}
    df = make_df(spark, zip(expected), "time int")
    assert dict(rows(df.select("time", dates.hour_of_day(F.col("time"))))) == expected


@pytest.mark.parametrize("year", [1969, 2024])
def test_timestamps_are_truncated_to_dates_and_periods_in_utc(spark, year):
    df = make_df(
        spark,
        [(datetime(year, 12, 31, 23, 59, 59, 999_999, timezone.utc),)],
        "at timestamp",
    )
    assert rows(df.select(dates.utc_date("at"), dates.period_start("at", 6))) == [
        (date(year, 12, 31), datetime(year, 12, 31, 18, tzinfo=timezone.utc))
    ]


def test_mean_delay_does_not_overflow_on_extreme_values(spark):
    df = make_df(spark, zip([2**63 - 1, 2**63 - 1, None, -5]), "delay bigint")
    assert rows(
        df.agg(*delay_aggregates("delay")).select(mean_delay("minutes", "flights"))
    ) == [(2.0**62,)]
