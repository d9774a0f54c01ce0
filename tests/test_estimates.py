"""Check that approximate results are within their stated error bounds of the exact values."""

import math
from statistics import fmean, pstdev

import pytest

from skylag.plans import estimates
from skylag.sources.tables import read_table
from tests.support import rows, run_sql


def test_approx_percentiles_are_within_rank_error(spark, data_dir):
    sql = "SELECT origin, list(dep_delay) FROM flight_history WHERE origin NOT NULL AND dep_delay NOT NULL GROUP BY 1"
    delays_by_origin = dict(rows(run_sql(sql, data_dir)))
    actual = rows(estimates.approx_delay_percentiles(spark, data_dir))
    assert [(origin, count) for origin, count, *_ in actual] == [
        (key, len(delays_by_origin[key])) for key in delays_by_origin
    ]
    for origin, count, *percentiles in actual:
        assert percentiles == sorted(percentiles)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            assert value in delays_by_origin[origin]
            assert sum(
                delay < value for delay in delays_by_origin[origin]
            ) <= math.ceil((quantile + 0.005) * count)
            assert sum(
                delay <= value for delay in delays_by_origin[origin]
            ) >= math.floor((quantile - 0.005) * count)


def test_approx_distinct_services_are_within_tolerance_monthly_and_overall(
    spark, data_dir
):
    sql = """
        SELECT origin, span, count(*), count(DISTINCT (carrier, flight_no, dest))
        FROM (SELECT *, unnest([strftime(flight_date, '%Y-%m'), 'all']) AS span FROM flight_history)
        WHERE COLUMNS('origin|flight_date|carrier|flight_no|dest') IS NOT NULL
        GROUP BY ALL
    """
    expected = rows(run_sql(sql, data_dir))
    actual = rows(estimates.approx_distinct_services(spark, data_dir))
    assert actual == [
        (*exact, pytest.approx(services, rel=0.05, abs=1))
        for *exact, services in expected
    ]


def test_sample_means_are_within_tolerance_and_sample_sizes_are_exact(spark, data_dir):
    sql = "SELECT carrier, list(greatest(arr_delay, 0)) FROM flight_history WHERE carrier NOT NULL GROUP BY 1"
    expected = []
    for carrier, delays in rows(run_sql(sql, data_dir)):
        sample_size = min(max(math.ceil(len(delays) / 10), 100), len(delays))
        tolerance = (
            6 * pstdev(delays) / math.sqrt(sample_size)
            if sample_size < len(delays)
            else 1e-9
        )
        expected.append(
            (
                carrier,
                len(delays),
                sample_size,
                pytest.approx(fmean(delays), abs=tolerance),
            )
        )
    assert rows(estimates.sampled_carrier_delays(spark, data_dir)) == expected


def test_sample_does_not_depend_on_row_order(spark, sample_dir):
    history = read_table(spark, sample_dir, "flight_history")
    reordered = history.repartition(5, "dest").sortWithinPartitions("dep_time")
    assert rows(estimates.sample_by_carrier(history)) == rows(
        estimates.sample_by_carrier(reordered)
    )
