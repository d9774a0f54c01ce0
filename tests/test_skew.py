"""Check that group aggregates are joined back to their rows without sending a hot key to a single task."""

from pathlib import Path
from random import Random
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from skylag.operators.ranges import count_in_ranges
from skylag.operators.skew import salted_join, with_group_min
from skylag.workspace import iterate_until_converged
from tests.support import make_df, rows

# Group 0 is the hot key, with two thirds of the rows.
SKEWED_ROWS = [(0 if value % 3 else value % 50 + 1, value) for value in range(6000)]


def get_max_partition_fraction(df):
    return max(
        count for _, count in rows(df.groupBy(F.spark_partition_id()).count())
    ) / len(SKEWED_ROWS)


@pytest.mark.parametrize("by_totals", [False, True])
def test_group_min_is_joined_to_hot_key_without_partition_skew(
    spark, many_tasks, by_totals
):
    members_df = make_df(spark, SKEWED_ROWS, "team int, value int")
    team_stats_df = members_df.groupBy("team").agg(
        F.min("value").alias("least"), F.count("*").alias("size")
    )
    result_df = (
        salted_join(members_df, team_stats_df, ["team"])
        if by_totals
        else with_group_min(members_df, ["team"], "value", "least")
    )
    min_by_team = dict(reversed(SKEWED_ROWS))
    assert rows(result_df.select("team", "value", "least")) == sorted(
        (*row, min_by_team[row[0]]) for row in SKEWED_ROWS
    )
    assert get_max_partition_fraction(result_df) < 0.5


@pytest.mark.parametrize("width", [1, 8, 21])
def test_count_in_ranges_matches_brute_force(spark, width):
    rng = Random(width)
    points = [
        (rng.randrange(2), rng.randrange(-40, 40), rng.randrange(9)) for _ in range(400)
    ]
    probes = [
        (probe_id, probe_id % 2, rng.randrange(-40, 40), rng.randrange(9), 1)
        for probe_id in range(60)
    ]
    counts_df = count_in_ranges(
        make_df(
            spark, probes, "probe int, side int, start bigint, limit int, weight int"
        ),
        make_df(spark, points, "side int, at bigint, value int"),
        ["side"],
        width,
        by=["probe"],
    )
    assert rows(counts_df.filter("pairs != 0")) == [
        (probe_id, len(values), sum(value < limit for value in values))
        for probe_id, side, start, limit, _ in probes
        if (
            values := [
                value
                for point_side, pos, value in points
                if point_side == side and start <= pos < start + width
            ]
        )
    ]


@pytest.mark.parametrize("width", [1, 16, 17, 151, 256, 257])
def test_count_in_ranges_excludes_pairs_equal_on_unless_same_column(spark, width):
    rng = Random(width)

    def generate_rows(count):
        codes = [None, "", "A"]
        positions = range(-2 * width, 2 * width)
        return [
            (*rng.choices(codes, k=2), rng.choice(positions), rng.randrange(9))
            for _ in range(count)
        ]

    points = generate_rows(400) + generate_rows(5) * 20
    probes = [
        (*probe, probe_id, rng.choice([-1, 1, 3]))
        for probe_id, probe in enumerate(generate_rows(80))
    ]
    counts_df = count_in_ranges(
        make_df(
            spark,
            probes * 2,
            "side string, kind string, start bigint, limit int, probe int, weight int",
        ),
        make_df(spark, points, "side string, kind string, at bigint, value int"),
        ["side"],
        width,
        by=["probe"],
        unless_same="kind",
    )
    assert rows(counts_df.filter("pairs != 0")) == [
        (
            probe_id,
            2 * weight * len(values),
            2 * weight * sum(value < limit for value in values),
        )
        for side, kind, start, limit, probe_id, weight in probes
        if (
            values := [
                value
                for s, k, pos, value in points
                if s == side and k != kind and 0 <= pos - start < width
            ]
        )
    ]


def test_count_in_ranges_ignores_null_positions_and_treats_null_values_as_smallest(
    spark,
):
    probes = [(1, None, 5, 1), (2, 0, None, 1), (3, 0, 5, 1)]
    counts_df = count_in_ranges(
        make_df(spark, probes, "probe int, start bigint, limit int, weight int"),
        make_df(spark, [(None, 1), (3, None), (4, 7)], "at bigint, value int"),
        [],
        20,
        by=["probe"],
    )
    assert rows(counts_df) == [(2, 2, 0), (3, 2, 1)]


def test_iterate_until_converged_retains_only_last_iteration_output(spark):
    result_df = iterate_until_converged(
        spark.range(9), lambda df: df.selectExpr("id div 2 AS id"), "id > 0"
    )
    assert rows(result_df) == [(0,)] * 9
    iterations_dir = Path(urlsplit(result_df.inputFiles()[0]).path).parents[1]
    assert [folder.name for folder in iterations_dir.iterdir()] == ["4"]
