"""Check operators against plain Python reference results, with the input spread across many tasks."""

import math
from collections import Counter
from datetime import date, timedelta
from itertools import groupby, product
from random import Random

import pytest
from pyspark.sql import functions as F

from skylag.operators.joins import broadcast_if_small, tiled_join, prune_by_ranges
from skylag.operators.ranking import number_rows, top_k, top_k_per_group
from skylag.operators.sequences import (
    find_gaps,
    merge_intervals,
    running_totals,
    find_runs,
)
from skylag.operators.sizes import ROWS_PER_TASK, groups_within_limit
from skylag.operators.summaries import (
    exact_percentiles,
    frequent_keys,
    sample_per_group,
)
from tests.support import BASE_TIMESTAMP, make_df, get_physical_plan, rows

pytestmark = pytest.mark.usefixtures("many_tasks")

SCHEMA = "code string, id bigint, value bigint"

parametrize_rows_per_task = pytest.mark.parametrize(
    "rows_per_task", [ROWS_PER_TASK, 3], ids=["by window", "in slices"]
)


def generate_skewed_rows(num_rows=600, codes=("hot", "hot", "hot", "cold", "", "zz")):
    rng = Random(1)
    return [
        (rng.choice(codes), row_id, rng.randrange(-5, 30)) for row_id in range(num_rows)
    ]


def by_code(records):
    return {
        code: [row for row in records if row[0] == code]
        for code in {row[0] for row in records}
    }


@parametrize_rows_per_task
def test_number_rows_numbers_each_group_including_null_key(spark, rows_per_task):
    records = generate_skewed_rows(codes=("hot", "hot", "hot", "cold", None))
    expected = {
        row[1]: rank
        for group in by_code(records).values()
        for rank, row in enumerate(
            sorted(group, key=lambda row: (-row[2], row[1])), start=1
        )
    }
    ranked_df = number_rows(
        make_df(spark, records, SCHEMA),
        ["code"],
        [F.desc("value"), "id"],
        "rank",
        rows_per_task,
    )
    assert dict(rows(ranked_df.select("id", "rank"))) == expected


@parametrize_rows_per_task
def test_number_rows_assigns_consecutive_numbers_to_ties(spark, rows_per_task):
    ranked_df = number_rows(
        make_df(spark, zip([2, 1, 2, 2]), "value int"),
        [],
        ["value"],
        "rank",
        rows_per_task,
    )
    assert rows(ranked_df) == [(1, 1), (2, 2), (2, 3), (2, 4)]


def test_groups_within_limit_detects_oversized_group(spark):
    df = make_df(spark, zip(["a", None, None, None]), "code string")
    assert groups_within_limit(df, ["code"], 3)
    assert not groups_within_limit(df, ["code"], 2)
    assert not groups_within_limit(df, [], 3)


def test_top_k_breaks_ties_by_next_sort_column(spark):
    df = make_df(spark, [("a", 3, 1), ("a", 2, 1), ("a", 1, 2), ("b", 4, 9)], SCHEMA)
    assert rows(top_k(df, ["value", "id"], 2).select("id", "rank")) == [(2, 1), (3, 2)]
    assert rows(top_k_per_group(df, ["code"], ["value", "id"], 1).select("id")) == [
        (2,),
        (4,),
    ]


@pytest.mark.parametrize(
    "threshold", [-5, -4, 12, 30], ids=["all", "nearly all", "half", "none"]
)
def test_find_runs_merges_runs_across_slices(spark, threshold):
    records = generate_skewed_rows()
    expected_runs = [
        list(run)
        for group in by_code(records).values()
        for is_member, run in groupby(group, key=lambda row: row[2] >= threshold)
        if is_member
    ]
    aggs = {"first": (F.min, F.col("id")), "total": (F.sum, F.col("value"))}
    assert rows(
        find_runs(
            make_df(spark, records, SCHEMA),
            ["code"],
            ["id"],
            F.col("value") >= threshold,
            aggs,
        )
    ) == sorted(
        (run[0][0], len(run), run[0][1], sum(row[2] for row in run))
        for run in expected_runs
    )


@pytest.mark.parametrize(
    "numbers",
    [
        [],
        [5],
        [1, 2, 2, 3],
        [-(2**63), -3, 0, 2, 2**63 - 1],
        Random(2).choices(range(300), k=300),
    ],
)
def test_find_gaps_returns_missing_ranges_between_adjacent_values(spark, numbers):
    distinct = sorted(set(numbers))
    expected = [
        (low + 1, high - 1, str(low), str(high))
        for low, high in zip(distinct, distinct[1:])
        if high > low + 1
    ]
    df = make_df(
        spark,
        [(number, str(number)) for number in numbers],
        "number bigint, label string",
    )
    assert rows(find_gaps(df, "number", "label")) == expected


def test_intervals_merge_when_nested_or_exactly_max_gap_apart(spark):
    def make_interval(start, end, size=1):
        return (
            "a",
            BASE_TIMESTAMP + timedelta(seconds=start),
            BASE_TIMESTAMP + timedelta(seconds=end),
            size,
        )

    intervals = [
        make_interval(0, 100),
        make_interval(20, 25),
        make_interval(110, 110),
        make_interval(120.000001, 121),
    ]
    df = make_df(
        spark, intervals, "code string, first timestamp, last timestamp, size bigint"
    )
    assert rows(
        merge_intervals(df, ["code"], "first", "last", 10, {"size": F.sum})
    ) == [make_interval(0, 110, 3), intervals[3]]


def test_running_totals_forward_fill_only_periods_present_in_input(spark):
    first = date(2024, 1, 1)
    second = date(2024, 1, 5)
    third = date(2030, 1, 1)
    totals_df = make_df(
        spark,
        [("a", first, 1), ("b", second, 2), ("a", third, 4)],
        "code string, day date, n bigint",
    )
    assert rows(
        running_totals(totals_df, "code", "day", ["n"]).select(
            "code", "day", "n", "n_to_date"
        )
    ) == [
        ("a", first, 1, 1),
        ("a", second, 0, 1),
        ("a", third, 4, 5),
        ("b", second, 2, 2),
        ("b", third, 0, 2),
    ]


def test_tiled_join_emits_each_pair_once_and_distributes_hot_key(spark):
    left = [("hot", i // 2) for i in range(60)] + [("cold", 1), ("alone", 1), (None, 1)]
    right = [("hot", i) for i in range(45)] + [("cold", 2), (None, 2)]
    input_dfs = make_df(spark, left, "code string, a int"), make_df(
        spark, right, "code string, b int"
    )
    joined_df = tiled_join(*input_dfs, ["code"], tile_rows=10)
    assert rows(joined_df) == sorted(
        (a[0], a[1], b[1]) for a, b in product(left, right) if a[0] and a[0] == b[0]
    )
    partition_sizes = [
        count for _, count in rows(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_broadcast_if_small_respects_max_bytes(spark):
    def get_join_plan(text):
        right_df = broadcast_if_small(
            make_df(spark, [(1, text)], "id bigint, text string"), max_bytes=100
        )
        return get_physical_plan(spark.range(5).join(right_df, "id"))

    assert "BroadcastHashJoin" in get_join_plan("short")
    assert "Broadcast" not in get_join_plan("long" * 100)


@pytest.mark.parametrize(
    ("wanted", "most_rows"), [([], 0), ([3, 5, 905], 4), (range(0, 1000, 7), 1000)]
)
def test_prune_by_ranges_keeps_all_rows_matching_batch(spark, wanted, most_rows):
    batch_df = make_df(spark, zip(wanted), "id bigint")
    retained_rows = rows(
        prune_by_ranges(
            spark.range(2000), batch_df, "id", F.floor(F.col("id") / 10), max_ranges=64
        )
    )
    assert set(zip(wanted)) <= set(retained_rows)
    assert len(retained_rows) <= most_rows


def test_exact_percentiles_use_nearest_rank(spark):
    records = generate_skewed_rows() + [("single", 0, 4)]
    expected = []
    for code, group in by_code(records).items():
        sorted_values = sorted(row[2] for row in group)
        expected.append(
            (
                code,
                len(group),
                *(
                    sorted_values[math.ceil(p * len(group) / 100) - 1]
                    for p in (1, 50, 99)
                ),
            )
        )
    assert rows(
        exact_percentiles(
            make_df(spark, records, SCHEMA), ["code"], "value", [1, 50, 99]
        )
    ) == sorted(expected)


def test_frequent_keys_respects_capacity_and_error_bound_across_merges(spark):
    capacity, summary, exact_counts = 5, [], Counter()
    for batch in range(6):
        counts = [("steady", 30), *((f"burst {batch} {i}", 10 + i) for i in range(7))]
        exact_counts.update(dict(counts))
        summary = rows(
            frequent_keys(
                make_df(spark, summary + counts, "code string, n bigint"),
                ["code"],
                "n",
                capacity,
            )
        )
        assert len(summary) <= capacity
        max_error = exact_counts.total() / (capacity + 1)
        assert all(
            0 <= count - dict(summary).get(code, 0) <= max_error
            for code, count in exact_counts.items()
        )
    assert "steady" in dict(summary)


@pytest.mark.parametrize("bucket_bits", [2, 12])
def test_sample_per_group_selects_rows_with_smallest_hashes(spark, bucket_bits):
    df = make_df(spark, generate_skewed_rows()[::-1], SCHEMA)
    hashed_groups = by_code(rows(df.select("code", F.xxhash64(F.lit(7), "id"), "id")))
    expected = [
        (row[2], len(group))
        for group in hashed_groups.values()
        for row in group[: len(group) // 3]
    ]
    sample_df = sample_per_group(
        df,
        "code",
        "id",
        lambda size: F.floor(size / 3),
        seed=7,
        bucket_bits=bucket_bits,
    )
    assert rows(sample_df.select("id", "group_size")) == sorted(expected)
