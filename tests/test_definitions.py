"""Check each SQL-expressible query against its SQL definition on the sample, edge-case and empty datasets."""

import re

import pytest

from skylag.catalog import QUERIES
from skylag.definitions import library_definitions
from skylag.streaming.trips import stream_trip_candidates
from tests.support import (
    DATA_KINDS,
    assert_tables_equal,
    get_physical_plan,
    rows,
    run_sql,
)

DEFINITIONS = library_definitions()
SLOW_OPERATOR_PATTERN = "CartesianProduct|NestedLoopJoin|BatchEvalPython"


@pytest.mark.parametrize("name", sorted(DEFINITIONS.keys() & QUERIES.keys()))
@pytest.mark.parametrize("data", DATA_KINDS)
def test_query_matches_sql_definition(
    spark, data_dirs, side_by_side, stored_plans, name, data
):
    def check_query(name, data):
        result = QUERIES[name](spark, data_dirs[data])
        assert not re.search(SLOW_OPERATOR_PATTERN, get_physical_plan(result))
        assert_tables_equal(result, run_sql(DEFINITIONS[name], data_dirs[data]))

    side_by_side(check_query)
    assert not [plan for plan in stored_plans if re.search(SLOW_OPERATOR_PATTERN, plan)]


def test_trip_candidates_match_sql_definition_and_have_unique_ids(spark, data_dir):
    candidates = stream_trip_candidates(spark, data_dir)
    assert_tables_equal(
        candidates.drop("leg_id"),
        run_sql(DEFINITIONS["trip_candidates_without_ids"], data_dir),
    )
    ids = rows(candidates.select("leg_id"))
    assert len(set(ids) - {(None,)}) == len(ids)


def test_every_definition_belongs_to_a_query():
    assert DEFINITIONS.keys() - QUERIES.keys() == {"trip_candidates_without_ids"}
