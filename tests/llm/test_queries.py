"""Test that named queries match their SQL equivalents, where available, and run from the command line."""

from importlib.resources import files

import duckdb
import pytest

from skylag.llm.__main__ import main
from skylag.llm.decontamination import find_benchmark_leaks
from skylag.llm.substring_dedup import dedup_passages
from skylag.sources.tables import table_path
from tests.llm.texts import read_sample_column
from tests.support import assert_tables_equal


@pytest.mark.parametrize("query", [dedup_passages, find_benchmark_leaks])
def test_query_matches_reference_sql_on_sample(spark, sample_dir, query):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(table_path(sample_dir, name)).create_view(name)
        expected = conn.sql(
            (files("skylag.llm") / "sql" / f"{query.__name__}.sql").read_text()
        ).to_arrow_table()
    assert_tables_equal(query(spark, sample_dir), expected)


def test_cli_writes_query_result(spark, sample_dir, tmp_path):
    main(
        [
            "count_document_tokens",
            "--data",
            sample_dir,
            "--out",
            str(tmp_path / "counts"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "counts")).count() == len(
        read_sample_column(sample_dir)
    )
