"""Helpers for building small test inputs and comparing results. All test flights are synthetic."""

from __future__ import annotations

import os
import time
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from skylag.plans.schedules import ARRIVAL_TIME, PLANNED_TIME
from skylag.sources.flight_lines import FIELD_POSITIONS
from skylag.sources.tables import SCHEMAS, table_path

HEADER = "Year,Date,Number,Origin,Dest,Aircraft,Carrier,Arrival,ArrDelay,Planned,Departure,DepDelay,Miles,Day"
DATA_KINDS = ("sample", "odd", "empty")
BASE_TIMESTAMP = datetime(2024, 1, 1, tzinfo=timezone.utc)

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}
DEFAULT_FLIGHT = {
    "flight_date": BASE_TIMESTAMP.date(),
    "flight_no": 1,
    "origin": "AAA",
    "dest": "BBB",
    "carrier": "C1",
    "arr_delay": 0,
    "dep_time": 900,
    "dep_delay": 0,
    "dow_num": 1,
}


def flight_line(
    field_count: int = 14, landed: str = "", planned: str = "", **values: object
) -> str:
    fields = [""] * max(field_count, 14)
    fields[ARRIVAL_TIME], fields[PLANNED_TIME] = landed, planned
    for name, value in (DEFAULT_FLIGHT | values).items():
        fields[FIELD_POSITIONS[name]] = str(value)
    return ",".join(fields[:field_count])


def make_message(msg_id: int, line: str | None, hours: float = 0) -> tuple:
    return msg_id, None, line, BASE_TIMESTAMP + timedelta(hours=hours)


def make_history_rows(flights: Iterable[Mapping[str, object]]) -> list[tuple]:
    return [
        (record_id, *(DEFAULT_FLIGHT | flight).values())
        for record_id, flight in enumerate(flights, start=1)
    ]


def make_file_rows(files: Mapping[str, Sequence[str]]) -> list[tuple]:
    return [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Build an Arrow table from rows. `schema` is an input table name or a DDL string."""
    columns = [column.split() for column in SCHEMAS.get(schema, schema).split(",")]
    arrow_schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in columns])
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_history_df(
    spark: SparkSession, flights: Iterable[Mapping[str, object]]
) -> DataFrame:
    return make_df(spark, make_history_rows(flights), "flight_history")


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write every input table to `data_dir` as Parquet. Tables missing from `tables` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(tables.get(name, []), name), table_path(data_dir, name)
        )
    return str(data_dir)


def write_files(base_dir: Path, files: Mapping[str, Sequence[str]]) -> str:
    for name, lines in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(base_dir)


def write_feed_file(feed_dir: Path, messages: Sequence[tuple]) -> None:
    """Add a file of messages to `feed_dir`. Each file gets a unique mtime, since file streams order input by it."""
    feed_dir.mkdir(exist_ok=True)
    existing_mtimes = [path.stat().st_mtime for path in feed_dir.iterdir()]
    name = f"{len(existing_mtimes):04d}.parquet"
    mtime = max([time.time(), *existing_mtimes]) + 0.01
    pq.write_table(make_arrow_table(messages, "flight_feed"), feed_dir / f"_{name}")
    os.utime(feed_dir / f"_{name}", (mtime, mtime))
    (feed_dir / f"_{name}").rename(feed_dir / name)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def get_physical_plan(result: DataFrame) -> str:
    """Return the `explain("formatted")` output without capturing stdout, which would not be thread-safe."""
    return result.sparkSession._jvm.PythonSQLUtils.explainString(
        result._jdf.queryExecution(), "formatted"
    )


def count_shuffled_rows(result: DataFrame) -> int:
    """Execute a query and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_records + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    result.collect()
    return sum_shuffle_records(result._jdf.queryExecution().executedPlan())


def _sort_key(row: tuple) -> list:
    floats_last = sorted(
        enumerate(row), key=lambda cell: cell[1] is None or isinstance(cell[1], float)
    )
    return [(position, value is not None, value) for position, value in floats_last]


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as a sorted list of tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_tables_equal(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles are compared with a tolerance."""
    actual = actual.toArrow()
    expected = expected if isinstance(expected, pa.Table) else expected.toArrow()
    assert [(field.name, field.type.id) for field in actual.schema] == [
        (field.name, field.type.id) for field in expected.schema
    ]
    double_cols = [field.name for field in actual.schema if field.type == pa.float64()]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=double_cols.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in double_cols:
            assert actual[name].is_null() == expected[name].is_null(), name
            values = (
                table[name].drop_null().to_numpy() for table in (actual, expected)
            )
            np.testing.assert_allclose(
                *values, rtol=1e-9, atol=1e-12, equal_nan=False, err_msg=name
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name
