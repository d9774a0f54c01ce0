"""Consolidate the history, the monthly files and the feed into one deduplicated flights table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.functions.dates import FLIGHT_MONTH
from skylag.functions.text import sanitize_code, signed_int
from skylag.sinks.store import Store
from skylag.sinks.table import Table
from skylag.sources.flight_lines import (
    CODE_FIELDS,
    LineRule,
    field,
    reject_where,
    filter_rejected,
    filter_valid,
)
from skylag.sources.tables import read_tables
from skylag.workspace import materialize_as_table

FLIGHT_KEY = ("flight_date", "carrier", "flight_no", "origin")
VALUE_COLUMNS = ("dest", "arr_delay", "dep_delay")
# Ordered from lowest to highest priority. Within a source, the report with the latest position takes precedence.
SOURCES = ["history", "files", "feed"]
SOURCE_POSITION_COLUMNS = ("logged_at", "file_name", "number")

CONSOLIDATED = Table(
    "consolidated_flights",
    "flight_date date, carrier string, flight_no bigint, origin string, dest string, arr_delay bigint, "
    "dep_delay bigint, source string, reports bigint, disputed boolean",
    key=FLIGHT_KEY,
    partition="flight_month",
    derived_by=FLIGHT_MONTH,
)
# `number` is the record_id, line_no or msg_id.
UNKEYED_REPORTS = Table(
    "nameless_reports", "source string, file_name string, number bigint, reason string"
)


def _parse_lines(lines: DataFrame) -> DataFrame:
    signed_cols = {
        name: signed_int(field(name), "bigint")
        for name in ("flight_no", "arr_delay", "dep_delay")
    }
    return LineRule("dep_delay", needs_date=True).parse(lines).withColumns(signed_cols)


def _normalize_reports(
    df: DataFrame, source: str, id_col: str, *extra_cols: Column | str
) -> DataFrame:
    sanitized = df.withColumns(
        {name: sanitize_code(F.col(name)) for name in CODE_FIELDS}
    )
    return sanitized.select(
        *FLIGHT_KEY,
        *VALUE_COLUMNS,
        F.lit(source).alias("source"),
        F.col(id_col).alias("number"),
        *extra_cols,
    )


def consolidate(
    history: DataFrame, files: DataFrame, feed: DataFrame, store: Store
) -> None:
    """Overwrite the tables of consolidated flights and of reports without a flight key. Each input is read once."""
    reports = (
        _normalize_reports(_parse_lines(feed), "feed", "msg_id", "logged_at", "reason")
        .distinct()
        .unionByName(
            _normalize_reports(
                _parse_lines(files), "files", "line_no", "file_name", "reason"
            ),
            allowMissingColumns=True,
        )
        .unionByName(
            _normalize_reports(history, "history", "record_id"),
            allowMissingColumns=True,
        )
    )
    for name in FLIGHT_KEY:
        reports = reject_where(reports, F.isnull(name), f"no_{name}")
    reports = materialize_as_table(reports)

    source_priority = F.array_position(F.lit(SOURCES), F.col("source")).alias("trust")
    flights = (
        filter_valid(reports)
        .groupBy(*FLIGHT_KEY)
        .agg(
            F.max(
                F.struct(
                    source_priority, *SOURCE_POSITION_COLUMNS, *VALUE_COLUMNS, "source"
                )
            ).alias("chosen"),
            F.count("*").alias("reports"),
            (F.min("arr_delay") < F.max("arr_delay"))
            .eqNullSafe(True)
            .alias("disputed"),
        )
    )
    store.commit(
        CONSOLIDATED.replace(flights.select("*", "chosen.*")),
        UNKEYED_REPORTS.replace(filter_rejected(reports)),
    )


def consolidate_flight_sources(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Merge all sources into one row per flight, so the files backfill flights missing from the feed.

    Codes are stripped of padding and quotes and uppercased, and delays keep their sign. A flight's values
    come from its latest report in the feed, falling back to the files, then the history. `disputed` flags
    flights with conflicting arrival delays. The `consolidated_flights` table is partitioned by month,
    and `nameless_reports` records the source position of rows without a valid flight key.
    """
    store = store or Store.scratch(spark)
    consolidate(
        *read_tables(spark, data_dir, "flight_history", "flight_files", "flight_feed"),
        store,
    )
    return store.read(CONSOLIDATED)
