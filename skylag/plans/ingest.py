"""Ingestion of monthly text files into typed flight tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.functions.dates import day_name, month_label
from skylag.functions.delays import minutes_late
from skylag.sinks.store import Store
from skylag.sinks.table import Change, Table
from skylag.sources.flight_lines import FULL_LINE_RULE, LineRule, reject_where
from skylag.sources.quoted_lines import parse_quoted_lines
from skylag.sources.tables import read_table, read_tables

FILE_REJECTS = Table(
    "rejected_lines", "file_name string, line_no bigint, reason string, line string"
)
FLIGHTS = Table(
    "flights",
    "file_name string, line_no bigint, flight_date date, flight_no bigint, origin string, dest string, "
    "carrier string, arr_delay bigint, dep_time bigint, dep_delay bigint, dow_num bigint, dow string, "
    "flight_month string",
    partition="flight_month",
)
LOADED_FILES = Table(
    "loaded_files",
    "file_name string, headers bigint, rejected bigint, loaded bigint, first_date date, last_date date",
    key=("file_name",),
)
QUOTED_FLIGHTS = Table(
    "quoted_flights",
    "file_name string, line_no bigint, flight_date date, origin string, dest string, carrier string, "
    "arr_delay double, dep_delay double, flight_month string",
    partition="flight_month",
)
QUOTED_REJECTS = Table("rejected_quoted_lines", FILE_REJECTS.schema)
HISTORY = Table(
    "history",
    "flight_date date, flight_no bigint, origin string, dest string, carrier string, arr_delay bigint, "
    "dep_time bigint, dep_delay bigint, dow_num bigint, flight_month string",
    partition="flight_month",
)
REISSUED_MONTHS = Table(
    "reissued_months", "flight_month string, replaced bigint", key=("flight_month",)
)
REISSUE_REJECTS = Table("rejected_reissue_lines", FILE_REJECTS.schema)

# A monthly file is named flights_YEAR_MONTH_SENDER, with no leading zero in the month.
MONTHLY_FILE_STEM = "flights"
DATED_FULL_LINE_RULE = LineRule("dow_num", needs_date=True)

# Placeholder `flight_month` partition value for rejected lines during staging.
QUARANTINE_PARTITION = "set-aside"


def _stage_by_month(
    parsed_lines: DataFrame,
    store: Store,
    table: Table,
    make_change: Callable[[Table, DataFrame], Change],
) -> tuple[Change, DataFrame]:
    """Stage valid lines for a month-partitioned table, and return the staged change and the rejected lines.

    The text is read and parsed only once: rejected lines are written in the same pass to a quarantine
    partition, which is then excluded from the change.
    """
    is_valid = F.isnull("reason")
    staging_table = table.widened(FILE_REJECTS)
    routed_lines = parsed_lines.withColumns(
        {
            "flight_month": F.when(is_valid, month_label("flight_date")).otherwise(
                QUARANTINE_PARTITION
            ),
            "line": F.when(~is_valid, F.col("line")),
        }
    )
    (staged,) = store.stage(make_change(staging_table, routed_lines))
    staged_flights, rejects = staged.split_off(QUARANTINE_PARTITION)
    return staged_flights, rejects.select(*FILE_REJECTS.columns)


def stage_new_files(lines: DataFrame, store: Store) -> list[Change]:
    """Return changes that append the flights, rejected lines and manifest entries of files not yet loaded.

    Manifest counts come from the staged output to avoid re-reading the text.
    """
    parsed_lines = FULL_LINE_RULE.parse(
        lines.join(store.read(LOADED_FILES), "file_name", "left_anti")
    )
    lines_with_dow = parsed_lines.withColumn("dow", day_name(F.col("dow_num")))
    staged_flights, rejects = _stage_by_month(lines_with_dow, store, FLIGHTS, Table.add)
    manifest = (
        staged_flights.rows.unionByName(rejects, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.count_if(F.col("reason") == "header").alias("headers"),
            F.count_if(F.col("reason") != "header").alias("rejected"),
            F.count_if(F.isnull("reason")).alias("loaded"),
            F.min("flight_date").alias("first_date"),
            F.max("flight_date").alias("last_date"),
        )
    )
    return [staged_flights, FILE_REJECTS.add(rejects), LOADED_FILES.add(manifest)]


def load_files(lines: DataFrame, store: Store) -> None:
    """Append numbered lines to the month-partitioned flight table. Each file is loaded only once."""
    store.commit(*stage_new_files(lines, store))


def load_quoted_files(lines: DataFrame, store: Store) -> None:
    """Parse numbered lines as strict CSV and overwrite `quoted_flights` with the values as reported."""
    staged_flights, rejects = _stage_by_month(
        parse_quoted_lines(lines), store, QUOTED_FLIGHTS, Table.replace
    )
    store.commit(staged_flights, QUOTED_REJECTS.replace(rejects))


def initialize_history(history: DataFrame, store: Store) -> None:
    """Seed the month-partitioned history table with typed flight records, unless it already exists."""
    history_with_month = history.withColumn(
        "flight_month", month_label("flight_date")
    ).select(*HISTORY.columns)
    store.seed(HISTORY, history_with_month.hint("rebalance", "flight_month"))


def reissue_months(lines: DataFrame, store: Store) -> None:
    """Overwrite the history partitions covered by the monthly files. Other partitions are not rewritten.

    Lines dated outside their file's month are rejected so they cannot overwrite another partition.
    The number of replaced records is saved the first time a month is overwritten.
    """
    expected_prefix = F.concat_ws(
        "_",
        F.lit(MONTHLY_FILE_STEM),
        F.year("flight_date"),
        F.month("flight_date"),
        F.lit(""),
    )
    parsed_lines = reject_where(
        DATED_FULL_LINE_RULE.parse(lines),
        ~F.col("file_name").startswith(expected_prefix),
        "wrong_month",
    )
    staged_flights, rejects = _stage_by_month(
        parsed_lines, store, HISTORY, Table.replace_partitions
    )
    existing_counts = (
        store.read(HISTORY).groupBy("flight_month").agg(F.count("*").alias("replaced"))
    )
    first_reissues = (
        staged_flights.rows.select("flight_month")
        .distinct()
        .join(store.read(REISSUED_MONTHS), "flight_month", "left_anti")
        .join(existing_counts, "flight_month", "left")
        .fillna(0)
    )
    store.commit(
        staged_flights,
        REISSUE_REJECTS.replace(rejects),
        REISSUED_MONTHS.add(first_reissues),
    )


def summarize_history_by_month(store: Store) -> DataFrame:
    """Return the flight count, arrival delay minutes and replaced record count per month of the stored history."""
    return (
        store.read(HISTORY)
        .groupBy("flight_month")
        .agg(
            F.count("*").alias("flights"),
            F.sum(minutes_late("arr_delay")).alias("arrdelay"),
        )
        .join(store.read(REISSUED_MONTHS), "flight_month", "left")
        .fillna(0)
    )


def ingest_flight_files(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Load the monthly text files into the `flights` table so downstream jobs do not have to parse text.

    Parsing matches the streaming jobs, and each row keeps its file name and line number. Headers and
    lines with fewer than 14 fields go to `rejected_lines`. Previously loaded files are skipped.
    """
    store = store or Store.scratch(spark)
    load_files(read_table(spark, data_dir, "flight_files"), store)
    return store.read(FLIGHTS).drop("flight_month")


def ingest_quoted_files(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Load the monthly text files into the `quoted_flights` table, preserving delays as reported.

    Unlike the streaming jobs, this honours CSV quoting, keeps the sign and decimals of delays and leaves
    unknown delays null. Headers, short lines and lines with malformed quoting go to `rejected_quoted_lines`.
    """
    store = store or Store.scratch(spark)
    load_quoted_files(read_table(spark, data_dir, "flight_files"), store)
    return store.read(QUOTED_FLIGHTS).drop("flight_month")


def replace_history_months(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Overwrite the stored history for the months covered by the monthly files.

    Upstream producers correct a month by reissuing it, so its old records must be replaced without
    affecting other months. Returns the resulting flight count and arrival delay minutes for every month,
    along with the number of records replaced.
    """
    store = store or Store.scratch(spark)
    history, lines = read_tables(spark, data_dir, "flight_history", "flight_files")
    initialize_history(history, store)
    reissue_months(lines, store)
    return summarize_history_by_month(store)
