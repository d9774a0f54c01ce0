"""Data quality audits of the ranking inputs: missing, duplicate, rejected and miscoded records."""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylag.functions.dates import day_name
from skylag.functions.delays import mean_delay
from skylag.functions.text import number_form, tidy_code
from skylag.operators.filters import filter_not_null
from skylag.operators.joins import broadcast_if_small
from skylag.operators.sequences import find_gaps
from skylag.plans.counters import COUNTER_QUESTIONS, ORIGIN_DEST
from skylag.sinks.store import Store
from skylag.sinks.table import Table
from skylag.sources.flight_lines import (
    CODE_FIELDS,
    JOB_RULES,
    NUMERIC_FIELDS,
    FULL_LINE_RULE,
    field,
    parse_lines,
    get_rejections_by_job,
    filter_valid,
)
from skylag.sources.tables import read_table, read_tables
from skylag.workspace import materialize

QUARANTINE = Table(
    "quarantine",
    "msg_id bigint, job string, reason string, field_count int, deliveries bigint, line string",
    key=("msg_id",),
    partition="job",
)
MISSING_LINES = Table(
    "missing_lines",
    "flight_date date, line string, missing bigint",
    key=("flight_date",),
)


def _share_of(count_col: str, *group_cols: str) -> Column:
    return F.col(count_col) / F.sum(count_col).over(Window.partitionBy(*group_cols))


def quarantined_messages(feed: DataFrame) -> DataFrame:
    """Return one row per message and streaming job that rejects it. Codes are validated without trimming."""
    rules = {job: replace(rule, trimmed=()) for job, rule in JOB_RULES.items()}
    return (
        get_rejections_by_job(parse_lines(FULL_LINE_RULE.suspects(feed)), rules)
        .groupBy("msg_id", "job", "reason", "line")
        .agg(F.count("*").alias("deliveries"))
        .withColumn("field_count", F.regexp_count("line", F.lit(",")) + 1)
    )


def number_forms(lines: DataFrame) -> DataFrame:
    """Count the occurrences of each number format per carrier and numeric field."""
    return (
        filter_valid(FULL_LINE_RULE.parse(lines))
        .groupBy(
            "carrier",
            *(number_form(field(name)).alias(name) for name in NUMERIC_FIELDS),
        )
        .count()
        .unpivot(["carrier", "count"], list(NUMERIC_FIELDS), "field_name", "form")
        .groupBy("carrier", "field_name", "form")
        .agg(F.sum("count").alias("occurrences"))
        .withColumn("fraction", _share_of("occurrences", "carrier", "field_name"))
    )


def reconcile_feed(files: DataFrame, feed: DataFrame, store: Store) -> DataFrame:
    """Reconcile the files with the feed by flight date and line text, and store the lines to resend.

    Messages for dates that no file covers are filtered out before the shuffle.
    """

    def select_dated_lines(lines: DataFrame, *extra_cols: str) -> DataFrame:
        return filter_not_null(parse_lines(lines, "flight_date"), "flight_date").select(
            "flight_date", "line", *extra_cols
        )

    sent = select_dated_lines(files)
    file_dates = broadcast_if_small(sent.select("flight_date").distinct())
    received = (
        select_dated_lines(feed, "msg_id")
        .join(file_dates, "flight_date", "left_semi")
        .distinct()
    )
    count_diff = F.col("file_lines") - F.col("messages")
    line_counts = (
        sent.unionByName(received, allowMissingColumns=True)
        .groupBy("flight_date", "line")
        .agg(
            F.count_if(F.isnull("msg_id")).alias("file_lines"),
            F.count("msg_id").alias("messages"),
        )
        .withColumns(
            {
                "missing": F.greatest(count_diff, F.lit(0)),
                "surplus": F.greatest(-count_diff, F.lit(0)),
            }
        )
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("file_lines", "messages", "missing", "surplus")
    ]
    # Keep line-level detail only for missing lines, so one small table serves both outputs.
    missing_line = F.when(F.col("missing") > 0, F.col("line")).alias("line")
    reconciled = materialize(
        line_counts.groupBy("flight_date", missing_line).agg(*sum_exprs)
    )
    store.commit(MISSING_LINES.replace(reconciled.filter(F.isnotnull("line"))))
    return reconciled.groupBy("flight_date").agg(*sum_exprs)


def message_gaps(feed: DataFrame) -> DataFrame:
    """Return the ranges of missing message IDs, with the timestamps of the adjacent messages."""
    return find_gaps(feed, "msg_id", "logged_at").select(
        "first_missing",
        "last_missing",
        (F.col("last_missing") - F.col("first_missing") + 1).alias("missing"),
        F.col("before").alias("logged_before"),
        F.col("after").alias("logged_after"),
    )


def replay_inflation(feed: DataFrame) -> DataFrame:
    """Compute origin-destination metrics with and without message deduplication."""
    messages = (
        filter_valid(ORIGIN_DEST.rule.parse(feed))
        .groupBy("msg_id", "origin", "dest", "dep_delay")
        .count()
    )
    raw_delay_sum = F.sum(F.col("dep_delay").cast("double") * F.col("count"))
    routes = messages.groupBy("origin", "dest").agg(
        F.sum("count").alias("raw_total"),
        F.count("*").alias("clean_total"),
        mean_delay(raw_delay_sum, F.sum("count")).alias("raw_avg"),
        F.avg("dep_delay").alias("clean_avg"),
    )
    origin_window = Window.partitionBy("origin")
    return routes.withColumns(
        {
            f"{kind}_rank": F.row_number().over(
                origin_window.orderBy(f"{kind}_avg", "dest")
            )
            for kind in ("raw", "clean")
        }
    )


def counter_totals(
    by_carrier: DataFrame, by_dest: DataFrame, by_route: DataFrame
) -> DataFrame:
    """Return each origin's flight count in the three counter tables, and whether the counts match."""
    tables = {"by_carrier": by_carrier, "by_dest": by_dest, "by_route": by_route}
    totals = [
        table.select("origin", F.zeroifnull("total").alias(name))
        for name, table in tables.items()
    ]
    total_cols = [F.zeroifnull(name) for name in tables]
    all_equal = (F.col("by_carrier") == F.col("by_dest")) & (
        F.col("by_dest") == F.col("by_route")
    )
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), totals)
        .groupBy("origin")
        .agg(*(F.sum(name).alias(name) for name in tables))
        .withColumns(
            {
                "spread": F.greatest(*total_cols) - F.least(*total_cols),
                "agrees": all_equal.eqNullSafe(True),
            }
        )
    )


def weekday_codes(lines: DataFrame) -> DataFrame:
    """Count flights by coded day of week and actual day of week."""
    return (
        filter_valid(FULL_LINE_RULE.parse(lines))
        .groupBy(
            day_name(F.col("dow_num")).alias("coded_dow"),
            day_name(F.dayofweek("flight_date")).alias("calendar_dow"),
        )
        .agg(F.count("*").alias("flights"))
        .withColumn("fraction", _share_of("flights", "coded_dow"))
    )


def unknown_codes(
    history: DataFrame, airports: DataFrame, carriers: DataFrame
) -> DataFrame:
    """Find codes missing from the reference tables, suggesting the normalized code where it has a match."""
    airport_codes = airports.select(F.explode(F.lit(["origin", "dest"])), "airport")
    known_codes = (
        airport_codes.union(carriers.select(F.lit("carrier"), "carrier"))
        .toDF("field_name", "code")
        .distinct()
    )
    suggestions = known_codes.select(
        "field_name", F.col("code").alias("tidied"), F.col("code").alias("suggestion")
    )
    return (
        history.unpivot("flight_date", list(CODE_FIELDS), "field_name", "code")
        .filter(F.isnotnull("code"))
        .groupBy("field_name", "code")
        .agg(
            F.count("*").alias("flights"),
            F.min("flight_date").alias("first_date"),
            F.max("flight_date").alias("last_date"),
        )
        .join(known_codes, ["field_name", "code"], "left_anti")
        .withColumn("tidied", tidy_code("code"))
        .join(suggestions, ["field_name", "tidied"], "left")
        .drop("tidied")
    )


def duplicate_legs(candidates: DataFrame) -> DataFrame:
    """Return the candidate flights stored under more than one leg ID, with the lowest ID of each."""
    return (
        candidates.groupBy(*candidates.drop("leg_id").columns)
        .agg(F.count("*").alias("copies"), F.min("leg_id").alias("leg_id_to_keep"))
        .filter(F.col("copies") > 1)
    )


def quarantine_feed_lines(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Quarantine the messages that each streaming job rejects, with the rejection reason.

    Jobs read different fields, so a truncated line can be valid for one job and invalid for another.
    The `reason` is 'null_line', 'header' or 'short'. Rows are saved to the `quarantine` table,
    partitioned by job, for follow-up with the producer.
    """
    messages = quarantined_messages(read_table(spark, data_dir, "flight_feed"))
    return (store or Store.scratch(spark)).save(QUARANTINE, messages)


def profile_numeric_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the number formats in each carrier's messages.

    Rankings parse anything but plain digits as 0, so a carrier that sends '12.00' appears to have no
    delays. Returns one row per carrier, field and format (`form`), with its share of the carrier's lines.
    """
    return number_forms(read_table(spark, data_dir, "flight_feed"))


def audit_feed_loss(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Check the feed for completeness against the monthly files, per flight date.

    Lines are matched on their full text. `missing` counts file lines without a message and `surplus`
    messages without a file line. Missing lines are written to the `missing_lines` table for resending.
    """
    return reconcile_feed(
        *read_tables(spark, data_dir, "flight_files", "flight_feed"),
        store or Store.scratch(spark),
    )


def audit_message_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the feed's sequence numbers, which reveal data loss even without a file to compare against.

    Returns one row per contiguous range of missing IDs. The log timestamps of the two adjacent
    messages help locate the outage.
    """
    return message_gaps(read_table(spark, data_dir, "flight_feed"))


def audit_replay_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error in the counters caused by double-counting redelivered messages.

    Each route's flight count, mean departure delay and rank within its origin are reported twice:
    `raw_` includes duplicates, as the counters do, and `clean_` is deduplicated by msg_id.
    """
    return replay_inflation(read_table(spark, data_dir, "flight_feed"))


def audit_counter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the three counter tables have the same departure count for each airport.

    Separate jobs populate them, so a `spread` above 0 means that one is lagging, lost input or
    double-counted. A table's count is null if it has no rows for the airport.
    """
    return counter_totals(
        *read_tables(
            spark, data_dir, *(question.table.name for question in COUNTER_QUESTIONS)
        )
    )


def audit_weekday_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the day names used by the weekday ranking with the actual weekday of each flight date.

    The ranking treats day 1 as Sunday. If producers use 1 for Monday, nearly all flights are off by
    one day, and the ranking should be configured with different day names.
    """
    return weekday_codes(read_table(spark, data_dir, "flight_files"))


def audit_unknown_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes in the history that are missing from the airport and carrier reference tables.

    Each code is reported with its flight count and date range. A `suggestion` means that only case or
    padding differs; without one, the reference table may be out of date.
    """
    return unknown_codes(
        *read_tables(spark, data_dir, "flight_history", "airports", "carriers")
    )


def audit_duplicate_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate flights among the trip candidates, which would be offered more than once.

    Every delivery of a message gets a new leg ID, so duplicates differ only in that column. Returns
    one row per duplicated flight, with its number of `copies` and the ID to keep.
    """
    return duplicate_legs(read_table(spark, data_dir, "stored_legs"))
