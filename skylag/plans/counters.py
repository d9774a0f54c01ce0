"""Delay counters per airport and per route, and the top-ten rankings derived from them.

A counter is a sum of delay minutes and a flight count. Unlike means, counters can be added in any
order, so micro-batches, monthly files and existing totals all merge the same way.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.functions.delays import (
    EXACT_SUM_TYPE,
    try_cast_bigint,
    mean_delay,
    to_exact_sum_type,
)
from skylag.operators.filters import filter_not_null
from skylag.operators.merges import add_up
from skylag.operators.ranking import DEFAULT_TOP_K, top_k_per_group
from skylag.sinks.store import Store
from skylag.sinks.table import Table
from skylag.sources.flight_lines import (
    CODE_FIELDS,
    JOB_RULES,
    LineRule,
    fails_any,
    parse_lines,
    get_rejections_by_job,
    filter_valid,
)
from skylag.sources.tables import read_table, read_tables
from skylag.workspace import materialize_as_table

COUNTED_FILES = Table(
    "counted_files", "job string, file_name string", key=("job", "file_name")
)
COUNTER_REJECTS = Table(
    "uncounted_lines",
    "job string, file_name string, line_no bigint, reason string, line string",
)


@dataclass(frozen=True)
class CounterQuestion:
    """Defines a ranking of `entry` codes within each `group` by mean `delay`, whose sum is stored as `counter`."""

    name: str
    group: tuple[str, ...]
    entry: str
    delay: str
    counter: str

    @property
    def key(self) -> tuple[str, ...]:
        return (*self.group, self.entry)

    @property
    def mean(self) -> str:
        return f"{self.counter}avg"

    @property
    def rule(self) -> LineRule:
        return JOB_RULES[self.name]

    @property
    def table(self) -> Table:
        key_schema = ", ".join(f"{key_col} string" for key_col in self.key)
        return Table(
            f"{self.name}_counters",
            f"{key_schema}, {self.counter} {EXACT_SUM_TYPE}, total bigint",
            self.key,
            add_up,
        )

    def read(self, store: Store) -> DataFrame:
        """Read the stored counters as bigints. A sum that overflows bigint is null."""
        return store.read(self.table).withColumn(
            self.counter, try_cast_bigint(self.counter)
        )

    def increments(
        self, flights: DataFrame, flights_per_row: Column | int = 1
    ) -> DataFrame:
        """Add the two counter columns, holding each row's delay and flight count increments."""
        return flights.withColumns(
            {
                self.counter: to_exact_sum_type(self.delay),
                "total": F.lit(flights_per_row),
            }
        )

    def means(self, counters: DataFrame) -> DataFrame:
        """Return the mean delay per key as `delayavg`, dropping null means."""
        return filter_not_null(
            counters.select(
                *self.key, mean_delay(self.counter, "total").alias("delayavg")
            ),
            "delayavg",
        )

    def ranking(self, counters: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
        """Return the `k` entries with the lowest mean delay in each group. Null means sort last.

        A sum that overflows bigint is returned as null, but its mean is still correct.
        """
        means = counters.withColumns(
            {
                self.mean: mean_delay(self.counter, "total"),
                self.counter: try_cast_bigint(self.counter),
            }
        )
        return top_k_per_group(
            means, self.group, [F.asc_nulls_last(self.mean), self.entry], k
        )


ORIGIN_CARRIER = CounterQuestion(
    "origin_carrier", ("origin",), "carrier", "dep_delay", "depdelay"
)
ORIGIN_DEST = CounterQuestion(
    "origin_dest", ("origin",), "dest", "dep_delay", "depdelay"
)
ROUTE_CARRIER = CounterQuestion(
    "route_carrier", ("origin", "dest"), "carrier", "arr_delay", "arrdelay"
)
COUNTER_QUESTIONS = (ORIGIN_CARRIER, ORIGIN_DEST, ROUTE_CARRIER)
COUNTERS_BY_NAME = {question.name: question for question in COUNTER_QUESTIONS}


def seed_counters(question: CounterQuestion, counters: DataFrame, store: Store) -> None:
    """Initialize a counter table from existing counters, at most once. Null counters default to 0."""
    store.seed(question.table, counters.fillna(0))


def _count_files(
    lines: DataFrame, questions: Sequence[CounterQuestion]
) -> dict[Table, DataFrame]:
    """Compute counter increments, processed files and rejects from numbered file lines, keyed by target table.

    The lines are read once and pre-aggregated by every column used in a rule or key; only lines that
    fail a rule keep line-level detail. Each question then applies its own rule to those aggregates.
    """
    rules = {question.name: question.rule for question in questions}
    key_cols = [
        code_col
        for code_col in CODE_FIELDS
        if any(code_col in question.key for question in questions)
    ]
    rejected_line = F.when(
        fails_any(rules.values()), F.struct("line_no", "line")
    ).alias("suspect")
    delay_sums = (
        F.sum(to_exact_sum_type(name)).alias(name)
        for name in sorted({question.delay for question in questions})
    )
    aggregated = materialize_as_table(
        parse_lines(lines, "dep_delay")
        .groupBy("file_name", *key_cols, "field_count", rejected_line)
        .agg(*delay_sums, F.count("*").alias("lines"))
    )
    return {
        **{
            question.table: question.increments(
                filter_valid(question.rule.screen(aggregated)), F.col("lines")
            )
            for question in questions
        },
        COUNTED_FILES: aggregated.select("file_name")
        .distinct()
        .withColumn("job", F.explode(F.lit(list(rules)))),
        COUNTER_REJECTS: get_rejections_by_job(
            filter_not_null(aggregated, "suspect"), rules
        ).select("*", "suspect.*"),
    }


def rebuild_counters(lines: DataFrame, store: Store) -> None:
    """Overwrite all three counter tables with counts recomputed from numbered file lines."""
    store.commit(
        *(
            table.replace(df)
            for table, df in _count_files(lines, COUNTER_QUESTIONS).items()
        )
    )


def counted_files(question: CounterQuestion, store: Store) -> DataFrame:
    """Return the files already merged into this question's counter table."""
    return store.read(COUNTED_FILES).filter(F.col("job") == question.name)


def merge_files(question: CounterQuestion, lines: DataFrame, store: Store) -> None:
    """Merge unprocessed files into a counter table.

    The counts and the processed file names are committed atomically, so no file is ever partially counted.
    """
    new_lines = lines.join(counted_files(question, store), "file_name", "left_anti")
    store.commit(
        *(table.add(df) for table, df in _count_files(new_lines, [question]).items())
    )


def group_rankings(store: Store, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Union the top-k rankings of all three counter tables under a common schema."""
    rankings = [
        question.ranking(store.read(question.table), k).select(
            F.lit(question.name).alias("question"),
            "origin",
            (F.col("dest") if "dest" in question.group else F.lit("")).alias(
                "route_dest"
            ),
            F.col(question.entry).alias("entry"),
            "total",
            F.col(question.mean).alias("delayavg"),
            "rank",
        )
        for question in COUNTER_QUESTIONS
    ]
    return reduce(DataFrame.unionByName, rankings)


def with_merge_outcome(
    question: CounterQuestion, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Add an `outcome` column marking each merged counter as 'inserted', 'updated' or 'kept'."""
    totals_before = before.select(
        *question.key, F.zeroifnull("total").alias("total_before")
    )
    outcome = (
        F.when(F.isnull("total_before"), "inserted")
        .when(F.col("total") == F.col("total_before"), "kept")
        .otherwise("updated")
    )
    return after.join(totals_before, list(question.key), "left").select(
        *after.columns, outcome.alias("outcome")
    )


def backfill_group_rankings(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Rebuild all three counter tables from the monthly files and return their top-ten rankings.

    Use this to recover after the feed has lost or duplicated messages. The tables are overwritten,
    and a streaming job can resume from them. `route_dest` is empty unless the question ranks
    the carriers of a route.
    """
    store = store or Store.scratch(spark)
    rebuild_counters(read_table(spark, data_dir, "flight_files"), store)
    return group_rankings(store)


def merge_files_into_counters(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Incrementally merge unprocessed monthly files into the input origin-destination counters.

    The store tracks processed files, so it is safe to pass the whole directory on every run.
    Returns all counters, with an `outcome` showing how each differs from the input table.
    """
    store = store or Store.scratch(spark)
    before, lines = read_tables(spark, data_dir, "origin_dest_counters", "flight_files")
    seed_counters(ORIGIN_DEST, before, store)
    merge_files(ORIGIN_DEST, lines, store)
    return with_merge_outcome(ORIGIN_DEST, before, ORIGIN_DEST.read(store))
