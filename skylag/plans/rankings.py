"""The three overall rankings: busiest airports, most punctual carriers and best weekdays."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.functions.dates import DAY_NAMES, INVALID_DAY, day_name
from skylag.functions.delays import mean_delay, sum_delay_minutes
from skylag.operators.ranking import DEFAULT_TOP_K, top_k_per_group
from skylag.sources.flight_lines import (
    JOB_RULES,
    FIELD_POSITIONS,
    LineRule,
    parse_lines,
)
from skylag.sources.tables import read_table


@dataclass(frozen=True)
class OverallQuestion:
    """Definition of a ranking by mean arrival delay or traffic. `entries` returns each flight's grouping keys."""

    name: str
    entry_name: str
    entries: Callable[[], list[Column]]
    by_delay: bool

    @property
    def rule(self) -> LineRule:
        return JOB_RULES[self.name]

    def contributions(self) -> list[Column]:
        """Build the (question, entry, delay) structs for a parsed line. The entry is null if it should not be counted."""
        is_valid = F.isnull(self.rule.reason())
        delay = F.col("arr_delay") if self.by_delay else F.lit(None).cast("bigint")
        return [
            F.struct(
                F.lit(self.name).alias("question"),
                F.when(is_valid, entry).alias("entry"),
                delay.alias("delay"),
            )
            for entry in self.entries()
        ]

    def ranking(self, totals: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
        """Return the top `k` entries for this question, using its output column names."""
        ranked = rank_totals(totals.filter(F.col("question") == self.name), k)
        return ranked.select(
            F.col("entry").alias(self.entry_name),
            "delayavg" if self.by_delay else "total",
            "rank",
        )


def build_weekday_question(day_names: Sequence[str] = DAY_NAMES) -> OverallQuestion:
    """Build the weekday ranking definition, mapping the source's day numbers 1 to 7 to `day_names`."""
    return OverallQuestion(
        "weekdays",
        "dow",
        lambda: [F.nullif(day_name(F.col("dow_num"), day_names), F.lit(INVALID_DAY))],
        by_delay=True,
    )


AIRPORT_QUESTION = OverallQuestion(
    "airports", "airport", lambda: [F.col("origin"), F.col("dest")], by_delay=False
)
CARRIER_QUESTION = OverallQuestion(
    "carriers", "carrier", lambda: [F.col("carrier")], by_delay=True
)
WEEKDAY_QUESTION = build_weekday_question()
OVERALL_QUESTIONS = (AIRPORT_QUESTION, CARRIER_QUESTION, WEEKDAY_QUESTION)


def lifetime_totals(lines: DataFrame, *questions: OverallQuestion) -> DataFrame:
    """Aggregate flight counts and delay minutes per question and entry in a single pass over the lines."""
    contributions = [
        contribution
        for question in questions
        for contribution in question.contributions()
    ]
    last_field = max(
        (question.rule.last_field for question in questions), key=FIELD_POSITIONS.get
    )
    return (
        parse_lines(lines, last_field)
        .select(F.inline(F.array(*contributions)))
        .filter(F.isnotnull("entry"))
        .groupBy("question", "entry")
        .agg(
            F.count("*").alias("total"),
            sum_delay_minutes(F.col("delay")).alias("minutes"),
        )
    )


def rank_totals(totals: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top `k` entries per question by lowest mean delay, or by highest traffic when delays are null."""
    means = totals.select(
        "question", "entry", "total", mean_delay("minutes", "total").alias("delayavg")
    )
    traffic = F.when(F.isnull("delayavg"), F.col("total"))
    return top_k_per_group(
        means, ["question"], ["delayavg", traffic.desc(), "entry"], k
    )


def backfill_overall_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the three streaming rankings from the monthly files in a single pass.

    Use it to cross-check the streaming jobs, whose code it shares, or for months that never went through
    the feed. Returns one row per `question` and ranked `entry`; `delayavg` is null for airports.
    """
    return rank_totals(
        lifetime_totals(read_table(spark, data_dir, "flight_files"), *OVERALL_QUESTIONS)
    )
