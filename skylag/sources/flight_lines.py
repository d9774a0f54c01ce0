"""Parse and validate flight lines: comma-separated text with positional fields.

Supports both batch and streaming DataFrames with a `line` column.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.functions.dates import iso_date
from skylag.functions.text import digits_or_zero, pushdown_barrier, strip_white_space

# Zero-based positions of the fields that jobs read.
FIELD_POSITIONS = {
    "flight_date": 1,
    "flight_no": 2,
    "origin": 3,
    "dest": 4,
    "carrier": 6,
    "arr_delay": 8,
    "dep_time": 10,
    "dep_delay": 11,
    "dow_num": 13,
}
CODE_FIELDS = ("origin", "dest", "carrier")
NUMERIC_FIELDS = ("flight_no", "arr_delay", "dep_time", "dep_delay", "dow_num")

# Value of the origin field in a header line.
HEADER_ORIGIN = "Origin"

# Placeholder for a code column that a result aggregates over.
WILDCARD_CODE = "*"


def field(name: str) -> Column:
    """Return the raw text of a field in a parsed line, or null if the line has too few fields."""
    return F.get("fields", FIELD_POSITIONS[name])


def _parse_field(name: str) -> Column:
    if name in CODE_FIELDS:
        return field(name)
    return (
        digits_or_zero(field(name)) if name in NUMERIC_FIELDS else iso_date(field(name))
    )


def parse_lines(lines: DataFrame, last_field: str = "dow_num") -> DataFrame:
    """Add `fields`, `field_count` and the typed flight columns up to `last_field`. No rows are dropped.

    Lines are split at every comma, even inside quotes. Any text after `last_field` is left unsplit
    and counts as one field. Columns that a job does not select are never computed.
    """
    last_position = FIELD_POSITIONS[last_field]
    return lines.withColumn(
        "fields", pushdown_barrier(F.split("line", ",", last_position + 2))
    ).select(
        "*",
        F.array_size("fields").alias("field_count"),
        *(
            _parse_field(name).alias(name)
            for name, position in FIELD_POSITIONS.items()
            if position <= last_position
        ),
    )


@dataclass(frozen=True)
class LineRule:
    """A job's validation rule: a line must have all fields up to `last_field` and, optionally, a valid date.

    Code columns in `trimmed` are stripped of surrounding whitespace before validation. With `needs_date`,
    a line with a valid date is never treated as a header, regardless of its origin field.
    """

    last_field: str
    needs_date: bool = False
    trimmed: tuple[str, ...] = ()

    def reason(self) -> Column:
        """Return the rejection reason for a parsed line, or null if it is valid."""
        origin = (
            strip_white_space(F.col("origin"))
            if "origin" in self.trimmed
            else F.col("origin")
        )
        is_date_null = F.isnull("flight_date")
        is_header = (
            (origin == HEADER_ORIGIN) & is_date_null
            if self.needs_date
            else origin == HEADER_ORIGIN
        )
        reason = (
            F.when(F.isnull("field_count"), "null_line")
            .when(is_header, "header")
            .when(F.col("field_count") <= FIELD_POSITIONS[self.last_field], "short")
        )
        return reason.when(is_date_null, "bad_date") if self.needs_date else reason

    def screen(self, parsed_df: DataFrame) -> DataFrame:
        """Validate parsed lines, adding the `reason` column and trimming the configured code columns."""
        trimmed_codes = {name: strip_white_space(F.col(name)) for name in self.trimmed}
        return parsed_df.withColumns({"reason": self.reason(), **trimmed_codes})

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse and validate lines. Use `filter_valid` and `filter_rejected` to split the result."""
        return self.screen(parse_lines(lines, self.last_field))

    def suspects(self, lines: DataFrame) -> DataFrame:
        """Prefilter to potentially invalid lines without splitting them, for jobs that need only rejected lines."""
        if self.needs_date:
            return lines
        line = F.col("line")
        has_too_few_commas = F.substring_index(
            line, ",", FIELD_POSITIONS[self.last_field]
        ).eqNullSafe(line)
        return lines.filter(has_too_few_commas | line.contains(HEADER_ORIGIN))


# Validation rules for the seven long-running streaming jobs, shared with their batch equivalents.
JOB_RULES = {
    "airports": LineRule("dest"),
    "carriers": LineRule("arr_delay"),
    "weekdays": LineRule("dow_num"),
    "origin_carrier": LineRule("dep_delay", trimmed=("origin", "carrier")),
    "origin_dest": LineRule("dep_delay"),
    "route_carrier": LineRule("arr_delay"),
    "trips": LineRule("dep_time"),
}
FULL_LINE_RULE = LineRule("dow_num")


def filter_valid(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(F.isnull("reason"))


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(F.isnotnull("reason"))


def reject_where(validated_df: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Mark lines that match `condition` as rejected, preserving any existing rejection reason."""
    return validated_df.withColumn(
        "reason", F.coalesce("reason", F.when(condition, reason))
    )


def fails_any(rules: Iterable[LineRule]) -> Column:
    """Return a condition that is true if any of the rules rejects a parsed line."""
    return F.isnotnull(F.coalesce(*(rule.reason() for rule in rules)))


def get_rejections_by_job(
    parsed_df: DataFrame, rules: Mapping[str, LineRule]
) -> DataFrame:
    """Return one row per parsed line and `job` that rejects it, with the `reason`."""
    job_reasons = [
        F.struct(F.lit(job).alias("job"), rule.reason().alias("reason"))
        for job, rule in rules.items()
    ]
    return filter_rejected(parsed_df.select("*", F.inline(F.array(*job_reasons))))
