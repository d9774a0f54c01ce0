"""Parse flight lines as strict CSV, preserving delays as reported.

Spark's CSV reader silently repairs malformed quoting. This parser rejects such lines instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.functions.dates import iso_date
from skylag.functions.text import pushdown_barrier, padded_decimal
from skylag.sources.flight_lines import CODE_FIELDS, FULL_LINE_RULE, field

QUOTE = '"'

# A field is either fully quoted or contains no quotes or commas. Possessive quantifiers keep
# matching linear and avoid stack overflows on long lines.
FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
VALID_LINE_PATTERN = rf"\A(?:{FIELD_PATTERN})(?:,(?:{FIELD_PATTERN}))*+\z"


def _split_fields(line: Column) -> Column:
    """Split a line into fields, preserving their quotes. Return null if the quoting is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({FIELD_PATTERN})")
    )
    return F.when(~line.contains(QUOTE), F.split(line, ",")).when(
        line.rlike(VALID_LINE_PATTERN), quoted_fields
    )


def _unquote_field(name: str) -> Column:
    text = field(name)
    unquoted = F.replace(
        F.substring(text, 2, F.length(text) - 2), F.lit(QUOTE * 2), F.lit(QUOTE)
    )
    return F.when(text.startswith(QUOTE), unquoted).otherwise(text)


def parse_quoted_lines(lines: DataFrame) -> DataFrame:
    """Add the date, codes, signed delays and a rejection `reason` that is null for valid lines.

    Empty codes and non-numeric delays become null.
    """
    parsed_df = lines.withColumn(
        "fields", pushdown_barrier(_split_fields(F.col("line")))
    ).select(
        "*",
        F.array_size("fields").alias("field_count"),
        iso_date(_unquote_field("flight_date")).alias("flight_date"),
        *(
            F.nullif(_unquote_field(name), F.lit("")).alias(name)
            for name in CODE_FIELDS
        ),
        *(
            padded_decimal(_unquote_field(name)).alias(name)
            for name in ("arr_delay", "dep_delay")
        ),
    )
    has_bad_quoting = F.isnotnull("line") & F.isnull("fields")
    return parsed_df.withColumn(
        "reason",
        F.when(has_bad_quoting, "bad_quoting").otherwise(FULL_LINE_RULE.reason()),
    )
