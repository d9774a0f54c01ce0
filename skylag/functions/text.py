"""Expressions for parsing numbers and normalizing codes in raw source text."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# The patterns end in \z because $ would also accept a trailing line break.
DIGITS = r"\A[0-9]+\z"
SIGNED_DIGITS = r"\A-?[0-9]+\z"
PLAIN_DECIMAL = r"\A-?[0-9]+(?:\.[0-9]+)?\z"
PADDED_DECIMAL = r"\A *[+-]?[0-9]+(?:\.[0-9]+)? *\z"

# The characters with the Unicode property White_Space.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0            " "    　"


def _parse_number(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(text.rlike(pattern), text.try_cast(data_type))


def digits_or_zero(text: Column) -> Column:
    """Parse ASCII digits as a bigint. Return 0 on overflow or for any other input, including '-5' and blanks."""
    return F.coalesce(_parse_number(text, DIGITS, "bigint"), F.lit(0))


def signed_int(text: Column, data_type: str = "int") -> Column:
    """Parse digits with an optional minus sign as `data_type`, returning null if malformed or out of range."""
    return _parse_number(text, SIGNED_DIGITS, data_type)


def plain_decimal(text: Column) -> Column:
    """Parse a decimal such as '-3.25'. Return null for other input, including exponents, 'nan' and padded values."""
    return _parse_number(text, PLAIN_DECIMAL, "double")


def padded_decimal(text: Column) -> Column:
    """Parse like `plain_decimal`, but also accept a plus sign and surrounding spaces."""
    return _parse_number(text, PADDED_DECIMAL, "double")


def format_decimal(number: Column) -> Column:
    """Format a mean of integers without scientific notation so that it round-trips through `plain_decimal`."""
    return F.regexp_replace(F.format_string("%.40f", number), r"(?<=[0-9])0+\z", "")


def number_form(text: Column) -> Column:
    """Classify a numeric string as blank, digits, overflow, negative, decimal or other."""
    return (
        F.when(_parse_number(text, DIGITS, "bigint").isNotNull(), "digits")
        .when(text == "", "blank")
        .when(text.rlike(DIGITS), "overflow")
        .when(text.rlike(SIGNED_DIGITS), "negative")
        .when(text.rlike(PLAIN_DECIMAL), "decimal")
        .otherwise("other")
    )


def strip_white_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's `trim` only removes ASCII spaces.

    Trimming is slow, so it is skipped for text that starts and ends with a visible ASCII character.
    """
    first_is_visible, last_is_visible = (
        F.substring(text, position, 1).between("!", "~") for position in (1, -1)
    )
    return F.when(first_is_visible & last_is_visible, text).otherwise(
        F.btrim(text, F.lit(WHITE_SPACE))
    )


def tidy_code(code: Column | str) -> Column:
    """Normalize a code by trimming spaces and uppercasing ASCII letters."""
    return F.translate(F.trim(code), string.ascii_lowercase, string.ascii_uppercase)


def sanitize_code(code: Column) -> Column:
    """Normalize like `tidy_code`, but also trim tabs, non-breaking spaces and quotes. Empty codes become null."""
    normalized = F.nullif(tidy_code(F.btrim(code, F.lit(' \t\xa0"'))), F.lit(""))
    return F.when(code.rlike(r"\A[A-Z0-9]+\z"), code).otherwise(normalized)


def pushdown_barrier(expr: Column) -> Column:
    """Block predicate pushdown so that downstream filters reuse the result of an expensive expression.

    Catalyst pushes a filter below a projection by inlining the projected expression, which would
    split every line once per predicate. It does not push these filters below a generator.
    """
    return F.explode(F.array(expr))
