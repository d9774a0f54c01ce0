"""Row filters that support predicate pushdown to the Parquet scan."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all `columns` are non-null. Unlike `dropna`, this filter is pushed down."""
    return df.filter(reduce(operator.and_, map(F.isnotnull, columns)))
