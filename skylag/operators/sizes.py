"""Size checks that operators use to choose between a simple plan and one for oversized groups."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 200_000


def groups_within_limit(
    df: DataFrame, group_cols: Sequence[str], most_rows: int = ROWS_PER_TASK
) -> bool:
    """Return whether every group has at most `most_rows` rows. If `group_cols` is empty, all rows form one group."""
    return df.groupBy(*group_cols).count().filter(F.col("count") > most_rows).isEmpty()


def estimate_num_partitions(row_count: int) -> int:
    """Estimate the number of partitions for a table of `row_count` rows that is processed iteratively."""
    return max(1, math.ceil(row_count / ROWS_PER_TASK))
