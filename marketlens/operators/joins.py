"""Join helpers with explicit size checks.

Dimension lookups are left to Spark's adaptive execution, which measures
each shuffled side at run time, turns small sides into broadcasts and
splits skewed partitions of a large side.  A broadcast is forced only for
a table whose row count has just been checked against a limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True if ``df`` has no more than ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows.

    Above the limit the DataFrame is returned unchanged and the join is
    planned as a shuffle join.
    """
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df
