"""Join helpers: size-checked broadcasts and date-range joins by day expansion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a lookup table may have to be broadcast to every task.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only when the table is proven small (at most ``limit`` rows).

    Larger tables are returned unhinted so the planner shuffles instead.
    """
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def period_days(periods: DataFrame, name_col: str = "period", start_col: str = "start_date",
                end_col: str = "end_date", day_col: str = "_day") -> DataFrame:
    """One row per (period, day) of every inclusive date range.

    Turns "date between start and end" into an equi-join on the day, so sales
    meet periods through a hash join instead of a nested loop, and overlapping
    periods each receive their lines.
    """
    return (periods.filter(F.col(start_col) <= F.col(end_col))
            .select(F.col(name_col),
                    F.explode(F.sequence(F.col(start_col), F.col(end_col))).alias(day_col)))
