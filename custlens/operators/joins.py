"""Joins that broadcast one side only after its rows have been counted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a few numbers each that may be broadcast: some ten megabytes.
BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """The table with a broadcast hint if it is small, else as it is.

    The rows are counted first, so the table should be cheap to read again.
    Without the hint the planner shuffles both sides of a join.
    """
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df
