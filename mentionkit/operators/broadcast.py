"""Broadcast a join side only when its size is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a dimension-like side may have to be shipped whole to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows; stops counting past the limit."""
    return df.limit(limit + 1).count() <= limit


def bounded_broadcast(df: DataFrame, limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``limit`` rows, else leave the choice to Spark.

    Beyond the limit Spark plans a shuffle join (sort-merge, with adaptive skew
    splitting), so a side that grows with the data never has to fit in memory.
    """
    return F.broadcast(df) if row_count_at_most(df, limit) else df
