"""As-of join: every fact with the state that was in force at its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_state(facts: DataFrame, states: DataFrame, keys: Sequence[str], time: str, value: str) -> DataFrame:
    """``facts`` with the ``value`` of the latest state of the same keys at or before their ``time``, NULL if none.

    Both sides are laid in one order per key and the last value seen is carried forward, so a fact is never paired
    with more than one state. All rows of a key meet in one task: reduce hot keys to a few rows first.
    ``states`` (keys, time, value) must have no NULL value and one row per keys and time. A NULL key
    is in no state.
    """
    marker = "__is_fact"
    rows = states.where(" and ".join(f"`{key}` is not null" for key in keys)).select(*keys, time, value, F.lit(0).alias(marker))
    both = facts.withColumn(marker, F.lit(1)).unionByName(rows, allowMissingColumns=True)
    so_far = Window.partitionBy(*keys).orderBy(time, marker).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = both.withColumn(value, F.last(value, ignorenulls=True).over(so_far))
    return carried.where(F.col(marker) == 1).select(*facts.columns, value)
