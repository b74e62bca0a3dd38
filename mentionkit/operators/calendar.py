"""Dense calendars."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def to_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def one_year_after(start: dt.date) -> dt.date:
    """The day before the same date one year later (the last day of a report year).

    One year after 29 February is 28 February, as in SQL interval arithmetic.
    """
    try:
        nxt = start.replace(year=start.year + 1)
    except ValueError:
        nxt = start.replace(year=start.year + 1, day=28)
    return nxt - dt.timedelta(days=1)


def date_spine(spark: SparkSession, start, end, column: str = "date") -> DataFrame:
    """One row per calendar day from ``start`` through ``end``, both included.

    Built from ``spark.range`` so it is generated in parallel and costs no scan.
    Reversed bounds give an empty table rather than counting down.
    """
    first, last = to_date(start), to_date(end)
    days = (last - first).days + 1
    return spark.range(0, max(days, 0)).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias(column)
    )
