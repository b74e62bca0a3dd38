"""Intermediate tables on shared storage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mentionkit.storage import new_run_dir


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written under the session's checkpoint folder and read back.

    Later jobs read the files, so work is done once and survives lost executors.
    """
    path = new_run_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


#: A key with more than this share of all rows is hot, so there are at most 1,000 hot keys.
HOT_SHARE = 0.001


def join_keys(rows: DataFrame, keys: DataFrame, by: Sequence[str], total: float, how: str = "inner") -> DataFrame:
    """``rows`` joined with ``keys``, however many of the rows a single key holds.

    ``keys`` has one row per key, with ``count``, its number of rows among the ``total`` rows. The few
    hot keys are broadcast, so their rows stay spread over all tasks; only the other rows are
    shuffled. ``how`` is inner, left or left_semi.
    """
    hot = F.broadcast(keys.where(F.col("count") > total * HOT_SHARE))
    others = rows.join(hot.select(*by), list(by), "left_anti")
    near = rows.join(hot, list(by), "inner" if how == "left" else how)
    return near.unionByName(others.join(keys.where(F.col("count") <= total * HOT_SHARE), list(by), how))


def ordered_places(rows: DataFrame, order: Sequence[Column], by: Sequence[str] = ()) -> DataFrame:
    """``rows`` and ``place``, their position from 0 in the given order within each group of ``by``.

    The rows are cut into sorted runs that are numbered side by side and then shifted, so neither the
    whole table nor a large group is sorted in one task. Columns of ``by`` must not be null.
    """
    cut = rows.repartitionByRange(*map(F.col, by), *order).withColumn("run", F.spark_partition_id())
    cut = stored(cut, "runs")  # a repeated task must not cut the runs anew
    before = Window.partitionBy(*by).orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    sizes = cut.groupBy(*by, "run").count()
    shifts = sizes.select(*by, "run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("shift"))
    within = F.row_number().over(Window.partitionBy(*by, "run").orderBy(*order)) - 1
    numbered = cut.withColumn("within", within).join(shifts, [*by, "run"])
    return numbered.withColumn("place", F.col("within") + F.col("shift")).drop("run", "within", "shift")
