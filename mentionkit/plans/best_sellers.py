"""Best-selling products from mergeable summaries of the sales.

A month's summary holds the exact line counts of its frequent products: those with at least ``SHARE`` of the
month's lines, so 2,000 at most, and the ten best in any case. Summaries add up. A product that some month's summary
lacks sold less than ``SHARE`` there, so the sum over any months is short by less than ``SHARE`` of their lines.
Longer periods therefore never read the sales again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mentionkit.functions.dates import sale_date
from mentionkit.sources import tables
from mentionkit.sources.files import append_dataset
from mentionkit.storage import join_path, new_run_dir

SHARE = 0.0005
MOST = 10


def _best(counts: DataFrame, period: str, most: int) -> DataFrame:
    """The ``most`` products with most lines per period, with their ``rank``; ties go to the smaller id."""
    order = Window.partitionBy(period).orderBy(F.desc("lines"), "prod_id")
    return counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def monthly_summaries(shop_txn: DataFrame, share: float = SHARE, most: int = MOST) -> DataFrame:
    """The frequent products of each month (as yyyy-MM text) and their lines. Lines without product or date do not count."""
    lines = shop_txn.select(F.date_format(sale_date("date"), "yyyy-MM").alias("month"), "prod_id")
    sold = lines.where("month is not null and prod_id is not null")
    counts = sold.groupBy("month", "prod_id").agg(F.count(F.lit(1)).alias("lines"))
    totals = counts.groupBy("month").agg(F.sum("lines").alias("total"))  # one row per month
    frequent = counts.join(F.broadcast(totals), "month").where(F.col("lines") >= F.col("total") * share).drop("total")
    return frequent.union(_best(counts, "month", most).drop("rank")).distinct()


def best_of(summaries: DataFrame, period: str, most: int = MOST) -> DataFrame:
    """The ``most`` products with most lines per ``period``, a column of ``summaries``."""
    merged = summaries.groupBy(F.col(period).alias("period"), "prod_id").agg(F.sum("lines").alias("lines"))
    return _best(merged, "period", most).select("period", "rank", "prod_id", "lines")


def best_sellers(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The ten best-selling products of each month and year; the months' summaries stay in ``out_dir``."""
    path = join_path(out_dir or new_run_dir(spark, "best-sellers"), "monthly_summaries")
    append_dataset(monthly_summaries(tables.shop_txn(spark, root)), path)
    summaries = spark.read.parquet(path).withColumn("year", F.substring("month", 1, 4))
    return best_of(summaries, "month").union(best_of(summaries, "year"))
