"""Sales reports: daily revenue and per-client category counts.

Sales lines arrive with their sale date as dd-MM-yyyy text. A line's amount is
price times quantity (negative for returns, NULL when either is missing).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionkit.functions.dates import sale_date
from mentionkit.functions.sales import exact_amount, line_amount
from mentionkit.operators.broadcast import bounded_broadcast
from mentionkit.operators.calendar import date_spine, one_year_after, to_date

DEFAULT_START = dt.date(2019, 1, 1)
# The two report categories and their column names (furniture and decoration sales).
REPORT_CATEGORIES = (("MEUBLE", "ventes_meuble"), ("DECO", "ventes_deco"))


def sales_lines(shop_txn: DataFrame) -> DataFrame:
    """Sales lines with ``sale_date`` and ``amount``.

    Accepts raw lines (date as dd-MM-yyyy text, parsed here; NULL when missing or
    malformed) or the loaded transaction table (date already a date).
    """
    typed = dict(shop_txn.dtypes).get("date") == "date"
    parsed = F.col("date") if typed else sale_date("date")
    return shop_txn.withColumn("sale_date", parsed).withColumn("amount", line_amount())


def amounts_by_day(shop_txn: DataFrame) -> DataFrame:
    """(date, revenue, lines): amounts summed per sale date, NULL dates forming one group.

    Lines are first summed per raw date text, a cheap string key that map-side
    partial aggregation collapses to a few hundred rows per task, and only then
    is each distinct text parsed, so date parsing costs per distinct date
    instead of per line. Amounts are added as decimals, so equal lines give equal
    sums however they are partitioned. A date whose lines have no amount sums to NULL.
    """
    typed = dict(shop_txn.dtypes).get("date") == "date"
    per_text = shop_txn.groupBy("date").agg(
        F.sum(exact_amount()).alias("revenue"), F.count(F.lit(1)).alias("lines")
    )
    parsed = F.col("date") if typed else sale_date("date")
    revenue = F.sum("revenue").cast("double").alias("revenue")
    return per_text.groupBy(parsed.alias("date")).agg(revenue, F.sum("lines").alias("lines"))


def revenue_by_date(shop_txn: DataFrame) -> DataFrame:
    """Revenue per sale date over all lines, NULL dates forming one group."""
    return amounts_by_day(shop_txn).select("date", "revenue")


def daily_revenue(shop_txn: DataFrame, start=DEFAULT_START) -> DataFrame:
    """Revenue for every day of the year beginning at ``start``, in date order.

    Lines are summed per day before meeting the calendar, so the join sees at
    most one row per day on each side. A day without any amount is NULL, not 0.
    """
    first = to_date(start)
    last = one_year_after(first)
    # Filtered to one year, the daily table has at most 366 rows: safe to broadcast.
    daily = amounts_by_day(shop_txn).where(F.col("date").between(F.lit(first), F.lit(last)))
    daily = daily.select("date", F.col("revenue").alias("chiffre_affaires"))
    calendar = date_spine(shop_txn.sparkSession, first, last)
    # One year is at most 366 rows: a single sorted partition returns them in date order
    # without the sampling pass a range-partitioned sort needs.
    return calendar.join(F.broadcast(daily), "date", "left").coalesce(1).sortWithinPartitions("date")


def _catalogue_rows(nomenclature: DataFrame, types=None) -> DataFrame:
    cat = nomenclature.select("product_id", "product_type")
    if types is not None:
        cat = cat.where(F.col("product_type").isin(list(types)))
    return bounded_broadcast(cat)


def client_type_counts(shop_txn: DataFrame, nomenclature: DataFrame) -> DataFrame:
    """Long-form counts of sales lines per (client, raw product type), all categories."""
    joined = shop_txn.select("order_id", "client_id", "prod_id").join(
        _catalogue_rows(nomenclature), F.col("prod_id") == F.col("product_id")
    )
    return joined.groupBy("client_id", "product_type").agg(F.count("order_id").alias("order_count"))


def client_category_rows(shop_txn: DataFrame, nomenclature: DataFrame, categories=REPORT_CATEGORIES) -> DataFrame:
    """Per client, the number of sales lines of each report category, one column per category.

    A catalogue id listed twice counts its lines twice; unknown products are
    dropped. The catalogue is filtered to the report categories before the join,
    and the pivot is a conditional sum in the same aggregation, so the plan has a
    single shuffle. A count of zero is NULL, and clients without any line of the
    categories are absent.
    """
    joined = shop_txn.select("order_id", "client_id", "prod_id").join(
        _catalogue_rows(nomenclature, [value for value, _ in categories]),
        F.col("prod_id") == F.col("product_id"),
    )
    counted = F.col("order_id").isNotNull()
    measures = [
        F.sum(F.when((F.col("product_type") == value) & counted, F.lit(1))).cast("bigint").alias(name)
        for value, name in categories
    ]
    return joined.groupBy("client_id").agg(*measures)


def client_category_counts(shop_txn: DataFrame, nomenclature: DataFrame, categories=REPORT_CATEGORIES) -> DataFrame:
    """:func:`client_category_rows` for readers: ordered by client_id, NULL last."""
    return client_category_rows(shop_txn, nomenclature, categories).orderBy(F.col("client_id").asc_nulls_last())
