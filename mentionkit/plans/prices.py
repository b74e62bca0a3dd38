"""List prices: how they change from file to file, and what sales would have brought in at them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentionkit.functions.dates import file_month, month_start
from mentionkit.functions.sales import exact_amount
from mentionkit.operators.asof import latest_state
from mentionkit.plans.sales import sales_lines


def _listed(price_list: DataFrame) -> DataFrame:
    """The lines that give a product a price."""
    return price_list.where(F.col("unit_price").isNotNull() & ~F.isnan("unit_price"))


def catalogue_price_changes(price_list: DataFrame) -> DataFrame:
    """Every price that differs from the same product's latest earlier one, with both prices and files.

    A product's price in a file is the greatest on its lines there; files follow each other by name. Lines are
    reduced to one row per product and file before they are ordered, so a product with very many lines is no heavier
    than others.
    """
    prices = _listed(price_list).groupBy("product_id", "src_file").agg(F.max("unit_price").alias("new_price"))
    earlier = Window.partitionBy("product_id").orderBy("src_file")
    compared = prices.withColumns(
        {"previous_file": F.lag("src_file").over(earlier), "previous_price": F.lag("new_price").over(earlier)}
    )
    changed = compared.where(F.col("previous_price") != F.col("new_price"))
    return changed.select("product_id", "src_file", "previous_file", "previous_price", "new_price")


def revenue_at_list_price(shop_txn: DataFrame, price_list: DataFrame) -> DataFrame:
    """Per sale month: revenue of the lines whose product has a list price, and their revenue at that price.

    The price in force is that of the latest price file of the month or before it; the month is part of the file's
    name. Lines without price, quantity or a readable date do not count, returns subtract, and lines without a list
    price are only counted. Sales are summed per product and month before they meet the prices.
    """
    lines = sales_lines(shop_txn).where("sale_date is not null and amount is not null")
    sold = lines.groupBy("prod_id", month_start("sale_date").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(exact_amount()).alias("revenue"),
        F.sum(F.col("prod_qty").cast("decimal(18,6)")).alias("quantity"),
    )
    prices = _listed(price_list).groupBy(F.col("product_id").alias("prod_id"), file_month("src_file").alias("month"))
    prices = prices.agg(F.max("unit_price").cast("decimal(12,4)").alias("list_price")).where("month is not null")
    priced = latest_state(sold, prices, ["prod_id"], "month", "list_price")
    listed = F.col("list_price").isNotNull()
    return priced.groupBy("month").agg(
        F.sum(F.when(listed, F.col("lines")).otherwise(0)).alias("listed_lines"),
        F.sum(F.when(listed, F.col("revenue"))).cast("double").alias("revenue"),
        F.sum(F.col("list_price") * F.col("quantity")).cast("double").alias("list_revenue"),
        F.sum(F.when(listed, 0).otherwise(F.col("lines"))).alias("unlisted_lines"),
    )
