"""Reports on how sales arrive and on what clients order together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentionkit.functions.dates import sale_date
from mentionkit.functions.sales import exact_amount
from mentionkit.operators.broadcast import row_count_at_most
from mentionkit.plans.sales_analytics import product_pair_baskets

# Products whose lists of companions may be sent to every executor.
MOST_LISTED = 500_000


def revenue_completeness(shop_txn: DataFrame) -> DataFrame:
    """Per sale month and batch file: revenue added by the file, known after it, and its share of the final sum.

    Files arrive in the order of their names. Lines without price, quantity or a readable date do not
    count. The share is NULL for a month whose sum is 0.
    """
    lines = shop_txn.select("src_file", F.trunc(sale_date("date"), "month").alias("month"), exact_amount().alias("amount"))
    lines = lines.where("month is not null and amount is not null")
    added = lines.groupBy("month", "src_file").agg(F.sum("amount").alias("added"))
    month = Window.partitionBy("month")
    known = F.sum("added").over(month.orderBy("src_file"))
    whole = F.sum("added").over(month)
    share = F.when(whole != 0, known.cast("double") / whole.cast("double"))
    return added.select(
        "month", "src_file", F.col("added").cast("double").alias("added"), known.cast("double").alias("known"), share.alias("share")
    )


def client_basket_categories(shop_txn: DataFrame, nomenclature: DataFrame) -> DataFrame:
    """Per client, how many orders mix furniture (MEUBLE) and decoration (DECO) products, and their share.

    A product listed under both types counts for both; unknown products count for neither.
    """
    kind = F.col("product_type")
    kinds = nomenclature.groupBy("product_id").agg(
        F.max(F.coalesce(kind == "MEUBLE", F.lit(False))).alias("furniture"),
        F.max(F.coalesce(kind == "DECO", F.lit(False))).alias("decoration"),
    )
    lines = shop_txn.select("client_id", "order_id", "prod_id").join(kinds, F.col("prod_id") == F.col("product_id"), "left")
    orders = lines.groupBy("client_id", "order_id").agg(
        (F.coalesce(F.max("furniture"), F.lit(False)) & F.coalesce(F.max("decoration"), F.lit(False))).alias("mixed")
    )
    totals = orders.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("orders"), F.count(F.when(F.col("mixed"), 1)).alias("mixed_orders")
    )
    return totals.withColumn("share", F.col("mixed_orders") / F.col("orders"))


def client_product_recommendations(
    shop_txn: DataFrame, nomenclature: DataFrame, companions: int = 20, most: int = 5
) -> DataFrame:
    """Up to ``most`` products per client that it never bought and that are often ordered with what it bought.

    A product's companions are the ``companions`` products found with it in most orders (ties: smaller
    id). A candidate's score adds up those orders over the client's products that have it as companion.
    Products missing from the catalogue are left out.
    """
    known = nomenclature.where("product_id is not null").select(F.col("product_id").alias("prod_id")).distinct()
    lines = shop_txn.select("order_id", "client_id", "prod_id").join(known, "prod_id", "left_semi")
    pairs = product_pair_baskets(lines)
    sides = pairs.selectExpr("product_a as prod_id", "product_b as companion", "orders").union(
        pairs.select("product_b", "product_a", "orders")
    )
    strongest = Window.partitionBy("prod_id").orderBy(F.desc("orders"), "companion")
    kept = sides.withColumn("place", F.row_number().over(strongest)).where(F.col("place") <= companions)
    # One row per product lists its companions and, without a score, the product itself, which tells what was bought.
    own = known.select("prod_id", F.col("prod_id").alias("companion"), F.lit(None).cast("long").alias("orders"))
    listed = own.union(kept.drop("place")).groupBy("prod_id").agg(
        F.collect_list(F.struct("companion", "orders")).alias("companions")
    )
    # A client's products are dealt out by client once, and its candidates are found, summed and ranked where they lie.
    bought = lines.where("client_id is not null").select("client_id", "prod_id").distinct().repartition("client_id")
    listed = F.broadcast(listed) if row_count_at_most(known, MOST_LISTED) else listed
    found = bought.join(listed, "prod_id").select("client_id", F.explode("companions").alias("c"))
    scores = found.groupBy("client_id", F.col("c.companion").alias("prod_id")).agg(
        F.sum("c.orders").alias("score"), F.bool_or(F.col("c.orders").isNull()).alias("bought")
    )
    best = Window.partitionBy("client_id").orderBy(F.desc("score"), "prod_id")
    ranked = scores.where(~F.col("bought")).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return ranked.select("client_id", "rank", "prod_id", "score")
