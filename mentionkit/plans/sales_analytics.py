"""Sales analytics: data-quality views, client and product aggregates, time series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentionkit.functions.arrays import pairs
from mentionkit.functions.dates import month_start
from mentionkit.functions.sales import exact_amount, total_amount
from mentionkit.operators.broadcast import bounded_broadcast
from mentionkit.operators.calendar import date_spine
from mentionkit.plans.sales import amounts_by_day, daily_revenue, sales_lines

TXN_COLUMNS = ("order_id", "date", "prod_price", "prod_qty", "client_id", "prod_id", "src_file")
SERIES_START = dt.date(2019, 1, 1)
SERIES_END = dt.date(2020, 12, 31)


def _priced(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("prod_price").isNotNull() & F.col("prod_qty").isNotNull())


def _day_revenue(shop_txn: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Dense day revenue from ``first`` to ``last``: 0 on days without a priced line."""
    # One row per day of the range at most, so the broadcast side is bounded by the calendar.
    daily = amounts_by_day(shop_txn).where(F.col("date").between(F.lit(first), F.lit(last))).select("date", "revenue")
    calendar = date_spine(shop_txn.sparkSession, first, last)
    joined = calendar.join(F.broadcast(daily), "date", "left")
    return joined.select("date", F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue"))


def duplicate_transaction_lines(shop_txn: DataFrame) -> DataFrame:
    """Lines sent more than once (all seven columns equal, NULLs equal), with their copies."""
    return (
        shop_txn.groupBy(*TXN_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def unknown_product_lines(shop_txn: DataFrame, nomenclature: DataFrame) -> DataFrame:
    """Products sold but absent from the catalogue (NULL product included), with lines and revenue."""
    known = bounded_broadcast(nomenclature.select("product_id").distinct())
    orphans = sales_lines(shop_txn).join(known, F.col("prod_id") == F.col("product_id"), "left_anti")
    return orphans.groupBy("prod_id").agg(F.count(F.lit(1)).alias("lines"), total_amount().alias("revenue"))


def catalog_conflicts(nomenclature: DataFrame) -> DataFrame:
    """Product ids listed more than once, with their distinct types."""
    grouped = nomenclature.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sort_array(F.collect_set("product_type")).alias("types")
    )
    return grouped.where(F.col("rows") >= 2).withColumn("conflicting", F.size("types") > 1)


def daily_active_clients(shop_txn: DataFrame) -> DataFrame:
    """Exact distinct clients and orders per sale date."""
    lines = sales_lines(shop_txn).where(F.col("sale_date").isNotNull())
    return lines.groupBy(F.col("sale_date").alias("date")).agg(
        F.countDistinct("client_id").alias("clients"), F.countDistinct("order_id").alias("orders")
    )


def approx_distinct_clients_daily(shop_txn: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct clients per sale date estimated with mergeable HyperLogLog sketches.

    With 2^14 buckets the relative standard error is under 1%; small counts are
    kept as exact coupon lists by the sketch, so they come out exact.
    """
    lines = sales_lines(shop_txn).where(F.col("sale_date").isNotNull())
    sketch = F.hll_sketch_agg(F.col("client_id"), lg_config_k)
    return lines.groupBy(F.col("sale_date").alias("date")).agg(F.hll_sketch_estimate(sketch).alias("clients"))


def approx_line_amount_quantiles(shop_txn: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line amounts per month.

    Each value is an amount present in the month whose rank is within
    n / ``accuracy`` of the exact rank.
    """
    lines = _priced(sales_lines(shop_txn)).where(F.col("sale_date").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    per_month = lines.groupBy(month_start("sale_date").alias("month")).agg(q.alias("q"))
    return per_month.select(
        "month", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def weekday_revenue_profile(shop_txn: DataFrame, first=SERIES_START, last=SERIES_END) -> DataFrame:
    """Average day revenue per ISO weekday (1 Monday to 7 Sunday), empty days counting as 0."""
    days = _day_revenue(shop_txn, first, last)
    return days.groupBy((F.weekday("date") + 1).alias("weekday")).agg(
        F.count(F.lit(1)).alias("days"), F.avg("revenue").alias("avg_revenue")
    )


def client_share_monthly(shop_txn: DataFrame) -> DataFrame:
    """Each month's largest client (ties: smallest id), its revenue, the month's total and the share."""
    lines = _priced(sales_lines(shop_txn)).where(
        F.col("client_id").isNotNull() & F.col("sale_date").isNotNull()
    )
    per_client = lines.groupBy(month_start("sale_date").alias("month"), "client_id").agg(
        F.sum(exact_amount()).alias("revenue")
    )
    best = F.max(F.struct(F.col("revenue"), (-F.col("client_id")).alias("neg_client")))
    per_month = per_client.groupBy("month").agg(best.alias("best"), F.sum("revenue").cast("double").alias("total_revenue"))
    top = F.col("best.revenue").cast("double")
    return per_month.select(
        "month",
        (-F.col("best.neg_client")).alias("top_client"),
        top.alias("top_revenue"),
        "total_revenue",
        F.when(F.col("total_revenue") != 0, top / F.col("total_revenue")).alias("share"),
    )


def monthly_revenue_by_type(shop_txn: DataFrame, nomenclature: DataFrame) -> DataFrame:
    """Monthly revenue and line count per raw product type; unknown products under NULL."""
    lines = sales_lines(shop_txn).where(F.col("sale_date").isNotNull())
    cat = bounded_broadcast(nomenclature.select("product_id", "product_type"))
    paired = lines.join(cat, F.col("prod_id") == F.col("product_id"), "left")
    return paired.groupBy(month_start("sale_date").alias("month"), "product_type").agg(
        total_amount().alias("revenue"), F.count(F.lit(1)).alias("lines")
    )


def client_revenue_totals(shop_txn: DataFrame) -> DataFrame:
    """Revenue, distinct orders and lines per client over all lines."""
    return sales_lines(shop_txn).groupBy("client_id").agg(
        total_amount().alias("revenue"),
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
    )


def top_clients_by_revenue(shop_txn: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` clients by revenue (ties by smallest id), ranked 1..top.

    The ordering is a distributed top-k: each partition keeps its best ``top``
    rows and only those meet in the final merge.
    """
    totals = sales_lines(shop_txn).where(F.col("client_id").isNotNull()).groupBy("client_id").agg(
        F.sum(exact_amount()).alias("revenue")
    )
    best = totals.where(F.col("revenue").isNotNull()).orderBy(F.desc("revenue"), F.asc("client_id")).limit(top)
    rank = F.row_number().over(Window.orderBy(F.desc("revenue"), F.asc("client_id")))
    return best.select(rank.alias("rank"), "client_id", F.col("revenue").cast("double").alias("revenue"))


def cumulative_daily_revenue(shop_txn: DataFrame, start=SERIES_START) -> DataFrame:
    """The daily revenue report with a running total (NULL days add 0)."""
    report = daily_revenue(shop_txn, start)
    running = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return report.select(
        "date",
        F.col("chiffre_affaires").alias("revenue"),
        F.sum(F.coalesce(F.col("chiffre_affaires"), F.lit(0.0))).over(running).alias("cumulative"),
    )


def revenue_moving_average_7d(shop_txn: DataFrame, first=SERIES_START, last=SERIES_END) -> DataFrame:
    """Day revenue and its trailing seven-day average, the six days before ``first`` included."""
    days = _day_revenue(shop_txn, first - dt.timedelta(days=6), last)
    trailing = Window.orderBy("date").rowsBetween(-6, Window.currentRow)
    averaged = days.select("date", "revenue", (F.sum("revenue").over(trailing) / 7.0).alias("avg_7d"))
    return averaged.where(F.col("date") >= F.lit(first))


def revenue_year_over_year(shop_txn: DataFrame, base_year: int = 2019, year: int = 2020) -> DataFrame:
    """Revenue per calendar month of ``year`` against the same month of ``base_year``, in columns named by year."""
    lines = sales_lines(shop_txn).where(F.year("sale_date").isin(base_year, year))
    before, now = f"revenue_{base_year}", f"revenue_{year}"
    by_month = lines.groupBy(F.month("sale_date").alias("month")).agg(
        total_amount(F.when(F.year("sale_date") == base_year, exact_amount())).alias(before),
        total_amount(F.when(F.year("sale_date") == year, exact_amount())).alias(now),
    )
    months = shop_txn.sparkSession.range(1, 13).select(F.col("id").cast("int").alias("month"))
    joined = months.join(F.broadcast(by_month), "month", "left")  # at most 12 rows
    growth = F.when(F.col(before) != 0, (F.col(now) - F.col(before)) / F.col(before))
    return joined.select("month", before, now, growth.alias("growth"))


def client_cohort_retention(shop_txn: DataFrame) -> DataFrame:
    """Active clients per (first-purchase month cohort, months since), with cohort sizes.

    Lines are reduced to distinct (client, month) pairs first, so even a client
    holding a large share of all lines contributes at most one row per month.
    """
    activity = (
        sales_lines(shop_txn)
        .where(F.col("client_id").isNotNull() & F.col("sale_date").isNotNull())
        .select("client_id", month_start("sale_date").alias("month"))
        .distinct()
    )
    cohorts = activity.groupBy("client_id").agg(F.min("month").alias("cohort"))
    joined = activity.join(cohorts, "client_id")
    since = (
        (F.year("month") - F.year("cohort")) * 12 + (F.month("month") - F.month("cohort"))
    ).cast("int")
    active = joined.groupBy("cohort", since.alias("months_since")).agg(F.count(F.lit(1)).alias("active"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    return active.join(sizes, "cohort")


def client_rfm(shop_txn: DataFrame, as_of=dt.date(2021, 1, 1)) -> DataFrame:
    """Recency (days since last dated purchase), frequency (distinct orders) and monetary value."""
    lines = sales_lines(shop_txn).where(F.col("client_id").isNotNull())
    grouped = lines.groupBy("client_id").agg(
        F.max("sale_date").alias("last_date"),
        F.countDistinct("order_id").alias("frequency"),
        total_amount().alias("monetary"),
    )
    return grouped.select(
        "client_id",
        F.datediff(F.lit(as_of), F.col("last_date")).cast("int").alias("recency_days"),
        "frequency",
        "monetary",
    )


def product_pair_baskets(shop_txn: DataFrame) -> DataFrame:
    """Unordered pairs of different products bought in the same order, with the number of orders.

    Each order's few distinct products are gathered and paired in place, so the lines are shuffled
    once. Lines without an order number or product do not count.
    """
    lines = shop_txn.where("order_id is not null and prod_id is not null")
    baskets = lines.groupBy("order_id").agg(F.array_sort(F.collect_set("prod_id")).alias("products"))
    found = baskets.where(F.size("products") >= 2).select(
        F.explode(pairs(F.col("products"), "product_a", "product_b")).alias("pair")
    )
    return found.groupBy("pair.product_a", "pair.product_b").agg(F.count(F.lit(1)).alias("orders"))


def order_totals(shop_txn: DataFrame) -> DataFrame:
    """Per order: lines, distinct products and total amount."""
    return sales_lines(shop_txn).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("prod_id").alias("products"),
        total_amount().alias("amount"),
    )


def client_segments(shop_txn: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Segment clients by spend and purchase frequency.

    Spend (total amount) and frequency (distinct orders) are each cut into
    low / mid / high at their approximate 50th and 90th percentiles over all
    clients; the pair of tiers names the segment: 'champion' (high spend and
    high frequency), 'big_spender', 'frequent', 'regular' (mid in either) or
    'occasional'. The thresholds come from one small global aggregate.
    """
    rfm = client_rfm(shop_txn)
    clients = rfm.select("client_id", F.coalesce("monetary", F.lit(0.0)).alias("spend"), "frequency")
    cuts = clients.agg(
        F.percentile_approx("spend", [0.5, 0.9], accuracy).alias("spend_cuts"),
        F.percentile_approx("frequency", [0.5, 0.9], accuracy).alias("frequency_cuts"),
    ).first()

    def tier(value: str, thresholds):
        mid, high = thresholds or (0, 0)
        return (
            F.when(F.col(value) > F.lit(high), "high")
            .when(F.col(value) > F.lit(mid), "mid")
            .otherwise("low")
        )

    tiered = clients.select(
        "client_id", "spend", "frequency",
        tier("spend", cuts["spend_cuts"]).alias("spend_tier"),
        tier("frequency", cuts["frequency_cuts"]).alias("frequency_tier"),
    )
    segment = (
        F.when((F.col("spend_tier") == "high") & (F.col("frequency_tier") == "high"), "champion")
        .when(F.col("spend_tier") == "high", "big_spender")
        .when(F.col("frequency_tier") == "high", "frequent")
        .when((F.col("spend_tier") == "mid") | (F.col("frequency_tier") == "mid"), "regular")
        .otherwise("occasional")
    )
    return tiered.withColumn("segment", segment)


def daily_revenue_forecast(shop_txn: DataFrame, horizon: int = 28, history_weeks: int = 8) -> DataFrame:
    """Forecast day revenue for the ``horizon`` days after the last sale date.

    Seasonal-naive by weekday: each future day gets the mean revenue of the same
    weekday over the last ``history_weeks`` weeks of the dense daily series
    (empty days counting as 0), plus the mean change between the last two such
    windows as a trend per week elapsed. Columns: date, weekday, forecast,
    basis_days (history days used).
    """
    days = amounts_by_day(shop_txn).where(F.col("date").isNotNull())
    last_date = days.agg(F.max("date")).first()[0]
    last = F.lit(last_date)
    window_days = 7 * history_weeks
    spark = shop_txn.sparkSession
    # Only the two history windows are kept, so the broadcast side has at most 2 * window_days rows.
    daily = days.where(F.col("date") > F.date_sub(last, 2 * window_days)).select("date", "revenue")
    offsets = spark.range(0, 2 * window_days).select(F.col("id").cast("int").alias("back"))
    history = (
        offsets.select(F.date_sub(last, F.col("back")).alias("date"), "back")
        .join(F.broadcast(daily), "date", "left")
        .select("date", "back", F.coalesce("revenue", F.lit(0.0)).alias("revenue"))
    )
    by_weekday = history.groupBy((F.weekday("date") + 1).alias("weekday")).agg(
        F.avg(F.when(F.col("back") < window_days, F.col("revenue"))).alias("recent"),
        F.avg(F.when(F.col("back") >= window_days, F.col("revenue"))).alias("previous"),
        F.count(F.when(F.col("back") < window_days, F.lit(1))).alias("basis_days"),
    )
    future = (
        spark.range(1, horizon + 1)
        .select(F.date_add(last, F.col("id").cast("int")).alias("date"), F.col("id").alias("ahead"))
        .withColumn("weekday", F.weekday("date") + 1)
    )
    trend = (F.col("recent") - F.col("previous")) / F.lit(float(history_weeks))
    forecast = F.greatest(F.lit(0.0), F.col("recent") + trend * (F.col("ahead") / 7.0))
    return future.join(F.broadcast(by_weekday), "weekday").select(  # 7 rows
        "date", "weekday", forecast.alias("forecast"), "basis_days"
    )


def revenue_subtotals(shop_txn: DataFrame, nomenclature: DataFrame) -> DataFrame:
    """Revenue, lines and distinct clients by month and product type, with subtotals of each and a total.

    ``level`` names what a row covers: month_type, month, type or total; it tells a subtotal from lines without a
    type, which both have a NULL ``product_type``. Lines are paired with types as in
    :func:`monthly_revenue_by_type` and summed per month, type and client before the subtotals are taken. A client is
    counted at its first such sum in a month, of a type and overall, so no level has to gather its clients again.
    """
    lines = sales_lines(shop_txn).where(F.col("sale_date").isNotNull())
    cat = bounded_broadcast(nomenclature.select("product_id", "product_type"))
    paired = lines.join(cat, F.col("prod_id") == F.col("product_id"), "left")
    sums = paired.groupBy(month_start("sale_date").alias("month"), "product_type", "client_id").agg(
        F.sum(exact_amount()).alias("revenue"), F.count(F.lit(1)).alias("lines")
    )
    level = F.grouping_id().cast("int") + 1
    firsts = {
        "in_month": Window.partitionBy("client_id", "month").orderBy("product_type"),
        "of_type": Window.partitionBy("client_id", "product_type").orderBy("month"),
        "first": Window.partitionBy("client_id").orderBy("month", "product_type"),
    }
    counted = sums.repartition("client_id").withColumns(
        {name: F.when(F.row_number().over(place) == 1, F.col("client_id")) for name, place in firsts.items()}
    )
    clients = F.array(*(F.count(name) for name in ("client_id", *firsts)))
    return (
        counted.cube("month", "product_type")
        .agg(
            F.element_at(F.lit(["month_type", "month", "type", "total"]), level).alias("level"),
            F.sum("revenue").cast("double").alias("revenue"),
            F.sum("lines").alias("lines"),
            F.element_at(clients, level).alias("clients"),
        )
        .where("lines > 0")  # without any line there is no total either
        .select("level", "month", "product_type", "revenue", "lines", "clients")
    )


def client_buying_spells(shop_txn: DataFrame, longest_pause: int = 30) -> DataFrame:
    """Spells of steady buying per client: purchases at most ``longest_pause`` days apart belong together.

    Returns and repeated lines are purchases too; lines without client or readable date are none.
    ``pause_days`` is the time since the client's previous spell. Spells are found over one row per client and
    day, so a client with a large share of all lines does not fill a task.
    """
    lines = sales_lines(shop_txn).where("client_id is not null and sale_date is not null")
    orders = lines.groupBy("client_id", "sale_date", "order_id").agg(F.sum(exact_amount()).alias("revenue"))
    order = Window.partitionBy("client_id").orderBy("sale_date")
    pause = F.datediff("sale_date", F.lag("sale_date").over(order))
    days = lines.select("client_id", "sale_date").distinct().withColumn("pause", pause)
    begins = F.when(F.col("pause").isNull() | (F.col("pause") > longest_pause), F.struct("sale_date", "pause"))
    days = days.select("client_id", "sale_date", F.last(begins, ignorenulls=True).over(order).alias("spell"))
    spells = orders.join(days, ["client_id", "sale_date"]).groupBy("client_id", "spell").agg(
        F.max("sale_date").alias("spell_end"),
        F.countDistinct("order_id").alias("orders"),
        F.sum("revenue").cast("double").alias("revenue"),
    )
    return spells.select(
        "client_id", F.col("spell.sale_date").alias("spell_start"), "spell_end", "orders", "revenue", F.col("spell.pause").alias("pause_days")
    )
