"""As-of prices, buying spells, subtotals and best sellers on rows made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from mentionkit.operators.asof import latest_state
from mentionkit.plans import best_sellers, prices, sales_analytics
from mentionkit.sources.tables import RAW_SCHEMAS


def _lines(spark, rows):
    """(order, date, price, quantity, client, product) lines."""
    return spark.createDataFrame([(*row, "txn.csv") for row in rows], RAW_SCHEMAS["shop_txn"])


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_price_changes_skip_files_without_a_price(spark):
    listed = [
        (1, 5.0, "prices_2019_01.csv"), (1, None, "prices_2019_02.csv"), (1, float("nan"), "prices_2019_03.csv"),
        (1, 4.0, "prices_2019_04.csv"), (1, 6.5, "prices_2019_04.csv"), (1, 5.0, "prices_2019_05.csv"), (1, 5.0, "prices_2019_06.csv"),
        (2, None, "prices_2019_01.csv"), (2, 1.0, "prices_2019_02.csv"),
    ]
    table = spark.createDataFrame(listed * 2, RAW_SCHEMAS["price_list"])
    assert _rows(prices.catalogue_price_changes(table)) == [
        (1, "prices_2019_04.csv", "prices_2019_01.csv", 5.0, 6.5),
        (1, "prices_2019_05.csv", "prices_2019_04.csv", 6.5, 5.0),
    ]


def test_sales_meet_the_list_price_in_force(spark):
    listed = [(1, 10.25, "prices_2019_02.csv"), (1, 20.0, "prices_2019_04.csv"), (1, 9.0, "prices_2019_02.csv")]
    sold = [
        (1, "31-01-2019", 1.0, 1.0, 1, 1), (2, "01-02-2019", 8.0, 3.0, 1, 1), (3, "09-03-2019", 8.0, 2.0, 1, 1),
        (3, "09-03-2019", 8.0, -1.0, 1, 1), (4, "01-04-2019", 8.0, 1.0, 1, 1), (5, "01-04-2019", 8.0, 1.0, 1, None), (6, "01-04-2019", None, 1.0, 1, 1),
    ]
    got = prices.revenue_at_list_price(_lines(spark, sold), spark.createDataFrame(listed, RAW_SCHEMAS["price_list"]))
    assert _rows(got) == [
        (dt.date(2019, 1, 1), 0, None, None, 1),
        (dt.date(2019, 2, 1), 1, 24.0, 30.75, 0),
        (dt.date(2019, 3, 1), 2, 8.0, 10.25, 0),
        (dt.date(2019, 4, 1), 1, 8.0, 20.0, 1),
    ]


def test_a_fact_takes_the_latest_state_of_its_key(spark):
    facts = spark.createDataFrame([("a", 1, "x"), ("a", 5, "y"), ("a", 5, "y"), ("b", 5, "z"), (None, 5, "n")], "k string, t int, what string")
    states = spark.createDataFrame([("a", 2, 20), ("a", 5, 50), ("a", 6, 60), (None, 1, 9)], "k string, t int, v int")
    assert _rows(latest_state(facts, states, ["k"], "t", "v")) == sorted(
        [("a", 1, "x", None), ("a", 5, "y", 50), ("a", 5, "y", 50), ("b", 5, "z", None), (None, 5, "n", None)], key=repr
    )


def test_a_spell_ends_after_thirty_days(spark):
    sold = [
        (1, "01-01-2019", 2.0, 1.0, 7, 1), (1, "31-01-2019", 2.5, 2.0, 7, 1), (2, "31-01-2019", None, 2.0, 7, 1),
        (3, "03-03-2019", None, 1.0, 7, 1), (9, "03-03-2019", 1.0, 1.0, None, 1), (9, None, 1.0, 1.0, 7, 1),
    ]
    assert _rows(sales_analytics.client_buying_spells(_lines(spark, sold))) == [
        (7, dt.date(2019, 1, 1), dt.date(2019, 1, 31), 2, 7.0, None),
        (7, dt.date(2019, 3, 3), dt.date(2019, 3, 3), 1, None, 31),
    ]


def test_subtotals_tell_missing_types_apart(spark):
    sold = [(1, "01-01-2019", 2.0, 1.0, 7, 1), (1, "02-01-2019", 3.0, 1.0, 7, 5), (1, "02-02-2019", 4.0, 1.0, 8, 1)]
    catalogue = spark.createDataFrame([(1, "DECO", "vase")], RAW_SCHEMAS["nomenclature"])
    january, february = dt.date(2019, 1, 1), dt.date(2019, 2, 1)
    assert _rows(sales_analytics.revenue_subtotals(_lines(spark, sold), catalogue)) == sorted(
        [
            ("month_type", january, "DECO", 2.0, 1, 1), ("month_type", january, None, 3.0, 1, 1), ("month_type", february, "DECO", 4.0, 1, 1),
            ("month", january, None, 5.0, 2, 1), ("month", february, None, 4.0, 1, 1),
            ("type", None, "DECO", 6.0, 2, 2), ("type", None, None, 3.0, 1, 1), ("total", None, None, 9.0, 3, 2),
        ],
        key=repr,
    )
    assert _rows(sales_analytics.revenue_subtotals(_lines(spark, []), catalogue)) == []


def test_subtotals_count_clients_without_gathering_them_per_level(spark):
    sold = [
        (1, "01-01-2019", 1.0, 1.0, 7, 1), (2, "02-01-2019", 1.0, 1.0, 7, 2), (3, "02-02-2019", 1.0, 1.0, 7, 1),
        (4, "02-02-2019", 1.0, 1.0, None, 1), (5, "03-02-2019", 1.0, 1.0, 8, 2),
    ]
    catalogue = spark.createDataFrame([(1, "DECO", "vase"), (2, "MEUBLE", "sofa")], RAW_SCHEMAS["nomenclature"])
    totals = sales_analytics.revenue_subtotals(_lines(spark, sold), catalogue)
    january, february = dt.date(2019, 1, 1), dt.date(2019, 2, 1)
    assert _rows(totals.where("level <> 'month_type'").select("level", "month", "product_type", "clients")) == sorted(
        [("month", january, None, 1), ("month", february, None, 2), ("type", None, "DECO", 1), ("type", None, "MEUBLE", 2), ("total", None, None, 2)],
        key=repr,
    )
    assert "distinct" not in totals._jdf.queryExecution().optimizedPlan().toString()


def test_yearly_best_sellers_stay_within_the_error(spark):
    # 30 products of falling frequency beside 3,000 that sell alike, over three months of different taste.
    rows = spark.range(60_000).selectExpr(
        "if(id % 2 = 0, 3000 + id % 3000, int(pow(id % 997 / 997D, 3) * 30) * 3 + id % 3) as prod_id", "concat('01-0', 1 + id % 3, '-2019') as date"
    )
    summaries = best_sellers.monthly_summaries(rows, share=0.002, most=4).withColumn("year", F.lit("2019"))
    assert summaries.count() < 3 * 500
    truth = {row["prod_id"]: row["count"] for row in rows.groupBy("prod_id").count().collect()}
    best = best_sellers.best_of(summaries, "year", 4).collect()
    assert [row["rank"] for row in sorted(best)] == [1, 2, 3, 4]
    assert all(0 <= truth[row["prod_id"]] - row["lines"] <= 0.002 * 60_000 for row in best)
    left_out = max(count for product, count in truth.items() if product not in {row["prod_id"] for row in best})
    assert left_out - min(truth[row["prod_id"]] for row in best) <= 0.004 * 60_000


def test_equal_clients_rank_by_id_whatever_the_order_of_their_lines(spark):
    # 0.1 + 0.2 + 0.3 differs from 0.3 + 0.2 + 0.1 in doubles.
    prices_up = [0.1, 0.2, 0.3, 17.95, 0.7]
    sold = [(i, "01-01-2019", price, 1.0, client, 1) for client, order in ((5, 1), (3, -1), (4, 1)) for i, price in enumerate(prices_up[::order])]
    lines = _lines(spark, sold).coalesce(1)
    assert _rows(sales_analytics.top_clients_by_revenue(lines)) == [(1, 3, 19.25), (2, 4, 19.25), (3, 5, 19.25)]
    assert _rows(sales_analytics.client_share_monthly(lines)) == [(dt.date(2019, 1, 1), 3, 19.25, 57.75, 19.25 / 57.75)]
