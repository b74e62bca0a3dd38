"""A SQL surface over the raw tables: typed temp views and the two reports written in SQL.

``register_views`` registers ``drug``, ``pubmed``, ``clinical_trial``,
``transaction`` and ``nomenclature`` as session temp views with parsed ids and
dates, so analysts can write Spark SQL against clean types. The SQL reports
below bind the same typed tables to their SQL text as query parameters instead,
so concurrent runs over different folders never share a session-wide name.
Catalyst plans SQL text and DataFrame calls the same way; the SQL reports
return exactly the rows of their DataFrame counterparts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mentionkit.plans.documents import publications, trials
from mentionkit.plans.sales import sales_lines
from mentionkit.sources import tables

DAILY_REVENUE_SQL = """
WITH daily AS (
    SELECT date, sum(prod_price * prod_qty) AS chiffre_affaires
    FROM {transaction}
    WHERE date BETWEEN DATE {start} AND date_sub(add_months(DATE {start}, 12), 1)
    GROUP BY date
),
calendar AS (
    SELECT explode(sequence(DATE {start}, date_sub(add_months(DATE {start}, 12), 1), INTERVAL 1 DAY)) AS date
)
SELECT calendar.date, daily.chiffre_affaires
FROM calendar LEFT JOIN daily ON daily.date = calendar.date
ORDER BY calendar.date
"""

CLIENT_CATEGORY_SQL = """
SELECT t.client_id,
       sum(CASE WHEN n.product_type = 'MEUBLE' AND t.order_id IS NOT NULL THEN 1 END) AS ventes_meuble,
       sum(CASE WHEN n.product_type = 'DECO' AND t.order_id IS NOT NULL THEN 1 END) AS ventes_deco
FROM {transaction} t
JOIN {nomenclature} n ON t.prod_id = n.product_id
WHERE n.product_type IN ('MEUBLE', 'DECO')
GROUP BY t.client_id
ORDER BY t.client_id NULLS LAST
"""


def typed_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The five raw tables with parsed ids and dates, by their SQL names."""
    lines = sales_lines(tables.shop_txn(spark, root))
    return {
        "drug": tables.drug_terms(spark, root),
        "pubmed": publications(tables.pubmed_raw(spark, root)).drop("src_file"),
        "clinical_trial": trials(tables.trial_raw(spark, root)).drop("src_file"),
        "transaction": lines.select(
            lines["sale_date"].alias("date"), "order_id", "client_id", "prod_id", "prod_price", "prod_qty"
        ),
        "nomenclature": tables.nomenclature(spark, root),
    }


def register_views(spark: SparkSession, root: str) -> None:
    """Register the typed tables as session temp views for interactive SQL."""
    for name, df in typed_tables(spark, root).items():
        df.createOrReplaceTempView(name)


def daily_revenue_sql(spark: SparkSession, root: str, start: str = "2019-01-01") -> DataFrame:
    """The daily revenue report written in SQL over the typed tables."""
    views = typed_tables(spark, root)
    return spark.sql(DAILY_REVENUE_SQL, transaction=views["transaction"], start=start)


def client_category_counts_sql(spark: SparkSession, root: str) -> DataFrame:
    """The client category report written in SQL over the typed tables."""
    views = typed_tables(spark, root)
    return spark.sql(CLIENT_CATEGORY_SQL, transaction=views["transaction"], nomenclature=views["nomenclature"])
