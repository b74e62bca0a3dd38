"""Sales jobs that write tables and files: loads, report tables, exports, checks, runs.

Each job takes the folder holding the raw tables and an optional output folder
(a fresh one under the shared storage root by default) and returns its result
read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionkit.functions.dates import sale_date, strict_sale_date
from mentionkit.operators.reconcile import reconcile
from mentionkit.plans.sales import (
    DEFAULT_START,
    amounts_by_day,
    REPORT_CATEGORIES,
    client_category_counts,
    client_category_rows,
    daily_revenue,
)
from mentionkit.sources import tables
from mentionkit.sources.files import read_delimited_fields, replace_dataset, write_delimited
from mentionkit.storage import join_path, new_run_dir

TRANSACTION_COLUMNS = ("date", "order_id", "client_id", "prod_id", "prod_price", "prod_qty")
# Orders whose id is a multiple of this are left out of the stand-in reports used to test the checks.
STAND_IN_ORDER_MODULUS = 50


def _out(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return out_dir or new_run_dir(spark, job)


def malformed_sale_dates(shop_txn: DataFrame) -> DataFrame:
    """Lines whose sale date is present but not a real dd-MM-yyyy date."""
    return shop_txn.where(F.col("date").isNotNull() & sale_date("date").isNull())


def transactions(shop_txn: DataFrame) -> DataFrame:
    """Sales lines in table form and order; evaluating it fails on a malformed date."""
    return shop_txn.select(
        strict_sale_date("date").alias("date"), "order_id", "client_id", "prod_id", "prod_price", "prod_qty"
    )


def load_transactions(shop_txn: DataFrame, path: str) -> DataFrame:
    """Replace the transaction table with ``shop_txn``.

    A malformed date fails the load before the old table is touched: the
    dates are checked first (one column-pruned pass), and the write also
    re-checks every value as it goes.
    """
    bad = malformed_sale_dates(shop_txn).select("date").limit(1).collect()
    if bad:
        raise ValueError(f"malformed sale date: {bad[0]['date']!r}; nothing was loaded")
    return replace_dataset(transactions(shop_txn), path)


def sales_load(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return load_transactions(tables.shop_txn(spark, root), join_path(_out(spark, out_dir, "sales-load"), "transaction"))


def catalog_load(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Replace the catalogue table with the product catalogue, unchanged."""
    path = join_path(_out(spark, out_dir, "catalog-load"), "nomenclature")
    return replace_dataset(tables.nomenclature(spark, root), path)


def daily_revenue_table(spark: SparkSession, root: str, out_dir: str | None = None, start=DEFAULT_START) -> DataFrame:
    """Replace the daily revenue table and return it in date order."""
    path = join_path(_out(spark, out_dir, "daily-revenue"), "affaire")
    report = replace_dataset(daily_revenue(tables.shop_txn(spark, root), start), path)
    return report.coalesce(1).sortWithinPartitions("date")


def client_category_table(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Replace the client interest table and return it ordered by client (NULL last)."""
    path = join_path(_out(spark, out_dir, "client-categories"), "client_interest")
    report = client_category_rows(tables.shop_txn(spark, root), tables.nomenclature(spark, root))
    return replace_dataset(report, path).orderBy(F.col("client_id").asc_nulls_last())


def export_daily_revenue(report: DataFrame, path: str) -> DataFrame:
    """Write ``date;revenue`` lines (ISO date, NULL as \\N) and return them read back as (date, value)."""
    write_delimited(report.select("date", "chiffre_affaires"), path)
    fields = read_delimited_fields(report.sparkSession, path, ["date", "value"])
    return fields.select(F.to_date("date", "yyyy-MM-dd").alias("date"), "value")


def export_client_categories(report: DataFrame, path: str) -> DataFrame:
    """Write ``client;meuble;deco`` lines (NULL as \\N) and return the field texts read back."""
    columns = ["client_id", "ventes_meuble", "ventes_deco"]
    write_delimited(report.select(*columns), path)
    return read_delimited_fields(report.sparkSession, path, columns)


def daily_revenue_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, out_dir, "daily-revenue-export")
    return export_daily_revenue(daily_revenue(tables.shop_txn(spark, root)), join_path(out, "result_1"))


def client_category_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, out_dir, "client-category-export")
    report = client_category_counts(tables.shop_txn(spark, root), tables.nomenclature(spark, root))
    return export_client_categories(report, join_path(out, "result_2"))


def expected_daily_revenue(lines: DataFrame) -> DataFrame:
    """Revenue recomputed per sale date, any year: priced lines summed, 0 when none."""
    days = amounts_by_day(lines).where(F.col("date").isNotNull())
    return days.select("date", F.coalesce(F.col("revenue"), F.lit(0.0)).alias("value"))


def check_daily_revenue(lines: DataFrame, report: DataFrame) -> DataFrame:
    """Every date where the daily revenue report disagrees with the recomputation."""
    return daily_revenue_differences(expected_daily_revenue(lines), report)


def daily_revenue_differences(expected: DataFrame, report: DataFrame) -> DataFrame:
    return reconcile(expected, report.select("date", F.col("chiffre_affaires").alias("value")), ["date"])


def _category_long(report: DataFrame, categories=REPORT_CATEGORIES) -> DataFrame:
    """Unpivot a client category report to (client_id, category, value), summing repeated clients."""
    stacked = report.unpivot(
        "client_id", [name for _, name in categories], "column", "value"
    )
    names = F.create_map(*[x for value, name in categories for x in (F.lit(name), F.lit(value))])
    long = stacked.select("client_id", names[F.col("column")].alias("category"), F.coalesce("value", F.lit(0)).alias("value"))
    return long.groupBy("client_id", "category").agg(F.sum("value").alias("value"))


def check_client_categories(lines: DataFrame, nomenclature: DataFrame, report: DataFrame) -> DataFrame:
    """Every (client, category) where the report disagrees with counts recomputed from the lines."""
    return client_category_differences(_category_long(client_category_rows(lines, nomenclature)), report)


def client_category_differences(expected: DataFrame, report: DataFrame) -> DataFrame:
    return reconcile(expected, _category_long(report), ["client_id", "category"], absent_as_zero=True).select(
        "client_id", "category",
        F.col("expected").cast("bigint").alias("expected"), F.col("actual").cast("bigint").alias("actual"), "status",
    )


def _stand_in_lines(shop_txn: DataFrame) -> DataFrame:
    return shop_txn.where(F.col("order_id") % STAND_IN_ORDER_MODULUS != 0)


def reconcile_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Check a stand-in daily revenue report (built without every 50th order) against all lines."""
    lines = tables.shop_txn(spark, root)
    return check_daily_revenue(lines, daily_revenue(_stand_in_lines(lines)))


def reconcile_client_counts(spark: SparkSession, root: str) -> DataFrame:
    """Check a stand-in client category report (without every 50th order) against all lines."""
    lines, cat = tables.shop_txn(spark, root), tables.nomenclature(spark, root)
    return check_client_categories(lines, cat, client_category_rows(_stand_in_lines(lines), cat))


def sales_reports_run(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The whole sales job: load, build and export both reports, check both.

    Returns one row per check with the number of expected keys compared and the
    number of differences found (every difference is also written out).
    """
    out = _out(spark, out_dir, "sales-reports-run")
    tx = load_transactions(tables.shop_txn(spark, root), join_path(out, "transaction"))
    cat = replace_dataset(tables.nomenclature(spark, root), join_path(out, "nomenclature"))
    revenue = replace_dataset(daily_revenue(tx), join_path(out, "affaire"))
    interest = replace_dataset(client_category_rows(tx, cat), join_path(out, "client_interest"))
    export_daily_revenue(revenue, join_path(out, "result_1"))
    export_client_categories(interest.orderBy(F.col("client_id").asc_nulls_last()), join_path(out, "result_2"))

    # Each recomputation is stored once and serves both the differences and the number of keys.
    days = replace_dataset(expected_daily_revenue(tx), join_path(out, "expected_daily_revenue"))
    counts = replace_dataset(_category_long(client_category_rows(tx, cat)), join_path(out, "expected_client_counts"))
    daily_diff = replace_dataset(daily_revenue_differences(days, revenue), join_path(out, "check_daily_revenue"))
    client_diff = replace_dataset(client_category_differences(counts, interest), join_path(out, "check_client_counts"))
    rows = [
        ("daily_revenue", days.count(), daily_diff.count()),
        ("client_category_counts", counts.where(F.col("value") != 0).count(), client_diff.count()),
    ]
    return spark.createDataFrame(rows, "check string, compared bigint, differences bigint")
