import datetime as dt

import pytest

from mentionkit import reports
from mentionkit.plans import sales_jobs
from mentionkit.plans.sales import client_category_counts, daily_revenue
from mentionkit.sources import tables as t
from tests.fixtures import write_tables


@pytest.fixture()
def tables(spark, scratch):
    return write_tables(spark, scratch + "/tables")


def test_daily_revenue_year(spark, tables):
    rows = reports.daily_revenue(spark, tables).collect()
    assert len(rows) == 365
    assert [r.date for r in rows] == sorted(r.date for r in rows)
    values = {r.date: r.chiffre_affaires for r in rows}
    assert values[dt.date(2019, 1, 1)] == 250.0
    assert values[dt.date(2019, 2, 13)] == 110.0
    assert values[dt.date(2019, 12, 31)] == 20.0
    assert sum(v is None for v in values.values()) == 362


def test_leap_year_has_366_days(spark, tables):
    rows = daily_revenue(t.shop_txn(spark, tables), "2020-01-01").collect()
    assert len(rows) == 366 and rows[0].chiffre_affaires == 999.0


def test_client_category_counts(spark, tables):
    rows = [tuple(r) for r in reports.client_category_counts(spark, tables).collect()]
    assert rows == [(10, 2, 1), (20, None, 2)]


def test_null_client_sorted_last_and_zero_is_null(spark, scratch):
    # Made-up lines: a NULL client, and a MEUBLE line with a NULL order id.
    folder = write_tables(spark, scratch + "/t", shop_txn=[
        (None, "01-01-2019", 1.0, 1.0, 5, 1, "txn_2019_01.csv"),
        (7, "01-01-2019", 1.0, 1.0, None, 2, "txn_2019_01.csv"),
        (8, "01-01-2019", 1.0, 1.0, 3, 2, "txn_2019_01.csv"),
    ])
    rows = [tuple(r) for r in client_category_counts(t.shop_txn(spark, folder), t.nomenclature(spark, folder)).collect()]
    assert rows == [(3, None, 1), (5, None, None), (None, None, 1)]


def test_exports_round_trip(spark, tables, scratch):
    daily = sales_jobs.daily_revenue_export(spark, tables, scratch + "/d").collect()
    assert len(daily) == 365
    vals = {r.date: r.value for r in daily}
    assert float(vals[dt.date(2019, 1, 1)]) == 250.0
    assert vals[dt.date(2019, 1, 2)] == "\\N"
    cats = sorted(tuple(r) for r in sales_jobs.client_category_export(spark, tables, scratch + "/c").collect())
    assert cats == [("10", "2", "1"), ("20", "\\N", "2")]


def test_reconcile_finds_exactly_the_injected_faults(spark, tables):
    lines = t.shop_txn(spark, tables)
    report = daily_revenue(lines)
    # One changed, one removed and one added non-zero day.
    faulty = (
        report.where("date != DATE'2019-12-31'")
        .selectExpr("date", "CASE WHEN date = DATE'2019-01-01' THEN 1.0 ELSE chiffre_affaires END AS chiffre_affaires")
        .unionByName(spark.sql("SELECT DATE'2018-06-01' AS date, 5.0 AS chiffre_affaires"))
    )
    diffs = {(r.date.isoformat(), r.status) for r in sales_jobs.check_daily_revenue(lines, faulty).collect()}
    assert diffs == {
        ("2019-01-01", "changed"), ("2019-12-31", "missing"), ("2018-06-01", "extra"), ("2020-01-01", "missing"),
    }


def test_reconcile_client_counts(spark, tables):
    lines, cat = t.shop_txn(spark, tables), t.nomenclature(spark, tables)
    report = client_category_counts(lines, cat)
    assert sales_jobs.check_client_categories(lines, cat, report).count() == 0
    faulty = report.where("client_id != 20").unionByName(spark.sql("SELECT 99L AS client_id, 3L AS ventes_meuble, NULL AS ventes_deco"))
    diffs = {(r.client_id, r.category, r.expected, r.actual, r.status) for r in sales_jobs.check_client_categories(lines, cat, faulty).collect()}
    assert diffs == {(20, "DECO", 2, 0, "missing"), (99, "MEUBLE", 0, 3, "extra")}


def test_sales_reports_run(spark, tables, scratch):
    rows = {r.check: (r.compared, r.differences) for r in sales_jobs.sales_reports_run(spark, tables, scratch + "/run").collect()}
    # The 2020 sale falls outside the report year, so it is flagged missing.
    assert rows == {"daily_revenue": (4, 1), "client_category_counts": (3, 0)}


def test_sales_load_fails_on_malformed_date(spark, scratch):
    folder = write_tables(spark, scratch + "/t", shop_txn=[(1, "32-01-2019", 1.0, 1.0, 1, 1, "txn_2019_01.csv")])
    with pytest.raises(ValueError, match="malformed sale date"):
        sales_jobs.sales_load(spark, folder, scratch + "/out")


def test_cent_prices_agree_however_lines_are_partitioned(spark, scratch):
    rows = [(i, f"{i % 28 + 1:02d}-03-2019", 0.01 * (i % 977), 3.0, 1, 1, "txn_2019_03.csv") for i in range(4000)]
    lines = t.shop_txn(spark, write_tables(spark, scratch + "/t", shop_txn=rows))
    report = daily_revenue(lines.repartition(7))
    assert sales_jobs.check_daily_revenue(lines.repartition(3, "prod_price"), report).count() == 0
