import math
import os

import pytest
from pyspark.sql import functions as F

from mentionkit import reports
from mentionkit.plans.sales import sales_lines
from mentionkit.sources import tables as t


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_distinct_client_sketch_accuracy(spark, folder):
    approx = {r.date: r.clients for r in reports.approx_distinct_clients_daily(spark, folder).collect()}
    exact = {r.date: r.clients for r in reports.daily_active_clients(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        if n < 20:
            assert approx[day] == n
        else:
            assert abs(approx[day] - n) <= 0.05 * n


def test_amount_quantiles_within_rank_tolerance(spark, folder):
    lines = sales_lines(t.shop_txn(spark, folder)).where(
        F.col("amount").isNotNull() & F.col("sale_date").isNotNull()
    )
    by_month = {}
    for r in lines.select(F.trunc("sale_date", "month").alias("m"), "amount").collect():
        by_month.setdefault(r.m, []).append(r.amount)
    got = {r.month: r for r in reports.approx_line_amount_quantiles(spark, folder).collect()}
    assert got.keys() == by_month.keys()
    for month, values in by_month.items():
        values.sort()
        n = len(values)
        for q, field in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[month][field]
            assert v in values
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(r - target) for r in ranks) <= 0.01 * n


def test_segments_cover_every_client_once(spark, folder):
    seg = reports.client_segments(spark, folder)
    rows = seg.collect()
    ids = [r.client_id for r in rows]
    assert len(ids) == len(set(ids)) == t.shop_txn(spark, folder).where("client_id IS NOT NULL").select("client_id").distinct().count()
    assert {r.segment for r in rows} <= {"champion", "big_spender", "frequent", "regular", "occasional"}
    champions = [r for r in rows if r.segment == "champion"]
    assert champions and all(r.spend_tier == "high" and r.frequency_tier == "high" for r in champions)


def test_forecast_follows_last_sale_date(spark, folder):
    last = sales_lines(t.shop_txn(spark, folder)).agg(F.max("sale_date")).first()[0]
    rows = sorted(reports.daily_revenue_forecast(spark, folder).collect(), key=lambda r: r.date)
    assert len(rows) == 28
    assert rows[0].date > last and all(r.forecast >= 0 for r in rows)
    assert all((b.date - a.date).days == 1 for a, b in zip(rows, rows[1:]))
