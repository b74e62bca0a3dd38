"""Erased clients stay erased, and a corrected dictionary gives the tables that a full rebuild would."""

import os

import pytest
from pyspark.sql import functions as F

from mentionkit.plans import corrections, erasure
from mentionkit.sources import tables as t
from mentionkit.sources.files import read_derived
from tests.fixtures import SALES, write_tables


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _files(folder):
    return {os.path.join(root, name): os.path.getmtime(os.path.join(root, name)) for root, _, names in os.walk(folder) for name in names}


def test_erased_clients_are_in_no_version(spark, scratch):
    lines = t.shop_txn(spark, write_tables(spark, scratch + "/t", shop_txn=[*SALES, (7, None, None, 1.0, None, 1, "a=b%20.csv"), (8, None, 1.0, 1.0, 10, 1, "a=b%20.csv")]))
    table = scratch + "/table"
    corrections.deliver_batches(lines, table)
    corrections.deliver_batches(lines.where("src_file = 'txn_2019_01.csv'"), table)
    before = _files(table + "/data/step=0/batch=txn_2019_12.csv")
    request = spark.createDataFrame([(10,), (77,), (None,)], "client_id long")
    assert erasure.erase_clients(request, table) == ["a=b%20.csv", "txn_2019_01.csv", "txn_2019_02.csv"]
    assert _files(table + "/data/step=0/batch=txn_2019_12.csv") == before
    assert erasure.erase_clients(request, table) == []
    expected = _rows(lines.select(F.when(F.col("client_id") != 10, F.col("client_id")), "order_id", "prod_price"))
    for _ in range(2):
        assert corrections.stored_deliveries(spark, table).where("client_id = 10").count() == 0
        assert _rows(corrections.delivered_transactions(spark, table).select("client_id", "order_id", "prod_price")) == expected
        corrections.deliver_batches(lines, table)
