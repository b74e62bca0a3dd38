"""The six raw input tables, read with declared schemas.

Declaring the schema skips inference and keeps types stable: ids, codes and
dates stay text until a job parses them on purpose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mentionkit.storage import join_path

RAW_SCHEMAS = {
    "drug_terms": "atccode string, drug string",
    "pubmed_raw": "id string, title string, date string, journal string, src_file string",
    "trial_raw": "id string, scientific_title string, date string, journal string, src_file string",
    "nomenclature": "product_id bigint, product_type string, product_name string",
    "shop_txn": (
        "order_id bigint, date string, prod_price double, prod_qty double, "
        "client_id bigint, prod_id bigint, src_file string"
    ),
    "price_list": "product_id bigint, unit_price double, src_file string",
}


def table_path(root: str, name: str) -> str:
    return join_path(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` from folder ``root`` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(root, name))


def drug_terms(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "drug_terms")


def pubmed_raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pubmed_raw")


def trial_raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trial_raw")


def nomenclature(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "nomenclature")


def shop_txn(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shop_txn")


def price_list(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "price_list")
