"""Quality splits: every input line lands once, either clean or quarantined with a reason.

The split is computed in one pass and written once, partitioned by status, so
the clean table and the quarantine are two folders of the same write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionkit.functions.dates import publication_date, sale_date, trial_date
from mentionkit.functions.ids import int32_id
from mentionkit.functions.text import strip_space
from mentionkit.operators.broadcast import bounded_broadcast
from mentionkit.plans.documents import CLINICAL_TRIAL, PUBMED
from mentionkit.sources import tables
from mentionkit.storage import join_path, new_run_dir

CLEAN = "clean"
QUARANTINE = "quarantine"


def _first_reason(*checks) -> F.Column:
    """The name of the first failing check, NULL when every check passes."""
    expr = None
    for failed, name in reversed(checks):
        expr = F.when(failed, F.lit(name)) if expr is None else F.when(failed, F.lit(name)).otherwise(expr)
    return expr


def txn_reasons(shop_txn: DataFrame, nomenclature: DataFrame) -> DataFrame:
    """Sales lines with a quarantine ``reason`` (NULL when clean), first applicable in order:
    no_date, no_amount, no_client, no_product, unknown_product, return."""
    known = bounded_broadcast(
        nomenclature.select(F.col("product_id").alias("__known")).distinct()
    )
    lines = shop_txn.join(known, F.col("prod_id") == F.col("__known"), "left")
    reason = _first_reason(
        (sale_date("date").isNull(), "no_date"),
        (F.col("prod_price").isNull() | F.col("prod_qty").isNull(), "no_amount"),
        (F.col("client_id").isNull(), "no_client"),
        (F.col("prod_id").isNull(), "no_product"),
        (F.col("__known").isNull(), "unknown_product"),
        (F.col("prod_qty") < 0, "return"),
    )
    return lines.withColumn("reason", reason).drop("__known")


def document_reasons(pubmed_raw: DataFrame, trial_raw: DataFrame) -> DataFrame:
    """Document lines of both feeds with a quarantine ``reason`` (NULL when clean), first of:
    bad_id, blank_title, bad_date, no_journal."""

    def tagged(raw: DataFrame, source: str, title: str, bad_id, parse) -> DataFrame:
        reason = _first_reason(
            (bad_id, "bad_id"),
            (F.coalesce(strip_space(title) == "", F.lit(True)), "blank_title"),
            (parse("date").isNull(), "bad_date"),
            (F.col("journal").isNull(), "no_journal"),
        )
        return raw.select(
            F.lit(source).alias("source"), "id", F.col(title).alias("title"), "date", "journal", "src_file",
            reason.alias("reason"),
        )

    pubs = tagged(pubmed_raw, PUBMED, "title", int32_id("id").isNull(), publication_date)
    trs = tagged(trial_raw, CLINICAL_TRIAL, "scientific_title", F.col("id").isNull(), trial_date)
    return pubs.unionByName(trs)


def write_split(lines: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write lines under ``path/[partitions/]status=clean|quarantine`` in one pass; return them read back."""
    status = F.when(F.col("reason").isNull(), CLEAN).otherwise(QUARANTINE)
    lines.withColumn("status", status).write.mode("overwrite").partitionBy(*partition_by, "status").parquet(path)
    return lines.sparkSession.read.parquet(path)


def txn_quality_split(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Split sales lines into clean lines and a quarantine; return (order_id, src_file, reason)."""
    out = out_dir or new_run_dir(spark, "txn-quality")
    lines = txn_reasons(tables.shop_txn(spark, root), tables.nomenclature(spark, root))
    written = write_split(lines, join_path(out, "shop_txn"))
    return written.select("order_id", "src_file", "reason")


def publication_quality_split(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Split both document feeds into loadable lines and a quarantine, per source."""
    out = out_dir or new_run_dir(spark, "document-quality")
    lines = document_reasons(tables.pubmed_raw(spark, root), tables.trial_raw(spark, root))
    written = write_split(lines, join_path(out, "documents"), "source")
    return written.select("source", "id", "src_file", "reason")
