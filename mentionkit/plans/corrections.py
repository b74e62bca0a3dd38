"""Sales batches that are delivered again in corrected form.

Every delivery is written to a folder of its own and logged once it is complete. A batch's rows are
those of its latest logged delivery, so a delivery that fails leaves the old rows in force, and one
that is repeated changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionkit.functions.dates import strict_sale_date
from mentionkit.functions.sales import exact_amount
from mentionkit.plans.incremental import BATCH, TRANSACTION_SCHEMA, BatchLog, batches_of
from mentionkit.sources.files import dataset_exists
from mentionkit.storage import join_path

TRANSACTION_COLUMNS = ("order_id", "client_id", "prod_id", "prod_price", "prod_qty")


def requested_erasures(spark: SparkSession, table_dir: str) -> DataFrame:
    """The client_ids that may not be in the table any more."""
    path = join_path(table_dir, "_erasures")
    if not dataset_exists(spark, path):
        return spark.createDataFrame([], "client_id bigint")
    return spark.read.schema("client_id bigint").parquet(path).distinct()


def without_clients(rows: DataFrame, clients: DataFrame) -> DataFrame:
    """``rows`` with the client_id of the given clients set to NULL."""
    marked = rows.join(clients.withColumn("erased", F.lit(True)), "client_id", "left")
    kept = F.when(F.col("erased").isNull(), F.col("client_id"))
    return marked.withColumn("client_id", kept).select(*rows.columns)


def deliver_batches(lines: DataFrame, table_dir: str) -> int:
    """Store the batches (``src_file``) of ``lines``, in place of earlier deliveries of the same batches.

    Clients whose erasure was requested (see :mod:`mentionkit.plans.erasure`) lose their id on the way in.
    A malformed sale date or a line without ``src_file`` fails the delivery. Returns the number of the delivery.
    """
    names = batches_of(lines)
    log = BatchLog(lines.sparkSession, join_path(table_dir, "_deliveries"))
    step = log.next_step()
    path = join_path(table_dir, "data", f"step={step}")
    rows = lines.select(strict_sale_date("date").alias("date"), *TRANSACTION_COLUMNS, F.col("src_file").alias(BATCH))
    rows = without_clients(rows, requested_erasures(lines.sparkSession, table_dir))
    rows.write.mode("overwrite").partitionBy(BATCH).parquet(path)
    if names:
        log.record(sorted(names), step)
    return step


def stored_deliveries(spark: SparkSession, table_dir: str) -> DataFrame:
    """The rows of all deliveries, replaced and unfinished ones included, with ``batch`` and ``step``."""
    return spark.read.schema(f"{TRANSACTION_SCHEMA}, step long, {BATCH} string").parquet(join_path(table_dir, "data"))


def delivered_batches(spark: SparkSession, table_dir: str, until: int | None = None) -> DataFrame:
    """The latest delivery of every batch, or the latest one up to delivery ``until``, with ``batch`` and ``step``."""
    log = BatchLog(spark, join_path(table_dir, "_deliveries")).committed()
    log = log if until is None else log.where(F.col("step") <= until)
    latest = log.groupBy(BATCH).agg(F.max("step").alias("step"))
    return stored_deliveries(spark, table_dir).join(F.broadcast(latest), [BATCH, "step"], "left_semi")


def delivered_transactions(spark: SparkSession, table_dir: str, until: int | None = None) -> DataFrame:
    """The transaction table made of :func:`delivered_batches`."""
    return delivered_batches(spark, table_dir, until).select("date", *TRANSACTION_COLUMNS)


def correct_sales_batches(lines: DataFrame, corrected: DataFrame, table_dir: str) -> DataFrame:
    """Load ``lines``, replace the batches of ``corrected``, and list the sale dates whose line count changes.

    Per date (NULL is one of them): lines and revenue before and after. Lines without price or quantity
    add no revenue. The corrected table stays in ``table_dir``.
    """
    spark = lines.sparkSession
    first = deliver_batches(lines, table_dir)
    deliver_batches(corrected, table_dir)
    before = _by_date(delivered_transactions(spark, table_dir, first), "before", "after")
    after = _by_date(delivered_transactions(spark, table_dir), "after", "before")
    sums = [F.sum(name).alias(name) for name in ("lines_before", "lines_after")]
    money = [F.sum(name).cast("double").alias(name) for name in ("revenue_before", "revenue_after")]
    return before.unionByName(after).groupBy("date").agg(*sums, *money).where("lines_before <> lines_after")


def _by_date(table: DataFrame, side: str, other: str) -> DataFrame:
    sums = table.groupBy("date").agg(F.count(F.lit(1)).alias(f"lines_{side}"), F.sum(exact_amount()).alias(f"revenue_{side}"))
    nothing = F.lit(None).cast(sums.schema[f"revenue_{side}"].dataType)
    return sums.withColumns({f"lines_{other}": F.lit(0).cast("long"), f"revenue_{other}": nothing})
