"""Daily revenue kept up to date as sales batch files stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionkit.functions.sales import total_amount
from mentionkit.plans.sales import sales_lines
from mentionkit.storage import join_path
from mentionkit.streaming.common import KeyedResultTable, read_batch_stream, run_to_completion

RESULT_SCHEMA = "date date, revenue double, lines bigint"


def _daily(lines: DataFrame) -> DataFrame:
    dated = sales_lines(lines).where(F.col("sale_date").isNotNull())
    return dated.groupBy(F.col("sale_date").alias("date")).agg(
        total_amount().alias("revenue"), F.count(F.lit(1)).alias("lines")
    )


def stream_daily_revenue(
    spark: SparkSession, landing: str, out_dir: str, max_files_per_trigger: int = 8
) -> DataFrame:
    """Revenue and line count per sale date over all batch files, late lines included.

    The running sums live in the stream's state store (under the checkpoint);
    each micro-batch emits the days it changed and they replace their rows in
    the result table. Nothing is dropped for lateness, so the final table does
    not depend on how files were grouped into micro-batches.
    """
    result = KeyedResultTable(spark, join_path(out_dir, "daily_revenue"), ["date"], RESULT_SCHEMA)
    updates = _daily(read_batch_stream(spark, landing, "shop_txn", max_files_per_trigger))
    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", join_path(out_dir, "_checkpoint"))
        .foreachBatch(lambda batch, batch_id: result.upsert(batch, batch_id))
    )
    run_to_completion(writer)
    return result.read()


def stream_daily_revenue_watermarked(
    spark: SparkSession, landing: str, out_dir: str, delay: str = "31 days", max_files_per_trigger: int = 8
) -> DataFrame:
    """Daily revenue over the sales stream, dropping lines too far behind the newest sale date seen.

    The watermark trails the largest sale date seen so far by ``delay``; a line
    whose day ended before the watermark is dropped, and the state of days
    behind it is released, so state stays bounded on an endless stream. As in
    any Spark stateful query, a micro-batch judges lateness against the
    watermark reached by the micro-batch before it. Output: date, revenue, lines.
    """
    result = KeyedResultTable(spark, join_path(out_dir, "daily_revenue"), ["date"], RESULT_SCHEMA)
    lines = sales_lines(read_batch_stream(spark, landing, "shop_txn", max_files_per_trigger)).where(
        F.col("sale_date").isNotNull()
    )
    timed = lines.withColumn("event_time", F.col("sale_date").cast("timestamp")).withWatermark("event_time", delay)
    daily = timed.groupBy("event_time").agg(
        total_amount().alias("revenue"), F.count(F.lit(1)).alias("lines")
    )
    updates = daily.select(F.to_date("event_time").alias("date"), "revenue", "lines")
    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", join_path(out_dir, "_checkpoint"))
        .foreachBatch(lambda batch, batch_id: result.upsert(batch, batch_id))
    )
    run_to_completion(writer)
    return result.read()
