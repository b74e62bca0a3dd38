"""Re-registered trials paired with their originals as batch files stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionkit.functions.dates import file_month
from mentionkit.storage import join_path
from mentionkit.streaming.common import read_batch_stream, run_to_completion

PAIRS = "original_id string, original_file string, copy_file string"


def stream_trial_reregistrations(
    spark: SparkSession, landing: str, out_dir: str, months_apart: int = 3, max_files_per_trigger: int = 8
) -> DataFrame:
    """Pairs of a trial and its copy, whose id is the trial's followed by ``x``, from files at most ``months_apart`` months apart.

    Either may arrive first; a pair is appended once both are there. Batch files must arrive in the order of the
    months in their names. Streams measure time in fixed units, so one day of event time stands for one month: the
    watermark then lets go of lines that no later file can match, and state covers recent months only. The sink commits
    each micro-batch once, so a restart neither loses nor repeats pairs.
    """
    month = file_month("src_file")
    days = (F.year(month) * 12 + F.month(month)) * 86400
    lines = read_batch_stream(spark, landing, "trial_raw", max_files_per_trigger)
    lines = lines.select("id", "src_file", F.timestamp_seconds(days).alias("time")).where("id is not null")
    # Another file of the newest month may still come, hence a day of delay. Lines without a time are dropped behind the
    # watermark, which they don't move. Before it, Spark would work out every month once more to filter the scan.
    lines = lines.withWatermark("time", "1 day").where("time is not null").dropDuplicates(["id", "src_file", "time"])
    originals = lines.select(F.col("id").alias("original_id"), F.col("src_file").alias("original_file"), F.col("time").alias("original_time"))
    copies = lines.where(F.endswith("id", F.lit("x"))).select(
        F.col("id").alias("copy_id"), F.col("src_file").alias("copy_file"), F.col("time").alias("copy_time")
    )
    near = F.expr(
        f"copy_time >= original_time - interval {months_apart} days and copy_time <= original_time + interval {months_apart} days"
    )
    pairs = originals.join(copies, (F.concat("original_id", F.lit("x")) == F.col("copy_id")) & near)
    path = join_path(out_dir, "pairs")
    writer = (
        pairs.select("original_id", "original_file", "copy_file")
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", join_path(out_dir, "_checkpoint"))
    )
    run_to_completion(writer)
    return spark.read.schema(PAIRS).parquet(path)
