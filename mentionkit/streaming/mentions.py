"""Publication mention edges appended as publication batch files stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mentionkit.plans.mentions import publication_edges
from mentionkit.storage import join_path
from mentionkit.streaming.common import read_batch_stream, run_to_completion


def stream_publication_edges(
    spark: SparkSession, landing: str, drug_terms: DataFrame, out_dir: str, max_files_per_trigger: int = 8
) -> DataFrame:
    """Match each streamed publication line against the static dictionary and append the edges.

    The dictionary side is broadcast (the containment join checks its size), so
    each micro-batch is a stream-static join with no shuffle. The Parquet file
    sink commits each micro-batch exactly once through its metadata log, so a
    restart neither loses nor repeats edges; readers of the edge folder see only
    committed files.
    """
    edges_path = join_path(out_dir, "drug_pubmed")
    edges = publication_edges(drug_terms, read_batch_stream(spark, landing, "pubmed_raw", max_files_per_trigger))
    writer = (
        edges.writeStream.format("parquet")
        .outputMode("append")
        .option("path", edges_path)
        .option("checkpointLocation", join_path(out_dir, "_checkpoint"))
    )
    run_to_completion(writer)
    return spark.read.parquet(edges_path)
