"""Training-data jobs over a folder of tables: each takes (spark, tables_folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionkit.llm.benchmark_overlap import overlap_report
from mentionkit.llm.importance import importance_sample
from mentionkit.llm.languages import identify_languages, learn_languages
from mentionkit.llm.mixing import mixing_rates
from mentionkit.llm.personal_data import personal_data_report
from mentionkit.llm.quality import quality_scores
from mentionkit.llm.sharding import balanced_shards
from mentionkit.llm.simhash import near_duplicate_groups
from mentionkit.llm.token_counts import count_tokens
from mentionkit.llm.warc import read_archives, write_archives
from mentionkit.storage import join_path, new_run_dir


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(join_path(folder, f"{table}.parquet"))


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part that no model learns from, by a checksum of its doc_id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose SimHash fingerprints over three-word shingles differ in three bits or fewer."""
    return near_duplicate_groups(read(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality; a third of the labels is held out to measure the scores."""
    labels = read(spark, folder, "labels").where(~held_out(3, 1))
    scores = quality_scores(read(spark, folder, "documents"), labels)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", held_out(3, 1).alias("held_out"), "score", predicted)


def language_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use each document so that smaller languages gain weight in training."""
    docs = read(spark, folder, "documents")
    return mixing_rates(docs, docs)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much benchmark text every document contains."""
    return overlap_report(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def token_counts(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Count every document's tokens; the vocabulary defaults to the 50k one in the folder TOKENIZER_DIR."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read(spark, folder, "documents"), path)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """List the personal data in every document."""
    return personal_data_report(read(spark, folder, "documents"))


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into 40 shards of equal row counts that keep equal texts together."""
    return balanced_shards(read(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify every document's language; a quarter of the documents is held out to measure the result."""
    docs = read(spark, folder, "documents")
    found = identify_languages(docs, learn_languages(docs.where(~held_out(4, 2))))
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")


def training_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw the tenth of the documents whose words resemble the benchmark's."""
    return importance_sample(read(spark, folder, "documents"), read(spark, folder, "benchmark"), longest=1)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages into web archives and list the records read back from them."""
    archives = write_archives(read(spark, folder, "pages"), new_run_dir(spark, "archives"))
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
