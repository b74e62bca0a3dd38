"""From raw documents to training shards.

Every stage takes (spark, docs, tables_folder) and returns a DataFrame, which is written as Parquet
and read again as the next stage's ``docs``. All stages but the last keep the columns of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mentionkit.llm.benchmark_overlap import without_benchmark_texts
from mentionkit.llm.jobs import read
from mentionkit.llm.languages import learn_languages, with_known_language
from mentionkit.llm.mixing import mixed
from mentionkit.llm.sharding import balanced_shards
from mentionkit.llm.simhash import first_of_each_group
from mentionkit.llm.tables import stored


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those in no language that the corpus is labelled with."""
    return with_known_language(docs, learn_languages(docs))


def near_duplicates_removed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return first_of_each_group(docs)


def benchmark_texts_removed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain ten or more words in a row of a benchmark item."""
    return without_benchmark_texts(docs, read(spark, folder, "benchmark"))


def languages_mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of smaller languages until the languages' tokens meet their target weights."""
    return mixed(docs, docs)


def sharded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Assign every row, repeated ones included, to its place in one of 40 even shards."""
    return balanced_shards(docs)


STAGES = [
    ("language", known_languages),
    ("near_duplicates", near_duplicates_removed),
    ("benchmark", benchmark_texts_removed),
    ("mixing", languages_mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; the result is the place of every training row."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
