"""Typed views of the two document feeds.

These views never fail: an invalid publication id becomes NULL here, and the
load job (:mod:`mentionkit.plans.ingest`) is where invalid ids stop a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionkit.functions.dates import publication_date, trial_date
from mentionkit.functions.ids import int32_id

PUBMED = "pubmed"
CLINICAL_TRIAL = "clinical_trial"


def publications(pubmed_raw: DataFrame) -> DataFrame:
    """Publication lines with an integer id and a parsed date; ``src_file`` kept."""
    return pubmed_raw.select(
        int32_id("id").alias("id"),
        "title",
        publication_date("date").alias("date"),
        "journal",
        "src_file",
    )


def trials(trial_raw: DataFrame) -> DataFrame:
    """Trial lines with a parsed date; ids stay text as given."""
    return trial_raw.select(
        "id",
        "scientific_title",
        trial_date("date").alias("date"),
        "journal",
        "src_file",
    )


def document_lines(pubmed_raw: DataFrame, trial_raw: DataFrame) -> DataFrame:
    """Both feeds as one table of document lines.

    Columns: source ('pubmed' or 'clinical_trial'), pubmed_id (int, publications
    only), trial_id (string, trials only), title, date, journal, src_file.
    """
    pubs = publications(pubmed_raw).select(
        F.lit(PUBMED).alias("source"),
        F.col("id").alias("pubmed_id"),
        F.lit(None).cast("string").alias("trial_id"),
        "title",
        "date",
        "journal",
        "src_file",
    )
    trs = trials(trial_raw).select(
        F.lit(CLINICAL_TRIAL).alias("source"),
        F.lit(None).cast("int").alias("pubmed_id"),
        F.col("id").alias("trial_id"),
        F.col("scientific_title").alias("title"),
        "date",
        "journal",
        "src_file",
    )
    return pubs.unionByName(trs)
