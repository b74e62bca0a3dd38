"""Reports over the mention edges: counts, time series, rankings, co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentionkit.functions.arrays import pairs
from mentionkit.functions.dates import month_start
from mentionkit.functions.text import strip_space
from mentionkit.plans.documents import CLINICAL_TRIAL, PUBMED, document_lines
from mentionkit.plans.mentions import all_mentions, mentions



def drug_mention_counts(drug_terms: DataFrame, pubmed_raw: DataFrame, trial_raw: DataFrame) -> DataFrame:
    """Per mentioned code: distinct publications, trials and journals, and edge rows."""
    m = all_mentions(drug_terms, pubmed_raw, trial_raw)
    return m.groupBy("drug_atccode").agg(
        F.countDistinct(F.when(F.col("source") == PUBMED, F.col("pubmed_id"))).alias("publications"),
        F.countDistinct(F.when(F.col("source") == CLINICAL_TRIAL, F.col("trial_id"))).alias("trials"),
        F.countDistinct("journal").alias("journals"),
        F.count(F.lit(1)).alias("edges"),
    )


def drug_monthly_mentions(drug_terms: DataFrame, pubmed_raw: DataFrame, trial_raw: DataFrame) -> DataFrame:
    """Edges per (code, month, source); undated edges left out."""
    m = all_mentions(drug_terms, pubmed_raw, trial_raw).where(F.col("date").isNotNull())
    return m.groupBy("drug_atccode", month_start("date").alias("month"), "source").agg(
        F.count(F.lit(1)).alias("edges")
    )


def drug_first_mention(drug_terms: DataFrame, pubmed_raw: DataFrame, trial_raw: DataFrame) -> DataFrame:
    """Earliest mention date per code in publications, in trials and overall."""
    m = all_mentions(drug_terms, pubmed_raw, trial_raw)
    firsts = m.groupBy("drug_atccode").agg(
        F.min(F.when(F.col("source") == PUBMED, F.col("date"))).alias("first_pubmed"),
        F.min(F.when(F.col("source") == CLINICAL_TRIAL, F.col("date"))).alias("first_trial"),
    )
    return firsts.withColumn("first_any", F.least("first_pubmed", "first_trial"))


def journal_top_drugs(
    drug_terms: DataFrame, pubmed_raw: DataFrame, trial_raw: DataFrame, top: int = 5
) -> DataFrame:
    """For each journal, the ``top`` codes with most edges (ties by code), ranked without gaps.

    Edges are counted per (journal, code) first, so each journal's ranking window
    holds at most one row per dictionary code.
    """
    m = all_mentions(drug_terms, pubmed_raw, trial_raw).where(F.col("journal").isNotNull())
    counts = m.groupBy("journal", "drug_atccode").agg(F.count(F.lit(1)).alias("edges"))
    order = Window.partitionBy("journal").orderBy(F.desc("edges"), F.asc("drug_atccode"))
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("journal", "rank", "drug_atccode", "edges")


def _numbered_documents(pubmed_raw: DataFrame, trial_raw: DataFrame) -> DataFrame:
    """Document lines with a line id; repeated lines stay separate documents.

    The id is only ever compared within one branch of a plan (never joined
    against a second computation of itself), so it needs to be unique, not
    reproducible.
    """
    return document_lines(pubmed_raw, trial_raw).withColumn("line_id", F.monotonically_increasing_id())


def drug_cooccurrence(drug_terms: DataFrame, pubmed_raw: DataFrame, trial_raw: DataFrame) -> DataFrame:
    """Pairs of codes mentioned in the same document line, with the number of such lines.

    Codes are gathered per line (at most one entry per dictionary code) and
    paired within that small sorted array, so the matching runs once and no
    join is needed.
    """
    docs = _numbered_documents(pubmed_raw, trial_raw).select("line_id", "title")
    per_line = mentions(drug_terms, docs).groupBy("line_id").agg(
        F.array_sort(F.collect_set("drug_atccode")).alias("codes")
    )
    found = per_line.where(F.size("codes") >= 2).select(F.explode(pairs(F.col("codes"), "code_a", "code_b")).alias("pair"))
    return found.groupBy("pair.code_a", "pair.code_b").agg(F.count(F.lit(1)).alias("documents"))


def unmentioned_drugs(drug_terms: DataFrame, pubmed_raw: DataFrame, trial_raw: DataFrame) -> DataFrame:
    """Dictionary codes none of whose rows matches any title, with their distinct names."""
    mentioned = all_mentions(drug_terms, pubmed_raw, trial_raw).select(
        F.col("drug_atccode").alias("atccode")
    ).distinct()
    names = drug_terms.groupBy("atccode").agg(F.sort_array(F.collect_set("drug")).alias("names"))
    silent = names.join(mentioned, "atccode", "left_anti")
    return silent.select(F.col("atccode").alias("drug_atccode"), "names")


def documents_without_mentions(drug_terms: DataFrame, pubmed_raw: DataFrame, trial_raw: DataFrame) -> DataFrame:
    """Per (source, batch file): lines, and lines whose title mentions no drug.

    Matched lines are counted as distinct line ids within the matching branch;
    unmatched lines are the difference from the file's line count.
    """
    totals = document_lines(pubmed_raw, trial_raw).groupBy("source", "src_file").agg(
        F.count(F.lit(1)).alias("lines")
    )
    docs = _numbered_documents(pubmed_raw, trial_raw).select("source", "src_file", "line_id", "title")
    matched = mentions(drug_terms, docs).groupBy("source", "src_file").agg(
        F.countDistinct("line_id").alias("matched")
    )
    joined = totals.join(matched, ["source", "src_file"], "left")
    return joined.select(
        "source", "src_file", "lines", (F.col("lines") - F.coalesce("matched", F.lit(0))).alias("unmatched")
    )


def drug_dictionary_conflicts(drug_terms: DataFrame) -> DataFrame:
    """Codes with several distinct names, and normalised names filed under several codes."""
    by_code = (
        drug_terms.groupBy("atccode")
        .agg(F.sort_array(F.collect_set("drug")).alias("members"))
        .where(F.size("members") >= 2)
        .select(F.lit("code").alias("kind"), F.col("atccode").alias("value"), "members")
    )
    named = drug_terms.where(F.col("drug").isNotNull()).withColumn("name_key", F.upper(strip_space("drug")))
    by_name = (
        named.groupBy("name_key")
        .agg(F.sort_array(F.collect_set("atccode")).alias("members"))
        .where(F.size("members") >= 2)
        .select(F.lit("name").alias("kind"), F.col("name_key").alias("value"), "members")
    )
    return by_code.unionByName(by_name)
