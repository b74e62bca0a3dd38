"""Reports over the raw document feeds: dates, ids, journals and titles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionkit.functions.dates import file_month, month_start, publication_date, sale_date, trial_date
from mentionkit.functions.ids import int32_id
from mentionkit.functions.text import journal_key, strip_space
from mentionkit.operators.calendar import date_spine
from mentionkit.plans.documents import CLINICAL_TRIAL, PUBMED, document_lines

SERIES_START = dt.date(2019, 1, 1)
SERIES_END = dt.date(2020, 12, 31)


def _raw_dates(pubmed_raw: DataFrame, trial_raw: DataFrame) -> DataFrame:
    pubs = pubmed_raw.select(
        F.lit(PUBMED).alias("source"), F.col("date").alias("raw_date"), publication_date("date").alias("parsed")
    )
    trs = trial_raw.select(
        F.lit(CLINICAL_TRIAL).alias("source"), F.col("date").alias("raw_date"), trial_date("date").alias("parsed")
    )
    return pubs.unionByName(trs)


def unparsed_date_report(pubmed_raw: DataFrame, trial_raw: DataFrame) -> DataFrame:
    """Raw date values that do not parse under their feed's rule, with line counts."""
    failed = _raw_dates(pubmed_raw, trial_raw).where(F.col("parsed").isNull())
    return failed.groupBy("source", "raw_date").agg(F.count(F.lit(1)).alias("lines"))


def publication_id_check(pubmed_raw: DataFrame) -> DataFrame:
    """Publication lines whose id is NULL or not a signed 32-bit integer."""
    return pubmed_raw.where(int32_id("id").isNull()).select("id", "title", "src_file")


def title_letter_counts(pubmed_raw: DataFrame, letters=("a", "b")) -> DataFrame:
    """All lines, and lines whose title contains each letter (case-sensitive), in one pass."""
    counts = [F.count_if(F.col("title").contains(letter)).alias(f"with_{letter}") for letter in letters]
    return pubmed_raw.agg(F.count(F.lit(1)).alias("total_lines"), *counts)


def daily_publication_counts(
    pubmed_raw: DataFrame, trial_raw: DataFrame, first=SERIES_START, last=SERIES_END
) -> DataFrame:
    """Publications and trials per calendar day, zero days included."""
    dated = _raw_dates(pubmed_raw, trial_raw).where(F.col("parsed").between(F.lit(first), F.lit(last)))
    per_day = dated.groupBy(F.col("parsed").alias("date")).agg(
        F.count(F.when(F.col("source") == PUBMED, F.lit(1))).alias("publications"),
        F.count(F.when(F.col("source") == CLINICAL_TRIAL, F.lit(1))).alias("trials"),
    )
    calendar = date_spine(pubmed_raw.sparkSession, first, last)
    joined = calendar.join(F.broadcast(per_day), "date", "left")  # at most one row per calendar day
    return joined.select(
        "date",
        F.coalesce("publications", F.lit(0)).cast("bigint").alias("publications"),
        F.coalesce("trials", F.lit(0)).cast("bigint").alias("trials"),
    )


def journal_name_variants(pubmed_raw: DataFrame, trial_raw: DataFrame) -> DataFrame:
    """Normalised journal names written in two or more raw ways, with the line count."""
    journals = pubmed_raw.select("journal").unionByName(trial_raw.select("journal")).where(
        F.col("journal").isNotNull()
    )
    grouped = journals.groupBy(journal_key("journal").alias("norm")).agg(
        F.sort_array(F.collect_set("journal")).alias("variants"), F.count(F.lit(1)).alias("lines")
    )
    return grouped.where(F.size("variants") >= 2)


def journal_monthly_activity(pubmed_raw: DataFrame, trial_raw: DataFrame) -> DataFrame:
    """Dated lines per (journal, month) and feed."""
    docs = document_lines(pubmed_raw, trial_raw).where(F.col("date").isNotNull())
    return docs.groupBy("journal", month_start("date").alias("month")).agg(
        F.count(F.when(F.col("source") == PUBMED, F.lit(1))).alias("publications"),
        F.count(F.when(F.col("source") == CLINICAL_TRIAL, F.lit(1))).alias("trials"),
    )


def trial_duplicate_titles(trial_raw: DataFrame) -> DataFrame:
    """Stripped trial titles held by two or more lines, with their ids and NULL-id lines."""
    titled = trial_raw.select(strip_space("scientific_title").alias("title"), "id").where(
        F.col("title").isNotNull() & (F.col("title") != "")
    )
    grouped = titled.groupBy("title").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sort_array(F.collect_set("id")).alias("ids"),
        F.count(F.when(F.col("id").isNull(), F.lit(1))).alias("null_ids"),
    )
    return grouped.where(F.col("lines") >= 2)


def late_arrival_report(shop_txn: DataFrame, pubmed_raw: DataFrame, trial_raw: DataFrame) -> DataFrame:
    """Per batch file: lines, lines dated before the file's month, and the largest delay in days."""
    dated = (
        shop_txn.select(F.lit("shop_txn").alias("source"), "src_file", sale_date("date").alias("d"))
        .unionByName(pubmed_raw.select(F.lit(PUBMED).alias("source"), "src_file", publication_date("date").alias("d")))
        .unionByName(trial_raw.select(F.lit(CLINICAL_TRIAL).alias("source"), "src_file", trial_date("date").alias("d")))
    )
    with_month = dated.withColumn("file_month", file_month("src_file"))
    late = F.col("d") < F.col("file_month")
    return with_month.groupBy("source", "src_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(late, F.lit(1))).alias("late_lines"),
        F.max(F.when(late, F.datediff("file_month", "d"))).cast("int").alias("max_days_late"),
    )


def trial_reregistrations(trial_raw: DataFrame) -> DataFrame:
    """Trials registered again as a copy whose id is the original id followed by 'x'.

    One row per (original id, copy id) pair where both ids occur: the number of
    lines under each, their earliest parsed dates, and whether some copy line
    has exactly the title, and the journal, of some original line. Everything
    is an aggregation or an equi-join on the original id (the copy's id without
    its 'x'); titles and journals are compared as distinct (id, value) pairs, so
    no id's values are ever gathered into one row.
    """
    lines = trial_raw.where(F.col("id").isNotNull()).select(
        "id", "scientific_title", "journal", trial_date("date").alias("date")
    )
    is_copy = F.col("id").endswith("x")
    base_id = F.expr("substring(id, 1, length(id) - 1)")
    per_id = lines.groupBy("id").agg(F.count(F.lit(1)).alias("lines"), F.min("date").alias("first_date"))
    originals = per_id.select(
        F.col("id").alias("original_id"),
        F.col("lines").alias("original_lines"),
        F.col("first_date").alias("original_first_date"),
    )
    copies = per_id.where(is_copy).select(
        base_id.alias("original_id"),
        F.col("id").alias("copy_id"),
        F.col("lines").alias("copy_lines"),
        F.col("first_date").alias("copy_first_date"),
    )

    def agreeing(column: str, flag: str) -> DataFrame:
        values = lines.where(F.col(column).isNotNull()).select("id", column).distinct()
        copy_values = values.where(is_copy).select(base_id.alias("original_id"), F.col("id").alias("copy_id"), column)
        original_values = values.select(F.col("id").alias("original_id"), column)
        return copy_values.join(original_values, ["original_id", column]).select(
            "original_id", "copy_id", F.lit(True).alias(flag)
        ).distinct()

    pairs = (
        originals.join(copies, "original_id")
        .join(agreeing("scientific_title", "same_title"), ["original_id", "copy_id"], "left")
        .join(agreeing("journal", "same_journal"), ["original_id", "copy_id"], "left")
    )
    return pairs.select(
        "original_id", "copy_id", "original_lines", "copy_lines", "original_first_date", "copy_first_date",
        F.coalesce("same_title", F.lit(False)).alias("same_title"),
        F.coalesce("same_journal", F.lit(False)).alias("same_journal"),
    )


def publication_redeliveries(pubmed_raw: DataFrame) -> DataFrame:
    """Publication ids delivered in two or more batch files with two or more distinct titles.

    Ids are read as in the load (invalid ids are left out). Lines are first
    reduced to distinct (id, file, title) versions, so exact repeats add
    nothing; each id then lists its versions sorted by file, then title (NULL
    first). Columns: id, files (distinct batch files), titles (distinct non-NULL
    titles), versions.
    """
    versions = (
        pubmed_raw.select(int32_id("id").alias("id"), "src_file", "title")
        .where(F.col("id").isNotNull())
        .distinct()
    )
    grouped = versions.groupBy("id").agg(
        F.countDistinct("src_file").alias("files"),
        F.countDistinct("title").alias("titles"),
        F.sort_array(F.collect_list(F.struct("src_file", "title"))).alias("versions"),
    )
    return grouped.where((F.col("files") >= 2) & (F.col("titles") >= 2))
