"""A corrected drug dictionary applied to the mention tables that exist already."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionkit.plans.documents import document_lines
from mentionkit.plans.mention_jobs import MATCHES, replace_edge_tables
from mentionkit.plans.mentions import drug_rows, mentions
from mentionkit.sources.files import append_dataset, read_derived, replace_dataset
from mentionkit.storage import join_path, new_run_dir

ROW = ["drug_atccode", "drug_name"]
EDGE = [*ROW, "source", "pubmed_id", "trial_id", "title", "date"]


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """The (drug_atccode, drug_name) rows that occur more or less often in one dictionary than in the other."""
    sides = drug_rows(before).withColumn("n", F.lit(1)).union(drug_rows(after).withColumn("n", F.lit(-1)))
    return sides.groupBy(*ROW).agg(F.sum("n").alias("n")).where("n <> 0 and drug_name is not null").select(*ROW)


def _edges(matches: DataFrame, side: str) -> DataFrame:
    """How often each publication or trial edge occurs; journals are no part of these edges."""
    return matches.groupBy(*EDGE).agg(F.count(F.lit(1)).alias(side))


def correct_dictionary(before: DataFrame, after: DataFrame, pubmed_raw: DataFrame, trial_raw: DataFrame, out: str) -> DataFrame:
    """Bring the edge tables under ``out``, built from dictionary ``before``, in line with dictionary ``after``.

    Only dictionary rows that changed are matched again; the edges of all others are kept. All new edges are stored
    apart before a table is replaced, so a correction that fails leaves the old tables. Returns, per drug code
    and source whose edges change, how many were removed and added.
    """
    spark = before.sparkSession
    staged = new_run_dir(spark, "dictionary-correction")
    old = read_derived(spark, join_path(out, MATCHES))
    append_dataset(changed_rows(before, after), join_path(staged, "changed"))
    changed = spark.read.parquet(join_path(staged, "changed"))
    same = F.col("atccode").eqNullSafe(F.col("drug_atccode")) & (F.col("drug") == F.col("drug_name"))
    again = after.join(changed, same, "left_semi")  # a row without a code is matched, too, and fails the correction
    append_dataset(mentions(again, document_lines(pubmed_raw, trial_raw).drop("src_file")), join_path(staged, "new"))
    new = spark.read.parquet(join_path(staged, "new"))

    pairs = _edges(old.join(changed, ROW, "left_semi"), "old").unionByName(_edges(new, "new"), allowMissingColumns=True)
    counts = pairs.groupBy(*EDGE).agg(*(F.coalesce(F.sum(side), F.lit(0)).alias(side) for side in ("old", "new")))
    report = counts.groupBy("drug_atccode", "source").agg(
        F.sum(F.greatest(F.col("old") - F.col("new"), F.lit(0))).alias("removed"),
        F.sum(F.greatest(F.col("new") - F.col("old"), F.lit(0))).alias("added"),
    )
    append_dataset(report.where("removed > 0 or added > 0"), join_path(staged, "report"))

    kept = old.join(changed, ROW, "left_anti").unionByName(new.select(*old.columns))
    replace_edge_tables(replace_dataset(kept, join_path(out, MATCHES)), out)
    return spark.read.parquet(join_path(staged, "report"))
