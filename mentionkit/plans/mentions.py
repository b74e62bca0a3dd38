"""Mention edges and the nested mention graph.

A drug row mentions a document line when the upper case of its name is a
substring of the upper case of the line's title (see
:mod:`mentionkit.operators.containment`). Three edge sets follow:

* publication edges: one row per matching (drug row, publication line) pair;
* trial edges: the same for clinical-trial lines;
* journal edges: the distinct (drug code, journal, date) triples over both feeds.

The graph nests them into one row per mentioned drug code. Both feeds are
matched in a single pass when the edge sets are needed together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionkit.operators.containment import containment_join
from mentionkit.plans.documents import CLINICAL_TRIAL, PUBMED, document_lines, publications, trials

JSON_DATE_FORMAT = "dd/MM/yyyy"

#: Spark setting for feeds stored in fewer files than the cluster has cores: partitions to match them in.
MATCH_PARTITIONS = "spark.mentionkit.matchPartitions"


def drug_rows(drug_terms: DataFrame) -> DataFrame:
    return drug_terms.select(F.col("atccode").alias("drug_atccode"), F.col("drug").alias("drug_name"))


def _required_code(c: str = "drug_atccode") -> Column:
    """A matching drug row must carry a code: a NULL code fails the job."""
    message = F.lit("a drug row with a NULL code matched a title")
    return F.coalesce(F.col(c), F.raise_error(message)).alias(c)


def match_partitions(spark: SparkSession) -> int | None:
    return int(spark.conf.get(MATCH_PARTITIONS, "0")) or None


def _match(docs: DataFrame, drug_terms: DataFrame, text_col: str) -> DataFrame:
    """Match documents against the dictionary, dealt out as the session's MATCH_PARTITIONS setting says."""
    partitions = match_partitions(docs.sparkSession)
    return containment_join(docs, drug_rows(drug_terms), text_col, "drug_name", partitions=partitions)


def publication_edges(drug_terms: DataFrame, pubmed_raw: DataFrame) -> DataFrame:
    """One row per matching (drug row, publication line) pair, repeats kept."""
    docs = publications(pubmed_raw).select(
        F.col("id").alias("pubmed_id"),
        F.col("title").alias("pubmed_title"),
        F.col("date").alias("pubmed_date"),
    )
    matched = _match(docs, drug_terms, "pubmed_title")
    return matched.select(_required_code(), "drug_name", "pubmed_id", "pubmed_title", "pubmed_date")


def trial_edges(drug_terms: DataFrame, trial_raw: DataFrame) -> DataFrame:
    """One row per matching (drug row, trial line) pair, repeats kept; ids as given."""
    docs = trials(trial_raw).select(
        F.col("id").alias("clinical_trial_id"),
        F.col("scientific_title").alias("clinical_trial_scientific_title"),
        F.col("date").alias("clinical_trial_date"),
    )
    matched = _match(docs, drug_terms, "clinical_trial_scientific_title")
    return matched.select(
        _required_code(),
        "drug_name",
        "clinical_trial_id",
        "clinical_trial_scientific_title",
        "clinical_trial_date",
    )


def mentions(drug_terms: DataFrame, docs: DataFrame, text_col: str = "title") -> DataFrame:
    """Match any document table against the dictionary; adds drug_atccode and drug_name."""
    matched = _match(docs, drug_terms, text_col)
    return matched.withColumn("drug_atccode", _required_code())


def all_mentions(drug_terms: DataFrame, pubmed_raw: DataFrame, trial_raw: DataFrame) -> DataFrame:
    """Matches over both feeds in one pass (see :func:`document_lines` for the columns)."""
    return mentions(drug_terms, document_lines(pubmed_raw, trial_raw))


def journal_edges_from_mentions(matches: DataFrame) -> DataFrame:
    """Distinct (drug code, journal, date); NULLs compare equal, journals are exact text."""
    return matches.select("drug_atccode", "journal", "date").distinct()


def journal_edges(drug_terms: DataFrame, pubmed_raw: DataFrame, trial_raw: DataFrame) -> DataFrame:
    docs = document_lines(pubmed_raw, trial_raw).select("title", "date", "journal")
    return journal_edges_from_mentions(mentions(drug_terms, docs))


def _dated(items: Column) -> Column:
    """Format the dates of a sorted (id, date) list as dd/MM/yyyy text."""
    return F.transform(
        items, lambda x: F.struct(x["id"].alias("id"), F.date_format(x["date"], JSON_DATE_FORMAT).alias("date"))
    )


def _finish_graph(grouped: DataFrame) -> DataFrame:
    return grouped.select(
        "code",
        "name",
        _dated(F.col("p")).alias("pubmeds"),
        _dated(F.col("t")).alias("clinical_trials"),
        _dated(F.col("j")).alias("journaux"),
    )


def graph_from_mentions(matches: DataFrame) -> DataFrame:
    """Nest matches of both feeds into one row per drug code, in a single aggregation.

    Lists are sorted by id, then by the date value (NULLs first) before the date
    is formatted; journal entries are distinct. Titles never enter the shuffle.
    """
    source = F.col("source")
    pub = F.when(source == PUBMED, F.struct(F.col("pubmed_id").alias("id"), F.col("date").alias("date")))
    trial = F.when(source == CLINICAL_TRIAL, F.struct(F.col("trial_id").alias("id"), F.col("date").alias("date")))
    journal = F.struct(F.col("journal").alias("id"), F.col("date").alias("date"))
    grouped = matches.groupBy(F.col("drug_atccode").alias("code")).agg(
        F.min("drug_name").alias("name"),
        F.sort_array(F.collect_list(pub)).alias("p"),
        F.sort_array(F.collect_list(trial)).alias("t"),
        F.sort_array(F.collect_set(journal)).alias("j"),
    )
    return _finish_graph(grouped)


def graph_from_edges(pub_edges: DataFrame, trial_edges_: DataFrame, journal_edges_: DataFrame) -> DataFrame:
    """Nest three stored edge tables into one row per drug code (same rules as above)."""
    null_int, null_str = F.lit(None).cast("int"), F.lit(None).cast("string")
    rows = (
        pub_edges.select(
            F.col("drug_atccode").alias("code"), "drug_name", F.lit("p").alias("kind"),
            F.col("pubmed_id").alias("pid"), null_str.alias("sid"), F.col("pubmed_date").alias("date"),
        )
        .unionByName(
            trial_edges_.select(
                F.col("drug_atccode").alias("code"), "drug_name", F.lit("t").alias("kind"),
                null_int.alias("pid"), F.col("clinical_trial_id").alias("sid"),
                F.col("clinical_trial_date").alias("date"),
            )
        )
        .unionByName(
            journal_edges_.select(
                F.col("drug_atccode").alias("code"), null_str.alias("drug_name"), F.lit("j").alias("kind"),
                null_int.alias("pid"), F.col("journal").alias("sid"), "date",
            )
        )
    )
    kind = F.col("kind")
    grouped = rows.groupBy("code").agg(
        F.min("drug_name").alias("name"),
        F.sort_array(F.collect_list(F.when(kind == "p", F.struct(F.col("pid").alias("id"), "date")))).alias("p"),
        F.sort_array(F.collect_list(F.when(kind == "t", F.struct(F.col("sid").alias("id"), "date")))).alias("t"),
        F.sort_array(F.collect_list(F.when(kind == "j", F.struct(F.col("sid").alias("id"), "date")))).alias("j"),
    )
    return _finish_graph(grouped)


def mention_graph(drug_terms: DataFrame, pubmed_raw: DataFrame, trial_raw: DataFrame) -> DataFrame:
    """The nested graph: code, name, pubmeds, clinical_trials, journaux."""
    docs = document_lines(pubmed_raw, trial_raw).drop("src_file")
    return graph_from_mentions(mentions(drug_terms, docs))


def graph_record(graph: DataFrame) -> Column:
    return F.struct("name", "pubmeds", "clinical_trials", "journaux")


def graph_json_lines(graph: DataFrame) -> DataFrame:
    """One JSON object per drug code, ``{"<code>": {name, pubmeds, clinical_trials, journaux}}``.

    NULL values are written as null rather than dropped.
    """
    line = F.to_json(F.create_map(F.col("code"), graph_record(graph)), {"ignoreNullFields": "false"})
    return graph.select("code", line.alias("line"))


def graph_json_document(graph: DataFrame) -> DataFrame:
    """The whole graph as one JSON object mapping each code to its record (one row)."""
    entries = F.collect_list(F.struct(F.col("code"), graph_record(graph)))
    doc = F.to_json(F.map_from_entries(entries), {"ignoreNullFields": "false"})
    return graph.agg(doc.alias("document"))
