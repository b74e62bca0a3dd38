"""Loads from delivered text files into the base tables."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionkit.functions.dates import publication_date
from mentionkit.functions.ids import checked_int32_id
from mentionkit.functions.text import strip_space
from mentionkit.plans import ingest
from mentionkit.sources.files import append_dataset, read_dataset, read_delimited, read_text, replace_dataset
from mentionkit.storage import join_path, new_run_dir

CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "quote": '"',
    "escape": '"',
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
DELIVERED_LINES = (
    "order_id bigint, date date, prod_price double, prod_qty double, client_id bigint, prod_id bigint"
)
CATALOGUE = "product_id bigint, product_type string, product_name string"


def read_by_name(spark: SparkSession, paths: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Text columns of header CSV files, found by name in whatever order each file has them.

    Empty fields are NULL and everything else stays exactly as written. Files with equal headers are
    read together. A missing file or column fails.
    """
    by_header = defaultdict(list)
    for path in paths:
        by_header[tuple(spark.read.options(**CSV_OPTIONS).csv(path).columns)].append(path)
    parts = []
    for header, files in by_header.items():
        schema = ", ".join(f"`{name}` string" for name in header)
        rows = spark.read.schema(schema).options(**CSV_OPTIONS).csv(files)
        parts.append(rows.select(*(F.nullif(F.col(f"`{name}`"), F.lit("")).alias(name) for name in columns)))
    return reduce(DataFrame.union, parts)


def load_feeds(
    spark: SparkSession, drug_files: Sequence[str], publication_files: Sequence[str], trial_files: Sequence[str], out_dir: str
) -> DataFrame:
    """Append delivered CSV files to the drug, publication and trial base tables under ``out_dir``.

    Ids, dates and the reports of unreadable dates follow the loads of :mod:`mentionkit.plans.ingest`.
    All files are looked up before anything is appended. Returns the base tables' rows as (base, id,
    text, date, journal).
    """
    drugs = read_by_name(spark, drug_files, ["atccode", "drug"])
    pubs = read_by_name(spark, publication_files, ["id", "title", "date", "journal"])
    trials = read_by_name(spark, trial_files, ["id", "scientific_title", "date", "journal"])
    drug, pubmed, trial = (join_path(out_dir, name) for name in ("drug", "pubmed", "clinical_trial"))
    ingest.ingest_publications(pubs, pubmed)
    ingest.ingest_drugs(drugs, drug)
    ingest.ingest_trials(trials, trial)
    return (
        read_dataset(spark, drug, ingest.DRUG_SCHEMA)
        .selectExpr("'drug' base", "atccode id", "drug text", "cast(null as date) date", "cast(null as string) journal")
        .union(
            read_dataset(spark, pubmed, ingest.PUBLICATION_SCHEMA).selectExpr(
                "'pubmed'", "cast(id as string)", "title", "date", "journal"
            )
        )
        .union(
            read_dataset(spark, trial, ingest.TRIAL_SCHEMA).selectExpr(
                "'clinical_trial'", "id", "scientific_title", "date", "journal"
            )
        )
    )


def load_publication_json(spark: SparkSession, source: str | Sequence[str], out_dir: str) -> DataFrame:
    """Append publications from JSON files, one array of objects each, to the publication base table.

    Ids may be numbers or text. An empty or blank one is a missing id, whose row stays; any other id that
    is no 32-bit integer fails the load before anything is appended. The date values that do not parse
    are reported beside the table. Returns the table.
    """
    # A variant holds a number as parsed. To read one as text, Spark would go back to its place in the file.
    objects = spark.read.schema("id variant, title string, date string, journal string").json(
        source, multiLine=True, mode="FAILFAST"
    )
    # As text, a variant's 7.0 would be 7, a valid id. A double keeps the point.
    fraction = F.startswith(F.schema_of_variant("id"), F.lit("DECIMAL"))
    text = F.when(fraction, F.variant_get("id", "$", "double").cast("string")).otherwise(F.variant_get("id", "$", "string"))
    missing = strip_space(text) == ""
    rows = objects.select(
        F.when(~F.coalesce(missing, F.lit(False)), checked_int32_id(text)).alias("id"),
        "title",
        publication_date("date").alias("date"),
        "journal",
    )
    base = join_path(out_dir, "pubmed")
    append_dataset(rows, base)
    append_dataset(ingest.unparsed_dates(objects, publication_date), base + ingest.UNPARSED_SUFFIX)
    return read_dataset(spark, base, ingest.PUBLICATION_SCHEMA)


def load_sales_text(spark: SparkSession, sales_files: Sequence[str], catalogue_file: str, out_dir: str) -> DataFrame:
    """Replace the transaction and catalogue tables with semicolon-separated files, bound by position.

    Header lines are skipped, whatever they say. Both inputs are read to the end before either table
    is touched, so a malformed line leaves both as they were. Returns the transaction table.
    """
    staged = new_run_dir(spark, "sales-text")
    lines = read_delimited(spark, sales_files, DELIVERED_LINES, date_format="dd-MM-yyyy")
    append_dataset(
        lines.select("date", "order_id", "client_id", "prod_id", "prod_price", "prod_qty"), join_path(staged, "transaction")
    )
    append_dataset(read_delimited(spark, catalogue_file, CATALOGUE), join_path(staged, "nomenclature"))
    replace_dataset(spark.read.parquet(join_path(staged, "nomenclature")), join_path(out_dir, "nomenclature"))
    return replace_dataset(spark.read.parquet(join_path(staged, "transaction")), join_path(out_dir, "transaction"))


def text_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per file name, its text lines and those that contain a lower-case a, and b.

    ``folder`` has one subfolder ``src_file=<name>`` per file, as partitioned text is stored.
    """
    lines = read_text(spark, folder)
    return lines.groupBy(F.col("src_file").cast("string").alias("src_file")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.contains("value", F.lit("a")), 1)).alias("with_a"),
        F.count(F.when(F.contains("value", F.lit("b")), 1)).alias("with_b"),
    )
