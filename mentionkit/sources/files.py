"""Delimited text and Parquet datasets: the scans and sinks jobs use.

Every reader and writer here is a thin, explicit use of Spark's own data
sources; the point is the options each job needs (header binding, NULL
spelling, date format, failure on malformed input, write modes).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from mentionkit.storage import join_path

# Text written for a NULL value by the delimited report export (PostgreSQL text format).
NULL_TEXT = "\\N"


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType | str | None = None,
    *,
    sep: str = ",",
    header: bool = True,
    quote: str = '"',
    escape: str = "\\",
    null_value: str = "",
) -> DataFrame:
    """Read header CSV files; every column is a string unless ``schema`` says otherwise.

    ``null_value`` is the text that stands for NULL. With the default (empty),
    empty fields are NULL; files that spell NULL another way (such as ``\\N``)
    keep empty strings as empty strings. Quoted values may hold line breaks.

    With a schema, columns are found by their names, in whatever order each path has them; a path
    that names other columns is rejected. Paths with equal headers are read together. A missing path fails.
    """
    options = {
        "header": header, "sep": sep, "quote": quote, "escape": escape, "nullValue": null_value, "multiLine": True, "mode": "FAILFAST",
    }
    paths = [paths] if isinstance(paths, str) else list(paths)
    reader = spark.read.options(**options)
    if schema is None:
        return reader.csv(paths)
    schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    if not header:
        return reader.schema(schema).csv(paths)
    by_header = defaultdict(list)
    for path in paths:
        by_header[tuple(reader.csv(path).columns)].append(path)
    parts = []
    for names, files in by_header.items():
        if sorted(names) != sorted(schema.names):
            raise ValueError(f"{files[0]} has the columns {', '.join(names)} instead of {', '.join(schema.names)}")
        ordered = StructType([schema[name] for name in names])
        # Each file of a folder is held to the header found first.
        rows = spark.read.options(**options).schema(ordered).option("enforceSchema", False).csv(files)
        parts.append(rows.select(*(f"`{name}`" for name in schema.names)))
    return reduce(DataFrame.union, parts)


def read_text(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row per line (column ``value``), header lines included."""
    return spark.read.text(list(paths) if not isinstance(paths, str) else paths)


def read_delimited(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: StructType | str,
    *,
    sep: str = ";",
    header: bool = True,
    date_format: str = "yyyy-MM-dd",
    null_value: str | None = None,
) -> DataFrame:
    """Typed delimited rows bound by position; a malformed value fails the read."""
    reader = (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", header)
        .option("dateFormat", date_format)
        .option("mode", "FAILFAST")
    )
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return reader.csv(path)


def read_dataset(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def dataset_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet dataset."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def append_dataset(df: DataFrame, path: str) -> None:
    """Add a batch to a base table."""
    df.write.mode("append").parquet(path)


def _copy_in_force(spark: SparkSession, path: str) -> int:
    """How often the derived table at ``path`` was replaced, less one: -1 if it has no rows yet."""
    switches = join_path(path, "_switches")
    if not dataset_exists(spark, switches):
        return -1
    return spark.read.schema("number long").parquet(switches).agg(F.max("number")).first()[0]


def _copy_path(path: str, number: int) -> str:
    return join_path(path, f"copy={number % 2}")


def read_derived(spark: SparkSession, path: str) -> DataFrame:
    """The rows that a derived table holds now; see :func:`replace_dataset`."""
    number = _copy_in_force(spark, path)
    if number < 0:
        raise FileNotFoundError(f"no derived table at {path}")
    return spark.read.parquet(_copy_path(path, number))


def replace_dataset(df: DataFrame, path: str) -> DataFrame:
    """Replace the rows of a derived table and return them read back (which also cuts the lineage).

    The table has two folders, used in turn. New rows go to the one that readers do not use, and a log entry then
    switches readers over. So a rebuild that fails or stops at any point leaves the old rows in force, ``df`` may read
    the table that it replaces, and a reader keeps its rows through one rebuild. Two copies are kept at most.
    """
    spark = df.sparkSession
    number = _copy_in_force(spark, path) + 1
    df.write.mode("overwrite").parquet(_copy_path(path, number))
    switch = spark.range(1).select(F.lit(number).cast("long").alias("number"))
    switch.coalesce(1).write.mode("append").parquet(join_path(path, "_switches"))
    return spark.read.parquet(_copy_path(path, number))


def write_new_dataset(df: DataFrame, path: str, *, compression: str = "snappy") -> DataFrame:
    """Write a dataset that must not exist yet; fails if it does."""
    df.write.mode("errorifexists").option("compression", compression).parquet(path)
    return df.sparkSession.read.parquet(path)


def convert_csv_to_parquet(
    spark: SparkSession, sources: str | Sequence[str], dest: str, schema: StructType | str, **csv_options
) -> DataFrame:
    """Read header CSV batches bound by column name and write them as a new Parquet dataset.

    Fails if ``dest`` exists or if a batch's header names other columns than the schema.
    """
    return write_new_dataset(read_csv(spark, sources, schema, **csv_options), dest)


def convert_inferred(
    spark: SparkSession,
    source: str,
    dest: str,
    *,
    sep: str = ",",
    quote: str = '"',
    escape: str = "\\",
    null_value: str = "",
) -> DataFrame:
    """Convert delimited text to Snappy Parquet, inferring each column's type from all of its values.

    The whole input is sampled (``samplingRatio=1``), so a fraction in the last
    row still makes the column a double. Fails if ``dest`` exists.
    """
    df = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("quote", quote)
        .option("escape", escape)
        .option("nullValue", null_value)
        .option("inferSchema", True)
        .option("samplingRatio", 1.0)
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .csv(source)
    )
    return write_new_dataset(df, dest)


def write_delimited(df: DataFrame, path: str, *, sep: str = ";") -> None:
    """Write rows as header-less delimited text: ISO dates, NULL as \\N, overwrite."""
    (
        df.write.mode("overwrite")
        .option("sep", sep)
        .option("header", False)
        .option("nullValue", NULL_TEXT)
        .option("emptyValue", "")
        .option("dateFormat", "yyyy-MM-dd")
        .option("quoteAll", False)
        .csv(path)
    )


def read_delimited_fields(spark: SparkSession, path: str, columns: Sequence[str], *, sep: str = ";") -> DataFrame:
    """Read header-less delimited text back as raw field texts (no NULL interpretation)."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", False)
        .option("nullValue", "\u0000")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write_text_lines(df: DataFrame, column: str, path: str) -> None:
    """Write one text line per row (e.g. JSON Lines); overwrite."""
    df.select(column).write.mode("overwrite").text(path)
