"""Batch-at-a-time loads that survive stops: each batch is committed once.

Batches are the values of the feed's ``src_file`` column, taken in ascending
name order. Batches not seen before are first laid out by batch in one pass (a
landing area), so each step reads only its own batch. A batch is written to its step's folder
with overwrite, then recorded in a commit log; a stop between the two leaves the
batch unrecorded, and the next run simply rewrites that folder. Readers only
see batches the log lists, so no batch is ever lost, half-visible or doubled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mentionkit.functions.dates import publication_date
from mentionkit.functions.ids import checked_int32_id
from mentionkit.plans.documents import document_lines
from mentionkit.plans.mentions import graph_from_mentions, mentions
from mentionkit.plans.sales_jobs import malformed_sale_dates, transactions
from mentionkit.sources import tables
from mentionkit.sources.files import dataset_exists, read_dataset
from mentionkit.storage import join_path, new_run_dir

BATCH = "batch"
LOG_SCHEMA = "batch string, step long"
TRANSACTION_SCHEMA = (
    "date date, order_id bigint, client_id bigint, prod_id bigint, prod_price double, prod_qty double"
)


class BatchLog:
    """Append-only record of committed batches, stored as a small Parquet dataset."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def committed(self) -> DataFrame:
        if not dataset_exists(self.spark, self.path):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return read_dataset(self.spark, self.path, LOG_SCHEMA)

    def names(self) -> set[str]:
        # The log holds one short row per batch file, so it is small by construction.
        return {row[BATCH] for row in self.committed().select(BATCH).collect()}

    def next_step(self) -> int:
        last = self.committed().agg(F.max("step")).first()[0]
        return 0 if last is None else last + 1

    def record(self, batches: list[str], step: int) -> None:
        """Append one entry per batch; the entry is built from literals, with no Python rows to ship."""
        entry = self.spark.range(1).select(
            F.explode(F.array(*[F.lit(b) for b in batches])).alias(BATCH), F.lit(step).cast("long").alias("step")
        )
        entry.coalesce(1).write.mode("append").parquet(self.path)


def batches_of(feed: DataFrame, batch_col: str = "src_file") -> set[str]:
    """The batch names of a feed, one short text per batch file; a line without one fails, as no log could tell it was loaded."""
    names = {row[0] for row in feed.select(batch_col).distinct().collect()}
    if names & {None, ""}:
        raise ValueError(f"some lines have no batch name in {batch_col}; nothing was loaded")
    return names


def land_batches(feed: DataFrame, path: str, batch_col: str = "src_file") -> DataFrame:
    """Lay the feed's not-yet-landed batches out by batch, in one pass; return the landing area.

    Each landing write has a folder of its own and is logged after it commits. Rows of a write that
    was cut short are never read, and the next run writes that folder again from scratch. The
    column ``batch`` is always text, whatever the batch names look like.
    """
    spark = feed.sparkSession
    log = BatchLog(spark, join_path(path, "_landed"))
    landed = log.names()
    missing = sorted(batches_of(feed, batch_col) - landed)
    if missing:
        step = log.next_step()
        new = feed.where(F.col(batch_col).isin(missing)) if landed else feed
        new = new.withColumn(BATCH, F.col(batch_col))
        new.write.mode("overwrite").partitionBy(BATCH).parquet(join_path(path, f"step={step}"))
        log.record(missing, step)
    schema = StructType([*feed.schema.fields]).add(BATCH, "string").add("step", "long")
    if not (missing or landed):
        return spark.createDataFrame([], schema).drop("step")
    # The log has one row per batch file.
    return spark.read.schema(schema).parquet(path).join(F.broadcast(log.committed()), [BATCH, "step"], "left_semi").drop("step")


def batch_names(landing: DataFrame) -> list[str]:
    """Batch names in ascending order (one row per batch file, a bounded list)."""
    return [r[BATCH] for r in landing.select(BATCH).distinct().orderBy(BATCH).collect()]


def incremental_transaction_load(spark: SparkSession, shop_txn: DataFrame, table_dir: str) -> DataFrame:
    """Append sales batches to the transaction table, each exactly once, resuming after a stop.

    A batch with a malformed sale date is neither written nor recorded; all others
    are, and then the job raises. Returns the committed table.
    """
    landing = land_batches(shop_txn, join_path(table_dir, "_landing"))
    log = BatchLog(spark, join_path(table_dir, "_commits"))
    data = join_path(table_dir, "data")
    done = log.names()
    step = log.next_step()
    pending = [b for b in batch_names(landing) if b not in done]
    # One pass finds the first malformed date of every pending batch (one row per bad batch).
    bad = {
        r[BATCH]: r["sample"]
        for r in malformed_sale_dates(landing.where(F.col(BATCH).isin(pending)))
        .groupBy(BATCH)
        .agg(F.min("date").alias("sample"))
        .collect()
    }
    for name in pending:
        if name in bad:
            continue
        batch = transactions(landing.where(F.col(BATCH) == name)).withColumn(BATCH, F.lit(name))
        batch.write.mode("overwrite").partitionBy(BATCH).parquet(join_path(data, f"step={step}"))
        log.record([name], step)
        step += 1
    if bad:
        name = min(bad)
        raise ValueError(f"batch {name}: malformed sale date {bad[name]!r}; {len(bad)} batches not committed")
    return committed_transactions(spark, table_dir)


def committed_transactions(spark: SparkSession, table_dir: str) -> DataFrame:
    """The transaction table as the commit log defines it."""
    log = BatchLog(spark, join_path(table_dir, "_commits")).committed()
    data = join_path(table_dir, "data")
    if not dataset_exists(spark, data):
        return spark.createDataFrame([], TRANSACTION_SCHEMA)
    # The log has one row per batch file.
    table = spark.read.schema(f"{TRANSACTION_SCHEMA}, {BATCH} string, step long").parquet(data)
    table = table.join(F.broadcast(log), [BATCH, "step"], "left_semi")
    return table.select("date", "order_id", "client_id", "prod_id", "prod_price", "prod_qty")


def incremental_sales_load(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    table_dir = out_dir or new_run_dir(spark, "incremental-sales")
    return incremental_transaction_load(spark, tables.shop_txn(spark, root), table_dir)


# Keyed tables ----------------------------------------------------------------------------------

#: Hashed parts of a keyed table. Stored tables depend on it, so it must not change during their life.
PARTS = 64


def part_of(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(PARTS)).cast("int")


def write_parts(rows: DataFrame, key: str, path: str) -> None:
    """Write ``rows`` by hashed part of ``key``, in files of even size; a large part gets several."""
    parted = rows.withColumn("part", part_of(key)).hint("rebalance", "part")
    parted.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("part").parquet(path)


def parts_in(rows: DataFrame) -> list[int]:
    """The parts that ``rows`` belong to, at most ``PARTS`` numbers."""
    return [row["part"] for row in rows.select("part").distinct().collect()]


class KeyedTable:
    """A table with one row per key, of which a step rewrites only the parts that it touches.

    A part's rows are those of the last committed step that wrote it. A small log says which steps wrote which
    parts, so reading opens the folders in force and no others. What an unfinished step left behind is not read, and
    that step's next run writes its folder from scratch.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str):
        self.spark, self.path, self.schema, self.key = spark, path, schema, key
        self.log = join_path(path, "_parts")

    def before(self, step: int, parts: list[int] | None = None) -> DataFrame:
        """The rows as they were before ``step``, of all parts or the given ones."""
        folders = []
        if step > 0:
            written = self.spark.read.schema("part int, step long").parquet(self.log).where(F.col("step") < step)
            newest = written.groupBy("part").agg(F.max("step").alias("step")).collect()
            folders = [
                join_path(self.path, f"step={row['step']}", f"part={row['part']}") for row in newest if parts is None or row["part"] in parts
            ]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def write(self, rows: DataFrame, step: int) -> None:
        path = join_path(self.path, f"step={step}")
        write_parts(rows, self.key, path)
        parts = parts_in(self.spark.read.schema(f"{self.schema}, part int").parquet(path))
        written = F.explode(F.lit(parts)).alias("part") if parts else F.lit(-1).alias("part")
        entry = self.spark.range(1).select(written).where("part >= 0")
        entry.coalesce(1).write.mode("overwrite").parquet(join_path(self.log, f"step={step}"))


# Keyed publication table -----------------------------------------------------------------------


def publication_candidates(pubmed_raw: DataFrame) -> DataFrame:
    """Publication lines as keyed-table rows, the raw date text kept for ordering.

    Ids are read as in the load: evaluating the rows fails on an invalid or NULL id.
    """
    return pubmed_raw.select(
        checked_int32_id("id").alias("id"), "title", F.col("date").alias("date_text"), "journal", "src_file"
    )


def latest_versions(rows: DataFrame) -> DataFrame:
    """Keep, per id, the row with the greatest (src_file, title, journal, date_text), NULL lowest.

    This merge is associative, commutative and idempotent, so merging batches one
    by one, all at once or twice gives the same table. The per-id choice is an
    aggregation, so map-side partial maxima keep a much-repeated id cheap.
    """
    best = F.max(F.struct("src_file", "title", "journal", "date_text"))
    merged = rows.groupBy("id").agg(best.alias("best"))
    return merged.select("id", "best.title", "best.date_text", "best.journal", "best.src_file")


def upsert_publications(
    spark: SparkSession, pubmed_raw: DataFrame, table_dir: str, batches_per_step: int | None = None
) -> DataFrame:
    """Merge pending publication batches into the keyed table, ``batches_per_step`` at a time.

    Every step writes new versions of the table parts that its ids fall into and
    then records its batches in the log, so a stop mid-step leaves the previous
    versions in force. Returns the table with its date parsed as in the load.
    """
    landing = land_batches(pubmed_raw, join_path(table_dir, "_landing"))
    log = BatchLog(spark, join_path(table_dir, "_commits"))
    done = log.names()
    pending = [b for b in batch_names(landing) if b not in done]
    size = batches_per_step or max(len(pending), 1)
    table = _publication_table(spark, table_dir)
    for start in range(0, len(pending), size):
        group = pending[start : start + size]
        step = log.next_step()
        incoming = publication_candidates(landing.where(F.col(BATCH).isin(group)))
        touched = parts_in(incoming.select(part_of("id").alias("part"))) if step else []
        table.write(latest_versions(incoming.unionByName(table.before(step, touched))), step)
        log.record(group, step)
    return keyed_publications(spark, table_dir)


KEYED_SCHEMA = "id int, title string, date_text string, journal string, src_file string"


def _publication_table(spark: SparkSession, table_dir: str) -> KeyedTable:
    return KeyedTable(spark, join_path(table_dir, "versions"), KEYED_SCHEMA, "id")


def keyed_publications(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current version of the keyed publication table (date parsed)."""
    step = BatchLog(spark, join_path(table_dir, "_commits")).next_step()
    current = _publication_table(spark, table_dir).before(step)
    return current.select("id", "title", publication_date("date_text").alias("date"), "journal", "src_file")


def publication_latest_version(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    table_dir = out_dir or new_run_dir(spark, "publication-latest")
    return upsert_publications(spark, tables.pubmed_raw(spark, root), table_dir)


# Incrementally maintained mention graph ------------------------------------------------------

GRAPH_SCHEMA = (
    "code string, name string, pubmeds array<struct<id:int,date:string>>, "
    "clinical_trials array<struct<id:string,date:string>>, journaux array<struct<id:string,date:string>>"
)


def upsert_mention_graph(
    spark: SparkSession,
    drug_terms: DataFrame,
    pubmed_raw: DataFrame,
    trial_raw: DataFrame,
    table_dir: str,
    batches_per_step: int = 12,
) -> DataFrame:
    """Keep the mention graph current as publication and trial batches arrive.

    Batch files of both feeds are merged in ascending name order, a few per
    step. A step matches only its new lines, stores those matches as the step's
    edge folder, and rebuilds only the graph rows of the codes it touched, from
    all stored edges of those codes. Edges and graph are stored in hashed parts
    by code, and parts without a touched code are neither read nor written. The
    step is then recorded in the log. A stop before that leaves the step unrecorded:
    on restart its edge folder and graph version are rewritten, so no edge is
    lost or doubled and the final graph equals the graph over the full feeds.
    """
    docs = document_lines(pubmed_raw, trial_raw)
    landing = land_batches(docs, join_path(table_dir, "_landing"))
    log = BatchLog(spark, join_path(table_dir, "_commits"))
    done = log.names()
    pending = [b for b in batch_names(landing) if b not in done]
    edges_dir = join_path(table_dir, "edges")
    graph = _graph_table(spark, table_dir)
    for start in range(0, len(pending), batches_per_step):
        group = pending[start : start + batches_per_step]
        step = log.next_step()
        new_docs = landing.where(F.col(BATCH).isin(group)).drop(BATCH, "src_file")
        matches = mentions(drug_terms, new_docs).drop("title")
        write_parts(matches, "drug_atccode", join_path(edges_dir, f"step={step}"))
        edge_schema = StructType([*matches.schema.fields]).add("step", "long").add("part", "integer")
        stored = spark.read.schema(edge_schema).parquet(edges_dir).where(F.col("step") <= step)
        new = stored.where(F.col("step") == step)
        parts, codes = parts_in(new), new.select("drug_atccode").distinct()
        known = stored.where(F.col("part").isin(parts)).drop("step", "part")
        rebuilt = graph_from_mentions(known.join(codes, "drug_atccode", "left_semi"))
        others = graph.before(step, parts).join(codes.toDF("code"), "code", "left_anti")
        graph.write(others.unionByName(rebuilt), step)
        log.record(group, step)
    return current_mention_graph(spark, table_dir)


def _graph_table(spark: SparkSession, table_dir: str) -> KeyedTable:
    return KeyedTable(spark, join_path(table_dir, "graph"), GRAPH_SCHEMA, "code")


def current_mention_graph(spark: SparkSession, table_dir: str) -> DataFrame:
    step = BatchLog(spark, join_path(table_dir, "_commits")).next_step()
    return _graph_table(spark, table_dir).before(step)


def mention_graph_upsert(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    table_dir = out_dir or new_run_dir(spark, "mention-graph-upsert")
    return upsert_mention_graph(
        spark, tables.drug_terms(spark, root), tables.pubmed_raw(spark, root), tables.trial_raw(spark, root), table_dir
    )
