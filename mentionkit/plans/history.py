"""The history of the publication table: every version of every publication, and when it was valid.

Batches are merged one at a time. A batch adds one row for each publication whose state it changes, in a folder of
its own, and is then logged; rows of a batch that was cut short are not read, and the next run writes them again.
Stored rows never change: a version ends where the next one begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mentionkit.functions.dates import publication_date
from mentionkit.functions.ids import int32_id
from mentionkit.operators.broadcast import bounded_broadcast
from mentionkit.plans.incremental import BATCH, BatchLog, batch_names, land_batches, latest_versions, publication_candidates
from mentionkit.sources import tables
from mentionkit.storage import join_path, new_run_dir

STATE = "title string, date date, journal string"
VERSIONS = f"id int, {STATE}, valid_from string"


def _stored(spark: SparkSession, table_dir: str, step: int) -> DataFrame:
    """The versions added before ``step``; whatever an unfinished merge left behind has no lower number."""
    if step == 0:
        return spark.createDataFrame([], VERSIONS)
    rows = spark.read.schema(f"{VERSIONS}, step long").parquet(join_path(table_dir, "versions"))
    return rows.where(F.col("step") < step).drop("step")


def last_states(versions: DataFrame, ids: DataFrame) -> DataFrame:
    """The newest state of each publication in ``ids``.

    The ids of one batch go to the stored versions, which grow with every batch and would else be shuffled each time.
    """
    known = versions.join(bounded_broadcast(ids), "id", "left_semi")
    return known.groupBy("id").agg(F.max_by(F.struct("title", "date", "journal"), "valid_from").alias("last"))


def merge_history(pubmed_raw: DataFrame, table_dir: str) -> DataFrame:
    """Merge the batches of ``pubmed_raw`` that the history in ``table_dir`` lacks; returns the whole history.

    An invalid or missing publication id fails the merge before anything is written, and so does a batch that
    comes before one already merged, because it would change the past.
    """
    spark = pubmed_raw.sparkSession
    invalid = pubmed_raw.where(int32_id("id").isNull()).select("id").limit(1).collect()
    if invalid:
        raise ValueError(f"invalid publication id: {invalid[0]['id']!r}; nothing was merged")
    log = BatchLog(spark, join_path(table_dir, "_commits"))
    landing = land_batches(pubmed_raw, join_path(table_dir, "_landing"))
    done = log.names()
    pending = [name for name in batch_names(landing) if name not in done]
    if done and pending and pending[0] < max(done):
        raise ValueError(f"batch {pending[0]} comes before {max(done)}, which is already merged")
    for step, name in enumerate(pending, log.next_step()):
        lines = publication_candidates(landing.where(F.col(BATCH) == name))
        rows = latest_versions(lines)
        state = F.struct("title", publication_date("date_text").alias("date"), "journal")
        states = rows.select("id", state.alias("state"), F.col("src_file").alias("valid_from"))
        last = last_states(_stored(spark, table_dir, step), lines.select("id"))
        changed = states.join(last, "id", "left").where(~F.col("state").eqNullSafe(F.col("last")))
        changed.select("id", "state.*", "valid_from").write.mode("overwrite").parquet(join_path(table_dir, "versions", f"step={step}"))
        log.record([name], step)
    return history(spark, table_dir)


def history(spark: SparkSession, table_dir: str) -> DataFrame:
    """All versions with ``valid_from``, the batch they begin with, and ``valid_to``, that of the next one (NULL: none)."""
    following = F.lead("valid_from").over(Window.partitionBy("id").orderBy("valid_from"))
    step = BatchLog(spark, join_path(table_dir, "_commits")).next_step()
    return _stored(spark, table_dir, step).withColumn("valid_to", following)


def as_of(versions: DataFrame, batch: str) -> DataFrame:
    """The publication table as it was after ``batch``: one row per id."""
    valid = (F.col("valid_from") <= batch) & (F.col("valid_to").isNull() | (F.col("valid_to") > batch))
    return versions.where(valid).select("id", "title", "date", "journal")


def publication_history(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return merge_history(tables.pubmed_raw(spark, root), out_dir or new_run_dir(spark, "publication-history"))
