"""Erasing clients from the stored sales on request, for good.

A request is recorded first, so that every later delivery obeys it. The batches that hold requested clients are then
delivered again without their ids, which switches readers over at once and leaves other batches alone. Last, the
replaced versions of these batches are rewritten in place. If an erasure stops midway, the table stays complete,
and asking again finishes the work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionkit.plans.corrections import delivered_batches, requested_erasures, stored_deliveries, without_clients
from mentionkit.plans.incremental import BATCH, BatchLog
from mentionkit.sources.files import append_dataset
from mentionkit.storage import join_path


def erase_clients(clients: DataFrame, table_dir: str) -> list[str]:
    """Set the ``client_id`` of all ``clients`` to NULL in every version of the table that deliveries have stored.

    No line is removed and no other value changes. Returns the names of the batches that were rewritten.
    """
    spark = clients.sparkSession
    append_dataset(clients.select(F.col("client_id").cast("bigint")).where("client_id is not null").distinct(), join_path(table_dir, "_erasures"))
    requested = requested_erasures(spark, table_dir)

    current = delivered_batches(spark, table_dir)
    held = current.join(requested, "client_id", "left_semi").select(BATCH).distinct().collect()  # one row per file
    names = sorted(row[BATCH] for row in held)
    if names:
        log = BatchLog(spark, join_path(table_dir, "_deliveries"))
        step = log.next_step()
        rows = without_clients(current.where(F.col(BATCH).isin(names)).drop("step"), requested)
        rows.write.mode("overwrite").partitionBy(BATCH).parquet(join_path(table_dir, "data", f"step={step}"))
        log.record(names, step)

    stored = stored_deliveries(spark, table_dir)
    touched = stored.join(requested, "client_id", "left_semi").select("step", BATCH).distinct()
    old = without_clients(stored.join(F.broadcast(touched), ["step", BATCH], "left_semi"), requested)  # one row per file and step
    old.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("step", BATCH).parquet(join_path(table_dir, "data"))
    return names
