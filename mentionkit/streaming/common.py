"""Shared stream plumbing: file-stream readers and versioned result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionkit.sources.files import dataset_exists
from mentionkit.sources.tables import RAW_SCHEMAS
from mentionkit.storage import join_path


def read_batch_stream(spark: SparkSession, landing: str, table: str, max_files_per_trigger: int = 8) -> DataFrame:
    """Stream the Parquet batch files under ``landing`` with the raw schema of ``table``."""
    return (
        spark.readStream.schema(RAW_SCHEMAS[table])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", True)
        .parquet(landing)
    )


def run_to_completion(writer) -> None:
    """Start a stream writer that processes everything available, then stops."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


class KeyedResultTable:
    """A small result table replaced, key by key, from each micro-batch.

    Each micro-batch writes a complete new version named after its batch id and
    then points ``current`` at it; replaying a batch after a restart rewrites the
    same version, so updates are idempotent.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema: str):
        self.spark, self.path, self.keys, self.schema = spark, path, keys, schema
        self._known: int | None = None  # version last read or written by this process

    def _pointer(self) -> str:
        return join_path(self.path, "_current")

    def current_version(self) -> int | None:
        if self._known is not None:
            return self._known
        if not dataset_exists(self.spark, self._pointer()):
            return None
        self._known = self.spark.read.parquet(self._pointer()).agg(F.max("version")).first()[0]
        return self._known

    def read(self) -> DataFrame:
        version = self.current_version()
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(join_path(self.path, f"version={version}"))

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        previous = self.current_version()
        if previous is not None and previous >= batch_id:
            return
        # The micro-batch is used twice below; persisting it runs the stateful plan once.
        updates = updates.persist()
        merged = updates.select(*self.spark.createDataFrame([], self.schema).columns)
        if previous is not None:
            kept = self.read().join(updates.select(*self.keys), self.keys, "left_anti")
            merged = kept.unionByName(merged)
        merged.write.mode("overwrite").parquet(join_path(self.path, f"version={batch_id}"))
        updates.unpersist()
        pointer = self.spark.range(1).select(F.lit(batch_id).cast("long").alias("version"))
        pointer.write.mode("append").parquet(self._pointer())
        self._known = batch_id
