"""Comparison of two copies of a table that has no key, by checksums first and by lines where they differ."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentionkit.sources.files import append_dataset
from mentionkit.storage import join_path

#: Parts that a copy is divided into. Only the lines of differing parts are compared.
PARTS = 4096


def _part(by: str) -> Column:
    return F.pmod(F.xxhash64(by), F.lit(PARTS)).cast("int")


def part_checksums(table: DataFrame, by: str) -> DataFrame:
    """Per part of ``table`` (by the hash of column ``by``): its lines and a checksum that ignores their order.

    The checksum adds up the lines' hashes, so lines that occur a different number of times show, too.
    """
    values = [column for name in table.columns for column in (F.col(name).isNull(), F.col(name))]
    line = F.xxhash64(*values).cast("decimal(38,0)")
    return table.groupBy(_part(by).alias("part")).agg(F.count(F.lit(1)).alias("lines"), F.sum(line).alias("checksum"))


def line_differences(first: DataFrame, second: DataFrame, by: str, out_dir: str) -> DataFrame:
    """Every distinct line that does not occur equally often in both tables, with ``first_count`` and ``second_count``.

    Both tables have the same columns; NULLs compare equal. ``by`` names a column whose values keep lines that may
    differ together, such as a date. The checksums of both stay in ``out_dir``.
    """
    spark = first.sparkSession
    stored = []
    for name, table in (("first", first), ("second", second.select(*first.columns))):
        path = join_path(out_dir, f"{name}_checksums")
        append_dataset(part_checksums(table, by), path)
        stored.append(spark.read.parquet(path).withColumnsRenamed({"lines": f"{name}_lines", "checksum": f"{name}_checksum"}))
    same = F.col("first_lines").eqNullSafe(F.col("second_lines")) & F.col("first_checksum").eqNullSafe(F.col("second_checksum"))
    differing = F.broadcast(stored[0].join(stored[1], "part", "full").where(~same).select("part"))  # at most PARTS rows
    counts = {"first_count": (1, 0), "second_count": (0, 1)}
    sides = [
        table.select("*", _part(by).alias("part"), *(F.lit(ones[i]).alias(name) for name, ones in counts.items()))
        .join(differing, "part", "left_semi")
        .drop("part")
        for i, table in enumerate((first, second))
    ]
    sums = sides[0].unionByName(sides[1]).groupBy(*first.columns).agg(*(F.sum(name).alias(name) for name in counts))
    return sums.where("first_count <> second_count")
