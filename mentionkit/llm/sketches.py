"""Bottom-k sketches as document fingerprints.

A fingerprint holds the ``k`` smallest hashes of a text's five-word shingles. Two fingerprints give
estimates of the texts' resemblance and containment, one gives the number of distinct shingles, and
the fingerprints of a document's parts merge into that of the union of their shingles. Fingerprints
are plain sorted arrays of numbers, and all estimates are column expressions.

The standard error of a resemblance r is sqrt(r * (1 - r) / k): at most 0.0625 for 64 hashes and 0.03 for 256.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mentionkit.llm.texts import map_texts, shingle_hashes

SIZE = 64
SHINGLE_WORDS = 5
#: Hashes are 63 bits wide, so that they sort alike as signed numbers.
RANGE = float(2**63)


def sketch(text: bytes, size: int = SIZE, words_each: int = SHINGLE_WORDS) -> np.ndarray:
    """The smallest distinct shingle hashes of a text, ascending; none if it has no words."""
    return np.unique(shingle_hashes(text, words_each) >> np.uint64(1)).astype(np.int64)[:size]


def fingerprint_texts(
    docs: DataFrame, texts: Sequence[str] = ("text",), keep: Sequence[str] = ("doc_id",), size: int = SIZE
) -> DataFrame:
    """The ``keep`` columns and, per column of ``texts``, its fingerprint as ``<column>_sketch``.

    Null and empty texts have an empty fingerprint. Equal texts have equal fingerprints, and every
    row gives one row.
    """

    def measure(*columns: list[bytes]) -> list[list[np.ndarray]]:
        known = {text: sketch(text, size) for text in set().union(*columns)}
        return [[known[text] for text in column] for column in columns]

    results = ", ".join(f"`{name}_sketch` array<long>" for name in texts)
    return map_texts(docs, measure, results, texts=texts, keep=keep)


def merged_fingerprints(parts: DataFrame, by: Sequence[str], column: str, size: int = SIZE) -> DataFrame:
    """One fingerprint per group of ``parts``: that of all shingles of the group's rows.

    Spark keeps the smallest hashes of each group before it shuffles, so a large group never meets
    in one task. Groups whose rows have empty fingerprints only are left with an empty one.
    """
    hashes = parts.select(*by, F.explode_outer(column).alias("hash"))
    rank = F.dense_rank().over(Window.partitionBy(*by).orderBy(F.col("hash").asc_nulls_last()))
    least = hashes.withColumn("rank", rank).where(F.col("rank") <= size)
    return least.groupBy(*by).agg(F.array_sort(F.collect_set("hash")).alias(column))


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of two texts' shingles that both have; two texts without shingles are alike."""
    union = F.slice(F.array_sort(F.array_union(a, b)), 1, size)
    both = F.size(F.array_intersect(union, F.array_intersect(a, b)))
    return F.when(F.size(union) == 0, 1.0).otherwise(both / F.size(union))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of different shingles; exact below ``size``."""
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise(
        F.lit((size - 1) * RANGE) / F.element_at(a, -1)
    )


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has too; 1 if the first has none."""
    alike = resemblance(a, b, size)
    shared = alike / (1 + alike) * (distinct_shingles(a, size) + distinct_shingles(b, size))
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, size)))


def as_text(a: Column) -> Column:
    """A fingerprint as one string of 16 hex digits per hash."""
    return F.array_join(F.transform(a, lambda value: F.lower(F.lpad(F.hex(value), 16, "0"))), "")
