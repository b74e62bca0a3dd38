"""Running a Python function over whole texts inside Spark tasks, with bounded memory.

Operators that need byte or array work per text hand a function to :func:`map_texts`.
Spark partitions the rows; each task walks its Arrow batches in slices of a few megabytes,
so neither a batch of long documents nor a large partition is held as Python objects.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Text bytes handed to a function at once; a longer text forms a slice of its own.
SLICE_BYTES = 4 << 20


def slices(columns: Sequence[pa.Array], most: int = SLICE_BYTES) -> Iterator[tuple[int, list[list[bytes]]]]:
    """Consecutive runs of rows as (first row, UTF-8 texts of each column); null reads as empty."""
    raw = [column.cast(pa.large_binary()).fill_null(b"") for column in columns]
    ends = np.cumsum(sum(pc.binary_length(each).to_numpy(zero_copy_only=False) for each in raw))
    start = 0
    while start < len(ends):
        base = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, base + most, side="right")))
        yield start, [each.slice(start, end - start).to_pylist() for each in raw]
        start = end


def map_texts(
    docs: DataFrame,
    function: Callable[..., Sequence],
    results: str,
    texts: Sequence[str] = ("text",),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """The ``keep`` columns of every row and the ``results`` that ``function`` gives for its texts.

    ``results`` is a DDL list of columns. ``function`` takes one list of UTF-8 texts per column of
    ``texts`` and returns one sequence of values per result. Every row gives one row. Other columns
    of ``docs`` are not read, so their names cannot clash.
    """
    schema = StructType([docs.schema[name] for name in keep] + StructType.fromDDL(results).fields)
    arrow = to_arrow_schema(schema)
    kept = len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.columns
            for start, values in slices(columns[kept:]):
                rows = len(values[0])
                made = [pa.array(each, type=arrow.field(kept + i).type) for i, each in enumerate(function(*values))]
                same = [column.slice(start, rows).cast(arrow.field(i).type) for i, column in enumerate(columns[:kept])]
                yield pa.RecordBatch.from_arrays(same + made, schema=arrow)

    own = [docs[name] for name in keep] + [docs[name].alias(f"text_{i}") for i, name in enumerate(texts)]
    return docs.select(own).mapInArrow(run, schema)


def shingle_hashes(text: bytes, words_each: int, seed: int = 42) -> np.ndarray:
    """XXH64 of every run of ``words_each`` words, repeats included.

    Words are separated by ASCII white space; A-Z are lower-cased. A text with fewer words is one
    run of all its words, and a text without words has none.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    size = max(1, len(words) - words_each + 1)
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:size].tolist(), ends[-size:].tolist())
    return np.fromiter((digest(joined[a:b], seed) for a, b in spans), dtype=np.uint64, count=size)
