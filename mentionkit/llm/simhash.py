"""SimHash near-duplicate detection with bit-sliced distance counting.

Fingerprints within a few bits of each other link their documents. Two fingerprints of 64 bits cut
into ``max_bits + 2`` blocks agree on at least two whole blocks when they differ in ``max_bits`` bits
or fewer, so they meet under one of the tables that pair up blocks. Inside such a meeting, bit
planes are stored vertically, 64 fingerprints to a machine word: one exclusive-or gives a bit of 64
differences, carry-save counters add the bits of all 64 distances at once, and a word is abandoned
as soon as all its distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations, count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionkit.llm.components import connected_components, join_labels
from mentionkit.llm.tables import join_keys, stored
from mentionkit.llm.texts import map_texts, shingle_hashes

BITS = 64
#: Fingerprints compared in one go; larger meetings are split into pairs of parts of about half that.
TILE = 8192
FULL = np.uint64(2**64 - 1)


def simhash(hashes: np.ndarray) -> int:
    """A bit is set if it is set in more than half of the hashes."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    ones = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(ones, bitorder="little").view(np.int64)[0])


def near_pairs(prints: np.ndarray, ends: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of fingerprints at most ``max_bits`` apart: each row against the later ones before its end.

    Yields the pairs of one word per row at a time, so memory grows with the rows and not with the pairs.
    """
    padded = np.append(prints, np.zeros(-len(prints) % BITS, dtype=np.uint64))
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)
    rows = np.arange(len(prints))
    for step in count():
        word = rows // BITS + step
        inside = word * BITS < ends[rows]
        rows, word = rows[inside], word[inside]
        if not len(rows):
            return
        first = np.maximum(rows + 1 - word * BITS, 0).astype(np.uint64)
        unused = np.maximum((word + 1) * BITS - ends[rows], 0).astype(np.uint64)
        lanes = np.where(first < BITS, (FULL << (first % BITS)) & (FULL >> unused), np.uint64(0))
        left, near = _near_lanes(prints, planes, rows, word, lanes, max_bits)
        hit, lane = np.nonzero(np.unpackbits(near.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        yield left[hit], (left[hit] // BITS + step) * BITS + lane


def _near_lanes(prints, planes, rows, word, lanes, max_bits) -> tuple[np.ndarray, np.ndarray]:
    """The rows with near fingerprints among the ``lanes`` of their word, and those lanes."""
    width = max(1, max_bits.bit_length())
    start = 2**width - 1 - max_bits  # the counters run over at one bit more than allowed
    counters = [np.where(start >> i & 1, FULL, np.uint64(0)) * np.ones(len(rows), np.uint64) for i in range(width)]
    far = ~lanes
    for bit in range(BITS):
        carry = planes[bit][word] ^ (-(prints[rows] >> np.uint64(bit) & np.uint64(1)).astype(np.int64)).view(np.uint64)
        for i, counter in enumerate(counters):
            counters[i], carry = counter ^ carry, counter & carry
        far = far | carry
        if bit % 8 == 7:
            going = far != FULL
            rows, word, far = rows[going], word[going], far[going]
            counters = [counter[going] for counter in counters]
    return rows, ~far


def fingerprints(docs: DataFrame, words_each: int = 3, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Per row of ``docs``: the ``keep`` columns and ``print``, the SimHash of its whole text as a signed 64-bit number.

    A null text, an empty one and one of white space only have the fingerprint 0.
    """

    def measure(texts: list[bytes]) -> tuple:
        hashes = (shingle_hashes(text, words_each) for text in texts)
        return ([simhash(each) if len(each) else 0 for each in hashes],)

    return map_texts(docs, measure, "print long", texts=[text], keep=keep)


def whole_tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by ``tile``, cut only between tiles, so that a task holds a batch and a tile at most."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch])
        if len(rows):
            last = int(np.searchsorted(rows["tile"], rows["tile"].iloc[-1]))
            if last:
                yield rows[:last]
            rest = rows[last:]
    if rest is not None:
        yield rest


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints at most ``max_bits`` apart, directly or in steps.

    ``prints`` has one column, without repeats. Meetings of many fingerprints are dealt out as pairs
    of parts, so no task compares more than a tile at once. Within a tile only a spanning forest of
    the near pairs leaves the task; every such link comes from compared fingerprints.
    """
    edges = [BITS * i // (max_bits + 2) for i in range(max_bits + 3)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    signed = [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]
    tables = F.array(*(F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)))
    keyed = prints.toDF("print").select("print", F.explode(tables).alias("key"))
    shared = keyed.join(keyed.groupBy("key").count().where("count > 1"), "key")
    parts = F.ceil(F.col("count") * 2 / TILE)
    shared = shared.withColumn("parts", parts).withColumn("part", F.expr("pmod(xxhash64(print, key), parts)"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    tiles = shared.withColumn("other", other).select(
        F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("tile"), "print"
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_tiles(batches):
            tile, own = rows["tile"].to_numpy(), rows["print"].to_numpy()
            ends = np.searchsorted(tile, tile, side="right")
            label = np.arange(len(own))
            for left, right in near_pairs(own.view(np.uint64), ends, max_bits):
                label = join_labels(label, left, right)
            linked = label != np.arange(len(own))
            yield pd.DataFrame({"a": own[linked], "b": own[label[linked]]})

    dealt = tiles.repartition("tile").sortWithinPartitions("tile")
    return dealt.mapInPandas(compare, "a long, b long")


def with_component(prints: DataFrame, max_bits: int) -> DataFrame:
    """``prints`` (one row per fingerprint) with ``component``, the fingerprint that stands for its group."""
    groups = connected_components(near_links(prints.select("print"), max_bits))
    joined = prints.join(groups, prints["print"] == groups["node"], "left")
    return joined.select(*prints.columns, F.coalesce("component", "print").alias("component"))


def near_duplicate_groups(docs: DataFrame, words_each: int = 3, max_bits: int = 3) -> DataFrame:
    """Per row of ``docs``: doc_id, fingerprint (16 hex digits) and component_id.

    Documents link when their fingerprints differ in at most ``max_bits`` bits; component_id is the
    smallest doc_id reachable over links, the document's own included. Rows that repeat appear as
    often as they came. Documents without words have the fingerprint 0 and link like any other. A
    null doc_id is the component_id only of groups without any other.
    """
    own = stored(fingerprints(docs, words_each), "fingerprints")
    prints = own.groupBy("print").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("count"))
    named = stored(with_component(prints, max_bits), "groups")
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = named.join(least, "component").select("print", "count", "component_id")
    return join_keys(own, found, ["print"], own.count()).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def first_of_each_group(docs: DataFrame, words_each: int = 3, max_bits: int = 3) -> DataFrame:
    """The rows of ``docs`` that remain when one row of each near-duplicate group stays, with all its columns.

    The row with the smallest doc_id stays. A null doc_id counts as the largest, and rows with the same
    doc_id but unlike texts belong to groups of their own, so each of them can stay.
    """
    columns = docs.columns
    named = docs.withColumns({"__id": F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "__text": F.xxhash64("text")})
    own = stored(fingerprints(named, words_each, keep=["doc_id", "__id", "__text"]), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "__id", "__text")).alias("first")
    groups = with_component(own.groupBy("print").agg(first), max_bits)
    kept = groups.groupBy("component").agg(F.min("first").alias("first")).select("first.__id", "first.__text")
    return named.join(kept, ["__id", "__text"], "left_semi").dropDuplicates(["__id", "__text"]).select(columns)
