"""Connected components of large link tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionkit.llm.tables import stored


def join_labels(label: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Labels after linking positions ``left`` with ``right``; a label is the least position reachable.

    ``label`` must be such a labelling already (``arange`` at first).
    """
    while True:
        apart = label[left] != label[right]
        if not apart.any():
            return label
        left, right = left[apart], right[apart]
        high, low = np.maximum(label[left], label[right]), np.minimum(label[left], label[right])
        label = label.copy()
        np.minimum.at(label, high, low)
        while (label != (jumped := label[label])).any():
            label = jumped


def connected_components(links: DataFrame) -> DataFrame:
    """The least node reachable from every linked node, as (node, component).

    ``links`` has two columns of node numbers. Each round replaces links by links to the lowest
    neighbour, first for the higher neighbours of a node and then for its lower ones, so that every
    component shrinks to a star in a number of rounds that grows with the logarithm of its size. A
    node's links are only aggregated and joined, never gathered. Null nodes and links of a node to
    itself are ignored.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    edges = links.toDF("a", "b").where("a <> b").select(high.alias("a"), low.alias("b")).distinct()
    edges = stored(edges, "links")
    mark = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        edges = (
            small.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(small.select("a", F.col("least").alias("b")))
            .where("a <> b")
            .distinct()
        )
        edges = stored(edges, "links")
        summary = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
        was, mark = mark, edges.select(summary).first()[0]
        if mark == was:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )
