"""Importance resampling: draw the documents whose word runs resemble those of a target.

Every run of one or more consecutive words is a feature and falls into a bucket by its CRC-32. A
bucket's gain compares how common it is in the target with how common it is in the documents; a
document's weight is the sum of its features' gains, and noise that depends on the document alone
turns the highest weights into a random draw in proportion to them.

Words are very unevenly frequent, so the vocabulary has a head and a tail. The checksums of frequent
words, and those of frequent pairs, are worked out once and sent to every worker. A CRC can be
carried on, so a pair that is not in the head continues from its first word's checksum. Both halves
count towards the same bucket totals, which are exact; the head only saves work.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentionkit.llm.benchmark_overlap import words_of
from mentionkit.llm.tables import ordered_places, stored
from mentionkit.llm.texts import map_texts, slices

#: The least share of all features that puts a word or pair into the head, so it holds at most 20,000 of each.
HEAD_SHARE = 1 / 20_000


class WordChecksums(dict):
    """CRC-32 of frequent words; any other word's is computed."""

    def __missing__(self, word: bytes) -> int:
        return crc32(word)


class PairChecksums(dict):
    """CRC-32 of frequent pairs; any other pair's continues from that of its first word."""

    def __init__(self, words: WordChecksums):
        self.words = words

    def __missing__(self, pair: tuple[bytes, bytes]) -> int:
        return crc32(b" " + pair[1], self.words[pair[0]])


@dataclass
class Vocabulary:
    """Checksums of all runs of up to ``longest`` words."""

    longest: int
    words: WordChecksums = field(default_factory=WordChecksums)
    pairs: PairChecksums | None = None

    @classmethod
    def of(cls, longest: int, frequent: Iterable[str]) -> Vocabulary:
        found = cls(longest)
        found.pairs = PairChecksums(found.words)
        for feature in frequent:
            run = tuple(feature.encode().split(b" "))
            if len(run) == 1:
                found.words[run[0]] = crc32(run[0])
            else:
                found.pairs[run] = crc32(b" ".join(run))
        return found

    def checksums(self, words: list[bytes]) -> list[int]:
        last = list(map(self.words.__getitem__, words))
        found = list(last)
        for size in range(2, self.longest + 1):
            if size == 2:
                last = list(map(self.pairs.__getitem__, zip(words, words[1:])))
            else:
                last = [crc32(b" " + word, state) for state, word in zip(last, words[size - 1 :])]
            found += last
        return found


def _runs(words: list[bytes], longest: int) -> list[bytes]:
    found = list(words)
    for size in range(2, longest + 1):
        found += map(b" ".join, zip(*(words[i:] for i in range(size))))
    return found


def feature_counts(texts: DataFrame, longest: int, buckets: int) -> DataFrame:
    """How often features occur: (bucket, feature, count) rows that add up to the exact totals.

    ``feature`` is a word or pair that is frequent in the texts it was counted over, and null in rows that count
    all other features of the bucket.
    """

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, (found,) in slices(batch.columns):
                counts = Counter()
                for text in found:
                    counts.update(_runs(words_of(text), longest))
                least = max(1.0, counts.total() * HEAD_SHARE)
                head = {run: n for run, n in counts.items() if n >= least and run.count(b" ") < 2}
                rest = [(crc32(run) % buckets, n) for run, n in counts.items() if run not in head]
                if rest:
                    places, numbers = np.array(rest, dtype=np.int64).T
                    np.add.at(tail, places, numbers)
                yield _counted([crc32(run) % buckets for run in head], [run.decode() for run in head], list(head.values()))
        held = np.flatnonzero(tail)
        yield _counted(held, [None] * len(held), tail[held])

    return texts.select("text").mapInArrow(tally, "bucket int, feature string, count long")


def _counted(places, features, counts) -> pa.RecordBatch:
    columns = [pa.array(places, pa.int32()), pa.array(features, pa.string()), pa.array(counts, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, names=["bucket", "feature", "count"])


def _totals(counts: DataFrame, buckets: int) -> np.ndarray:
    """Features per bucket; one row per bucket reaches the caller."""
    found = np.zeros(buckets, dtype=np.int64)
    for row in counts.groupBy("bucket").agg(F.sum("count").alias("count")).collect():
        found[row["bucket"]] = row["count"]
    return found


def bucket_gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the log of how much more common it is in the target, rounded down.

    Every bucket counts one feature more than it holds, so an empty one is defined.
    """
    here, there = float(own.sum() + len(own)), float(target.sum() + len(own))
    ratios = [(t + 1.0) * here / ((s + 1.0) * there) for s, t in zip(own.tolist(), target.tolist())]
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], dtype=np.int64)


def noise(seed: int, key: str) -> Column:
    """1000 times a Gumbel variate that the seed and the row's key decide, rounded down."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.ln(-F.ln((draw + 0.5) / 4294967296.0)))


def importance_sample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    longest: int = 2,
    buckets: int = 10_000,
    least_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Per row of ``docs``: doc_id, n_features, weight, score and rank, all long.

    ``percent`` of the documents with at least ``least_words`` words are drawn; their ranks count from 1 by
    score, ties by the smaller doc_id, and all other ranks are null. Words are runs of ASCII letters,
    digits and non-ASCII characters; A-Z are lower-cased. A null or empty text has no features and weight 0.
    A null doc_id draws like an empty one and is last among ties; rows that share a doc_id share their noise.
    Only the ``text`` of ``target`` is read; an empty target favours features that are rare in ``docs``.
    """
    counts = stored(feature_counts(docs, longest, buckets), "features")
    own = _totals(counts, buckets)
    gains = bucket_gains(own, _totals(feature_counts(target, longest, buckets), buckets))
    frequent = counts.where("feature is not null").groupBy("feature").agg(F.sum("count").alias("count"))
    head = [row["feature"] for row in frequent.where(F.col("count") >= float(own.sum()) * HEAD_SHARE).collect()]
    vocabulary = Vocabulary.of(longest, head)

    def weigh(texts: list[bytes]) -> tuple[list[int], list[int], list[int]]:
        words, features, weights = [], [], []
        for text in texts:
            found = words_of(text)
            places = np.array(vocabulary.checksums(found), dtype=np.int64) % buckets
            words.append(len(found))
            features.append(len(places))
            weights.append(int(gains[places].sum()))
        return words, features, weights

    weighed = map_texts(docs, weigh, "n_words long, n_features long, weight long")
    scored = weighed.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "n_features",
        "weight",
        (F.col("weight") + noise(seed, "doc_id")).alias("score"),
        (F.col("n_words") >= least_words).alias("eligible"),
    )
    scored = stored(scored, "weights")
    drawn = scored.where("eligible").count() * percent // 100
    placed = ordered_places(scored, [F.desc("eligible"), F.desc("score"), F.asc_nulls_last("doc_id")])
    return placed.select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("place") < drawn, F.col("place") + 1).alias("rank")
    )
