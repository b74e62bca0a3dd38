"""Text quality scores from random-indexing word vectors and a small neural network.

Random indexing gives every word a fixed sparse random index vector; a word's own vector is the sum
of the index vectors of its neighbours over the whole corpus, so words used alike get like vectors.
A document is the average of its words' vectors, their squares and their products with the next word's. A two-layer network learned on
labelled documents scores it, and a temperature fitted on held-back rows makes the scores
probabilities.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionkit.llm.tables import stored
from mentionkit.llm.texts import map_texts, slices

#: Words share this many vectors by a hash, which bounds the model whatever the vocabulary.
BUCKETS = 8192
WIDTH = 32
ONES = 4
#: Runs of letters and digits (any non-ASCII byte counts as a letter), and runs of other visible signs.
TOKEN = re.compile(rb"[A-Za-z0-9\x80-\xff]+|[^\sA-Za-z0-9\x80-\xff]+")

_random = np.random.default_rng(7)
PLACES = np.argsort(_random.random((BUCKETS, WIDTH)), axis=1)[:, :ONES]
SIGNS = _random.choice([-1.0, 1.0], (BUCKETS, ONES))


class _Buckets(dict):
    """Bucket of each word seen so far, by a hash that does not depend on the process."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = bucket = zlib.crc32(word) % BUCKETS
        return bucket


BUCKET_OF = _Buckets()


def word_buckets(text: bytes) -> np.ndarray:
    words = TOKEN.findall(text)
    return np.fromiter(map(BUCKET_OF.__getitem__, words), dtype=np.int64, count=len(words))


def neighbour_sums(texts: list[bytes]) -> np.ndarray:
    """Sum of the neighbours' index vectors for every bucket."""
    rows = [word_buckets(text) for text in texts]
    left = np.concatenate([row[:-1] for row in rows])
    right = np.concatenate([row[1:] for row in rows])
    sums = np.zeros(BUCKETS * WIDTH)
    for word, other in ((left, right), (right, left)):
        for i in range(ONES):
            sums += np.bincount(word * WIDTH + PLACES[other, i], weights=SIGNS[other, i], minlength=len(sums))
    return sums.reshape(BUCKETS, WIDTH)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Unit vectors of all buckets, summed over every text of ``docs`` and freed of their common direction."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((BUCKETS, WIDTH))
        for batch in batches:
            for _, (texts,) in slices(batch.columns):
                sums += neighbour_sums(texts)
        used = np.flatnonzero(sums.any(axis=1))
        columns = [pa.array(used)] + [pa.array(sums[used, i]) for i in range(WIDTH)]
        yield pa.RecordBatch.from_arrays(columns, names=["bucket", *names])

    names = [f"v{i}" for i in range(WIDTH)]
    parts = docs.select("text").mapInArrow(add, "bucket long, " + ", ".join(f"{name} double" for name in names))
    total = parts.groupBy("bucket").agg(*(F.sum(name).alias(name) for name in names)).toPandas()
    vectors = np.zeros((BUCKETS, WIDTH))
    vectors[total["bucket"]] = total[names]
    vectors -= vectors.sum(axis=0) * np.abs(vectors).sum(axis=1, keepdims=True) / max(1.0, np.abs(vectors).sum())
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return vectors.astype(np.float32)


def pooled(text: bytes, vectors: np.ndarray) -> np.ndarray:
    """Mean of the words' vectors, of their squares and of their products with the next word's vector.

    The products tell running text from repetition. A text without words gives zeros.
    """
    buckets = word_buckets(text)
    total = np.zeros(3 * vectors.shape[1])
    for start in range(0, len(buckets), BUCKETS):
        own = vectors[buckets[start : start + BUCKETS + 1]]
        here = own[:BUCKETS]
        total += np.concatenate([here.sum(axis=0), (here**2).sum(axis=0), (own[:-1] * own[1:]).sum(axis=0)])
    return total / max(1, len(buckets))


@dataclass
class Network:
    """Two layers with a temperature: probability of label 1 for rows of features."""

    mean: np.ndarray
    scale: np.ndarray
    first: np.ndarray
    second: np.ndarray
    temperature: float = 1.0

    def margin(self, features: np.ndarray) -> np.ndarray:
        ready = np.clip((features - self.mean) / self.scale, -8, 8)
        hidden = np.tanh(np.c_[ready, np.ones(len(ready))] @ self.first)
        return np.c_[hidden, np.ones(len(ready))] @ self.second

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(features) / self.temperature, -30, 30)))

    @classmethod
    def learn(cls, features: np.ndarray, labels: np.ndarray, hidden: int = 24, steps: int = 400) -> Network:
        """Fit by Adam on four fifths of the rows and set the temperature on the rest."""
        random = np.random.default_rng(3)
        back = random.random(len(labels)) < 0.2 if len(labels) >= 50 else np.zeros(len(labels), dtype=bool)
        x, y = features[~back], labels[~back]
        net = cls(x.mean(axis=0), x.std(axis=0) + 1e-6, random.normal(0, 0.1, (x.shape[1] + 1, hidden)), np.zeros(hidden + 1))
        ready = np.c_[np.clip((x - net.mean) / net.scale, -8, 8), np.ones(len(x))]
        moments = [np.zeros_like(net.first), np.zeros_like(net.second)] * 2
        for step in range(1, steps + 1):
            middle = np.c_[np.tanh(ready @ net.first), np.ones(len(x))]
            error = (1 / (1 + np.exp(-np.clip(middle @ net.second, -30, 30))) - y) / len(y)
            back_error = np.outer(error, net.second[:-1]) * (1 - middle[:, :-1] ** 2)
            slopes = [ready.T @ back_error + 1e-5 * net.first, middle.T @ error + 1e-5 * net.second]
            for i, (weights, slope) in enumerate(zip((net.first, net.second), slopes)):
                moments[i] = 0.9 * moments[i] + 0.1 * slope
                moments[i + 2] = 0.99 * moments[i + 2] + 0.01 * slope**2
                weights -= 0.02 * moments[i] / (1 - 0.9**step) / (np.sqrt(moments[i + 2] / (1 - 0.99**step)) + 1e-8)
        if back.any():
            margin, truth = net.margin(features[back]), labels[back] * 2 - 1
            options = np.geomspace(0.25, 8, 60)
            net.temperature = float(min(options, key=lambda t: np.logaddexp(0, -truth * margin / t).sum()))
        return net


def quality_scores(docs: DataFrame, labels: DataFrame, most_labelled: int = 20_000) -> DataFrame:
    """Per row of ``docs``: doc_id and score, the probability that its whole text has label 1.

    Word vectors come from all texts. The network is fitted on ``labels`` (doc_id, quality 0 or 1;
    null labels are skipped), on about ``most_labelled`` of them at most, chosen by a hash of doc_id; only these
    rows leave the tasks. A null or empty text is scored as a text without words. Without any label every score is 0.5.
    """
    vectors = word_vectors(docs)
    features = stored(map_texts(docs, lambda texts: ([pooled(text, vectors) for text in texts],), "features array<double>"), "features")
    known = labels.where("quality is not null").select("doc_id", F.col("quality").cast("double").alias("label"))
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) * known.count()
    chosen = features.join(known, "doc_id").where(share < most_labelled * 1_000_000)
    sample = chosen.select(F.col("features").cast("array<float>"), "label").toPandas()
    if sample.empty:
        return features.select("doc_id", F.lit(0.5).alias("score"))
    network = Network.learn(np.stack(sample["features"]), sample["label"].to_numpy())

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                yield pd.DataFrame({"doc_id": rows["doc_id"], "score": network.score(np.stack(rows["features"]))})

    return features.mapInPandas(score, features.select("doc_id", F.lit(0.5).alias("score")).schema)
