"""Importance resampling equals a plain Python version, whatever the head of the vocabulary holds."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from mentionkit.llm import importance
from tests.llm.rows import ODD_TEXTS, documents

WORD = re.compile(r"[0-9a-z\u0080-\U0010ffff]+")


def _features(text, longest):
    words = WORD.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    return len(words), [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def _plainly(rows, target, longest, buckets, percent, least_words):
    def bucket(feature):
        return crc32(feature.encode()) % buckets

    own = Counter(bucket(f) for _, text in rows for f in _features(text, longest)[1])
    aim = Counter(bucket(f) for text in target for f in _features(text, longest)[1])
    s, t = own.total() + buckets, aim.total() + buckets
    gain = [math.floor(1000 * math.log((aim[b] + 1) * s / ((own[b] + 1) * t))) for b in range(buckets)]
    found, able = {}, []
    for doc_id, text in rows:
        words, features = _features(text, longest)
        weight = sum(gain[bucket(f)] for f in features)
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        found[doc_id] = [len(features), weight, score, None]
        able += [(-score, doc_id)] * (words >= least_words)
    for rank, (_, doc_id) in enumerate(sorted(able)[: len(able) * percent // 100], 1):
        found[doc_id][3] = rank
    return {key: tuple(value) for key, value in found.items()}


@pytest.mark.parametrize("longest", [1, 2, 3])
@pytest.mark.parametrize("head_share", [importance.HEAD_SHARE, 0.02, 2.0])
def test_equals_a_plain_version(spark, monkeypatch, longest, head_share):
    monkeypatch.setattr(importance, "HEAD_SHARE", head_share)
    pick = random.Random(longest)
    words = ["river", "Castle", "été", "42", "x"] + [f"w{i}" for i in range(60)]
    weights = [1 / (i + 1) for i in range(len(words))]
    rows = [(i, ", ".join(pick.choices(words, weights, k=pick.randrange(60)))) for i in range(150)]
    rows += list(enumerate(ODD_TEXTS, 500))
    target = ["river castle, river", "Été 42 w3 w3", None, ""]
    aim = spark.createDataFrame([(text,) for text in target], "text string")
    got = importance.importance_sample(documents(spark, rows).repartition(3), aim, 30, longest, 97, 5)
    assert {row[0]: tuple(row)[1:] for row in got.collect()} == _plainly(rows, target, longest, 97, 30, 5)


def test_the_head_holds_frequent_words_and_pairs(spark):
    docs = documents(spark, [(i, "red fox " * 50 + f"rare{i}") for i in range(20)])
    counts = importance.feature_counts(docs, 2, 10)
    assert {"red", "fox", "red fox", "fox red"} <= {row["feature"] for row in counts.collect()}
    assert sum(row["count"] for row in counts.collect()) == 20 * (101 + 100)


def test_rows_without_or_with_shared_doc_ids_stay(spark):
    docs = documents(spark, [(None, "one two"), (None, None), (7, "one two"), (7, "one two")])
    got = importance.importance_sample(docs, docs, percent=100, least_words=1).collect()
    assert sorted((str(row["doc_id"]), row["rank"]) for row in got if row["rank"]) == sorted(
        (str(row["doc_id"]), i) for i, row in enumerate(sorted((r for r in got if r["rank"]), key=lambda r: r["rank"]), 1)
    )
    assert len(got) == 4 and sum(row["rank"] is None for row in got) == 1
