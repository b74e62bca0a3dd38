import math
import random
import warnings
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from mentionkit.llm import languages, mixing, quality, sharding, sketches
from tests.llm.rows import documents, language_rows


def test_languages_of_unseen_texts(spark):
    model = languages.learn_languages(documents(spark, language_rows(200)))
    unseen = language_rows(100, seed=9)
    found = languages.identify_languages(documents(spark, [*unseen, (500, "123 !"), (501, None)]), model).collect()
    assert {row["doc_id"]: row["lang_pred"] for row in found} == {i: lang for i, _, lang in unseen} | {500: "und", 501: "und"}
    assert all(0 <= row["score"] <= 1 for row in found)


def test_quality_of_held_out_rows(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    scores = quality.quality_scores(docs, labels.where("doc_id % 3 <> 1"))
    judged = scores.join(labels.where("doc_id % 3 = 1"), "doc_id").select("score", "quality").collect()
    assert sum((row["score"] >= 0.5) == (row["quality"] == 1) for row in judged) / len(judged) > 0.95


def test_rates_meet_targets(spark):
    rows = language_rows(400)
    docs = documents(spark, [row for row in rows if row[2] == "aa" or row[0] % 5 == 0])
    domains, members = mixing.domain_posteriors(docs, docs, "lang")
    assert domains == ["aa", "bb"]
    natural = members.agg(F.sum(F.expr("tokens * p0")), F.sum(F.expr("tokens * p1"))).first()
    for targets in ([natural[0] / 2, natural[1] * 3], [0.0, natural[1]]):
        fitted = mixing.fit_rates(members, targets)
        got = fitted.agg(F.sum(F.expr("rate * tokens * p0")), F.sum(F.expr("rate * tokens * p1")), F.min("rate")).first()
        assert all(abs(a - b) <= 0.01 * sum(targets) for a, b in zip(got, targets)) and got[2] >= 0
    copies = Counter(row["doc_id"] for row in mixing.mixed(docs, docs).collect())
    assert set(copies) == {row["doc_id"] for row in docs.collect()} and max(copies.values()) > 1


def test_weights_set_the_token_shares_and_misses_are_told(spark):
    rows = [row for row in language_rows(400) if row[2] == "aa" or row[0] % 5 == 0]
    docs = documents(spark, rows)

    def shares(frame):
        words = Counter()
        for row in frame.collect():
            words[row["lang"]] += len(row["text"].split())
        return {lang: count / sum(words.values()) for lang, count in words.items()}

    assert shares(docs)["bb"] < 0.25
    with warnings.catch_warnings():
        warnings.filterwarnings("error", message="no allowed rates")
        even = shares(mixing.mixed(docs, docs, weights={"aa": 1, "bb": 1}))
    assert abs(even["bb"] - 0.5) < 0.05
    with pytest.warns(UserWarning, match="aa .* instead of 0"):
        mixing.mixing_rates(docs, docs, weights={"aa": 0, "bb": 1})
    with pytest.raises(ValueError, match="bb"):
        mixing.mixing_rates(docs, docs, weights={"aa": 1})


def test_posteriors_equal_a_plain_classifier(spark):
    rows = [*language_rows(120), (500, "kolo schwup kolo"), (501, None), (502, "unseen words")]
    docs = documents(spark, rows)
    domains, members = mixing.domain_posteriors(docs, docs, "lang", vocabulary=6)
    words = {lang: Counter(word for _, text, own in language_rows(120) if own == lang for word in text.split()) for lang in domains}
    # The JVM lower-cases like Python for these made-up words.
    both = words["aa"] + words["bb"]
    top = sorted(both, key=lambda word: (-both[word], word))[:6]
    sizes = {lang: sum(words[lang][word] for word in top) + 0.5 * 6 for lang in domains}
    got = {row["doc_id"]: row for row in members.collect()}
    for doc_id, text, *_ in rows:
        own = (text or "").split()
        known = [word for word in own if word in top]
        weight = min(1, mixing.EVIDENCE / max(1, len(known)))
        scores = [weight * sum(math.log((words[lang][word] + 0.5) / sizes[lang]) for word in known) for lang in domains]
        likely = [math.exp(score - max(scores)) for score in scores]
        assert got[doc_id]["tokens"] == len(own)
        assert abs(got[doc_id]["p0"] - likely[0] / sum(likely)) < 1e-9


def test_shards_are_even_and_keep_groups_together(spark):
    pick = random.Random(8)
    texts = [f"text {pick.randrange(150)}" for _ in range(300)] + ["hot"] * 200 + [None] * 3 + [f"single {i}" for i in range(314)]
    rows = sharding.balanced_shards(documents(spark, list(enumerate(texts))), shards=8).collect()
    slots = defaultdict(list)
    shards = defaultdict(set)
    for row in rows:
        slots[row["shard"]].append(row["slot"])
        shards[texts[row["doc_id"]]].add(row["shard"])
    assert len(rows) == len(texts) and sorted(map(len, slots.values())) == [102] * 7 + [103]
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert len(shards.pop("hot")) <= 5
    assert sum(len(own) == 1 for own in shards.values()) >= 0.95 * len(shards)


def test_full_shards_cut_few_groups(spark):
    texts = ["hot"] * 2000 + [f"pair {i // 2}" for i in range(4000)]
    shards = defaultdict(set)
    sizes = Counter()
    for row in sharding.balanced_shards(documents(spark, list(enumerate(texts)))).collect():
        shards[texts[row["doc_id"]]].add(row["shard"])
        sizes[row["shard"]] += 1
    assert set(sizes.values()) == {150} and len(sizes) == 40
    assert len(shards.pop("hot")) == 14
    assert sum(len(own) > 1 for own in shards.values()) < 40


def test_related_documents_are_brought_together(spark):
    # Made-up texts: 400 pairs of related texts, a related group of four of which two are equal, and texts without links.
    rows = [(i, f"text {i}") for i in range(2000)] + [(2000, "same"), (2001, "same"), (2002, "other"), (2003, None)]
    groups = [(i, i % 400) for i in range(800)] + [(i, 9999) for i in range(2000, 2004)] + [(1999, None), (777777, 5)]
    related = spark.createDataFrame(groups, "doc_id long, group long")
    placed = {row["doc_id"]: row for row in sharding.balanced_shards(documents(spark, rows), 20, related).collect()}
    sizes = Counter(row["shard"] for row in placed.values())
    assert len(placed) == 2004 and max(sizes.values()) - min(sizes.values()) <= 1
    assert len({(row["shard"], row["slot"]) for row in placed.values()}) == 2004
    assert all(row["slot"] < sizes[row["shard"]] for row in placed.values())
    assert sum(placed[i]["shard"] == placed[i + 400]["shard"] for i in range(400)) >= 380
    assert placed[2000]["shard"] == placed[2001]["shard"]


def test_sketch_estimates(spark):
    words = [f"w{i}" for i in range(3000)]
    rows = [(0, " ".join(words)), (1, " ".join(words[:2000])), (2, " ".join(words[1000:])), (3, ""), (4, "few words only")]
    prints = sketches.fingerprint_texts(documents(spark, rows), size=256)
    pairs = prints.alias("a").join(prints.alias("b"), F.col("a.doc_id") < F.col("b.doc_id"))
    a, b = F.col("a.text_sketch"), F.col("b.text_sketch")
    measured = pairs.select(
        F.struct("a.doc_id", "b.doc_id").alias("pair"),
        sketches.resemblance(a, b, 256).alias("alike"),
        sketches.containment(b, a, 256).alias("inside"),
        sketches.distinct_shingles(a, 256).alias("n"),
    )
    got = {tuple(row["pair"]): row for row in measured.collect()}
    assert abs(got[0, 1]["alike"] - 2 / 3) < 0.1 and abs(got[1, 2]["alike"] - 1 / 3) < 0.1
    assert got[0, 1]["inside"] > 0.85 and abs(got[0, 1]["n"] / 2996 - 1) < 0.2 and got[0, 3]["alike"] == 0
    whole = sketches.merged_fingerprints(prints.where("doc_id in (1, 2)").withColumn("g", F.lit(1)), ["g"], "text_sketch", 256)
    separate = prints.where("doc_id = 0").first()["text_sketch"]
    assert len(set(whole.first()["text_sketch"]) & set(separate)) >= 250


def test_resemblance_errors_of_the_default_size(spark):
    rows = []
    for i in range(200):
        words = [f"w{i}x{j}" for j in range(600)]
        rows += [(2 * i, " ".join(words[:500])), (2 * i + 1, " ".join(words[100:]))]
    prints = sketches.fingerprint_texts(documents(spark, rows)).withColumn("pair", F.expr("doc_id div 2"))
    pairs = prints.where("doc_id % 2 = 0").join(prints.where("doc_id % 2 = 1").select("pair", F.col("text_sketch").alias("other")), "pair")
    errors = [row[0] - 396 / 596 for row in pairs.select(sketches.resemblance(F.col("text_sketch"), F.col("other"))).collect()]
    assert abs(sum(errors) / 200) < 0.015
    assert (sum(error**2 for error in errors) / 200) ** 0.5 < 0.07
