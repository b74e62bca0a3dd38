import hashlib
import random
import re

import pytest

from mentionkit.llm import benchmark_overlap
from tests.llm.rows import documents

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def plain_report(text, items):
    def words(raw):
        return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), raw or ""))

    own, hit, found = words(text), set(), set()
    for item, raw in items:
        other = words(raw)
        size = min(10, len(other))
        windows = {tuple(other[i : i + size]) for i in range(len(other) - size + 1)} if other else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(str(item))
    return len(own), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


@pytest.mark.parametrize("pass_bytes", [1 << 20, 40])
def test_report_equals_brute_force(spark, monkeypatch, pass_bytes):
    monkeypatch.setattr(benchmark_overlap, "PASS_BYTES", pass_bytes)
    pick = random.Random(2)

    def made_up(count):
        return " ".join(pick.choices(["a", "b", "C", "é", "1,", "x-y"], k=count))

    texts = [(i, None if i % 17 == 0 else made_up(pick.randrange(60))) for i in range(80)]
    items = [(i, made_up(pick.randrange(9, 14))) for i in range(6)]
    items += [] if pass_bytes > 40 else [(100, "a b"), (101, ""), (102, None), (3, "é é a")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = benchmark_overlap.overlap_report(documents(spark, texts), benchmark).collect()
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"], r["contaminated"]) for r in rows}
    expected = {i: plain_report(text, items) for i, text in texts}
    assert got == expected
    kept = benchmark_overlap.without_benchmark_texts(documents(spark, texts * 2), benchmark)
    assert kept.columns == documents(spark, texts).columns
    assert sorted(row["doc_id"] for row in kept.collect()) == sorted(2 * [i for i in expected if not expected[i][-1]])


def test_longest_match_and_its_place(spark):
    item = "one two three four five six seven eight nine ten eleven twelve"
    docs = documents(spark, [(1, f"so it is {item} and more"), (2, "one two three")])
    found = benchmark_overlap.benchmark_matches(docs, spark.createDataFrame([(4, item)], "item_id long, text string"))
    matches = {row["doc_id"]: [tuple(match) for match in row["matches"]] for row in found.collect()}
    assert matches == {1: [("4", 3, 12)], 2: []}
