"""Words around mentions and misspelt names, compared with plain Python versions on made-up titles."""

import random
from collections import Counter, defaultdict

import pytest
import regex

from mentionkit.operators.graph import bipartite_cores
from mentionkit.operators.misspellings import one_edit_pairs
from mentionkit.plans import mention_words

WORD = regex.compile(r"[\p{L}\p{N}]+")

# Invented names: padded, of several words, with a sign at an end, of one letter, without any letter.
NAMES = [
    ("A1", "VELORIXAN"), ("A1", "Velorixan forte"), ("A1", "VELORIXAN"), ("B2", "lori"), ("B2", " sul "), ("C3", "-Ä"), ("C3", "ÄÄ"),
    ("D4", "..."), ("D4", None), ("E5", "X"), ("F6", "FORTE."),
]
PIECES = ["velorixan", "Velorixan", "forte", "FORTE.", "sul", " sul ", "-ä", "ÄÄÄ", "glorify", "x", "and", "straße", "...", "--", "(in)", "42", "cats"]


def _titles():
    pick = random.Random(4)
    made = [pick.choice([" ", "", ", "]).join(pick.choices(PIECES, k=pick.randrange(1, 9))) for _ in range(250)]
    return made + [None, "", "velorixan", "velorixan velorixan cats", "velorixan cats", "velorixan cats"]


def _docs(spark, titles):
    return spark.createDataFrame([(title,) for title in titles], "title string")


def _plain_context(names, titles):
    counts = defaultdict(Counter)
    for title in titles:
        text, near = (title or "").upper(), set()
        words = [match.span() for match in WORD.finditer(text)]
        for code, name in {(code, name.upper()) for code, name in names if name and WORD.search(name)}:
            start = text.find(name)
            while start >= 0:
                end = start + len(name)
                before = [span for span in words if span[1] <= start]
                after = [span for span in words if span[0] >= end]
                near |= {(code, text[slice(*span)]) for span in before[-1:] + after[:1]}
                start = text.find(name, start + 1)
        for code, word in near:
            counts[code][word] += 1
    return sorted(
        (code, rank, word, lines)
        for code, found in counts.items()
        for rank, (word, lines) in enumerate(sorted(found.items(), key=lambda item: (-item[1], item[0].encode()))[:10], 1)
    )


def test_context_words_equal_a_plain_count(spark):
    drugs = spark.createDataFrame(NAMES, "atccode string, drug string")
    got = mention_words.mention_context_words(drugs, _docs(spark, _titles()).repartition(3))
    assert sorted(map(tuple, got.collect())) == _plain_context(NAMES, _titles())


def _one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_one_edit_pairs_equal_all_pairs_compared(spark):
    pick = random.Random(5)
    words = ["".join(pick.choices("abß", k=pick.randrange(7))) for _ in range(200)] + [None]
    names = ["".join(pick.choices("abß", k=pick.randrange(7))) for _ in range(60)] + [None]
    got = one_edit_pairs(spark.createDataFrame([(w,) for w in words], "word string"), spark.createDataFrame([(n,) for n in names], "name string"))
    expected = {(w, n) for w in words for n in names if w is not None and n is not None and _one_apart(w, n)}
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_misspelt_names(spark):
    drugs = [("A1", " Velorixan"), ("A2", "VELORIXAN"), ("A2", "VELORIXAN"), ("B1", "VELORIXAM"), ("C1", "SULA"), ("D1", "TWO WORDS"), ("E1", None)]
    titles = ["veloixan, VELOIXAN and velorixan", "Velorixam velorixans", "veloixan sul", "velorixao", "aveloixan two wrds", None]
    got = mention_words.misspelt_drug_mentions(spark.createDataFrame(drugs, "atccode string, drug string"), _docs(spark, titles))
    assert sorted(map(tuple, got.collect())) == [
        ("A1", "VELORIXAN", "VELOIXAN", 2), ("A1", "VELORIXAN", "VELORIXAO", 1),
        ("A2", "VELORIXAN", "VELOIXAN", 2), ("A2", "VELORIXAN", "VELORIXAO", 1),
        ("B1", "VELORIXAM", "VELORIXAO", 1),
    ]


def test_misspelt_names_split_the_titles_once(spark):
    drugs = spark.createDataFrame([("A1", "VELORIXAN")], "atccode string, drug string")
    found = mention_words.misspelt_drug_mentions(drugs, _docs(spark, ["veloixan"]))
    assert found._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all(") == 1


def test_one_edit_pairs_keep_further_columns(spark):
    words = spark.createDataFrame([("abd", 2), ("abd", 2), ("abd", None), ("xyz", 1), (None, 4)], "word string, lines int")
    names = spark.createDataFrame([("abc",), ("abc",), ("ab",), (None,)], "name string")
    assert set(map(tuple, one_edit_pairs(words, names).collect())) == {("abd", n, name) for n in (2, None) for name in ("abc", "ab")}


def _peeled(links, lefts):
    """Core numbers by taking away nodes of too few neighbours, one k after the other."""
    near = defaultdict(set)
    for a, b in links:
        near["left", a].add(("right", b))
        near["right", b].add(("left", a))
    cores = {("left", a): 0 for a in lefts} | dict.fromkeys(near, 0)
    for k in range(1, len(near) + 1):
        while thin := [node for node, others in near.items() if len(others) < k]:
            for node in thin:
                for other in near.pop(node):
                    if other in near:
                        near[other].discard(node)
        cores |= dict.fromkeys(near, k)
    return sorted((node, side, core) for (side, node), core in cores.items())


@pytest.mark.parametrize("links", [0, 40, 300])
def test_core_numbers_equal_peeling(spark, links):
    pick = random.Random(links)
    edges = [(f"d{min(pick.randrange(30), pick.randrange(30))}", f"j{pick.randrange(12)}") for _ in range(links)]
    edges += [("hub", f"j{i}") for i in range(12)] if links else []
    lefts = sorted({a for a, _ in edges} | {"alone"})
    got = bipartite_cores(spark.createDataFrame(edges, "left string, right string"), spark.createDataFrame([(a,) for a in lefts], "left string"))
    assert sorted(map(tuple, got.collect())) == _peeled(edges, lefts)
