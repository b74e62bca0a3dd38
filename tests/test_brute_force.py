"""Queries without reference SQL, checked against plain Python over the smallest tables."""

import itertools
import os
import re

import pytest

from mentionkit import reports
from mentionkit.plans.sql_views import register_views


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_components_match_union_find(spark, folder):
    edges = reports.drug_journal_mentions(spark, folder).collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for e in edges:
        find(("drug", e.drug_atccode))
        if e.journal is not None:
            a, b = find(("drug", e.drug_atccode)), find(("journal", e.journal))
            if a != b:
                parent[a] = b
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    expected = {}
    for members in groups.values():
        smallest = min(code for kind, code in members if kind == "drug")
        for node in members:
            expected[node] = smallest
    got = {(r.kind, r.node): r.component for r in reports.drug_journal_components(spark, folder).collect()}
    assert got == expected


def test_near_duplicates_match_all_pairs(spark, folder):
    titles = {r.title for r in spark.read.parquet(os.path.join(folder, "pubmed_raw.parquet")).collect() if r.title is not None}

    def words(t):
        return set(re.findall(r"[^\W_]+", t.lower()))

    candidates = sorted(t for t in titles if len(words(t)) >= 5)
    expected = {}
    for a, b in itertools.combinations(candidates, 2):
        wa, wb = words(a), words(b)
        if 5 * len(wa & wb) >= 4 * len(wa | wb):
            expected[(a, b)] = len(wa & wb) / len(wa | wb)
    got = {(r.title_a, r.title_b): r.similarity for r in reports.title_near_duplicates(spark, folder).collect()}
    assert set(got) <= set(expected)
    assert len(got) >= 0.95 * len(expected)
    assert all(abs(got[k] - expected[k]) < 1e-12 for k in got)


def test_registered_views_answer_sql(spark, folder):
    register_views(spark, folder)
    n = spark.sql("SELECT count(*) AS n FROM transaction WHERE date IS NOT NULL").first().n
    assert n == spark.read.parquet(os.path.join(folder, "shop_txn.parquet")).where("date IS NOT NULL").count()
    assert spark.sql("SELECT count(*) FROM pubmed WHERE id IS NULL").first()[0] == 0


def test_pagerank_matches_dense_fixed_point(spark, folder):
    import numpy as np

    edges = reports.drug_journal_mentions(spark, folder).collect()
    links = {(e.drug_atccode, e.journal) for e in edges if e.journal is not None}
    nodes = sorted({("drug", e.drug_atccode) for e in edges} | {("journal", j) for _, j in links})
    idx = {n: i for i, n in enumerate(nodes)}
    a = np.zeros((len(nodes), len(nodes)))
    for code, journal in links:
        a[idx[("drug", code)], idx[("journal", journal)]] = a[idx[("journal", journal)], idx[("drug", code)]] = 1
    deg = a.sum(1)
    s = np.full(len(nodes), 1 / len(nodes))
    for _ in range(3000):
        s = 0.15 / len(nodes) + 0.85 * a @ np.where(deg > 0, s / np.maximum(deg, 1), 0)
    got = {(r.kind, r.node): r.score for r in reports.drug_journal_pagerank(spark, folder).collect()}
    assert set(got) == set(nodes)
    for n in nodes:
        assert abs(got[n] - s[idx[n]]) <= 1e-3 * s[idx[n]]
