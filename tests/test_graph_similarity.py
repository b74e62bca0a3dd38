import itertools
import re

import numpy as np

from mentionkit.operators.graph import bipartite_components, bipartite_pagerank

# Made-up bipartite graph: two connected groups and one drug without journals.
LINKS = [("D1", "J1"), ("D2", "J1"), ("D2", "J2"), ("D3", "J2"), ("D4", "J3"), ("D5", "J3"), ("D5", "J4")]
DRUGS = ["D1", "D2", "D3", "D4", "D5", "D6"]


def _graph(spark):
    return spark.createDataFrame(LINKS, "left string, right string"), spark.createDataFrame([(d,) for d in DRUGS], "left string")


def test_components(spark):
    links, drugs = _graph(spark)
    got = {(r.node, r.side): r.component for r in bipartite_components(links, drugs).collect()}
    assert got == {
        ("D1", "left"): "D1", ("D2", "left"): "D1", ("D3", "left"): "D1", ("J1", "right"): "D1", ("J2", "right"): "D1",
        ("D4", "left"): "D4", ("D5", "left"): "D4", ("J3", "right"): "D4", ("J4", "right"): "D4",
        ("D6", "left"): "D6",
    }


def test_pagerank_matches_dense_fixed_point(spark):
    links, drugs = _graph(spark)
    got = {(r.side, r.node): r.score for r in bipartite_pagerank(links, drugs).collect()}
    nodes = [("left", d) for d in DRUGS] + [("right", j) for j in sorted({j for _, j in LINKS})]
    idx = {n: i for i, n in enumerate(nodes)}
    a = np.zeros((len(nodes), len(nodes)))
    for d, j in LINKS:
        a[idx[("left", d)], idx[("right", j)]] = a[idx[("right", j)], idx[("left", d)]] = 1
    deg = a.sum(1)
    s = np.full(len(nodes), 1 / len(nodes))
    for _ in range(2000):
        s = 0.15 / len(nodes) + 0.85 * a @ np.where(deg > 0, s / np.maximum(deg, 1), 0)
    for n in nodes:
        assert abs(got[n] - s[idx[n]]) <= 1e-3 * s[idx[n]]


def _words(t):
    return set(re.findall(r"[^\W_]+", t.lower()))
