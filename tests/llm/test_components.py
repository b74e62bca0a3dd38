import random

from mentionkit.llm.components import connected_components


def test_chains_stars_and_random_links(spark):
    pick = random.Random(5)
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 230)]
    links += [(pick.randrange(300, 400), pick.randrange(300, 400)) for _ in range(60)] + [(5, 5), (None, 3)]
    least = {}
    for a, b in links:
        if a is not None and a != b:
            low, high = sorted((least.setdefault(a, a), least.setdefault(b, b)))
            least = {node: low if label == high else label for node, label in least.items()}
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {row["node"]: row["component"] for row in rows} == least
    assert len(rows) == len(least)
