"""The Merkle manifest equals a tree built node by node, and its proofs notice changed rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from mentionkit.llm import merkle

SCHEMA = "id long, part string, body string, tree string, place int, path string"


def _hash(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def _framed(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def _tree(nodes):
    """The root of a list of hashes, and the (left, right) siblings of each."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            first = place // 3 * 3
            paths[i].append(("".join(nodes[first:place]), "".join(nodes[place + 1 : first + 3])))
            at[i] = place // 3
        nodes = [_hash(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def _plainly(rows):
    def leaf(row):
        return _hash(*map(_framed, row))

    parts = sorted({part for _, part, _ in rows}, key=lambda part: (part is not None, (part or "").encode()))
    trees = {}
    for part in parts:
        own = sorted((row for row in rows if row[1] == part), key=lambda row: (row[0] is not None, row[0] or 0, leaf(row)))
        trees[part] = (own, *_tree([leaf(row) for row in own]))
    root, tops = _tree([trees[part][1] for part in parts])
    return sorted(
        ((*row, leaf(row), subroot, root, path + top) for (own, subroot, paths), top in zip(trees.values(), tops) for row, path in zip(own, paths)),
        key=repr,
    )


def _manifest(spark, rows):
    table = spark.createDataFrame([(*row, "t", 1, "p") for row in rows], SCHEMA).repartition(3)
    return merkle.manifest(table, merkle.row_digest(["id", "part", "body"]), "part", "id", keep=["id", "part", "body", "tree"])


@pytest.mark.parametrize("levels", [1, 2, merkle.LEVELS])
def test_equals_a_tree_built_node_by_node(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "BLOCK", 3**levels)
    sizes = {"": 1, "é": 2, "a": 3, "b": 4, "B": 9, "10": 10, None: 28}
    rows = [(i * 7 % 101, part, f"text {i}") for part, size in sizes.items() for i in range(size)]
    rows += [(None, "a", None), (None, "a", ""), (5, "a", "same"), (5, "a", "same"), (6, "long", "x" * 50_000)]
    got = _manifest(spark, rows).select("id", "part", "body", "leaf", "subroot", "root", "path").collect()
    found = sorted(((*row[:6], [tuple(step) for step in row[6]]) for row in got), key=repr)
    assert found == _plainly(rows)


def test_a_changed_row_does_not_lead_to_the_root(spark):
    rows = _manifest(spark, [(i, "ab"[i % 2], f"text {i}") for i in range(20)])
    changed = F.when(F.col("id") == 3, merkle.row_digest(["id", "part", F.lit("altered")])).otherwise(F.col("leaf"))
    checked = rows.withColumn("changed", changed).select("id", merkle.folded("changed", "path") == F.col("root"))
    assert {row[0] for row in checked.collect() if not row[1]} == {3}


def test_a_single_row_is_the_root_and_an_empty_table_has_none(spark):
    only = _manifest(spark, [(1, None, None)]).collect()
    assert [(row["leaf"] == row["subroot"] == row["root"], row["path"]) for row in only] == [(True, [])]
    assert _manifest(spark, []).collect() == []
