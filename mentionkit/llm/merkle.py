"""A Merkle manifest of a table: one hash for the whole, and a short proof for every row.

The rows of each group (of each source, say) are the leaves of a tree, in key order. Every
``FANOUT`` consecutive nodes form a family whose hashes are spread into one column per slot: the
columns joined give the parent's hash, and the columns without the own slot are the siblings that a
proof needs. The groups' roots are the leaves of one more tree, whose root stands for the table.

Families are small, but trees are deep, so a tree is climbed ``LEVELS`` levels at a time: nodes that
share an ancestor that high lie in one partition, sorted once, and their families nest as windows.
Only one row per such block moves on to the next climb.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mentionkit.llm.tables import ordered_places, stored

FANOUT = 3
#: Levels climbed in one pass. A block has at most FANOUT ** LEVELS nodes.
LEVELS = 7
BLOCK = FANOUT**LEVELS

STEP = "struct<left: string, right: string>"


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def framed(value: str | Column) -> Column:
    """A value so written that joined values cannot be confused: ``-`` if null, else its byte count, ``:`` and itself."""
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(columns: Sequence[str | Column]) -> Column:
    """The hash of a row's values, in the given order."""
    return digest(F.concat(*map(framed, columns)))


def climb(nodes: DataFrame) -> DataFrame:
    """``nodes`` (tree, place, hash) with ``path``, their siblings on up to LEVELS levels, and ``top``, the hash reached.

    A tree ends where one node is left; a last family may be short, or a single node that is hashed alone.
    """
    above = [f"above_{level}" for level in range(LEVELS, 0, -1)]
    ancestors = {f"above_{level}": F.expr(f"place div {FANOUT**level}") for level in range(1, LEVELS + 1)}
    # One sort serves all windows, because the partition columns of each begin those of the one before.
    found = nodes.withColumns(ancestors).repartition("tree", above[0]).sortWithinPartitions("tree", *above)
    # Only the first block of a tree can be the whole tree; blocks after it show that the tree is higher.
    in_block = F.count(F.lit(1)).over(Window.partitionBy("tree", above[0]))
    found = found.withColumns({"size": F.when(F.col(above[0]) > 0, BLOCK).otherwise(in_block), "top": F.col("hash")})
    steps = []
    for level in range(1, LEVELS + 1):
        family = Window.partitionBy("tree", *above[: LEVELS + 1 - level])
        below = F.col("place") if level == 1 else F.col(f"above_{level - 1}")
        slot = below % FANOUT
        slots = [F.max(F.when(slot == i, F.col("top"))).over(family) for i in range(FANOUT)]
        found = found.withColumns({f"slot_{i}": value for i, value in enumerate(slots)})
        left = F.concat_ws("", *(F.when(slot > i, F.col(f"slot_{i}")) for i in range(FANOUT)))
        right = F.concat_ws("", *(F.when(slot < i, F.col(f"slot_{i}")) for i in range(FANOUT)))
        climbs = F.col("size") > FANOUT ** (level - 1)
        parent = digest(F.concat_ws("", *(f"slot_{i}" for i in range(FANOUT))))
        found = found.withColumns(
            {f"step_{level}": F.when(climbs, F.struct(left.alias("left"), right.alias("right"))), "top": F.when(climbs, parent).otherwise(F.col("top"))}
        )
        steps.append(f"step_{level}")
    return found.select(*nodes.columns, F.array_compact(F.array(*steps)).alias("path"), F.col(above[0]).alias("block"), "top")


def up(leaves: DataFrame, name: str) -> tuple[list[DataFrame], DataFrame]:
    """The nodes that begin each climb, and every tree's root as (tree, hash)."""
    floors = [leaves]
    while True:
        tops = climb(floors[-1]).where(F.col("place") % BLOCK == 0)
        nodes = stored(tops.select("tree", F.col("block").alias("place"), F.col("top").alias("hash")), name)
        if nodes.where("place > 0").isEmpty():
            return floors, nodes.select("tree", "hash")
        floors.append(nodes)


def down(floors: Sequence[DataFrame], above: DataFrame) -> DataFrame:
    """The first nodes with their whole ``path``, which ends in the ``path`` that ``above`` has for their tree.

    Further columns of ``above`` are handed down to every node.
    """
    shared = [name for name in above.columns if name not in ("tree", "path")]
    above = above.withColumn("block", F.lit(0).cast("long"))
    for floor in reversed(floors):
        rest = above.withColumnRenamed("path", "rest")
        found = climb(floor).join(rest, ["tree", "block"]).withColumn("path", F.concat("path", "rest"))
        above = found.select("tree", F.col("place").alias("block"), "path", *shared)
    return found.select(*floors[0].columns, "path", *shared)


def folded(leaf: str | Column, path: str | Column) -> Column:
    """The root that a leaf hash leads to by the siblings of ``path``; it differs if the leaf was changed."""
    return F.aggregate(path, leaf, lambda node, step: digest(F.concat(step["left"], node, step["right"])))


def manifest(rows: DataFrame, leaf: Column, group: str, key: str, keep: Sequence[str] = ()) -> DataFrame:
    """Per row: the ``keep`` columns, ``leaf``, ``subroot`` (its group's root), ``root`` and ``path``.

    Leaves stand in the order of ``key`` within their ``group``, groups in the order of their values (null
    first, text by bytes). Rows that share a key are ordered by their hash, so the root does not depend on how the
    rows are stored. ``path`` lists the siblings on every level up to the root; see :func:`folded`. An
    empty table has no rows and so no root.
    """
    own = [F.col(name).alias(f"kept_{i}") for i, name in enumerate(keep)]
    leaves = rows.select(*own, F.col(key).alias("key"), framed(group).alias("tree"), leaf.alias("hash"))
    leaves = ordered_places(leaves, [F.asc("key"), F.asc("hash")], ["tree"]).drop("key")
    floors, subroots = up(stored(leaves, "leaves"), "subtrees")

    value = F.when(F.col("tree") != "-", F.expr("substr(tree, instr(tree, ':') + 1)"))
    groups = ordered_places(subroots.withColumn("value", value), [F.asc("value")])
    groups = groups.select(F.col("tree").alias("member"), F.lit("groups").alias("tree"), "place", "hash")
    group_floors, root = up(stored(groups, "groups"), "root")
    tops = down(group_floors, root.select("tree", F.col("hash").alias("root"), F.array().cast(f"array<{STEP}>").alias("path")))
    tops = tops.select(F.col("member").alias("tree"), "path", F.col("hash").alias("subroot"), "root")
    found = down(floors, tops)
    kept = [F.col(f"kept_{i}").alias(name) for i, name in enumerate(keep)]
    return found.select(*kept, F.col("hash").alias("leaf"), "subroot", "root", "path")
