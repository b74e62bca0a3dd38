"""Iterative algorithms on a bipartite graph held as an edge DataFrame.

The graph links *left* nodes to *right* nodes (for the mention graph: drug codes
and journals). Each round is a join plus an aggregation. The state carried from
one round to the next refers to the previous state only once, so plans grow
linearly, and every few rounds the state is written with
``DataFrame.checkpoint()`` to the shared checkpoint folder: that cuts the
lineage and lets the work of a lost executor be recovered from storage instead
of being recomputed from the first round. Convergence tests are separate small
actions whose plans are never carried forward.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentionkit.storage import ensure_checkpoint_dir

# Rounds between lineage cuts; in between, each round's state is cached.
CHECKPOINT_EVERY = 8
# PageRank rounds between convergence tests (each test is a separate Spark job).
CHECK_EVERY = 3
# Graphs with at most this many nodes have their per-node score tables broadcast.
BROADCAST_NODES = 2_000_000


def _keep(df: DataFrame, iteration: int) -> DataFrame:
    """Materialise a round's state: a reliable checkpoint every few rounds, else a cache."""
    if iteration % CHECKPOINT_EVERY == CHECKPOINT_EVERY - 1:
        return df.checkpoint(eager=True)
    return df.persist()


def bipartite_components(edges: DataFrame, left_nodes: DataFrame, max_iterations: int = 1000) -> DataFrame:
    """Label each node with the smallest left node of its connected component.

    ``edges``: (left, right) pairs. ``left_nodes``: every left node (column
    ``left``), including ones without edges, which form their own component.
    Labels flow min-wise from left nodes to right nodes and back until no left
    label changes; the number of rounds is bounded by the component diameter.
    Returns (node, side, component) with side 'left' or 'right'.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = edges.select("left", "right").distinct().checkpoint(eager=True)
    lefts = left_nodes.select("left").distinct().checkpoint(eager=True)
    labels = lefts.withColumn("label", F.col("left"))
    for iteration in range(max_iterations):
        right_labels = links.join(labels, "left").groupBy("right").agg(F.min("label").alias("label"))
        pulled = links.join(right_labels, "right").groupBy("left").agg(F.min("label").alias("pulled"))
        # A left node sends its own label to each of its right nodes, so what it pulls back is never larger.
        updated = _keep(
            lefts.join(pulled, "left", "left").select("left", F.coalesce("pulled", "left").alias("label")), iteration
        )
        changed = updated.alias("n").join(labels.alias("o"), "left").where(F.col("n.label") != F.col("o.label"))
        moved = changed.limit(1).count() > 0
        labels.unpersist()
        labels = updated
        if not moved:
            break
    else:
        raise RuntimeError(f"components did not converge in {max_iterations} rounds")
    right_labels = links.join(labels, "left").groupBy("right").agg(F.min("label").alias("component"))
    return labels.select(
        F.col("left").alias("node"), F.lit("left").alias("side"), F.col("label").alias("component")
    ).unionByName(right_labels.select(F.col("right").alias("node"), F.lit("right").alias("side"), "component"))


def bipartite_pagerank(
    edges: DataFrame,
    left_nodes: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-5,
    max_iterations: int = 500,
) -> DataFrame:
    """PageRank with uniform teleport on the undirected bipartite graph.

    Fixed point of score(v) = (1 - damping) / N + damping * sum over neighbours
    u of score(u) / degree(u), each distinct link counted once and followed both
    ways. Because every link joins a left and a right node, a round updates the
    right scores from the left ones and then the left scores from the new right
    ones (a Gauss-Seidel sweep), which reaches the same fixed point in about
    half the rounds of the plain power iteration. Stops when no left score moves
    by more than ``tolerance`` relative to itself, and raises if that is not reached in
    ``max_iterations`` rounds. Returns (node, side, score).
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    links = edges.select("left", "right").distinct()
    left_deg = links.groupBy("left").agg(F.count(F.lit(1)).alias("degree"))
    right_deg = links.groupBy("right").agg(F.count(F.lit(1)).alias("degree"))
    lefts = left_nodes.select("left").distinct().join(left_deg, "left", "left")
    lefts = lefts.select("left", F.coalesce("degree", F.lit(0)).alias("degree")).checkpoint(eager=True)
    rights = right_deg.checkpoint(eager=True)
    arcs = links.checkpoint(eager=True)
    n = lefts.count() + rights.count()
    if n == 0:
        return spark.createDataFrame([], "node string, side string, score double")
    teleport = (1.0 - damping) / n

    # The node count is known exactly, so per-node tables are broadcast only below a proven size.
    small = n <= BROADCAST_NODES

    def ship(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if small else df

    def spread(scores: DataFrame, key: str, other: str, targets: DataFrame, target_key: str) -> DataFrame:
        shares = scores.select(key, F.when(F.col("degree") > 0, F.col("score") / F.col("degree")).alias("share"))
        inflow = arcs.join(ship(shares), key).groupBy(other).agg(F.sum("share").alias("inflow"))
        return targets.join(ship(inflow), target_key, "left").select(
            target_key, "degree",
            (F.lit(teleport) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("score"),
        )

    # On an undirected graph the undamped stationary distribution is proportional to degree,
    # so mixing it with the teleport term starts the iteration close to the fixed point.
    total_degree = 2 * arcs.count()
    start = F.lit(teleport) + (F.lit(damping / total_degree) * F.col("degree") if total_degree else F.lit(0.0))
    left_scores = lefts.withColumn("score", start)
    right_scores = None
    held: list[DataFrame] = []
    for iteration in range(max_iterations):
        right_scores = spread(left_scores, "left", "right", rights, "right")
        new_left = _keep(spread(right_scores, "right", "left", lefts, "left"), iteration)
        held.append(new_left)
        if iteration % CHECK_EVERY == CHECK_EVERY - 1:
            change = (
                new_left.alias("n").join(left_scores.alias("o"), "left")
                .agg(F.max(F.abs(F.col("n.score") - F.col("o.score")) / F.col("n.score")))
                .first()[0]
            )
            # The test above materialised the newest state; older cached rounds are no longer needed.
            for old in held[:-1]:
                old.unpersist()
            held = held[-1:]
            if change is None or change < tolerance:
                left_scores = new_left
                break
        left_scores = new_left
    else:
        raise RuntimeError(f"scores did not converge in {max_iterations} rounds")
    right_scores = spread(left_scores, "left", "right", rights, "right")
    return left_scores.select(F.col("left").alias("node"), F.lit("left").alias("side"), "score").unionByName(
        right_scores.select(F.col("right").alias("node"), F.lit("right").alias("side"), "score")
    )


def _bounded_by_neighbours(arcs: DataFrame, cores: DataFrame, near: str, far: str) -> DataFrame:
    """Per ``near`` node, the greatest k such that k of its ``far`` neighbours have a ``core`` of at least k.

    Neighbours are first counted per core value, so a node with very many links brings few rows to the window.
    """
    values = arcs.join(cores, far).groupBy(near, "core").agg(F.count(F.lit(1)).alias("n"))
    at_least = F.sum("n").over(Window.partitionBy(near).orderBy(F.desc("core")))
    return values.select(near, F.least("core", at_least).alias("core")).groupBy(near).agg(F.max("core").cast("int").alias("core"))


def bipartite_cores(edges: DataFrame, left_nodes: DataFrame, max_iterations: int = 1000) -> DataFrame:
    """Core number of every node: the greatest k for which it is in a set of nodes with k neighbours each within the set.

    Instead of peeling the graph node by node, every node starts from its number of neighbours and is lowered to what
    its neighbours' values allow, right nodes and left nodes in turn, until nothing changes; the values reached are the
    core numbers. Left nodes without edges have 0. Returns (node, side, core).
    """
    ensure_checkpoint_dir(edges.sparkSession)
    arcs = edges.select("left", "right").distinct().checkpoint(eager=True)
    lefts = arcs.groupBy("left").agg(F.count(F.lit(1)).cast("int").alias("core")).checkpoint(eager=True)
    total = lefts.agg(F.sum("core")).first()[0]
    for _ in range(max_iterations):
        rights = _bounded_by_neighbours(arcs, lefts, "right", "left")
        lefts = _bounded_by_neighbours(arcs, rights, "left", "right").checkpoint(eager=True)
        # Values only fall, so an unchanged sum means that none has changed.
        before, total = total, lefts.agg(F.sum("core")).first()[0]
        if total == before:
            break
    else:
        raise RuntimeError(f"core numbers did not settle in {max_iterations} rounds")
    rights = _bounded_by_neighbours(arcs, lefts, "right", "left")
    alone = left_nodes.select("left").distinct().join(lefts, "left", "left").select("left", F.coalesce("core", F.lit(0)).alias("core"))
    return alone.select(F.col("left").alias("node"), F.lit("left").alias("side"), "core").unionByName(
        rights.select(F.col("right").alias("node"), F.lit("right").alias("side"), "core")
    )
