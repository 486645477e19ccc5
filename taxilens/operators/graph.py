"""Iterative graph algorithms over edge DataFrames.

Each algorithm is a driver-side loop of DataFrame joins and aggregations;
every step runs distributed and the loop only decides when to stop, from a
single aggregated number per check. Each step is written as a Parquet table
under the shared folder and read back (`storage.StepTables`): one job per
step, a plan that never grows, and nothing to recompute before the last
written step if an executor is lost. Step tables no longer needed are
removed when the algorithm ends.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.storage import StepTables

# Per-node tables (ranks, labels, frontiers) hold one row per node; up to
# this many nodes they are broadcast, so the edge table is never shuffled.
BROADCAST_NODE_LIMIT = 2_000_000


def node_side(n_nodes: int):
    """Broadcasts a per-node table when the node count is within the limit."""
    if n_nodes <= BROADCAST_NODE_LIMIT:
        return F.broadcast
    return lambda df: df


def graph_nodes(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct node ids appearing on either end of an edge, as `node`."""
    return edges.select(F.col(src).alias("node")).union(edges.select(F.col(dst).alias("node"))).distinct()


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node id connected to each node by an
    undirected path; self-loops connect nothing.

    Min-label propagation with pointer jumping: each step a node takes the
    smallest label among itself and its neighbours, then the label of the
    node its label names. Labels are always ids of nodes in the same
    component and only decrease, so they reach the component minimum; the
    jump lets long chains converge in logarithmically many steps rather
    than in as many steps as the component is wide. Stops when a step
    changes no label.
    """
    steps = StepTables(spark, "components")
    ends = F.array(*(F.struct(F.col(a).alias("src"), F.col(b).alias("dst")) for a in ("src", "dst") for b in ("src", "dst")))
    # Every node is its own neighbour too, so that its label is among those it is offered.
    undirected = steps.put(edges.select(F.explode(ends).alias("e")).select("e.*").distinct())
    labels = steps.put(undirected.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("component")))
    side = node_side(labels.count())
    while True:
        hop = (
            undirected.join(side(labels.withColumnRenamed("node", "src")), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(
                F.min("component").alias("_hop"),
                F.min(F.when(F.col("src") == F.col("dst"), F.col("component"))).alias("_old"),
            )
        )
        jumped = hop.join(side(labels.select(F.col("node").alias("_hop"), F.col("component").alias("_via"))), "_hop")
        new = steps.put(
            jumped.select("node", F.least("_hop", "_via").alias("component"), "_old").withColumn(
                "_changed", F.col("component") < F.col("_old")
            )
        )
        labels = new.select("node", "component")
        if new.where(F.col("_changed")).limit(1).count() == 0:
            break
    steps.release(keep=[labels])
    return labels


def bfs_hops(spark: SparkSession, edges: DataFrame, source: DataFrame) -> DataFrame:
    """(node, hops): fewest directed edges from the one-row `source` (column
    `node`) to every reachable node; the source has 0."""
    steps = StepTables(spark, "hops")
    links = steps.put(edges.select("src", "dst").distinct())
    side = node_side(graph_nodes(links).count())
    visited = steps.put(source.select("node", F.lit(0).alias("hops")))
    frontier = visited
    for step in count(1):
        reached = steps.put(
            links.join(side(frontier.select(F.col("node").alias("src"))), "src")
            .select(F.col("dst").alias("node"))
            .distinct()
            .join(side(visited.select("node")), "node", "left_anti")
            .select("node", F.lit(step).alias("hops"))
        )
        if reached.limit(1).count() == 0:
            break
        visited = steps.put(visited.unionByName(reached))
        frontier = reached
    steps.release(keep=[visited])
    return visited


def reach_within(spark: SparkSession, edges: DataFrame, k: int) -> DataFrame:
    """(node, reach_1, reach_k): distinct other nodes at the end of one
    directed edge, and reachable by paths of at most k edges.

    Semi-naive expansion: each step extends only the pairs first found in
    the step before, and drops pairs already known, so every (origin,
    target) pair is produced once per step at most.
    """
    steps = StepTables(spark, "reach")
    links = steps.put(edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct())
    known = links.select(F.col("src").alias("origin"), F.col("dst").alias("target"))
    fresh = known
    for _ in range(2, k + 1):
        nxt = steps.put(
            fresh.join(links.withColumnRenamed("src", "target"), "target")
            .select("origin", F.col("dst").alias("target"))
            .where(F.col("origin") != F.col("target"))
            .distinct()
            .join(known, ["origin", "target"], "left_anti")
        )
        if nxt.limit(1).count() == 0:
            break
        known = steps.put(known.unionByName(nxt))
        fresh = nxt
    one = links.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("reach_1"))
    many = known.groupBy(F.col("origin").alias("node")).agg(F.count(F.lit(1)).alias("reach_k"))
    result = steps.put(
        graph_nodes(edges)
        .join(one, "node", "left")
        .join(many, "node", "left")
        .select(
            "node",
            F.coalesce("reach_1", F.lit(0)).cast("bigint").alias("reach_1"),
            F.coalesce("reach_k", F.lit(0)).cast("bigint").alias("reach_k"),
        )
    )
    steps.release(keep=[result])
    return result


def pagerank(
    spark: SparkSession,
    edges: DataFrame,
    damping: float = 0.85,
    rel_tol: float = 1e-6,
    check_every: int = 3,
) -> DataFrame:
    """(node, rank): stationary PageRank of the weighted directed graph
    `edges` (src, dst, weight). A node without out-edges spreads its rank
    evenly over all nodes. Ranks sum to 1.

    Power iteration: every step joins the ranks to the normalised edges and
    sums the contributions per target; the dangling mass and the node count
    reach every row as a one-row broadcast. The step is a contraction by
    `damping` in L1, so after a step that changed the ranks by `delta` the
    remaining error is at most delta x d / (1 - d); since every rank is at
    least (1 - d) / N, iteration stops once that bound guarantees a relative
    error below `rel_tol` for every node; the bound is checked every
    `check_every` steps. The rank vector, one row per node, is broadcast to
    the edges when the node count allows.
    """
    steps = StepTables(spark, "pagerank")
    out = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    norm = steps.put(
        edges.join(out, "src").select(
            "src", "dst", (F.col("weight").cast("double") / F.col("_out").cast("double")).alias("p")
        )
    )
    nodes = steps.put(
        graph_nodes(edges)
        .join(out.select(F.col("src").alias("node"), F.lit(False).alias("_dangling")), "node", "left")
        .select("node", F.coalesce("_dangling", F.lit(True)).alias("dangling"))
    )
    n_nodes = nodes.count()
    if not n_nodes:
        steps.release(keep=[nodes])
        return nodes.select("node", F.lit(None).cast("double").alias("rank"))
    stop = rel_tol * (1.0 - damping) ** 2 / (damping * n_nodes)
    n = F.lit(float(n_nodes))
    ranks = steps.put(nodes.select("node", "dangling", (F.lit(1.0) / n).alias("rank")))
    d = F.lit(float(damping))
    side = node_side(n_nodes)
    for step in count(1):
        spread = (
            norm.join(side(ranks.select(F.col("node").alias("src"), "rank")), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("_in"))
        )
        lost = ranks.agg(F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(F.lit(0.0))).alias("_lost"))
        new = steps.put(
            ranks.select("node", "dangling", F.col("rank").alias("_old"))
            .join(spread, "node", "left")
            .crossJoin(lost.hint("broadcast"))
            .select(
                "node",
                "dangling",
                "_old",
                ((F.lit(1.0) - d) / n + d * (F.coalesce("_in", F.lit(0.0)) + F.col("_lost") / n)).alias("rank"),
            )
        )
        ranks = new.select("node", "dangling", "rank")
        if step % check_every == 0:
            delta = new.agg(F.sum(F.abs(F.col("rank") - F.col("_old")))).first()[0]
            if delta is None or delta <= stop:
                break
    result = ranks.select("node", "rank")
    steps.release(keep=[result])
    return result
