"""Iterative graph algorithms built on joins and aggregations, without collecting any node's adjacency list."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.operators.joins import lookup
from storepulse.scratch import materialize, materialize_with_metrics, release

# Number of steps between checkpoints. Steps in the same query reuse the shuffle of their static input, but
# planning time grows superlinearly with query length.
_CHECKPOINT_INTERVAL = 7


def iterate_with_checkpoints(
    state: DataFrame, steps: Sequence[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the steps in order, checkpointing periodically to limit recomputation after an executor failure."""
    checkpoint = None
    for index, step in enumerate(steps):
        if index and index % _CHECKPOINT_INTERVAL == 0:
            state = materialize(state)
            if checkpoint is not None:
                release(checkpoint)
            checkpoint = state
        state = step(state)
    return state


def build_star_edges(df: DataFrame, keys: Sequence[str], node_column: str) -> DataFrame:
    """Build (`node`, `parent`) edges to each group's smallest node, with one edge per member rather than per pair."""
    groups = df.groupBy(*keys).agg(
        F.min(node_column).alias("parent"), F.max(node_column).alias("_largest")
    )
    multi_node_groups = groups.filter(F.col("parent") != F.col("_largest"))
    return lookup(df, multi_node_groups, list(keys), "inner").select(
        F.col(node_column).alias("node"), "parent"
    )


def _orient_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Drop self-loops and orient each edge from the larger node to the smaller."""
    return edges.filter(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent"), "moved"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the undirected edges (`node`, `parent`) with its `component`: the smallest reachable node.

    Each node is hooked to its smallest neighbor. Every iteration moves it to that neighbor's hook and moves both
    endpoints of its other edges to their hooks, until only stars remain (based on Liu and Tarjan, "Simple Concurrent
    Labeling Algorithms for Connected Components", 2019). The edge count never grows, and a path of n nodes
    converges in about log n iterations.
    """
    node, parent = F.col("node"), F.col("parent")
    edges = _orient_edges(
        edges.withColumn("moved", F.lit(True)), node, parent
    ).distinct()
    edges, metrics = materialize_with_metrics(edges, moved=F.count_if("moved"))
    while metrics["moved"]:
        hooks = edges.groupBy("node").agg(F.min("parent").alias("hook"))
        edges_with_hooks = lookup(
            lookup(edges, hooks, "node"), hooks.toDF("parent", "parent_hook"), "parent"
        )
        is_hook = parent == F.col("hook")
        next_edges = _orient_edges(
            edges_with_hooks.withColumn("moved", ~is_hook | F.isnotnull("parent_hook")),
            F.when(is_hook, node).otherwise(F.col("hook")),
            F.coalesce("parent_hook", parent),
        )
        previous_edges, (edges, metrics) = edges, materialize_with_metrics(
            next_edges, moved=F.count_if("moved")
        )
        release(previous_edges)
    return edges.select(
        F.explode(F.array(node, parent)).alias("node"), parent.alias("component")
    ).distinct()


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute PageRank over weighted edges (`source`, `target`, `weight`), starting from uniform ranks.

    Returns `node`, `weight_in`, `weight_out` and `rank`. Rank that is redistributed uniformly across all nodes
    is held by a virtual teleport node with a null id. This makes each iteration a single join and sum, with
    no global total to collect between iterations.
    """
    edges = materialize(edges)
    incoming = edges.select("target", "weight", F.lit(0))
    outgoing = edges.select("source", F.lit(0), "weight")
    endpoints = incoming.union(outgoing).toDF("node", "in", "out")
    nodes, metrics = materialize_with_metrics(
        endpoints.groupBy("node").agg(
            F.sum("in").alias("weight_in"), F.sum("out").alias("weight_out")
        ),
        nodes=F.count("*"),
    )
    teleport_node = F.lit(None).cast(nodes.schema["node"].dataType)

    edge_shares = lookup(
        edges, nodes, F.col("source") == F.col("node"), "inner"
    ).select(
        "source",
        "target",
        (damping * F.col("weight") / F.col("weight_out")).alias("share"),
    )
    from_teleport = nodes.select(
        teleport_node, "node", F.lit(1 / max(metrics["nodes"], 1))
    )
    # Each contribution to a node also credits the teleport node with the fraction not passed along outgoing edges.
    teleport_fraction = F.when(F.col("weight_out") == 0, 1.0).otherwise(1 - damping)
    to_teleport = F.struct(
        teleport_node.alias("target"),
        (F.col("share") * teleport_fraction).alias("share"),
    )
    transitions = materialize(
        lookup(
            edge_shares.union(from_teleport),
            nodes,
            F.col("target") == F.col("node"),
            "inner",
        )
        .select("source", F.inline(F.array(F.struct("target", "share"), to_teleport)))
        .groupBy("source", "target")
        .agg(F.sum("share").alias("share"))
    )

    def update_ranks(ranks: DataFrame) -> DataFrame:
        joined = lookup(
            transitions, ranks, F.col("source").eqNullSafe(F.col("node")), "inner"
        )
        return joined.groupBy(F.col("target").alias("node")).agg(
            F.sum(F.col("rank") * F.col("share")).alias("rank")
        )

    initial_ranks = (
        transitions.filter(F.col("source").isNull())
        .select("target", "share")
        .toDF("node", "rank")
    )
    return nodes.join(
        iterate_with_checkpoints(initial_ranks, [update_ranks] * iterations), "node"
    )
