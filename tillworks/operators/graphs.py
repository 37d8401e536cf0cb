"""Iterative algorithms on undirected graphs, given as symmetric ``node``/``neighbor`` edge lists.

Each step is a join and an aggregation, so no task holds a node's adjacency list in memory. State
is checkpointed to shared storage between steps.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    stack,
    try_divide,
    when,
)

from tillworks.scratch import materialize

STEPS_PER_CHECKPOINT = 7


def symmetrize_edges(
    edges: DataFrame, src_col: str, dst_col: str, *extra_cols: str
) -> DataFrame:
    """Emit each edge in both directions as ``node`` and ``neighbor``, along with ``extra_cols``."""
    endpoints = stack(lit(2), src_col, dst_col, dst_col, src_col)
    return edges.select(endpoints.alias("node", "neighbor"), *extra_cols)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the smallest node in it.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), so even a long chain converges in about log(n) iterations.
    """
    node = col("node")
    neighbor = col("neighbor")
    min_id = col("lowest")

    def with_min_id(df: DataFrame) -> DataFrame:
        min_ids = df.groupBy("node").agg(least(node, F.min(neighbor)).alias("lowest"))
        return df.join(min_ids, "node")

    directed_edges = edges.filter(node > neighbor).select(node, neighbor)
    while not _is_forest_of_stars(directed_edges):
        large_star = materialize(
            with_min_id(symmetrize_edges(directed_edges, "node", "neighbor"))
            .filter(neighbor > node)
            .select(neighbor.alias("node"), min_id.alias("neighbor"))
        )
        child = when(neighbor == min_id, node).otherwise(neighbor)
        directed_edges = materialize(
            with_min_id(large_star)
            .select(child.alias("node"), min_id.alias("neighbor"))
            .distinct()
        )
    roots = directed_edges.select(neighbor, neighbor.alias("component")).distinct()
    return directed_edges.toDF("node", "component").union(roots)


def _is_forest_of_stars(directed_edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    return (
        symmetrize_edges(directed_edges, "node", "neighbor")
        .groupBy("node")
        .agg(
            count("*").alias("degree"),
            count_if(expr("neighbor < node")).alias("smaller"),
        )
        .filter("smaller > 0 AND degree > 1")
        .isEmpty()
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return each ``node`` with its ``degree`` and PageRank ``score``, weighted by edge ``weight``.

    The relative error of each score is at most ``tolerance``: iteration stops once no node's
    residual exceeds that fraction of its teleport term. An undirected graph has a real spectrum,
    so Chebyshev acceleration applies and saves about two thirds of the iterations.
    """
    edges = materialize(edges)
    nodes = edges.groupBy("node").agg(
        count("*").alias("degree"), F.sum("weight").alias("out")
    )
    # Zero-weight self-loops carry each node's own state through the same join.
    transitions = materialize(
        edges.join(nodes, "node")
        .select("node", "neighbor", expr("weight / out").alias("share"))
        .union(nodes.select("node", "node", lit(0.0)))
    )
    teleport = 1 - damping
    is_self_loop = expr("node = neighbor")
    aggregates = [
        (teleport + damping * F.sum(expr("share * value"))).alias("target"),
        F.max(when(is_self_loop, col("value"))).alias("previous"),
        F.max(when(is_self_loop, col("previous"))).alias("older"),
    ]

    # Values are scaled to a mean of 1, and divided by the number of nodes at the end.
    state = transitions.filter(is_self_loop).selectExpr(
        "node", "1D AS value", "1D AS previous"
    )
    momentum = 1.0
    for step in itertools.count(1):
        state = (
            state.select("node", "value", "previous")
            .join(transitions, "node")
            .groupBy("neighbor")
            .agg(*aggregates)
            .withColumnRenamed("neighbor", "node")
            .withColumn("value", expr(f"older + {momentum!r}D * (target - older)"))
        )
        momentum = 1 / (1 - damping**2 * (2 if step == 1 else momentum) / 4)
        if step % STEPS_PER_CHECKPOINT == 0:
            state = materialize(state)
            residual, n_nodes = state.selectExpr(
                "max(abs(target - previous))", "count(*)"
            ).first()
            if n_nodes == 0 or residual <= tolerance * teleport:
                break
    score = try_divide("target", lit(n_nodes)).alias("score")
    return nodes.join(state, "node").select("node", "degree", score)
