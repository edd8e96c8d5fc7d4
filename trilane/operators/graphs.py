"""PageRank and shortest paths over an edge DataFrame (``source``, ``target``, ``weight``).

Each iteration joins the node state to the edges and aggregates by target. A self-loop on every node
carries its previous state forward, so an iteration reads its input once and costs one shuffle.
Iterations are batched into a single query plan that shuffles the edges once and is checkpointed.
"""

from __future__ import annotations

from functools import reduce
from itertools import count
from operator import add

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, greatest, lit, posexplode, when

from trilane.sources.scratch import checkpoint, checkpoint_with_metrics

_RANK_STEPS_PER_BATCH = 12
_EXTRAPOLATED_BATCHES = 10
_HOPS_PER_BATCH = 6


def node_degrees(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its weighted degrees, ``weight_out`` and ``weight_in``."""
    is_outgoing = col("end") == 0
    return (
        edges.select(
            "weight", posexplode(array("source", "target")).alias("end", "node")
        )
        .groupBy("node")
        .agg(
            F.sum(when(is_outgoing, col("weight")).otherwise(0)).alias("weight_out"),
            F.sum(when(~is_outgoing, col("weight")).otherwise(0)).alias("weight_in"),
        )
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Return ``node_degrees`` with the converged PageRank as ``score``; scores sum to 1.

    Solves ``rank = 1 + damping * inflow(rank)`` and normalises at the end, which is equivalent to
    uniform teleportation from dangling nodes. Power iteration needs well over a hundred steps on a
    graph of loosely connected regions, so each batch ends with reduced rank extrapolation (Sidi,
    2008). If that does not converge, it falls back to power iteration, which converges from any
    starting point.
    """
    degrees = checkpoint(node_degrees(edges))
    transitions = edges.join(degrees, col("source") == col("node")).select(
        "source", "target", (damping * col("weight") / col("weight_out")).alias("share")
    )
    edges_with_loops = checkpoint(_with_self_loops(transitions, degrees))
    delta_cols = [f"change_{step}" for step in range(_RANK_STEPS_PER_BATCH)]
    dot_products_sql = ", ".join(
        f"sum({a} * {b})" for i, a in enumerate(delta_cols) for b in delta_cols[i:]
    )

    ranks = degrees.select("node", lit(1.0).alias("rank"))
    for batch in count():
        state = _propagate_rank(edges_with_loops, ranks, delta_cols[0])
        state = state.withColumn(delta_cols[0], 1 + col(delta_cols[0]) - col("rank"))
        for delta_col in delta_cols[1:]:
            state = _propagate_rank(edges_with_loops, state, delta_col)
        state, metrics = checkpoint_with_metrics(
            state,
            products=expr(f"array({dot_products_sql})"),
            last_change=F.max(F.abs(delta_cols[-1]) / greatest("rank", lit(1.0))),
        )
        converged = (metrics["last_change"] or 0) <= tolerance
        extrapolate = metrics["last_change"] and batch < _EXTRAPOLATED_BATCHES
        weights = (
            _extrapolation_weights(metrics["products"])
            if extrapolate
            else [1.0] * len(delta_cols)
        )
        updates = (
            weight * col(delta_col) for weight, delta_col in zip(weights, delta_cols)
        )
        ranks = state.select("node", reduce(add, updates, col("rank")).alias("rank"))
        if converged:
            break
    score = col("rank") / ranks.agg(F.sum("rank")).scalar()
    return degrees.join(ranks.select("node", score.alias("score")), "node")


def shortest_path_lengths(
    edges: DataFrame, nodes: DataFrame, origins: DataFrame
) -> DataFrame:
    """Return each ``node`` reachable from ``origins`` with its minimum number of ``hops``."""
    edges_with_loops = _with_self_loops(edges.select("source", "target"), nodes)
    visited = origins.select("node", lit(0).alias("hops"))
    for level in count(1):
        from_frontier = col("hops") == level - 1
        visited = (
            _join_node_state(edges_with_loops, visited)
            .filter(col("own") | from_frontier)
            .groupBy(col("target").alias("node"))
            .agg(F.min(when(col("own"), col("hops")).otherwise(level)).alias("hops"))
        )
        if level % _HOPS_PER_BATCH == 0:
            visited, metrics = checkpoint_with_metrics(visited, farthest=F.max("hops"))
            if metrics["farthest"] != level:
                break
    return visited


def _with_self_loops(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    self_loops = nodes.select(col("node").alias("source"), col("node").alias("target"))
    return edges.withColumn("own", lit(False)).unionByName(
        self_loops.withColumn("own", lit(True)), allowMissingColumns=True
    )


def _join_node_state(edges: DataFrame, state: DataFrame) -> DataFrame:
    """Join each edge to the state of its source node.

    The state is still partitioned by node from the previous iteration, so it is not shuffled.
    """
    return edges.join(
        state.withColumnRenamed("node", "source").hint("shuffle_hash"), "source"
    )


def _propagate_rank(edges: DataFrame, state: DataFrame, output_col: str) -> DataFrame:
    """Propagate the last ``state`` column along the edges and add the inflow as ``output_col``."""
    state_cols = state.columns[1:]
    previous_values = (
        expr(f"max(if(own, {name}, null)) AS {name}") for name in state_cols
    )
    inflow = expr(f"coalesce(sum(share * {state_cols[-1]}), 0) AS {output_col}")
    return (
        _join_node_state(edges, state)
        .groupBy(col("target").alias("node"))
        .agg(*previous_values, inflow)
    )


def _extrapolation_weights(dot_products: list[float]) -> list[float]:
    """Compute the weight to apply to each rank delta so that the residual is minimised."""
    n_steps = _RANK_STEPS_PER_BATCH
    gram = np.zeros((n_steps, n_steps))
    gram[np.triu_indices(n_steps)] = dot_products
    gram += np.triu(gram, 1).T
    norms = np.sqrt(np.diag(gram))
    cosines = gram / np.outer(norms, norms) + 1e-13 * np.eye(n_steps)
    coefficients = np.linalg.solve(cosines, 1 / norms) / norms
    return np.cumsum((coefficients / coefficients.sum())[::-1])[::-1].tolist()
