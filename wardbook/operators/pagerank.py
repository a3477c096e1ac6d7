"""PageRank over a weighted, directed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.operators.joins import join_dimension, salted_join
from wardbook.operators.sizing import find_hot_keys
from wardbook.sources.scratch import materialize, materialize_with_metrics

STEPS_PER_MATERIALIZATION = 12


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` in the edges ``(source, target, weight)``. Scores sum to 1.

    Scores are the stationary distribution of a random walk that follows an outgoing edge, chosen by
    weight, with probability ``damping`` and otherwise teleports to a random node. Dangling nodes
    always teleport. Iteration stops when the L1 change in scores is below ``tolerance``.

    Each step is one join and one aggregation. Every ``STEPS_PER_MATERIALIZATION`` steps, the scores are
    materialized, normalized and checked for convergence. The teleport term is only updated then,
    which converges to the same result.
    """
    endpoints = edges.selectExpr(
        "stack(2, source, true, target, false) AS (node, leads_on)"
    )
    nodes = endpoints.groupBy("node").agg(F.bool_or("leads_on").alias("leads_on"))
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    edges_with_totals = join_dimension(
        edges, out_weights, "source", "inner", spread_by="target"
    )
    # Zero-weight self-loops keep nodes with no incoming edges in the output of every step.
    links = materialize(
        edges_with_totals.selectExpr(
            "source AS node", "target", "weight / outgoing AS share"
        ).union(nodes.selectExpr("node", "node", "0D"))
    )
    hot_keys = find_hot_keys(links, ["node"])

    def propagate_scores(df: DataFrame) -> DataFrame:
        contribs = (
            salted_join(links, df, ["node"], "inner", "target", hot_keys)
            if hot_keys
            else links.join(df, "node")
        )
        incoming_score = F.sum(F.col("score") * F.col("share"))
        return contribs.groupBy(F.col("target").alias("node")).agg(
            (damping * incoming_score + 1).alias("score")
        )

    state = nodes.withColumns({"score": F.lit(1.0), "previous": F.lit(0.0)})
    while True:
        non_dangling = F.sum(F.when(F.col("leads_on"), F.col("score")))
        stored, metrics = materialize_with_metrics(
            state, nodes=F.count("*"), whole=F.sum("score"), moving=non_dangling
        )
        scores = stored.withColumn("score", F.col("score") / (metrics["whole"] or 1))
        if (
            scores.agg(F.sum(F.abs(F.col("score") - F.col("previous")))).first()[0] or 0
        ) < tolerance:
            return scores.select("node", "score")
        # Rescale so the per-node teleport term is 1. Every step then generates the same code, which is compiled once.
        teleport_mass = (1 - damping * metrics["moving"] / metrics["whole"]) / metrics[
            "nodes"
        ]
        next_scores = scores.withColumn("score", F.col("score") / teleport_mass)
        for _ in range(STEPS_PER_MATERIALIZATION):
            next_scores = propagate_scores(next_scores)
        state = next_scores.join(
            scores.selectExpr("node", "leads_on", "score AS previous"), "node"
        )
