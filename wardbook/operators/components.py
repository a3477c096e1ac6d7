"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations grows
with the logarithm of the longest path, and the number of edges never grows. A node's smallest neighbour
is found by partial aggregation and joined back, so a high-degree node's edges are never shuffled to a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.operators.joins import join_dimension
from wardbook.sources.scratch import materialize, materialize_with_metrics


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each ``node`` with the smallest node in its component as ``root``. Root nodes are omitted."""
    endpoints = F.greatest(src_col, dst_col).alias("node"), F.least(
        src_col, dst_col
    ).alias("root")
    current_edges = materialize(
        edges.where(F.col(src_col) != F.col(dst_col)).select(*endpoints)
    )
    while True:
        updated_edges = _small_star(
            _large_star(current_edges), key_source=current_edges
        )
        distinct_edges = updated_edges.groupBy("node", "root").agg(
            F.bool_or("moved").alias("moved")
        )
        current_edges, metrics = materialize_with_metrics(
            distinct_edges, moved=F.count_if("moved")
        )
        if not metrics["moved"]:
            return current_edges.drop("moved")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = join_dimension(
        edges,
        _find_min_neighbours(edges).withColumnRenamed("node", "root"),
        "root",
        spread_by="node",
    )
    return joined_df.select(
        "node",
        F.coalesce("lowest", "root").alias("root"),
        F.col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame, key_source: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined_df = join_dimension(
        edges,
        _find_min_neighbours(edges),
        "node",
        spread_by="root",
        key_source=key_source,
    )
    root_changed = F.col("root") != F.col("lowest")
    return joined_df.select(
        F.when(root_changed, F.col("root")).otherwise(F.col("node")).alias("node"),
        F.col("lowest").alias("root"),
        (F.col("moved") | root_changed).alias("moved"),
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Return the smallest neighbour of each node that has a smaller one. Edges point from the larger node to the smaller."""
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))
