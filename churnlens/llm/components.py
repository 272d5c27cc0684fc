"""Connected components of a graph, computed with DataFrame joins only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.session import broadcast_if_small, checkpoint_keys


def _build_canonical_edges(
    df: DataFrame, src: Column | str, dst: Column | str
) -> DataFrame:
    edges = df.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    return checkpoint_keys(edges.filter(F.col("high") != F.col("low")).distinct())


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``input_edges`` has two node columns. Each iteration picks a node's smallest neighbour as its
    parent, points the node at its grandparent and moves its other edges to the parents. This
    halves paths without increasing the edge count, until every component is a star. Parents use
    map-side aggregation. If they are too large to broadcast, adaptive query execution handles the
    join skew caused by high-degree nodes.
    """
    edges = _build_canonical_edges(input_edges, *input_edges.columns)
    while True:
        endpoints = F.stack(F.lit(2), "high", "low", "low", F.lit(None)).alias(
            "node", "below"
        )
        parents = broadcast_if_small(
            edges.select(endpoints)
            .groupBy("node")
            .agg(F.min("below").alias("parent"), F.count("*").alias("degree"))
            .filter(F.col("parent").isNotNull())
        )
        if parents.filter(F.col("degree") > 1).isEmpty():
            return edges.toDF("node", "root")

        edges_with_parents = edges
        for endpoint in ("high", "low"):
            parent_lookup = parents.select(
                F.col("node").alias(endpoint),
                F.col("parent").alias(f"{endpoint}_parent"),
            )
            edges_with_parents = edges_with_parents.join(
                parent_lookup, endpoint, "left"
            )
        is_parent_edge = F.col("low") == F.col("high_parent")
        edges = _build_canonical_edges(
            edges_with_parents,
            F.when(is_parent_edge, F.col("high")).otherwise(F.col("high_parent")),
            F.coalesce("low_parent", "low"),
        )
