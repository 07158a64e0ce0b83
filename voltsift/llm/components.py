"""Distributed connected components for graphs of any size, implemented with DataFrame joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltsift.operators.joins import broadcast_if_small
from voltsift.session import materialize


def connected_components(
    pairs_df: DataFrame, estimated_rows: int | None = None
) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``pairs_df`` is a two-column edge list. A node's parent is its smallest neighbour. Each iteration links the node
    to its grandparent (pointer jumping) and moves its other edges to its parent, until every component is a star.
    Path lengths halve per iteration (Liu and Tarjan, 2019). High-degree nodes only pass through partial aggregates
    and joins that Spark can split on skew, and each iteration is checkpointed.
    """
    edges_df = materialize(
        _orient_edges(pairs_df, *map(F.col, pairs_df.columns)), estimated_rows
    )
    n_edges = edges_df.count()
    while True:
        endpoints = F.array(
            F.struct("node", "root"),
            F.struct(F.col("root").alias("node"), F.lit(None).alias("root")),
        )
        by_node = edges_df.select(F.inline(endpoints)).groupBy("node")
        node_stats_df = by_node.agg(
            F.min("root").alias("lowest"), F.count("*").alias("degree")
        )
        unconverged_df = materialize(
            node_stats_df.filter("lowest IS NOT NULL AND degree > 1").drop("degree"),
            n_edges,
        )
        if unconverged_df.isEmpty():
            return edges_df
        parents_df = broadcast_if_small(unconverged_df)
        joined_df = edges_df.join(parents_df.toDF("node", "parent"), "node", "left")
        joined_df = joined_df.join(parents_df.toDF("root", "next"), "root", "left")
        new_src = F.when(F.col("parent") != F.col("root"), F.col("parent")).otherwise(
            F.col("node")
        )
        edges_df = materialize(
            _orient_edges(joined_df, new_src, F.coalesce("next", "root")), n_edges
        )


def _orient_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    edges_df = df.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    return edges_df.filter("node != root").distinct()
