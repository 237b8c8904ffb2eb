"""Compute connected components of a graph of any size and shape by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations grows with
the logarithm of the graph size rather than with its diameter, and the edge count never increases.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, when

from tillcast.llm.joins import GroupTable
from tillcast.sources.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges (``node``, ``other``), label each ``node`` with its ``component``: the smallest reachable node.

    The smallest node of each component has no output row. Every iteration is materialized, so losing an executor
    recomputes at most one iteration.
    """
    node = col("node")
    neighbor = col("other")
    min_neighbor = col("lowest")
    edges = _canonicalize_edges(input_edges, node, neighbor)
    for is_large_star in itertools.cycle([False, True]):
        reversed_edges = edges.select(neighbor.alias("node"), node.alias("other"))
        node_stats = GroupTable.of(
            edges.unionByName(reversed_edges), "node", F.min("other").alias("lowest")
        )
        if node_stats.table.where(
            (min_neighbor < node) & (col("group_size") > 1)
        ).isEmpty():
            return edges.withColumnRenamed("other", "component")
        if is_large_star:
            edges = _canonicalize_edges(
                node_stats.join(reversed_edges), neighbor, least(node, min_neighbor)
            )
        else:
            relinked_node = when(neighbor == min_neighbor, node).otherwise(neighbor)
            edges = _canonicalize_edges(
                node_stats.join(edges), relinked_node, min_neighbor
            )


def _canonicalize_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Drop self-loops, orient each edge from its larger endpoint ``node`` to the smaller ``other``, and deduplicate."""
    endpoints = (greatest(src, dst).alias("node"), least(src, dst).alias("other"))
    return materialize(edges.where(src != dst).select(*endpoints).distinct())
