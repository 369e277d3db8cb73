"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from quayload.llm.scratch import Scratch


def find_component_roots(pairs: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``pairs`` is a two-column edge list. In each iteration a node's parent is its smallest lower
    neighbour. Edges to a parent are rewired to the grandparent, and other edges to the parents of
    both endpoints, so path lengths halve until every component is a star. No task materializes a
    node's adjacency list.
    """
    edges = scratch.store(_normalize_edges(pairs, *map(col, pairs.columns)))
    while True:
        min_neighbours = edges.groupBy("high").agg(
            F.min("low").alias("parent"),
            (F.min("low") < F.max("low")).alias("has_more"),
        )
        parents = scratch.store(min_neighbours)
        low_parents = parents.select(
            col("high").alias("low"), col("parent").alias("above")
        )
        internal_nodes = low_parents.join(
            parents.select(col("parent").alias("low")).distinct(), "low"
        )
        if parents.filter("has_more").isEmpty() and internal_nodes.isEmpty():
            return parents.select(
                col("high").alias("node"), col("parent").alias("root")
            )

        edges_with_parents = edges.join(parents, "high").join(
            low_parents, "low", "left"
        )
        src = when(col("low") == col("parent"), col("high")).otherwise(col("parent"))
        edges = scratch.store(
            _normalize_edges(
                edges_with_parents, src, coalesce("above", "low")
            ).distinct()
        )


def _normalize_edges(pairs: DataFrame, src: Column, dst: Column) -> DataFrame:
    edges = pairs.select(greatest(src, dst).alias("high"), least(src, dst).alias("low"))
    return edges.filter(col("high") != col("low"))
