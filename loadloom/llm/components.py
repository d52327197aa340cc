"""Connected components over an edge list, for any number of edges and any component size."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from loadloom.operators.joins import salted_join
from loadloom.sources.scratch import materialize


class LocalComponents:
    """Union-find over the edges within one task. Emitting only each row's root preserves connectivity."""

    def __init__(self, nodes: np.ndarray):
        self.nodes, self.node_of_row = np.unique(nodes, return_inverse=True)
        self.parents = np.arange(len(self.nodes))

    def link(self, left_rows: np.ndarray, right_rows: np.ndarray) -> None:
        """Merge the components of each pair of rows."""
        left = self.node_of_row[left_rows]
        right = self.node_of_row[right_rows]
        while (roots_differ := self.parents[left] != self.parents[right]).any():
            left = self.parents[left[roots_differ]]
            right = self.parents[right[roots_differ]]
            np.minimum.at(
                self.parents, np.maximum(left, right), np.minimum(left, right)
            )
            while ((grandparents := self.parents[self.parents]) != self.parents).any():
                self.parents = grandparents

    def roots(self) -> np.ndarray:
        """Return the smallest node in each row's component."""
        return self.nodes[self.parents[self.node_of_row]]


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("high").alias(join_key)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined_df = salted_join(
        edges, _min_neighbours(edges, "low"), ["low"], spread_by="high", how="left"
    )
    return joined_df.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined_df = salted_join(
        edges, _min_neighbours(edges, "high"), ["high"], spread_by="low"
    )
    source_node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined_df.select(
        source_node.alias("high"), col("lowest").alias("low")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints_df = edges.select(
        posexplode(array("low", "high")).alias("points", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("points").alias("points"), count("*").alias("degree")
    )
    return degrees_df.filter((col("points") == 1) & (col("degree") > 1)).count() == 0


def with_components(nodes_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest node reachable via ``links_df``, to a DataFrame with a ``node`` column.

    Each link is an edge between its ``node`` and ``root``. Large-star and small-star steps (Kiveris et al., 2014)
    alternate until every component is a star centred on its smallest node. In practice the number of steps is
    logarithmic in the length of the longest path, and the edge count never grows.
    """
    oriented_df = links_df.select(
        greatest("node", "root").alias("high"), least("node", "root").alias("low")
    )
    edges = materialize(oriented_df.filter(col("high") != col("low")).distinct())
    step, next_step = _large_star, _small_star
    while not _has_converged(edges):
        edges = materialize(step(edges))
        step, next_step = next_step, step
    labelled_df = nodes_df.join(edges.withColumnRenamed("high", "node"), "node", "left")
    return labelled_df.withColumn("component_id", coalesce("low", "node")).drop("low")
