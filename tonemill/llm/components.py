"""Distributed connected components using iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonemill.operators.staging import Stage, join_skewed


def connected_components(edges: DataFrame, stage: Stage) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component, omitting root nodes.

    ``edges`` has two integer columns. Each iteration links every node to its smallest neighbour,
    compresses the resulting trees and remaps the edges to their roots. Every two iterations at
    least halve the number of nodes with edges, regardless of path length or node degree.
    """
    edges = edges.toDF("one", "other").filter(F.col("one") != F.col("other"))
    roots = edges.toDF("node", "root").limit(0)
    while not edges.isEmpty():
        by_node = edges.groupBy(F.greatest("one", "other").alias("node"))
        forest = _compress_paths(
            stage(by_node.agg(F.min(F.least("one", "other")).alias("root"))), stage
        )
        roots = stage(map_to_roots(roots, "root", forest).unionByName(forest))
        contracted_edges = map_to_roots(
            map_to_roots(edges, "one", forest), "other", forest
        )
        edges = stage(
            contracted_edges.filter(F.col("one") != F.col("other")).distinct()
        )
    return roots


def map_to_roots(df: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its root, leaving nodes not in ``roots`` unchanged."""
    lookup_df = roots.select(
        F.col("node").alias(node_col), F.col("root").alias("_root")
    )
    joined_df = join_skewed(df, lookup_df, [node_col], "left")
    return joined_df.withColumn(node_col, F.coalesce("_root", node_col)).select(
        *df.columns
    )


def _compress_paths(forest: DataFrame, stage: Stage) -> DataFrame:
    """Apply pointer jumping until every node points directly to the root of its tree."""
    while True:
        parents = forest.select(F.col("root").alias("node")).distinct()
        if forest.join(parents, "node", "left_semi").count() == 0:
            return forest
        forest = stage(map_to_roots(forest, "root", forest))
