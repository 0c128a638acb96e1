"""A random forest for sparse text features.

Spark ML's forest expands every row to one integer per feature: 80 kB for a review with thirty
of 20,000 terms. This implementation reads only the non-zero features. All trees are trained
together, one query per level: tasks emit class weights per node, candidate feature and occurrence
count, and Spark aggregates them, scores every split by Gini gain and returns the best per node.
Weights for zero-valued features are derived by subtracting the non-zero ones from the node total.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonemill.functions.draws import DEFAULT_SEED
from tonemill.functions.vectors import argmax
from tonemill.models import kernels
from tonemill.models.features import Examples
from tonemill.operators.ordering import top_n_per_group
from tonemill.operators.sizing import with_materialized_column
from tonemill.schema import CLASSES

# The nodes and feature permutations are broadcast, so their sizes are checked before training.
MAX_NODES = 5_000_000
MAX_FEATURES_TIMES_TREES = 100_000_000
MIN_GAIN = 1e-9
# Every task emits a full histogram, so a few large tasks shuffle far less than many small ones.
MIN_EXAMPLES_PER_TASK = 3_000

_WEIGHT_COLUMNS = list(CLASSES)
_WEIGHTS_SCHEMA = ", ".join(f"{name} double" for name in _WEIGHT_COLUMNS)
_SPLIT_COLUMNS = ["feature", "min_count", "low"]
_TINY = np.finfo(float).tiny


@dataclass(frozen=True, eq=False)
class Forest:
    """A fitted forest stored as one ``nodes`` table: tree, depth, split columns and class weights.

    ``units`` holds each feature's value for a single occurrence.
    """

    nodes: pd.DataFrame
    units: np.ndarray

    def routes(self) -> kernels.NodeSplits:
        split_arrays = (self.nodes[name].to_numpy(copy=True) for name in _SPLIT_COLUMNS)
        return kernels.NodeSplits(
            *split_arrays, self.nodes["tree"].nunique(), self.nodes["depth"].max()
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` (leaf class probabilities averaged over trees) and ``prediction``."""
        splits, units = self.routes(), self.units
        # The epsilon gives uniform probabilities to a tree whose bootstrap sample is empty.
        weights = self.nodes[_WEIGHT_COLUMNS].to_numpy() + _TINY
        node_probs = np.ascontiguousarray(weights / weights.sum(axis=1, keepdims=True))

        @F.arrow_udf("array<double>")
        def predict_proba(vectors: pa.Array) -> pa.Array:
            leaves = kernels.traverse_trees(
                kernels.to_sparse_counts(vectors, units), splits, len(units)
            )
            probs = (
                sum(node_probs.take(tree_leaves, axis=0) for tree_leaves in leaves)
                / splits.trees
            )
            offsets = np.arange(0, probs.size + 1, len(_WEIGHT_COLUMNS), dtype=np.int32)
            return pa.ListArray.from_arrays(offsets, probs.ravel())

        vectors_df = with_materialized_column(df, "_vector", F.unwrap_udt("features"))
        scored_df = vectors_df.withColumn("probability", predict_proba("_vector")).drop(
            "_vector"
        )
        return scored_df.withColumn("prediction", argmax("probability"))

    def importances(self) -> np.ndarray:
        """Return each feature's normalized Gini gain, averaged over the trees that have splits."""
        weights = self.nodes[_WEIGHT_COLUMNS].to_numpy()
        purity = (weights**2).sum(axis=1) / (weights.sum(axis=1) + _TINY)
        splits = self.nodes[self.nodes["low"] != self.nodes.index]
        gain = purity[splits["low"]] + purity[splits["low"] + 1] - purity[splits.index]
        normalized_gain = gain / np.bincount(splits["tree"], gain)[splits["tree"]]
        feature_gains = np.bincount(splits["feature"], normalized_gain, len(self.units))
        return feature_gains / max(splits["tree"].nunique(), 1)


@dataclass(frozen=True)
class ForestLearner:
    """Trains bagged Gini trees. By default each node considers sqrt(feature count) features."""

    trees: int = 300
    max_depth: int = 10
    seed: int = DEFAULT_SEED
    features_per_node: int | None = None
    bootstrap: bool = True

    def fit(self, examples: Examples) -> Forest:
        """Fit the forest on examples produced by :class:`TfidfFeatures`."""
        if self.trees * 2 ** (self.max_depth + 1) > MAX_NODES:
            raise ValueError(
                f"these settings allow a forest of more than {MAX_NODES:,} nodes"
            )
        if self.trees * examples.features.size > MAX_FEATURES_TIMES_TREES:
            raise ValueError("this many trees need a smaller vocabulary")
        rng = np.random.default_rng(self.seed)
        seeds = (
            rng.integers(2**64, size=self.trees, dtype=np.uint64)
            if self.bootstrap
            else None
        )
        sc = examples.rows.sparkSession.sparkContext
        df = examples.in_few_tasks(MIN_EXAMPLES_PER_TASK).rows
        df = df.withColumn("features", F.unwrap_udt("features"))
        rings, max_offset = self._feature_circles(examples.features.size, rng)
        broadcast_rings = sc.broadcast(rings)
        roots = _make_leaves(
            0, np.arange(self.trees), 0, _root_weights(df, self.trees, seeds)
        )
        forest = Forest(roots, examples.features.units)
        for depth in range(self.max_depth):
            nodes = forest.nodes
            impure_nodes = nodes[
                (nodes["depth"] == depth)
                & ((nodes[_WEIGHT_COLUMNS] > 0).sum(axis=1) > 1)
            ]
            if impure_nodes.empty:
                break
            start = rng.choice(rings[:, 0], len(nodes))
            candidates = kernels.CandidateFeatures(broadcast_rings, start, max_offset)
            splits = _find_best_splits(
                _build_histogram(df, forest, candidates, seeds), impure_nodes
            )
            forest = Forest(_apply_splits(nodes, splits), forest.units)
        broadcast_rings.unpersist()
        return forest

    def _feature_circles(
        self, num_features: int, rng: np.random.Generator
    ) -> tuple[np.ndarray, int]:
        """Return a shuffled feature ring per tree and the offset spanning a node's candidates."""
        num_candidates = min(
            self.features_per_node or math.ceil(math.sqrt(num_features)), num_features
        )
        bits = 16 if 2 * num_features <= 2**16 else 32
        positions = (np.arange(num_features) * 2**bits // num_features).astype(
            f"uint{bits}"
        )
        rings = np.column_stack([rng.permutation(positions) for _ in range(self.trees)])
        return rings, num_candidates * 2**bits // num_features - 1


def _make_leaves(
    start_index: int, tree: np.ndarray, depth: np.ndarray | int, weights: np.ndarray
) -> pd.DataFrame:
    index = np.arange(start_index, start_index + len(tree))
    columns = {
        "tree": tree,
        "depth": depth,
        "feature": 0,
        "min_count": kernels.NEVER,
        "low": index,
    }
    return pd.DataFrame(columns | dict(zip(_WEIGHT_COLUMNS, weights.T)), index)


def _apply_splits(nodes: pd.DataFrame, splits: pd.DataFrame) -> pd.DataFrame:
    """Add two leaves to each split node; ``splits`` holds the right child's class weights."""
    parents = nodes.loc[splits["node"]]
    right = splits[_WEIGHT_COLUMNS].to_numpy()
    left = np.maximum(parents[_WEIGHT_COLUMNS].to_numpy() - right, 0)
    child_weights = np.stack([left, right], axis=1).reshape(-1, len(_WEIGHT_COLUMNS))
    tree, depth = (parents[name].to_numpy().repeat(2) for name in ("tree", "depth"))
    children = _make_leaves(len(nodes), tree, depth + 1, child_weights)
    updated_nodes = pd.concat([nodes, children])
    split_values = [splits["feature"], splits["min_count"], children.index[::2]]
    updated_nodes.loc[parents.index, _SPLIT_COLUMNS] = np.column_stack(split_values)
    return updated_nodes


def _root_weights(
    df: DataFrame, num_trees: int, seeds: np.ndarray | None
) -> np.ndarray:
    """Return the class weights of each tree's bootstrap sample."""

    def sum_batch_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = np.arange(len(batch))
            one_hot = np.eye(len(_WEIGHT_COLUMNS))[
                :, batch["label"].to_numpy().astype(int)
            ]
            sums = [
                one_hot @ kernels.compute_bootstrap_weights(batch, row, tree, seeds)
                for tree in range(num_trees)
            ]
            yield pa.record_batch(
                [np.arange(num_trees), *np.column_stack(sums)],
                ["tree", *_WEIGHT_COLUMNS],
            )

    partial_sums = df.drop("features").mapInArrow(
        sum_batch_weights, f"tree bigint, {_WEIGHTS_SCHEMA}"
    )
    totals = partial_sums.groupBy("tree").agg(*_weight_sums()).toArrow().to_pandas()
    return totals.set_index("tree").reindex(range(num_trees), fill_value=0.0).to_numpy()


def _build_histogram(
    df: DataFrame,
    forest: Forest,
    candidates: kernels.CandidateFeatures,
    seeds: np.ndarray | None,
) -> DataFrame:
    """Sum class weights by node reached, candidate feature and non-zero occurrence count."""
    splits, units = forest.routes(), forest.units
    group_keys = ("node", "feature", "min_count")

    def iter_bin_weights(
        batch: pa.RecordBatch, counts: kernels.SparseCounts, shape: tuple
    ) -> Iterator[tuple]:
        nodes = kernels.traverse_trees(counts, splits, len(units))
        labels = batch["label"].to_numpy().astype(int)
        bin_offsets = np.ravel_multi_index((counts.feature, counts.count), shape[1:])
        for entry, tree, node in kernels.candidate_entries(
            counts, nodes, candidates, splits.depth
        ):
            row = counts.row[entry]
            bin_ids = node.astype(int) * math.prod(shape[1:]) + bin_offsets[entry]
            yield bin_ids, labels[row], kernels.compute_bootstrap_weights(
                batch, row, tree, seeds
            )

    def sum_batch_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = kernels.to_sparse_counts(batch["features"], units)
            shape = len(splits.low), len(units), int(counts.count.max(initial=0)) + 1
            bins, sums = kernels.sum_class_weights(
                iter_bin_weights(batch, counts, shape)
            )
            yield pa.record_batch(
                [*np.unravel_index(bins, shape), *sums], [*group_keys, *_WEIGHT_COLUMNS]
            )

    schema = ", ".join([*(f"{key} bigint" for key in group_keys), _WEIGHTS_SCHEMA])
    partial_sums = df.mapInArrow(sum_batch_weights, schema).where(
        F.greatest(*_WEIGHT_COLUMNS) > 0
    )
    return partial_sums.groupBy(*group_keys).agg(*_weight_sums())


def _find_best_splits(histogram: DataFrame, impure_nodes: pd.DataFrame) -> pd.DataFrame:
    """Return each node's best split above ``MIN_GAIN``, with its right child's class weights."""
    totals = {f"all_{name}": impure_nodes[name].to_numpy() for name in _WEIGHT_COLUMNS}
    parents = pa.table({"node": impure_nodes.index.to_numpy(), **totals})
    cumulative_window = Window.partitionBy("node", "feature").orderBy(
        F.desc("min_count")
    )
    candidate_splits = (
        histogram.repartition("node")
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in _WEIGHT_COLUMNS}
        )
        .join(F.broadcast(histogram.sparkSession.createDataFrame(parents)), "node")
    )
    parent = [F.col(name) for name in totals]
    right = [F.col(name) for name in _WEIGHT_COLUMNS]
    left = [total - right_weight for total, right_weight in zip(parent, right)]
    gain = (
        _weighted_purity(right) + _weighted_purity(left) - _weighted_purity(parent)
    ) / sum(parent)
    valid_splits = candidate_splits.withColumn("gain", gain).where(
        F.col("gain") > MIN_GAIN
    )
    best_splits = top_n_per_group(
        valid_splits, ["node"], [F.desc("gain"), "feature", "min_count"]
    )
    return best_splits.toArrow().sort_by("node").to_pandas()


def _weighted_purity(weights: list[Column]) -> Column:
    """Return a node's total weight multiplied by (1 - Gini impurity)."""
    sum_of_squares = sum(weight * weight for weight in weights)
    return F.coalesce(F.try_divide(sum_of_squares, sum(weights)), F.lit(0.0))


def _weight_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in _WEIGHT_COLUMNS]
