"""The NumPy steps that run inside tasks, each on one Arrow batch.

The module travels with the tasks, so executors do not need the package installed.
"""

import math
import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CLASS_COUNT = 3
# No text has a term this often, so a node with this threshold keeps all its rows.
NEVER = np.iinfo(np.int32).max
# Working matrices are kept small enough for the processor's cache.
CELLS_PER_BLOCK = 1_000_000

_POISSON_STEPS = np.cumsum(
    [math.exp(-1) / math.factorial(count) for count in range(12)]
)
_POISSON_TABLE = np.searchsorted(
    _POISSON_STEPS, (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)


class NodeSplits(NamedTuple):
    """A forest's nodes. Tree ``t`` has its root at index ``t``, and a leaf leads to itself.

    A row goes to ``low`` if the feature occurs fewer than ``min_count`` times, else to ``low + 1``.
    """

    feature: np.ndarray
    min_count: np.ndarray
    low: np.ndarray
    trees: int
    depth: int


class CandidateFeatures(NamedTuple):
    """The features that each node may split on.

    Each column of ``circles`` spaces the features evenly, in random order, around the circle of
    unsigned integers. A node takes those within ``arc`` of its ``start``. At each level every
    tree moves on to the next column.
    """

    circles: Broadcast
    start: np.ndarray
    arc: int


class SparseCounts(NamedTuple):
    """Sparse rows as parallel arrays with one entry per row and feature that occurs in it."""

    row: np.ndarray
    feature: np.ndarray
    count: np.ndarray
    rows: int


def to_sparse_counts(vectors: pa.StructArray, units: np.ndarray) -> SparseCounts:
    """Turn feature values back into occurrence counts, which order the rows the same way."""
    indices = vectors.field("indices")
    feature = indices.flatten().to_numpy()
    count = np.rint(vectors.field("values").flatten().to_numpy() / units[feature])
    row = np.repeat(np.arange(len(vectors)), indices.value_lengths().to_numpy())
    return SparseCounts(row, feature, count.astype(np.int32), len(vectors))


def blocks(length: int, cells_per_item: int) -> Iterator[slice]:
    """Slices of ``length`` items that keep a working matrix within ``CELLS_PER_BLOCK``."""
    step = max(CELLS_PER_BLOCK // cells_per_item, 1)
    return (slice(start, min(start + step, length)) for start in range(0, length, step))


def traverse_trees(rows: SparseCounts, routes: NodeSplits, features: int) -> np.ndarray:
    """The node at which each row ends, by tree and row.

    The rows at a node are a set of bits, so a split sorts 64 of them at a time. A row's turns,
    read as a binary number, then name the node that it has reached.
    """
    is_split = routes.low != np.arange(len(routes.low))
    passing, test = _evaluate_splits(rows, routes, features)
    nodes = np.empty((routes.trees, rows.rows), np.int32)
    for block in blocks(routes.trees, 8 * rows.rows + 2**routes.depth):
        at = np.arange(block.start, block.stop)
        trees = block.stop - block.start
        members = np.full((trees, passing.shape[1]), ~np.uint64(0))
        roots = path = np.arange(trees) << routes.depth
        node_of = np.empty(trees << routes.depth, np.int32)
        node_of[path] = at
        turns = np.zeros((trees, rows.rows), np.min_scalar_type(2**routes.depth - 1))
        for level in range(routes.depth):
            inner = np.flatnonzero(is_split[at])
            at, path, tree = at[inner], path[inner], path[inner] >> routes.depth
            parents = members.take(inner, axis=0)
            high = passing.take(test[at], axis=0)
            high &= parents
            parents ^= high
            members = np.hstack([parents, high]).reshape(2 * len(at), passing.shape[1])
            firsts = np.flatnonzero(np.diff(tree, prepend=-1))
            turned = np.zeros((trees, passing.shape[1]), np.uint64)
            turned[tree[firsts]] = np.bitwise_or.reduceat(high, firsts)
            turns |= np.unpackbits(
                turned.view(np.uint8), 1, rows.rows
            ) * turns.dtype.type(2**level)
            at = (routes.low[at, None] + [0, 1]).ravel()
            path = (path[:, None] + [0, 2**level]).ravel()
            node_of[path] = at
        node_of.take(turns + roots[:, None], out=nodes[block], mode="clip")
    return nodes


def _evaluate_splits(
    rows: SparseCounts, routes: NodeSplits, features: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each distinct test of the nodes, the rows that go high as bits; and each node's test."""
    asked = routes.feature.astype(int) << 32 | routes.min_count
    tests, test = np.unique(asked, return_inverse=True)
    first = np.searchsorted(tests, np.arange(features) << 32)
    passing = np.zeros((len(tests), -(-rows.rows // 64) * 8), np.uint8)
    tests = np.append(tests, features << 32)
    at = first[rows.feature]
    found = rows.feature.astype(int) << 32 | rows.count
    row = rows.row
    while len(passed := np.flatnonzero(tests[at] <= found)):
        at = at[passed]
        found = found[passed]
        row = row[passed]
        bit = (128 >> (row & 7)).astype(np.uint8)
        np.add.at(passing.reshape(-1), at * passing.shape[1] + (row >> 3), bit)
        at += 1
    return passing.view(np.uint64), test


def candidate_entries(
    rows: SparseCounts, nodes: np.ndarray, candidates: CandidateFeatures, level: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (entry, tree, node) where the feature is a candidate at the node that the row is in."""
    circles = candidates.circles.value
    trees = circles.shape[1]
    tree_of = np.roll(np.arange(trees), level)
    by_row = nodes[tree_of].T.copy()
    for entries in _entries_by_row(rows, 4 * trees):
        reached = by_row.take(rows.row.take(entries[0]), axis=0)
        ahead = circles.take(rows.feature.take(entries), axis=0)
        ahead -= candidates.start.take(reached)
        found = sparse_flatnonzero(ahead <= candidates.arc)
        place = found // trees
        node = reached.take(found - found // reached.size * reached.size)
        yield entries.take(place), tree_of.take(found - place * trees), node


def _entries_by_row(rows: SparseCounts, cells_per_entry: int) -> Iterator[np.ndarray]:
    """The positions of all entries, in matrices whose columns each belong to one row."""
    lengths = np.bincount(rows.row)
    firsts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths[lengths > 0]):
        alike = firsts[lengths == length]
        for part in blocks(len(alike), length * cells_per_entry):
            for steps in blocks(length, cells_per_entry):
                yield alike[part] + np.arange(steps.start, steps.stop)[:, None]


def sparse_flatnonzero(mask: np.ndarray) -> np.ndarray:
    """``np.flatnonzero`` for a mask that is seldom true, skipping eight cells at a time."""
    packed = np.packbits(mask, axis=None)
    occupied = np.flatnonzero(packed != 0)
    bits = np.flatnonzero(np.unpackbits(packed.take(occupied)).view(bool))
    return occupied.take(bits >> 3) * 8 + (bits & 7)


def compute_bootstrap_weights(
    batch: pa.RecordBatch,
    row: np.ndarray,
    tree: np.ndarray | int,
    tree_seeds: np.ndarray | None,
) -> np.ndarray:
    """A row's weight times its copies in a tree's bootstrap sample.

    The copies are a Poisson(1) draw fixed by the row's key and the tree's seed, which the
    SplitMix64 finalizer mixes. Without seeds every tree gets each row once.
    """
    weight = batch["weight"].to_numpy()[row]
    if tree_seeds is None:
        return weight
    mixed = batch["key_hash"].to_numpy()[row].view(np.uint64) ^ tree_seeds[tree]
    mixed = (mixed ^ (mixed >> 30)) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ (mixed >> 27)) * 0x94D049BB133111EB
    return weight * _POISSON_TABLE.take((mixed >> 48).view(np.int64))


def sum_class_weights(
    parts: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """The distinct cells of (cell, class, weight) arrays, and per class the weight in each.

    Weights are mostly a few whole copies. Repeating their cells lets a plain sort count them,
    which is several times quicker than carrying the weights through the sort.
    """
    copies = [np.empty(0, int)]
    others = []
    weights = []
    for cell, label, weight in parts:
        key = cell * CLASS_COUNT + label
        times = weight.clip(0, len(_POISSON_STEPS)).astype(int)
        odd = np.flatnonzero(times != weight)
        times[odd] = 0
        copies.append(key.repeat(times))
        others.append(key[odd])
        weights.append(weight[odd])
    counted, counts = np.unique(np.concatenate(copies), return_counts=True)
    cell, label = np.divmod(np.concatenate([counted, *others]), CLASS_COUNT)
    cells, position = np.unique(cell, return_inverse=True)
    weight = np.concatenate([counts, *weights])
    sums = np.bincount(label * len(cells) + position, weight, CLASS_COUNT * len(cells))
    return cells, sums.astype(float).reshape(CLASS_COUNT, len(cells))


def find_nearest_neighbors(
    queries: np.ndarray, vectors: np.ndarray, count: int, floor: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (query, vector, cosine) arrays that include each query's ``count`` nearest vectors.

    ``floor`` holds a cosine per query that ``count`` earlier vectors have reached; it is raised
    in place, so that later batches yield ever fewer pairs.
    """
    units = normalize_rows(vectors)
    for block in blocks(len(queries), len(units)):
        cosines = queries[block] @ units.T
        if len(units) >= count:
            parts = np.array_split(cosines, min(4 * count, len(units)), axis=1)
            peaks = np.sort([part.max(axis=1) for part in parts], axis=0)
            floor[block] = np.maximum(floor[block], peaks[-count])
        query, vector = np.divmod(
            np.flatnonzero(cosines >= floor[block, None]), len(units)
        )
        yield query + block.start, vector, cosines[query, vector]


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """The rows scaled to length 1; zero rows stay zero."""
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(lengths > 0, lengths, 1)
