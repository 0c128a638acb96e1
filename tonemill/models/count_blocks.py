"""Blocks of review term counts, laid out for scoring many linear models in one pass.

The module is pickled by value, so executors do not need the package installed.
"""

import pickle
import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENTRIES_PER_BLOCK = 400_000
# The rows summed in one step should fit in the CPU cache.
ITEMS_PER_STEP = 2_048
# For a block's most frequent features, a dense matrix product is faster than sparse lookups.
DENSE_FEATURES = 128

_CODES = np.arange(3)


class Lists(NamedTuple):
    """Lists of ``items``, one per key in ``owners``, padded to matrices of the given ``shapes``."""

    owners: np.ndarray
    items: np.ndarray
    shapes: list[tuple[int, int]]

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray, pad_index: int) -> "Lists":
        lengths = np.bincount(keys)
        values = values[np.argsort(keys, kind="stable")]
        offsets = np.cumsum(lengths) - lengths
        alignment = 1 << np.maximum(np.frexp(lengths)[1] - 3, 0)
        padded = -(-lengths // alignment) * alignment
        owners = [keys[:0]]
        items = [values[:0]]
        shapes = []
        for length in np.unique(padded[padded > 0]).tolist():
            bucket = np.flatnonzero(padded == length)
            width = max(ITEMS_PER_STEP // length, 1)
            positions = np.arange(length)[:, None]
            for chunk in np.split(bucket, range(width, len(bucket), width)):
                gathered = values.take(offsets[chunk] + positions, mode="clip")
                items.append(
                    np.where(positions < lengths[chunk], gathered, pad_index).ravel()
                )
                owners.append(chunk.astype(keys.dtype))
                shapes.append(gathered.shape)
        return cls(np.concatenate(owners), np.concatenate(items), shapes)

    def sums(self, table: np.ndarray, count: int) -> np.ndarray:
        """Sum the ``table`` rows listed for each of ``count`` keys. The padding row must be 0."""
        chunks = [table[:0]]
        start = 0
        ones = np.ones(max(self.shapes, default=(0, 0))[0])
        for length, width in self.shapes:
            rows = table.take(
                self.items[start : start + length * width], axis=0, mode="clip"
            )
            chunks.append((ones[:length] @ rows.reshape(length, -1)).reshape(width, -1))
            start += length * width
        sums = np.zeros((count, table.shape[1]))
        sums[self.owners] = np.concatenate(chunks)
        return sums


class CountBlock(NamedTuple):
    """Reviews from one fold, with a dense ``counts`` matrix for their most ``common`` features.

    All other occurrences, including uint8 overflow, are stored sparsely by row and by feature.
    """

    fold: int
    labels: np.ndarray
    weights: np.ndarray
    copies: np.ndarray
    common: np.ndarray
    counts: np.ndarray
    by_row: Lists
    by_feature: Lists

    def scores(self, models: "Models") -> np.ndarray:
        """Return logits with shape (classes, models, rows)."""
        num_rows = len(self.labels)
        table = models.weights.reshape(len(models.weights), -1)
        sums = self.by_row.sums(table, num_rows)
        dense_weights = table[self.common]
        for chunk, counts in self._dense_parts():
            sums[chunk] += counts @ dense_weights
        logits = models.intercepts[..., None].repeat(num_rows, axis=-1)
        logits[1:] += sums.T.reshape(logits[1:].shape)
        return logits

    def feature_sums(self, table: np.ndarray, features: int) -> np.ndarray:
        """Sum the rows of ``table`` per feature, weighted by the feature's count in each row."""
        sums = self.by_feature.sums(table, features)
        sums[self.common] += sum(
            counts.T @ table[chunk] for chunk, counts in self._dense_parts()
        )
        return sums

    def _dense_parts(self) -> Iterator[tuple[slice, np.ndarray]]:
        for start in range(0, len(self.counts), ITEMS_PER_STEP // 8):
            counts = self.counts[start : start + ITEMS_PER_STEP // 8]
            yield slice(start, start + len(counts)), counts.astype(float)


class Models(NamedTuple):
    """Linear models stacked along the last axis, with each one's held-out fold in ``holds_out``.

    ``weights`` has one row per feature plus a final padding row. Coefficients are per occurrence
    and relative to the first class, since softmax depends only on the differences between classes.
    """

    weights: np.ndarray
    intercepts: np.ndarray
    holds_out: np.ndarray

    def only(self, mask: np.ndarray) -> "Models":
        return self._make(array.compress(mask, axis=-1) for array in self)


def pack(
    batches: Iterable[pa.RecordBatch], size: int, folds: int
) -> Iterator[pa.RecordBatch]:
    """Serialize (fold, label, weight, copies, counts) rows into blocks along with their moments."""
    buffer, num_entries = [], 0
    for batch in batches:
        buffer.append(batch)
        num_entries += (
            len(batch) + batch["counts"].field("values").flatten().to_numpy().sum()
        )
        if num_entries >= folds * ENTRIES_PER_BLOCK:
            yield from _pack_blocks(pa.concat_batches(buffer), size)
            buffer, num_entries = [], 0
    if buffer:
        yield from _pack_blocks(pa.concat_batches(buffer), size)


def _pack_blocks(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    folds = batch["fold"].to_numpy()
    for fold in np.unique(folds).tolist():
        rows = batch.filter(folds == fold)
        labels, weights, copies = (
            rows[name].to_numpy() for name in ("label", "weight", "copies")
        )
        if not (np.isin(labels, _CODES) & np.isfinite(weights) & (weights >= 0)).all():
            raise ValueError(
                "labels must be class codes, and weights finite and not negative"
            )
        indices, values = (rows["counts"].field(name) for name in ("indices", "values"))
        counts, lengths = (
            values.flatten().to_numpy().astype(int),
            indices.value_lengths(),
        )
        feature = indices.flatten().to_numpy().astype(np.min_scalar_type(size))
        row = np.arange(len(rows), dtype=np.min_scalar_type(len(rows))).repeat(
            lengths.to_numpy()
        )
        labels = labels.astype(np.uint8)
        moments = np.concatenate(
            [np.bincount(labels, weights**power, len(_CODES)) for power in (0, 1, 2)]
            + [
                np.bincount(feature, weights[row] * counts**power, size)
                for power in (1, 2)
            ]
        )
        by_frequency = np.argsort(-np.bincount(feature, counts, size), kind="stable")
        common = by_frequency[:DENSE_FEATURES]
        rank = np.argsort(by_frequency)[feature]
        is_common = rank < len(common)
        dense, dense_counts = (
            np.zeros((len(rows), len(common)), np.uint8),
            counts.clip(0, 255) * is_common,
        )
        dense[row[is_common], rank[is_common]] = dense_counts[is_common]
        row, feature = (array.repeat(counts - dense_counts) for array in (row, feature))
        sparse = Lists.of(row, feature, size), Lists.of(feature, row, len(rows))
        block = pickle.dumps(
            (fold, labels, weights, copies, common, dense, *map(tuple, sparse))
        )
        yield pa.record_batch(
            [[fold], [moments], [block]], ["fold", "moments", "block"]
        )


def unpack(packed: bytes) -> CountBlock:
    """Deserialize a block produced by ``pack``."""
    *columns, by_row, by_feature = pickle.loads(packed)
    return CountBlock(*columns, Lists(*by_row), Lists(*by_feature))


def compute_losses_and_gradients(
    blocks: Iterable[bytes], model_arrays: tuple
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the training log loss, weight gradients and intercept gradients of each model."""
    models, by_fold = Models(*model_arrays), {}
    for block in map(unpack, blocks):
        model_mask = models.holds_out != block.fold
        num_rows = len(block.labels)
        if not model_mask.any():
            continue
        fold_models, sums = by_fold.get(block.fold) or (
            models.only(model_mask),
            (0, 0, 0),
        )
        logits = block.scores(fold_models)
        targets = (block.labels == _CODES[:, None]) * block.weights
        logits -= logits.max(axis=0)
        loss = -block.weights @ logits[block.labels, :, np.arange(num_rows)]
        residuals = np.exp(logits, out=logits)
        total = residuals.sum(axis=0)
        loss += np.log(total) @ block.weights
        residuals *= block.weights / total
        residuals -= targets[:, None]
        table = np.zeros((num_rows + 1, fold_models.weights[0].size))
        table[:-1] = residuals[1:].reshape(-1, num_rows).T
        partials = (
            loss,
            block.feature_sums(table, len(fold_models.weights)),
            residuals.sum(axis=-1),
        )
        by_fold[block.fold] = fold_models, added(sums, partials)
    num_models = len(models.holds_out)
    shape = models.weights.shape[:2]
    totals = (
        np.zeros(num_models),
        np.zeros((num_models, *shape[::-1])),
        np.zeros((num_models, len(_CODES))),
    )
    for fold, (_, (loss, weight_grad, intercept_grad)) in by_fold.items():
        for total, fold_sum in zip(
            totals, (loss, weight_grad.reshape(*shape, -1), intercept_grad)
        ):
            total[models.holds_out != fold] += fold_sum.T
    yield totals


def added(first: tuple, second: tuple) -> tuple:
    """Add two tuples element-wise."""
    return tuple(x + y for x, y in zip(first, second))


def verdicts(
    blocks: Iterable[bytes], model_arrays: tuple
) -> Iterator[tuple[int, float, float, int]]:
    """Yield (model, label, prediction, count) confusion matrix entries for each held-out block."""
    models = Models(*model_arrays)
    for block in map(unpack, blocks):
        model_mask = models.holds_out == block.fold
        if not model_mask.any():
            continue
        cells = block.labels * len(_CODES) + block.scores(
            models.only(model_mask)
        ).argmax(axis=0)
        for model_idx, model_cells in zip(np.flatnonzero(model_mask).tolist(), cells):
            for cell, count in enumerate(np.bincount(model_cells, block.copies)):
                yield model_idx, *map(float, divmod(cell, len(_CODES))), int(count)
