"""Text quality classifier using a support vector machine with naive Bayes features (NB-SVM).

Each n-gram in a text is a binary indicator, scaled by its log-count ratio between the two classes
(Wang and Manning, 2012). A linear model with hinge loss is fitted on these features by dual
coordinate descent (Hsieh et al., 2008), and Platt scaling converts its margin to a probability.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonemill.llm.batches import (
    apply_block_udf,
    changes,
    flatten,
    list_array,
    map_batches,
    mix64,
    tokenize_bytes,
    translate,
)
from tonemill.llm.corpus import encode_utf8
from tonemill.operators.staging import Stage, staging

ACCEPT_FROM = 0.3
FEATURE_BITS = 20
LONGEST_TOKEN_GRAM = 2
LONGEST_SHAPE_GRAM = 5
# Minimum document frequency; rarer n-grams would only cause overfitting.
MIN_EXAMPLES_PER_FEATURE = 2
CALIBRATION_FOLDS = 3
MAX_PASSES = 50
TOLERANCE = 0.05


def _byte_shape(byte: int) -> int:
    """Map uppercase to ``A``, digits to ``0``, lowercase and non-ASCII to ``a``; keep other bytes."""
    character = bytes([byte])
    if character.isupper():
        return ord("A")
    if character.isdigit():
        return ord("0")
    return ord("a") if character.islower() or byte >= 0x80 else byte


_SHAPES = bytes(map(_byte_shape, range(256)))
# Whitespace (0) separates tokens; a token is a word (1) or a run of punctuation and symbols (2).
_TOKEN_KINDS = bytes(
    0 if chr(shape).isspace() else 1 if shape in b"Aa0" else 2 for shape in _SHAPES
)


class _NbSvmModel(NamedTuple):
    """Per-feature log-count ratios and a linear model over the ratio-scaled indicators."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margin(self, features: np.ndarray) -> float:
        return (
            float(_scale_features(self.ratios, features) @ self.weights[features])
            + self.bias
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. Its size depends only on ``FEATURE_BITS``, not on the training data."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    sigmoid: tuple[float, float]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        cost: float = 1.0,
        max_examples: int = 20_000,
        max_indicators: int = 20_000_000,
    ) -> "QualityModel":
        """Train on the full text of the documents labelled 0 or 1 in ``labels``.

        Uses a deterministic sample of at most ``max_examples`` documents, truncated to at most
        ``max_indicators`` indicators in total. Null IDs, null labels and IDs with conflicting
        labels are ignored, and duplicate rows count once. If either class is missing, every text
        scores the smoothed prior of class 1, which is 0.5 when there are no examples.
        """
        schema = (
            "ratios binary, weights binary, bias double, slope double, shift double"
        )
        with staging(documents.sparkSession, "quality_examples") as stage:
            examples = _sample_examples(
                documents, labels, label, max_examples, max_indicators, stage
            )
            params = map_batches(
                examples.coalesce(1), partial(_fit_calibrated_model, cost), schema
            ).toArrow()
        # Spark runs no task for an empty sample, so fall back to fitting on the driver.
        (row,) = params.to_pylist() or next(_fit_calibrated_model(cost, [])).to_pylist()
        ratios, weights = (
            np.frombuffer(row[name], np.float32) for name in ("ratios", "weights")
        )
        return cls(ratios, weights, row["bias"], (row["slope"], row["shift"]))

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability of class 1 based only on the full text, treating null as empty."""
        svm = _NbSvmModel(self.ratios, self.weights, self.bias)
        slope, intercept = self.sigmoid

        def score_block(texts: pa.Array) -> pa.Array:
            margins = [
                svm.margin(row) for row in _unpack_lists(_extract_features(texts))
            ]
            return pa.array(_sigmoid(slope * np.array(margins) + intercept))

        return apply_block_udf(lambda: score_block, "double", encode_utf8(text))

    def accepted(
        self, documents: DataFrame, accept_from: float = ACCEPT_FROM
    ) -> DataFrame:
        """Return the rows whose text scores at least ``accept_from``, unchanged."""
        return documents.filter(self.score() >= accept_from)


def _extract_features(texts: pa.Array) -> pa.Array:
    """Return the distinct hashed token n-grams and token-shape n-grams of each text.

    A shape encodes a token's first and last character classes and whether it repeats the previous
    token. Shapes capture all-caps text, tables and repeated words, and generalize to unseen words.
    """
    data, offsets = flatten(texts)
    tokens = tokenize_bytes(data, offsets, _TOKEN_KINDS)
    first_shape = translate(data[tokens.start], _SHAPES).astype(np.uint64)
    last_shape = translate(data[tokens.end - 1], _SHAPES)
    shapes = (first_shape << 8 | last_shape) << 1 | changes(tokens.digest, tokens.owner)
    key_arrays = []
    for unigrams, max_n in (
        (tokens.digest, LONGEST_TOKEN_GRAM),
        (shapes, LONGEST_SHAPE_GRAM),
    ):
        ngrams = np.zeros(len(unigrams) + 1, np.uint64)
        for shift in range(max_n):
            ngrams = mix64(ngrams[:-1] + unigrams[shift:])
            text_indices = tokens.owner[shift:]
            packed_keys = text_indices << FEATURE_BITS | (
                ngrams >> (64 - FEATURE_BITS)
            ).view(np.int64)
            key_arrays.append(
                packed_keys[text_indices == tokens.owner[: len(text_indices)]]
            )
    packed_keys = np.sort(np.concatenate(key_arrays))
    packed_keys = packed_keys[changes(packed_keys)]
    feature_offsets = np.searchsorted(
        packed_keys, np.arange(len(offsets)) << FEATURE_BITS
    )
    return list_array(
        (packed_keys & (2**FEATURE_BITS - 1)).astype(np.int32), feature_offsets
    )


def _unpack_lists(lists: pa.Array) -> list[np.ndarray]:
    values = lists.values.to_numpy()
    return [values[start:end] for start, end in pairwise(lists.offsets.to_numpy())]


def _sample_examples(
    documents: DataFrame,
    labels: DataFrame,
    label: str,
    max_examples: int,
    max_indicators: int,
    stage: Stage,
) -> DataFrame:
    """Return a training sample with ``label``, ``fold`` and ``features``.

    IDs are sampled first to avoid shuffling the texts.
    """
    is_binary_label = F.col("label").isin(0, 1)
    valid_labels = labels.select(
        "doc_id", F.col(label).cast("double").alias("label")
    ).filter(is_binary_label)
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .filter(is_binary_label)
    )
    matched_labels = consistent_labels.join(
        documents.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts = documents.select("doc_id", encode_utf8().alias("data")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    featurized = texts.select(
        F.xxhash64("doc_id", "data").alias("draw"),
        "label",
        # Assign identical texts to the same fold to prevent data leakage during calibration.
        F.pmod(F.xxhash64("data"), CALIBRATION_FOLDS).alias("fold"),
        apply_block_udf(lambda: _extract_features, "array<int>", F.col("data")).alias(
            "features"
        ),
    )
    examples = stage(featurized.dropDuplicates(["draw"]))
    sizes = (
        examples.select("draw", F.size("features")).orderBy("draw").take(max_examples)
    )
    n_selected = np.searchsorted(
        np.cumsum([size for _, size in sizes]), max_indicators, "right"
    )
    return examples.filter(
        F.col("draw") <= sizes[n_selected - 1].draw if n_selected else F.lit(False)
    )


def _fit_calibrated_model(
    cost: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fit the SVM on the bounded sample and calibrate it on out-of-fold margins."""
    examples = sorted(
        example
        for batch in batches
        for example in zip(
            *batch.drop_columns("features").to_pydict().values(),
            _unpack_lists(batch[-1]),
        )
    )
    rows = [features for *_, features in examples]
    signed_labels = np.array([2 * label - 1 for _, label, _, _ in examples])
    folds = np.array([fold for _, _, fold, _ in examples])
    margins = np.zeros(len(rows))
    for fold in range(CALIBRATION_FOLDS):
        train_indices = np.flatnonzero(folds != fold)
        svm = _fit_svm(
            [rows[index] for index in train_indices], signed_labels[train_indices], cost
        )
        for index in np.flatnonzero(folds == fold):
            margins[index] = svm.margin(rows[index])
    ratios, weights, bias = _fit_svm(rows, signed_labels, cost)
    params = (
        ratios.tobytes(),
        weights.tobytes(),
        bias,
        *_fit_platt_scaling(margins, signed_labels),
    )
    names = ["ratios", "weights", "bias", "slope", "shift"]
    yield pa.record_batch([[value] for value in params], names)


def _scale_features(ratios: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return a text's scaled indicators, L2-normalized so that length does not affect its weight."""
    values = ratios[features]
    return values / (np.sqrt(values @ values) or 1)


def _log_count_ratios(rows: list[np.ndarray], signed_labels: np.ndarray) -> np.ndarray:
    """Compute the log ratio of each feature's frequency in positive versus negative examples.

    Smoothing accounts for class sizes, so rare features are not biased towards either class.
    """
    class_sizes = np.array([np.sum(signed_labels < 0), np.sum(signed_labels > 0)])
    counts = np.zeros((2, 2**FEATURE_BITS), np.float32)
    if not class_sizes.all():
        return counts[0]
    for features, sign in zip(rows, signed_labels):
        counts[int(sign > 0), features] += 1
    negative_freq, positive_freq = counts / class_sizes[:, None] + 1 / class_sizes.min()
    is_frequent = counts.sum(axis=0) >= MIN_EXAMPLES_PER_FEATURE
    return np.where(is_frequent, np.log(positive_freq / negative_freq), 0).astype(
        np.float32
    )


def _fit_svm(
    rows: list[np.ndarray], signed_labels: np.ndarray, cost: float
) -> _NbSvmModel:
    """Minimize ``(|weights|^2 + bias^2) / 2 + cost * hinge loss`` by dual coordinate descent.

    Uses shrinking: examples whose dual variable stays at a bound leave the active set, and all
    examples are rechecked before convergence is declared.
    """
    ratios = _log_count_ratios(rows, signed_labels)
    weights, bias = np.zeros_like(ratios), 0.0
    if not ratios.any():
        return _NbSvmModel(ratios, weights, bias)
    duals = np.zeros(len(rows))
    shuffle = np.random.default_rng(0).permutation
    active = all_indices = range(len(rows))
    for _ in range(MAX_PASSES):
        max_violation, next_active = 0.0, []
        for index in shuffle(active):
            features = rows[index]
            sign = signed_labels[index]
            dual = duals[index]
            values = _scale_features(ratios, features)
            gradient = sign * (values @ weights[features] + bias) - 1
            if (dual == 0 and gradient >= 0) or (dual == cost and gradient <= 0):
                continue
            next_active.append(index)
            max_violation = max(max_violation, abs(gradient))
            duals[index] = min(max(dual - gradient / (values @ values + 1), 0), cost)
            step = float(sign * (duals[index] - dual))
            weights[features] += step * values
            bias += step
        if max_violation < TOLERANCE and active is all_indices:
            break
        active = next_active if max_violation >= TOLERANCE else all_indices
    return _NbSvmModel(ratios, weights, bias)


def _fit_platt_scaling(
    margins: np.ndarray, signed_labels: np.ndarray
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept to smoothed targets using Newton's method."""
    n_positive = np.sum(signed_labels > 0)
    n_negative = np.sum(signed_labels < 0)
    targets = np.where(
        signed_labels > 0, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    params = np.zeros(2)
    for _ in range(MAX_PASSES):
        scores = _sigmoid(inputs @ params)
        hessian = (inputs.T * (scores * (1 - scores))) @ inputs + 1e-3 * np.eye(2)
        params -= np.linalg.solve(hessian, inputs.T @ (scores - targets))
    return float(params[0]), float(params[1])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
