"""Cross-validated grid search for logistic regression, with data passes shared across fits.

Fitted separately, each setting and fold would scan its rows once per iteration. Here one Spark job
sums the gradients of all active fits, so a search takes as many passes as its longest fit.
"""

import math
from collections.abc import Generator, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from functools import partial
from itertools import islice

import numpy as np
from pyspark import Broadcast, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonemill.models import count_blocks
from tonemill.models.descent import descend
from tonemill.models.features import MIN_EXAMPLES_PER_TASK, TfidfFeatures
from tonemill.models.linear import LinearClassifier, LogisticLearner
from tonemill.operators.metrics import evaluate
from tonemill.operators.sizing import checkpoint
from tonemill.schema import CLASSES, WORD_CLASSES

MAX_EXAMPLES_PER_TASK = 2_000_000
# Optimizer state is about 30 values per coefficient, so fits beyond this limit are queued.
MAX_COEFFICIENTS_AT_ONCE = 1_000_000
MAX_SUMS_PER_MERGE = 16

# A fit's held-out fold and hyperparameters.
FitSpec = tuple[int, LogisticLearner]


class LogisticGrid:
    """Grid search over reviews with a ``fold``, vectorized once and cached in a ``with`` block.

    ``features`` holds one featurizer fitted without each fold, then one fitted on all rows. The
    last index matches no fold, so a fit that holds it out trains on all rows.
    """

    def __init__(
        self,
        reviews: DataFrame,
        features: Sequence[TfidfFeatures],
        weight: Column,
        copies: Column,
    ):
        self._spark = reviews.sparkSession
        self._units = [tfidf.units for tfidf in features]
        terms = list(dict.fromkeys(term for tfidf in features for term in tfidf.terms))
        term_to_index = {term: index for index, term in enumerate(terms)}
        self._size = len(terms) + len(WORD_CLASSES)
        num_folds = len(features) - 1
        word_count_idx = range(len(terms), self._size)
        self._places = [
            np.array([*map(term_to_index.get, tfidf.terms), *word_count_idx])
            for tfidf in features
        ]
        vectorizer = replace(features[0], terms=terms, idf=np.ones(len(terms)))
        counts_df = vectorizer.transform(reviews).select(
            "fold",
            "label",
            weight.cast("double").alias("weight"),
            copies.cast("bigint").alias("copies"),
            F.unwrap_udt("features").alias("counts"),
        )
        pack = partial(count_blocks.pack, size=self._size, folds=num_folds)
        packed_df = counts_df.mapInArrow(
            pack, "fold bigint, moments array<double>, block binary"
        )
        num_tasks = _task_count(
            reviews.count(), self._spark.sparkContext.defaultParallelism
        )
        self._depth = max(math.ceil(math.log(num_tasks, MAX_SUMS_PER_MERGE)), 1)
        packed_df = checkpoint(packed_df.repartition(num_tasks))
        self._blocks = packed_df.select("block").rdd.map(lambda row: bytes(row.block))
        moments = packed_df.select("fold", "moments").rdd.mapValues(np.array)
        self._moments = moments.reduceByKey(np.add, num_folds).collectAsMap()

    def __enter__(self) -> "LogisticGrid":
        self._blocks.persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def __exit__(self, *_: object) -> None:
        self._blocks.unpersist()

    def fit(self, specs: Iterable[FitSpec]) -> dict[FitSpec, LinearClassifier]:
        """Fit a classifier per spec, equivalent to ``LogisticLearner.fit``.

        Specs that differ only in ``max_iter`` share one optimizer run.
        """
        max_iters: dict[FitSpec, set[int]] = {}
        for fold, learner in specs:
            if min(vars(learner).values()) < 0 or learner.elastic_net > 1:
                raise ValueError(f"{learner} has a setting out of range")
            max_iters.setdefault((fold, replace(learner, max_iter=0)), set()).add(
                learner.max_iter
            )
        max_concurrent = max(
            MAX_COEFFICIENTS_AT_ONCE // (len(CLASSES) * len(self._units[-1])), 1
        )
        # Weakly regularized fits take the most iterations, so start them first.
        pending = iter(sorted(max_iters, key=lambda spec: spec[1].reg_param))
        classifiers, requests, responses = {}, {}, {}
        while True:
            new_specs = islice(pending, max_concurrent - len(responses))
            responses |= {
                self._fitting(*spec, max_iters[spec]): None for spec in new_specs
            }
            if not responses:
                return classifiers
            requests.clear()
            for coroutine, response in responses.items():
                try:
                    requests[coroutine] = coroutine.send(response)
                except StopIteration as stop:
                    classifiers |= stop.value
            responses = (
                dict(zip(requests, self._losses(list(requests.values()))))
                if requests
                else {}
            )

    def f1(self, classifiers: dict[FitSpec, LinearClassifier]) -> dict[FitSpec, float]:
        """Return each classifier's support-weighted F1 on its held-out fold, or 0 if it's empty."""
        with self._shared(
            [(fold, model) for (fold, _), model in classifiers.items()]
        ) as models:
            confusion_rdd = self._blocks.mapPartitions(
                lambda blocks: count_blocks.verdicts(blocks, models.value)
            )
            confusion_df = confusion_rdd.toDF(
                "model int, label double, prediction double, copies bigint"
            )
            scores = evaluate(confusion_df, ["model"], F.col("copies"))
            f1 = dict(scores.select("model", "weighted_f1").collect())
        return {spec: f1.get(index, 0.0) for index, spec in enumerate(classifiers)}

    def _fitting(
        self, fold: int, learner: LogisticLearner, max_iters: set[int]
    ) -> Generator:
        """Run one fit as a coroutine and return a classifier for each value in ``max_iters``.

        Yields (fold, classifier) and receives the corresponding ``_losses`` result. The optimizer
        works on the coefficients of centred and standardized features.
        """
        units = self._units[fold]
        feature_idx = self._places[fold]
        num_classes = len(CLASSES)
        train_moments = (
            sums for fold_id, sums in sorted(self._moments.items()) if fold_id != fold
        )
        moments = sum(train_moments, np.zeros(3 * num_classes + 2 * self._size))
        class_counts, weights, squared_weights = moments[: 3 * num_classes].reshape(
            3, -1
        )
        codes = np.flatnonzero(class_counts)
        total_weight = weights.sum()
        labels = codes.astype(float).tolist()
        if len(labels) < 2:
            constant = LinearClassifier.constant(labels, len(units))
            return {
                (fold, replace(learner, max_iter=max_iter)): constant
                for max_iter in max_iters
            }
        mean_counts, mean_squares = (
            moments[3 * num_classes :].reshape(2, -1)[:, feature_idx] / total_weight
        )
        mean = mean_counts * units
        dof_correction = 1 - squared_weights.sum() / total_weight**2
        scale = _inverse_std(mean, mean_squares * units**2, dof_correction)
        initial_params, penalty = np.zeros((2, len(codes), len(units) + 1))
        initial_params[:, -1] = (
            np.log1p(weights[codes]) - np.log1p(weights[codes]).mean()
        )
        penalty[:, :-1] = learner.reg_param
        l1, l2 = (
            penalty.ravel() * ratio
            for ratio in (learner.elastic_net, 1 - learner.elastic_net)
        )

        def to_classifier(params: np.ndarray, iterations: int = 0) -> LinearClassifier:
            params = params.reshape(initial_params.shape)
            coefficients = params[:, :-1] * scale
            intercepts = params[:, -1] - (coefficients * mean).sum(axis=1)
            intercepts -= intercepts.mean()
            return LinearClassifier.for_labels(
                labels, coefficients, intercepts, iterations
            )

        optimizer = descend(initial_params.ravel(), l1, max_iters)
        loss_and_grad = None
        while True:
            try:
                params = optimizer.send(loss_and_grad)
            except StopIteration as stop:
                return {
                    (fold, replace(learner, max_iter=max_iter)): to_classifier(
                        *solution
                    )
                    for max_iter, solution in stop.value.items()
                }
            loss, weight_grad, intercept_grad = yield fold, to_classifier(params)
            coefficient_grad = (weight_grad - intercept_grad[:, None] * mean) * scale
            gradient = np.column_stack([coefficient_grad, intercept_grad])[
                codes
            ].ravel()
            loss_and_grad = (
                loss / total_weight + (l2 * params**2).sum() / 2,
                gradient / total_weight + l2 * params,
            )

    def _losses(
        self, classifiers: Sequence[tuple[int, LinearClassifier]]
    ) -> list[tuple]:
        """Compute each model's summed log loss and weight and intercept gradients in one pass."""
        with self._shared(classifiers) as models:
            partial_sums = self._blocks.mapPartitions(
                lambda blocks: count_blocks.compute_losses_and_gradients(
                    blocks, models.value
                )
            )
            sums = partial_sums.treeReduce(count_blocks.added, self._depth)
        results = []
        for (fold, _), loss, count_grad, intercept_grad in zip(classifiers, *sums):
            non_reference_grad = (
                count_grad.take(self._places[fold], axis=1) * self._units[fold]
            )
            results.append(
                (
                    loss,
                    np.vstack([-non_reference_grad.sum(axis=0), non_reference_grad]),
                    intercept_grad,
                )
            )
        return results

    @contextmanager
    def _shared(
        self, classifiers: Sequence[tuple[int, LinearClassifier]]
    ) -> Iterator[Broadcast]:
        """Broadcast the classifiers as per-occurrence weights over the features of all folds."""
        weights = np.zeros((len(classifiers), len(CLASSES) - 1, self._size + 1))
        for model_weights, (fold, model) in zip(weights, classifiers):
            model_weights[:, self._places[fold]] = (
                model.weights[1:] - model.weights[0]
            ) * self._units[fold]
        intercepts = np.column_stack([model.intercepts for _, model in classifiers])
        folds = np.array([fold for fold, _ in classifiers])
        broadcast_models = self._spark.sparkContext.broadcast(
            (weights.T.copy(), intercepts, folds)
        )
        try:
            yield broadcast_models
        finally:
            broadcast_models.destroy()


def _inverse_std(
    mean: np.ndarray, mean_square: np.ndarray, dof_correction: float
) -> np.ndarray:
    """Return each feature's inverse sample standard deviation, or 0 if constant up to rounding."""
    variance = mean_square - mean**2
    return np.sqrt(
        max(dof_correction, 0)
        / np.where(variance > 1e-11 * mean_square, variance, np.inf)
    )


def _task_count(rows: int, cores: int) -> int:
    """Return just enough tasks to keep the cores busy, since each one returns full gradients."""
    waves = math.ceil(rows / (cores * MAX_EXAMPLES_PER_TASK))
    return max(min(math.ceil(rows / MIN_EXAMPLES_PER_TASK), waves * cores), 1)
