"""Logistic regression and naive Bayes, each fitted with Spark ML and stored as a weight matrix."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonemill.functions.labels import lookup_by_class
from tonemill.functions.vectors import argmax, softmax, vector_sum
from tonemill.models.features import Examples
from tonemill.schema import CLASSES


@dataclass(frozen=True, eq=False)
class LinearClassifier:
    """A row of weights and an intercept per class code. ``labels`` lists those seen in training."""

    weights: np.ndarray
    intercepts: np.ndarray
    labels: Sequence[float] = tuple(CLASSES.values())
    iterations: int = 0

    @classmethod
    def for_labels(
        cls,
        labels: Sequence[float],
        weights: np.ndarray,
        intercepts: np.ndarray,
        iterations: int = 0,
    ) -> "LinearClassifier":
        """Expand a model fitted on only these labels to one row per class code.

        The other classes get an intercept of -inf, and so a probability of 0.
        """
        codes = [int(label) for label in labels]
        all_weights = np.zeros((len(CLASSES), weights.shape[1]))
        all_intercepts = np.full(len(CLASSES), -np.inf if codes else 0.0)
        all_weights[codes] = weights
        all_intercepts[codes] = intercepts
        return cls(all_weights, all_intercepts, labels, iterations)

    @classmethod
    def constant(cls, labels: Sequence[float], size: int) -> "LinearClassifier":
        """Build a classifier that always predicts the only label, or is uniform if none exists."""
        return cls.for_labels(
            labels, np.zeros((len(labels), size)), np.zeros(len(labels))
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the class ``scores``, their softmax as ``probability``, and the ``prediction``."""
        product_cols = [f"_weighted_{name}" for name in CLASSES]
        scores = []
        for product_col, weights, intercept in zip(
            product_cols, self.weights, self.intercepts.tolist()
        ):
            scaler = ElementwiseProduct(
                scalingVec=Vectors.dense(weights),
                inputCol="features",
                outputCol=product_col,
            )
            df = scaler.transform(df)
            scores.append(vector_sum(product_col) + intercept)
        return with_predictions(df, scores).drop(*product_cols)


def with_predictions(df: DataFrame, scores: Sequence[Column]) -> DataFrame:
    """Add the per-class ``scores`` and derive ``probability`` and ``prediction`` from them."""
    prediction_cols = {
        "probability": softmax(F.col("scores"), len(CLASSES)),
        "prediction": argmax("scores"),
    }
    return df.withColumn("scores", F.array(*scores)).withColumns(prediction_cols)


def with_consecutive_labels(df: DataFrame, labels: Sequence[float]) -> DataFrame:
    """Reindex ``label`` by its position in ``labels``, since Spark ML needs consecutive labels."""
    label_to_index = {label: float(index) for index, label in enumerate(labels)}
    return df.withColumn("label", lookup_by_class(F.col("label"), label_to_index))


@dataclass(frozen=True)
class LogisticLearner:
    """Multinomial logistic regression; ``elastic_net`` is the L1 ratio of the penalty."""

    reg_param: float = 0.0001
    elastic_net: float = 0.0
    max_iter: int = 100

    def fit(self, examples: Examples) -> LinearClassifier:
        labels = sorted(examples.class_sizes)
        if len(labels) < 2:
            return LinearClassifier.constant(labels, examples.features.size)
        model = LogisticRegression(
            family="multinomial",
            weightCol="weight",
            # Set the default explicitly to speed up the per-coefficient lookup in L1 fits.
            fitIntercept=True,
            regParam=self.reg_param,
            elasticNetParam=self.elastic_net,
            maxIter=self.max_iter,
        ).fit(with_consecutive_labels(examples.in_few_tasks().rows, labels))
        return LinearClassifier.for_labels(
            labels,
            model.coefficientMatrix.toArray(),
            model.interceptVector.toArray(),
            model.summary.totalIterations,
        )


@dataclass(frozen=True)
class NaiveBayesLearner:
    """Multinomial naive Bayes: the weights are log likelihoods, the intercepts log priors."""

    smoothing: float = 1.0

    def fit(self, examples: Examples) -> LinearClassifier:
        labels = sorted(examples.class_sizes)
        if not labels:
            return LinearClassifier.constant(labels, examples.features.size)
        estimator = NaiveBayes(smoothing=self.smoothing, weightCol="weight")
        model = estimator.fit(with_consecutive_labels(examples.rows, labels))
        return LinearClassifier.for_labels(
            labels, model.theta.toArray(), model.pi.toArray()
        )
