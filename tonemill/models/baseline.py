"""An interpretable baseline: softmax regression using only the three lexicon counts.

The model has at most twelve parameters, so Newton's method converges to full precision in
about ten aggregations. Spark ML's L-BFGS stops at about seven digits of precision.
"""

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonemill.functions.vectors import softmax
from tonemill.models.linear import LogisticLearner, with_consecutive_labels
from tonemill.operators.sampling import class_sizes
from tonemill.operators.sizing import checkpoint, create_local_dataframe
from tonemill.schema import WORD_CLASSES, WORD_COUNTS

MAX_ITERATIONS = 200
MIN_STEP_SIZE = 1e-8


def fit_word_count_factors(
    word_counts_df: DataFrame, reg_param: float = LogisticLearner.reg_param
) -> DataFrame:
    """Return each label's base odds and its per-word odds multiplier for each word class.

    Reviews with the same label and counts are aggregated into one weighted example, so the
    training table barely grows with the corpus. The L2 penalty applies to standardized counts.
    """
    weighted_df = checkpoint(
        word_counts_df.groupBy("label", *WORD_COUNTS).agg(F.count("*").alias("weight"))
    )
    labels = sorted(class_sizes(weighted_df, F.col("weight")))
    weights = np.zeros((len(labels), 1 + len(WORD_COUNTS)))
    if len(labels) > 1:
        variances = weighted_df.agg(*map(_sample_variance, WORD_COUNTS)).first()
        penalty = reg_param * np.tile([0, *variances], (len(labels), 1))
        weights = _minimize(with_consecutive_labels(weighted_df, labels), penalty)
    rows = [
        (label, *factors) for label, factors in zip(labels, np.exp(weights).tolist())
    ]
    columns = ["label", *(f"{name}_factor" for name in ("base", *WORD_CLASSES))]
    schema = ", ".join(f"{name} double" for name in columns)
    return create_local_dataframe(word_counts_df.sparkSession, rows, schema)


def _sample_variance(name: str) -> Column:
    """Compute the weighted sample variance. Decimal sums give exactly 0 for a constant column."""
    weight = F.col("weight").cast("decimal(20, 0)")
    count = F.col(name)
    n = F.sum(weight)
    total = F.sum(weight * count)
    sum_squares = F.sum(weight * count * count)
    return (n * sum_squares - total * total).cast("double") / (n * (n - 1)).cast(
        "double"
    )


def _minimize(weighted_df: DataFrame, penalty: np.ndarray) -> np.ndarray:
    """Fit intercepts and weights, one row per class, halving Newton steps that raise the loss."""
    # Constant features have no penalty; masking them keeps their weights at 0.
    feature_mask = [1, *(int(strength > 0) for strength in penalty[0, 1:])]
    masked_features = [
        F.col(name) * factor for name, factor in zip(WORD_COUNTS, feature_mask[1:])
    ]
    examples_df = weighted_df.withColumn(
        "inputs", F.array(F.lit(1.0), *masked_features)
    )
    means = Summarizer.mean(array_to_vector(_loss_and_derivatives()), F.col("weight"))
    num_classes, num_inputs = penalty.shape
    weights = np.zeros_like(penalty)
    step = np.zeros_like(penalty)
    best_loss = np.inf
    for _ in range(MAX_ITERATIONS):
        candidate = weights - step
        values = (
            _with_probabilities(examples_df, candidate).agg(means).first()[0].toArray()
        )
        loss, gradient, flat_hessian = np.split(values, [1, 1 + candidate.size])
        loss = loss[0] + (penalty * candidate**2).sum() / 2
        if loss > best_loss + 1e-12:
            step /= 2
            continue
        hessian = flat_hessian.reshape(
            num_classes, num_classes, num_inputs, num_inputs
        ).swapaxes(1, 2)
        hessian = hessian.reshape(candidate.size, candidate.size) + np.diag(
            penalty.ravel()
        )
        # Softmax is invariant to a constant shift of all intercepts, so the Hessian is singular.
        step = np.linalg.lstsq(
            hessian, gradient + (penalty * candidate).ravel(), rcond=1e-13
        )[0]
        weights = candidate
        step = step.reshape(candidate.shape) * feature_mask
        best_loss = loss
        step -= step.mean(axis=0)
        if np.abs(step).max() < MIN_STEP_SIZE:
            return weights - step
    raise ArithmeticError(f"the fit did not converge in {MAX_ITERATIONS} steps")


def _with_probabilities(examples_df: DataFrame, weights: np.ndarray) -> DataFrame:
    def score(coefficients: Column) -> Column:
        products = F.zip_with(
            coefficients, "inputs", lambda weight, value: weight * value
        )
        return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)

    scored_df = examples_df.withColumn(
        "scores", F.transform(F.lit(weights.tolist()), score)
    )
    return scored_df.withColumn("shares", softmax(F.col("scores"), len(weights)))


def _loss_and_derivatives() -> Column:
    """Return each example's loss, gradient and Hessian concatenated into a flat array."""
    label = F.col("label").cast("int")
    inputs = F.col("inputs")
    loss = F.array_max("scores") - F.log(F.array_max("shares")) - F.col("scores")[label]
    residuals = F.transform("shares", lambda prob, i: prob - (i == label).cast("int"))

    def compute_covariance_row(prob_i: Column, i: Column) -> Column:
        return F.transform(
            "shares", lambda prob_j, j: prob_i * ((j == i).cast("int") - prob_j)
        )

    covariance = F.flatten(F.transform("shares", compute_covariance_row))
    return F.concat(
        F.array(loss),
        _outer_product(residuals, inputs),
        _outer_product(covariance, _outer_product(inputs, inputs)),
    )


def _outer_product(left: Column, right: Column) -> Column:
    return F.flatten(F.transform(left, lambda x: F.transform(right, lambda y: x * y)))
