"""Prediction quality metrics, computed overall or per group (e.g. per training run).

Inputs have ``label`` and ``prediction`` columns; some metrics also need a ``probability`` array.
Rows without a prediction are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonemill.operators.ordering import OrderedGroups
from tonemill.schema import CLASSES

CALIBRATION_BINS = 10
MIN_PROBABILITY = 1e-15

_CLASS_INDEXES = range(len(CLASSES))


def is_correct() -> Column:
    return F.col("label") == F.col("prediction")


def probability_of(class_col: str) -> Column:
    """Return the predicted probability of the class in column ``class_col``."""
    return F.get("probability", F.col(class_col).cast("int"))


def evaluate(
    predictions: DataFrame, by: Sequence[str] = (), copies: Column | int = 1
) -> DataFrame:
    """Compute classification metrics, weighting each input row by ``copies``.

    Returns one row overall, or one per group that has predictions. ``confusion`` is the 3x3
    confusion matrix (actual by predicted); ``classes`` holds per-class precision, recall and F1;
    ``weighted_f1`` is the support-weighted F1; and ``majority_share`` is the baseline accuracy of
    always predicting the majority class.
    """
    pair_counts = predictions.groupBy(*by, "label", "prediction").agg(
        F.sum(F.lit(copies)).alias("n")
    )
    matrix = F.array(
        *(
            F.array(
                *(_confusion_count(actual, predicted) for predicted in _CLASS_INDEXES)
            )
            for actual in _CLASS_INDEXES
        )
    )
    summary = (
        pair_counts.groupBy(*by)
        .agg(matrix.alias("confusion"))
        .withColumn("classes", F.transform("confusion", _class_metrics))
        .withColumn("scored", _total(F.col("classes.support")))
    )
    scored = F.col("scored")
    weighted_f1_sum = F.aggregate(
        "classes",
        F.lit(0.0),
        lambda acc, metrics: acc + metrics["f1"] * metrics["support"],
    )
    return (summary.filter(scored > 0) if by else summary).withColumns(
        {
            "accuracy": F.try_divide(_total(F.col("classes.correct")), scored),
            "weighted_f1": F.try_divide(weighted_f1_sum, scored),
            "majority_share": F.try_divide(F.array_max("classes.support"), scored),
        }
    )


def _confusion_count(actual: int, predicted: int) -> Column:
    in_cell = (F.col("label") == actual) & (F.col("prediction") == predicted)
    return F.coalesce(F.sum(F.when(in_cell, F.col("n"))), F.lit(0))


def _class_metrics(row: Column, index: Column) -> Column:
    support = _total(row)
    predicted = _total(F.transform("confusion", lambda matrix_row: matrix_row[index]))
    correct = row[index]
    return F.struct(
        index.cast("double").alias("label"),
        support.alias("support"),
        predicted.alias("predicted"),
        correct.alias("correct"),
        _safe_divide(correct, predicted).alias("class_precision"),
        _safe_divide(correct, support).alias("class_recall"),
        _safe_divide(2 * correct, support + predicted).alias("f1"),
    )


def _total(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0).cast("bigint"), lambda acc, count: acc + count)


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def compute_confusion_matrix(
    predictions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return nine rows per group, one per (label, prediction) pair, including zero counts."""
    matrix_rows = evaluate(predictions, by).select(
        *by, F.posexplode("confusion").alias("label", "cells")
    )
    cells = matrix_rows.select(
        *by, "label", F.posexplode("cells").alias("prediction", "reviews")
    )
    return cells.withColumns(
        {name: F.col(name).cast("double") for name in ("label", "prediction")}
    )


def build_classification_report(
    predictions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return per-class precision, recall and F1 (three rows per group), using 0 if undefined."""
    return evaluate(predictions, by).select(*by, F.inline("classes"))


def compute_calibration(
    predictions: DataFrame, by: Sequence[str] = (), bins: int = CALIBRATION_BINS
) -> DataFrame:
    """Compute mean confidence, accuracy and log loss in equal-width confidence bins."""
    confidence = probability_of("prediction")
    bin_index = F.least(F.floor(confidence * bins), F.lit(bins - 1)).cast("int")
    loss = -F.log(F.greatest(probability_of("label"), F.lit(MIN_PROBABILITY)))
    scored = predictions.filter(
        F.col("prediction").isNotNull() & F.col("probability").isNotNull()
    )
    return scored.groupBy(*by, bin_index.alias("bin")).agg(
        F.count("*").alias("scored"),
        F.avg(confidence).alias("mean_confidence"),
        F.avg(is_correct().cast("double")).alias("accuracy"),
        F.avg(loss).alias("log_loss"),
    )


def compute_roc_auc(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC for each class, counting ties as 0.5.

    Avoids pairwise comparisons: each distinct score only needs the count of negatives below it.
    """
    scores = predictions.select(
        *by, "label", F.posexplode("probability").alias("class", "score")
    )
    is_positive = F.col("label") == F.col("class")
    group_cols = [*by, "class"]
    score_counts = scores.groupBy(*group_cols, "score").agg(
        F.count_if(is_positive).alias("members"),
        F.count_if(~is_positive).alias("others"),
    )
    ranked = OrderedGroups(
        score_counts, group_cols, [F.col("score")], sample_from=scores
    )
    concordant_pairs = F.col("members") * (F.col("others_before") + F.col("others") / 2)
    positives = F.sum("members")
    negatives = F.sum("others")
    return (
        ranked.with_sums(others=F.col("others"))
        .groupBy(*by, F.col("class").cast("double").alias("label"))
        .agg(
            positives.alias("members"),
            negatives.alias("others"),
            F.try_divide(
                F.sum(concordant_pairs), positives.cast("double") * negatives
            ).alias("auc"),
        )
    )
