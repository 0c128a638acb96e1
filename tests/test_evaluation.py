"""Test metrics against Spark ML and pairwise counts, and the fallback path of reports."""

import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from tests.support import assert_same_rows, rows_of
from tonemill.operators import metrics, runs
from tonemill.plans.tables import Tables


def test_f1_is_zero_for_class_with_no_predictions(frame):
    pairs = [(0, 0)] * 2 + [(0, 1)] + [(1, 1)] * 5 + [(2, 0), (2, 1)]
    predictions = frame("label double, prediction double", pairs)
    summary = metrics.evaluate(predictions).first()
    assert summary.confusion == [[2, 1, 0], [0, 5, 0], [1, 1, 0]]
    assert (summary.accuracy, summary.majority_share, summary.classes[2].f1) == (
        0.7,
        0.5,
        0,
    )
    expected = MulticlassClassificationEvaluator(metricName="f1").evaluate(predictions)
    assert summary.weighted_f1 == pytest.approx(expected)


def test_auc_is_exact_for_input_large_enough_to_be_partitioned(spark):
    label = (F.col("id") % 2).cast("double")
    score = 0.5 + (F.hash("id") % 40_000 + 9_000 * label) / 1e12
    predictions = spark.range(60_000).select(
        label.alias("label"), F.array(1 - score, score, F.lit(0.0)).alias("probability")
    )
    labels, scores = np.array(
        rows_of(predictions.select("label", F.col("probability")[1]))
    ).T
    negative_scores = np.sort(scores[labels == 0])
    rank_bounds = [
        np.searchsorted(negative_scores, scores[labels == 1], side)
        for side in ("left", "right")
    ]
    auc = pytest.approx(np.mean(rank_bounds) / len(negative_scores), rel=1e-12)
    expected = [
        (0, 30_000, 30_000, auc),
        (1, 30_000, 30_000, auc),
        (2, 0, 60_000, None),
    ]
    assert rows_of(metrics.compute_roc_auc(predictions)) == expected


def test_preview_falls_back_when_lookahead_is_insufficient(spark, tiny_data):
    tables = Tables(spark, tiny_data)
    log_df = tables.read("prediction_log")
    negative_reviews = tables.read("stored_reviews").filter(F.col("label") == 0)
    assert_same_rows(
        runs.preview(log_df, negative_reviews, lookahead=3),
        runs.preview(log_df, negative_reviews),
    )
