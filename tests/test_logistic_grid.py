"""Compare logistic regressions fitted in shared data passes with separate Spark ML fits."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import day
from tonemill import schema
from tonemill.functions.text import Analyzer
from tonemill.models import count_blocks, logistic_grid
from tonemill.models.features import TfidfFeatures
from tonemill.models.linear import LogisticLearner
from tonemill.models.logistic_grid import LogisticGrid
from tonemill.models.training import FeatureConfig, Scores, fit_model
from tonemill.models.tuning import cross_validate, tune
from tonemill.operators.sampling import with_fold


@pytest.fixture(scope="module")
def recipe(lexicon):
    return FeatureConfig(Analyzer(), lexicon, vocabulary_size=20)


@pytest.fixture(scope="module")
def reviews(frame, recipe):
    # Synthetic reviews with one constant word-count feature. Some repeat a word 300 times.
    rng, rows = np.random.default_rng(0), []
    for i in range(240):
        words = [f"w{word_id}" for word_id in rng.integers(25, size=8) + 4 * (i % 3)]
        body = " ".join([*words, "okay", *["good"] * (i % 2 if i % 50 else 300)])
        rows.append((f"r{i}", body, float(i % 3), None, 3, day(1), "b"))
    return recipe.analyse(frame(schema.REVIEW, rows).coalesce(2))


@pytest.mark.parametrize("classes", ["label >= 0", "label > 0", "label = 2"])
def test_grid_fits_match_spark_ml(reviews, recipe, classes, monkeypatch):
    monkeypatch.setattr(count_blocks, "DENSE_FEATURES", 4)
    monkeypatch.setattr(count_blocks, "ITEMS_PER_STEP", 64)
    monkeypatch.setattr(logistic_grid, "MIN_EXAMPLES_PER_TASK", 120)
    df = with_fold(reviews.filter(classes), 2)
    copies = F.length("review_id")
    train_df = df.filter("fold = 0")
    weight = copies * (F.col("label") + 0.5)
    features = [recipe.fit(df), recipe.fit(train_df)]
    learners = [
        LogisticLearner(1.0),
        LogisticLearner(0.05, 0.5, 3),
        LogisticLearner(0.05, 0.5, 12),
    ]
    with LogisticGrid(df, [*features, features[0]], weight, copies) as grid:
        fitted = grid.fit((1, learner) for learner in learners)
        f1 = grid.f1(fitted)
    for learner in learners:
        actual = fitted[1, learner]
        model = fit_model(train_df, features[1], learner, weight)
        assert actual.iterations == model.classifier.iterations
        assert actual.weights == pytest.approx(model.classifier.weights, abs=1e-9)
        assert actual.intercepts == pytest.approx(model.classifier.intercepts, abs=1e-9)
        assert (
            f1[1, learner]
            == Scores.of(model.score(df.filter("fold = 1")), copies).weighted_f1
        )


def test_hyperparameter_candidates_share_data_passes(spark, reviews, recipe):
    def count_spark_jobs(reg_params):
        sc = spark.sparkContext
        job_group = f"search of {len(reg_params)}"
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        cross_validate(
            reviews, recipe, [LogisticLearner(reg, max_iter=5) for reg in reg_params]
        )
        sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    assert count_spark_jobs([0.1, 0.2, 0.3, 0.4]) <= count_spark_jobs([0.1]) + 5


def test_tuning_vectorizes_once_for_all_folds_and_refit(reviews, recipe, monkeypatch):
    learner = LogisticLearner(0.1, max_iter=5)
    transform = TfidfFeatures.transform
    has_fold = []

    def spy_transform(features, texts):
        has_fold.append("fold" in texts.columns)
        return transform(features, texts)

    monkeypatch.setattr(TfidfFeatures, "transform", spy_transform)
    imbalanced_df = reviews.filter("label > 0 OR review_id < 'r2'")
    tuned = tune(imbalanced_df, recipe, [learner], split_first=False)
    assert sum(has_fold) == 1
    train_df = tuned.rows.filter("train_copies > 0")
    copies = F.col("train_copies")
    weight = copies * F.col("class_weight")
    expected = fit_model(
        train_df, recipe.fit(train_df, copies), learner, weight
    ).classifier
    assert tuned.run.model.classifier.weights == pytest.approx(
        expected.weights, abs=1e-9
    )
    assert tuned.run.model.classifier.intercepts == pytest.approx(
        expected.intercepts, abs=1e-9
    )


def test_cross_validation_scores_zero_on_empty_input(reviews, recipe):
    cv_result = cross_validate(reviews.limit(0), recipe, [LogisticLearner()])
    assert cv_result.best.fold_f1 == (0, 0, 0) and not cv_result.model.classifier.labels
