"""Tests that cross-validation reuses work across the parameter grid without changing scores."""

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from tests.support import physical_plan
from tonemill.models.linear import LogisticLearner, NaiveBayesLearner
from tonemill.models.training import FeatureConfig, HoldoutSplit, fit_model, train
from tonemill.models.tuning import cross_validate, tune
from tonemill.operators.sampling import with_fold
from tonemill.plans.tables import Tables


@pytest.fixture(scope="module")
def reviews(spark, tiny_data):
    return Tables(spark, tiny_data).read("stored_reviews")


@pytest.fixture(scope="module")
def recipe(spark, tiny_data):
    tables = Tables(spark, tiny_data)
    return FeatureConfig(tables.analyzer(), tables.lexicon(), vocabulary_size=100)


def test_cross_validation_scores_match_independent_fits(reviews, recipe):
    grid = [LogisticLearner(0.1, 0.0, max_iter) for max_iter in (1, 100, 200)] + [
        NaiveBayesLearner()
    ]
    search = cross_validate(reviews, recipe, grid)
    folds_df = with_fold(reviews)
    train_df = folds_df.filter("fold != 1")
    val_df = folds_df.filter("fold = 1")
    features = recipe.fit(train_df)
    evaluator = MulticlassClassificationEvaluator(metricName="f1")
    expected = [
        evaluator.evaluate(fit_model(train_df, features, learner).score(val_df))
        for learner in grid
    ]
    assert [trial.fold_f1[1] for trial in search.trials] == pytest.approx(expected)
    assert search.best.mean_f1 == max(trial.mean_f1 for trial in search.trials)


def test_tuning_reads_each_text_once(spark, reviews, recipe):
    texts_read = spark.sparkContext.accumulator(0)

    def count_texts(batches):
        for batch in batches:
            texts_read.add(len(batch))
            yield batch

    tuned = tune(
        reviews.mapInArrow(count_texts, reviews.schema), recipe, [NaiveBayesLearner()]
    )
    assert texts_read.value == reviews.count()
    assert "split(" not in physical_plan(tuned.run.model.score(tuned.rows))


def test_split_first_keeps_train_and_test_sets_disjoint(reviews, recipe):
    tuned = tune(reviews, recipe, [NaiveBayesLearner()], split_first=True)
    assert tuned.rows.filter("train_copies > 0 AND test_copies > 0").isEmpty()
    assert tuned.run.scores.test_rows == HoldoutSplit(reviews).test.count()


def test_holdout_data_does_not_leak_into_training(reviews, recipe):
    split = HoldoutSplit(reviews)
    # Replace the text and label of the holdout rows with dummy values.
    overrides = {
        "body": F.when(F.col("is_test"), "unrelated words").otherwise(F.col("body")),
        "label": F.when(F.col("is_test"), 2.0).otherwise(F.col("label")),
    }
    baseline = train(split, recipe, NaiveBayesLearner())
    perturbed = train(
        HoldoutSplit(split.rows.withColumns(overrides)), recipe, NaiveBayesLearner()
    )
    assert baseline.model.class_weights() == perturbed.model.class_weights()
    assert len(baseline.preview) == 5 and "weighted F1" in baseline.report()
    assert sum(map(sum, baseline.scores.confusion)) == baseline.scores.test_rows
