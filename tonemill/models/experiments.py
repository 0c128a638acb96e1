"""Experiments that compare models by classifier, feature set and training size, and over time."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonemill.functions.draws import DEFAULT_SEED, uniform
from tonemill.models.features import Examples, Featurizer
from tonemill.models.model import SentimentModel
from tonemill.models.training import (
    FeatureConfig,
    HoldoutSplit,
    Learner,
    Scores,
    parallel_map,
)
from tonemill.operators.lexicon import Lexicon
from tonemill.operators.metrics import evaluate
from tonemill.operators.sizing import checkpoint, create_local_dataframe
from tonemill.schema import REVIEW_KEY, WORD_COUNTS

TRAINING_PERCENTS = (10, 25, 50, 100)

_RESULT_SCHEMA = (
    "train_rows bigint, test_rows bigint, "
    "accuracy double, weighted_f1 double, majority_share double"
)


def compare_learners(
    split: HoldoutSplit, config: FeatureConfig, learners: Mapping[str, Learner]
) -> DataFrame:
    """Return test metrics per ``model_name``, using the same split and features for all models."""
    featurizer = config.fit(split.training)
    results = _evaluate_learners(
        split.training, split.test, featurizer, list(learners.values())
    )
    rows = [(name, *result) for name, result in zip(learners, results)]
    return create_local_dataframe(
        split.rows.sparkSession, rows, f"model_name string, {_RESULT_SCHEMA}"
    )


def compare_feature_sets(
    split: HoldoutSplit, config: FeatureConfig, learner: Learner
) -> DataFrame:
    """Return test metrics per ``feature_set``: TF-IDF only, lexicon word counts only, and both."""
    spark = split.rows.sparkSession
    train_df = split.training.drop(*WORD_COUNTS)
    test_df = split.test.drop(*WORD_COUNTS)
    featurizer = config.fit(train_df)
    feature_sets = {
        "tfidf": replace(
            featurizer, lexicon=Lexicon(featurizer.lexicon.table.limit(0))
        ),
        "counts": replace(featurizer, terms=[], idf=np.empty(0)),
        "both": featurizer,
    }

    def evaluate_feature_set(name: str) -> tuple:
        return (
            name,
            *_evaluate_learners(train_df, test_df, feature_sets[name], [learner])[0],
        )

    rows = parallel_map(spark, evaluate_feature_set, feature_sets)
    return create_local_dataframe(spark, rows, f"feature_set string, {_RESULT_SCHEMA}")


def compare_training_sizes(
    split: HoldoutSplit,
    config: FeatureConfig,
    learner: Learner,
    percents: Sequence[int] = TRAINING_PERCENTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return test metrics per ``train_percent``. Subsets are nested and each fits a vocabulary."""
    spark = split.rows.sparkSession

    def evaluate_training_size(percent: int) -> tuple:
        subset = split.training.filter(
            uniform(REVIEW_KEY, "subset", seed) < percent / 100
        )
        return (
            percent,
            *_evaluate_learners(subset, split.test, config.fit(subset), [learner])[0],
        )

    rows = parallel_map(spark, evaluate_training_size, percents)
    return create_local_dataframe(spark, rows, f"train_percent int, {_RESULT_SCHEMA}")


def _evaluate_learners(
    train_df: DataFrame,
    test_df: DataFrame,
    featurizer: Featurizer,
    learners: Sequence[Learner],
) -> list[tuple]:
    examples = Examples.of(train_df, featurizer)
    test_features_df = featurizer.transform(test_df).select("label", "features")
    if len(learners) > 1:
        test_features_df = checkpoint(test_features_df)

    def fit_and_evaluate(learner: Learner) -> tuple:
        scores = Scores.of(learner.fit(examples).predict(test_features_df))
        metrics = scores.accuracy, scores.weighted_f1, scores.majority_share
        return sum(examples.class_sizes.values()), scores.test_rows, *metrics

    return parallel_map(train_df.sparkSession, fit_and_evaluate, learners)


def evaluate_by_load(
    model: SentimentModel, train_df: DataFrame, eval_df: DataFrame
) -> DataFrame:
    """Return test metrics per ``load_id`` for labelled reviews whose ID is not in ``train_df``.

    Predictions are aggregated before the anti-join to avoid shuffling text or duplicate rows.
    """
    counts_df = (
        model.score(eval_df.filter(F.col("review_id").isNotNull()))
        .groupBy("review_id", "load_id", "label", "prediction")
        .count()
    )
    unseen_df = counts_df.join(
        train_df.select("review_id").distinct(), "review_id", "left_anti"
    )
    return evaluate(unseen_df, ["load_id"], F.col("count")).select(
        "load_id",
        F.col("scored").alias("test_rows"),
        "majority_share",
        "accuracy",
        "weighted_f1",
    )
