"""Hyperparameter tuning with cross-validation."""

import logging
import math
from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from itertools import product
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonemill.functions.draws import DEFAULT_SEED
from tonemill.models.features import Examples, Featurizer
from tonemill.models.linear import LogisticLearner
from tonemill.models.logistic_grid import LogisticGrid
from tonemill.models.model import SentimentModel
from tonemill.models.store import ModelStore
from tonemill.models.training import (
    FeatureConfig,
    HoldoutSplit,
    Learner,
    Scores,
    TrainingRun,
    evaluate_and_publish,
    fit_model,
    parallel_map,
)
from tonemill.operators.sampling import BALANCING_FACTOR, FOLDS, with_fold
from tonemill.operators.vocabulary import TermCounts

logger = logging.getLogger(__name__)

# Regularization strength, L1 ratio and maximum iterations.
LOGISTIC_GRID = tuple(
    LogisticLearner(*params)
    for params in product((0.01, 0.1, 1.0), (0.0, 0.5, 1.0), (100, 200))
)

# Individual fits get their parallelism from running concurrently, so each can use larger tasks.
EXAMPLES_PER_TASK = 100_000
TASKS_PER_CORE = 3
MAX_PARALLEL_FITS = 12


@dataclass(frozen=True)
class Trial:
    """One hyperparameter combination and its support-weighted F1 on each fold."""

    learner: Learner
    fold_f1: tuple[float, ...]

    @property
    def mean_f1(self) -> float:
        return fmean(self.fold_f1)


@dataclass(frozen=True)
class GridSearchResult:
    """All trials, the best by mean F1 (the first on ties), and its model refitted on all rows."""

    trials: list[Trial]
    best: Trial
    model: SentimentModel


def cross_validate(
    reviews: DataFrame,
    config: FeatureConfig,
    grid: Sequence[Learner] = LOGISTIC_GRID,
    weight: Column | float = 1.0,
    copies: Column | int = 1,
    folds: int = FOLDS,
    seed: int = DEFAULT_SEED,
) -> GridSearchResult:
    """Evaluate every learner on every fold; a review counts ``copies`` times, all in one fold.

    Spark's ``CrossValidator`` would tokenize the texts and refit the vocabulary for every learner
    and fold. Here the texts are tokenized once, a single pass builds each fold's vocabulary without
    its validation rows, and all learners share the feature vectors. Logistic regressions also
    share their passes over the data.
    """
    spark = reviews.sparkSession
    df = with_fold(config.analyse(reviews), folds, seed).withColumn(
        "_copies", F.lit(copies)
    )
    copies = F.col("_copies")
    fold_train_copies = [
        copies * (F.col("fold") != fold).cast("int") for fold in range(folds)
    ]
    counts = TermCounts(df, config.analyzer, [*fold_train_copies, copies])
    features = parallel_map(
        spark, lambda i: config.from_counts(counts, i), range(folds + 1)
    )
    logistic_learners = [
        learner for learner in grid if isinstance(learner, LogisticLearner)
    ]
    others = [learner for learner in grid if learner not in logistic_learners]
    weight = copies * weight
    f1 = (
        _evaluate_individual_fits(df, features[:folds], others, weight, copies)
        if others
        else {}
    )
    with ExitStack() as stack:
        if logistic_learners:
            logistic_grid = stack.enter_context(
                LogisticGrid(df, features, weight, copies)
            )
            f1 |= logistic_grid.f1(
                logistic_grid.fit(product(range(folds), logistic_learners))
            )
        trials = [
            Trial(learner, tuple(f1[i, learner] for i in range(folds)))
            for learner in grid
        ]
        best = max(trials, key=lambda trial: trial.mean_f1)
        logger.info(
            "best of %d settings: %s, mean F1 %.4f",
            len(grid),
            best.learner,
            best.mean_f1,
        )
        if best.learner in logistic_learners:
            (classifier,) = logistic_grid.fit([(folds, best.learner)]).values()
            return GridSearchResult(
                trials, best, SentimentModel(features[folds], classifier)
            )
    return GridSearchResult(
        trials, best, fit_model(df, features[folds], best.learner, weight)
    )


def _evaluate_individual_fits(
    df: DataFrame,
    features: Sequence[Featurizer],
    learners: Sequence[Learner],
    weight: Column,
    copies: Column,
) -> dict[tuple[int, Learner], float]:
    """Fit each (fold, learner) pair separately and return its validation F1."""

    def prepare_fold(fold: int) -> list[Examples]:
        is_validation = F.col("fold") == fold
        training = Examples.of(df.filter(~is_validation), features[fold], weight)
        validation = Examples.of(df.filter(is_validation), features[fold], copies)
        return [
            split.in_few_tasks(EXAMPLES_PER_TASK, fewest=1)
            for split in (training, validation)
        ]

    def score(fit: tuple[int, Learner]) -> float:
        fold, learner = fit
        training, validation = splits[fold]
        predictions = learner.fit(training).predict(validation.rows)
        return Scores.of(predictions, F.col("weight").cast("bigint")).weighted_f1

    spark = df.sparkSession
    folds = range(len(features))
    splits = parallel_map(spark, prepare_fold, folds)
    fits = list(product(folds, learners))
    return dict(
        zip(fits, parallel_map(spark, score, fits, _get_fit_parallelism(splits[0][0])))
    )


def _get_fit_parallelism(examples: Examples) -> int:
    """Return the number of concurrent fits needed to keep the cores busy.

    Each fit caches its own copy of the data, so large fits run one at a time.
    """
    cores = examples.rows.sparkSession.sparkContext.defaultParallelism
    tasks_per_fit = max(examples.rows.rdd.getNumPartitions(), 1)
    return min(math.ceil(TASKS_PER_CORE * cores / tasks_per_fit), MAX_PARALLEL_FITS)


@dataclass(frozen=True)
class TunedRun:
    """Tuning results. ``rows`` has every review with its ``train_copies`` and ``test_copies``."""

    rows: DataFrame
    search: GridSearchResult
    run: TrainingRun


def tune(
    reviews: DataFrame,
    config: FeatureConfig,
    grid: Sequence[Learner] = LOGISTIC_GRID,
    store: ModelStore | None = None,
    balancing_factor: float = BALANCING_FACTOR,
    seed: int = DEFAULT_SEED,
    **split_kwargs: object,
) -> TunedRun:
    """Balance and weight the classes, run a grid search and evaluate the best model on a holdout.

    ``split_kwargs`` are passed to :class:`HoldoutSplit`.
    """
    tokenized_df = config.analyse(reviews)
    split = HoldoutSplit(
        tokenized_df, seed=seed, balancing_factor=balancing_factor, **split_kwargs
    )
    search = cross_validate(
        split.training,
        config,
        grid,
        F.col("class_weight"),
        F.col("train_copies"),
        seed=seed,
    )
    run = evaluate_and_publish(search.model, split.test, store, F.col("test_copies"))
    return TunedRun(split.rows, search, run)
