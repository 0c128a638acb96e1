"""Model training, holdout evaluation and reporting."""

import logging
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import astuple, dataclass
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tonemill.functions.draws import DEFAULT_SEED
from tonemill.functions.text import Analyzer
from tonemill.models.features import (
    Examples,
    Featurizer,
    TfidfFeatures,
    ensure_word_counts,
)
from tonemill.models.forest import ForestLearner
from tonemill.models.linear import LogisticLearner, NaiveBayesLearner
from tonemill.models.model import SentimentModel
from tonemill.models.store import ModelStore
from tonemill.operators.lexicon import Lexicon
from tonemill.operators.metrics import evaluate
from tonemill.operators.reviews import cap_reviews, key_order
from tonemill.operators.runs import PREVIEW_ROWS
from tonemill.operators.sampling import (
    TEST_FRACTION,
    ClassOversampler,
    TrainingSet,
    class_weight,
    with_split,
)
from tonemill.operators.sizing import (
    checkpoint,
    create_local_dataframe,
    repartition_small_scan,
)
from tonemill.operators.staging import stored
from tonemill.operators.vocabulary import VOCABULARY_SIZE, TermCounts
from tonemill.schema import CLASSES
from tonemill.sources.exports import write_side_output

logger = logging.getLogger(__name__)

T = TypeVar("T")
R = TypeVar("R")

Learner = LogisticLearner | NaiveBayesLearner | ForestLearner
LEARNERS = {
    "logistic_regression": LogisticLearner,
    "naive_bayes": NaiveBayesLearner,
    "random_forest": ForestLearner,
}

_REPORT_SCHEMA = (
    "test_rows bigint, accuracy double, weighted_f1 double, majority_share double, "
    "confusion array<array<bigint>>, preview array<struct<body: string, stars: bigint, "
    "label: double, prediction: double, probability: array<double>>>, published boolean"
)


def create_learner(name: str, **params: object) -> Learner:
    """Create the named learner, overriding its default hyperparameters with ``params``."""
    if name not in LEARNERS:
        raise ValueError(
            f"unknown classifier {name!r}; choose from {', '.join(LEARNERS)}"
        )
    return LEARNERS[name](**params)


def parallel_map(
    spark: SparkSession, work: Callable[[T], R], items: Iterable[T], at_once: int = 4
) -> list[R]:
    """Map ``work`` over ``items`` in a thread pool, so concurrent Spark jobs can use idle cores."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


@dataclass(frozen=True)
class FeatureConfig:
    """Configuration for fitting TF-IDF features on a training set."""

    analyzer: Analyzer
    lexicon: Lexicon
    vocabulary_size: int = VOCABULARY_SIZE

    def analyse(self, reviews: DataFrame) -> DataFrame:
        """Materialize reviews with their terms and word counts to avoid repeated tokenization."""
        if self.analyzer.column in reviews.columns:
            return reviews
        counted_df = ensure_word_counts(reviews, self.lexicon)
        return stored(self.analyzer.with_terms(counted_df), "analysed_reviews")

    def from_counts(self, counts: TermCounts, weighting_index: int) -> TfidfFeatures:
        """Build features from the term counts of the row weighting at ``weighting_index``."""
        vocabulary = counts.vocabulary(weighting_index, self.vocabulary_size)
        return TfidfFeatures.from_vocabulary(vocabulary, self.analyzer, self.lexicon)

    def fit(self, training: DataFrame, copies: Column | None = None) -> TfidfFeatures:
        return TfidfFeatures.fit(
            training, self.analyzer, self.lexicon, self.vocabulary_size, copies
        )


def fit_model(
    training: DataFrame,
    features: Featurizer,
    learner: Learner,
    weight: Column | float = 1.0,
    is_stored: bool = False,
) -> SentimentModel:
    """Fit a classifier that predicts ``label``, using an already fitted featurizer.

    Set ``is_stored`` if all feature inputs are already materialized with the rows, to avoid
    writing another copy.
    """
    read_once = is_stored or isinstance(learner, NaiveBayesLearner)
    examples = Examples.of(training, features, weight, read_once)
    return SentimentModel(features, learner.fit(examples))


class HoldoutSplit:
    """A deterministic train/test split.

    ``rows`` contains every review with its ``train_copies`` and ``test_copies``. Without a
    ``balancing_factor``, each review counts once and ``is_test`` marks the test rows. With one,
    the classes are oversampled and a ``class_weight`` column is added.

    By default, test rows are held out before oversampling. If ``split_first`` is false, the
    oversampled copies are split instead, so a review can leak into both sets and inflate the test
    metrics. ``max_rows`` limits ``training`` to its first reviews in key order and does not affect
    ``test``.
    """

    def __init__(
        self,
        reviews: DataFrame,
        test_share: float = TEST_FRACTION,
        seed: int = DEFAULT_SEED,
        balancing_factor: float | None = None,
        split_first: bool = True,
        max_rows: int | None = None,
    ):
        is_test = F.col("is_test").cast("bigint")
        if balancing_factor is None:
            df = with_split(reviews, test_share, seed)
            df = df.withColumns({"train_copies": 1 - is_test, "test_copies": is_test})
        elif split_first:
            df = TrainingSet(reviews, test_share, balancing_factor, seed=seed).rows
            df = df.withColumns(
                {"train_copies": df.copies - is_test, "test_copies": is_test}
            )
        else:
            oversampler = ClassOversampler(reviews, balancing_factor, seed)
            df = reviews.withColumns(oversampler.split_copies(test_share))
            class_sizes = oversampler.report_sizes(
                df, F.col("train_copies") + F.col("test_copies")
            )
            df = df.withColumn("class_weight", class_weight(class_sizes))
        self.rows = df
        self.training = df.filter("train_copies > 0")
        self.test = df.filter("test_copies > 0")
        if max_rows is not None:
            self.training = repartition_small_scan(
                checkpoint(cap_reviews(self.training, max_rows))
            )


@dataclass(frozen=True)
class Scores:
    """Evaluation metrics on a test set. Ratio metrics are 0 if the test set is empty."""

    test_rows: int
    accuracy: float
    weighted_f1: float
    majority_share: float
    confusion: list[list[int]]

    @classmethod
    def of(cls, predictions: DataFrame, copies: Column | int = 1) -> "Scores":
        row = evaluate(predictions, copies=copies).fillna(0).first()
        return cls(
            row.scored, row.accuracy, row.weighted_f1, row.majority_share, row.confusion
        )


@dataclass(frozen=True)
class TrainingRun:
    """A fitted model with its test metrics, sample predictions and publication status."""

    model: SentimentModel
    scores: Scores
    preview: list[Row]
    published: bool

    def report(self) -> str:
        """Format the metrics, confusion matrix and sample predictions as text."""
        scores = self.scores
        lines = [
            f"{scores.test_rows} test rows: accuracy {scores.accuracy:.4f}, "
            f"weighted F1 {scores.weighted_f1:.4f}, {'' if self.published else 'not '}published",
            "actual / predicted" + "".join(f"{name:>12}" for name in CLASSES),
        ]
        for name, counts in zip(CLASSES, scores.confusion):
            lines.append(f"{name:<18}" + "".join(f"{count:>12}" for count in counts))
        for row in self.preview:
            probabilities = ", ".join(f"{prob:.3f}" for prob in row.probability)
            lines.append(
                f"{row.stars} stars, label {row.label:.0f}, predicted {row.prediction:.0f} "
                f"({probabilities}): {row.body!r}"
            )
        return "\n".join(lines)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the report as a single-row DataFrame."""
        row = [
            *astuple(self.scores),
            [row.asDict() for row in self.preview],
            self.published,
        ]
        return create_local_dataframe(spark, [row], _REPORT_SCHEMA)


def evaluate_and_publish(
    model: SentimentModel,
    test_df: DataFrame,
    store: ModelStore | None,
    copies: Column | int = 1,
) -> TrainingRun:
    """Evaluate a model, then log and write the training report.

    If a ``store`` is given, the model is published when its accuracy exceeds the threshold.
    """
    scores = Scores.of(model.score(test_df), copies)
    sample_df = model.score(test_df.orderBy(*key_order()).limit(PREVIEW_ROWS))
    preview = sample_df.select(
        "body", "stars", "label", "prediction", "probability"
    ).collect()
    published = store is not None and store.publish(model, scores.accuracy)
    run = TrainingRun(model, scores, preview, published)
    logger.info("%s", run.report())
    write_side_output(run.table(test_df.sparkSession), "training_report")
    return run


def train(
    split: HoldoutSplit,
    config: FeatureConfig,
    learner: Learner,
    store: ModelStore | None = None,
) -> TrainingRun:
    """Fit and evaluate a model, and publish it if its accuracy exceeds the threshold."""
    copies = F.col("train_copies")
    model = fit_model(
        split.training, config.fit(split.training, copies), learner, copies
    )
    return evaluate_and_publish(model, split.test, store, F.col("test_copies"))
