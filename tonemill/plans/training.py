"""Training, tuning and comparing sentiment classifiers on the stored reviews.

The *full training pipeline* fits on 80% of the reviews, reports metrics and five predictions on the
test set, publishes the model if its accuracy exceeds 0.9, and writes predictions for the labelled
new texts. It returns every review with its train/test assignment and prediction.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemill import app
from tonemill.models import experiments, inspection
from tonemill.models.baseline import fit_word_count_factors
from tonemill.models.embeddings import EmbeddingFeatures, WordVectors
from tonemill.models.features import Examples
from tonemill.models.forest import Forest, ForestLearner
from tonemill.models.linear import LogisticLearner, NaiveBayesLearner
from tonemill.models.model import SentimentModel
from tonemill.models.store import ModelStore
from tonemill.models.training import (
    LEARNERS,
    FeatureConfig,
    HoldoutSplit,
    Learner,
    fit_model,
    create_learner,
    train,
)
from tonemill.models.tuning import cross_validate, tune
from tonemill.operators.reviews import label_reviews, label_texts
from tonemill.operators.sampling import class_sizes, class_weight
from tonemill.operators.sizing import create_local_dataframe
from tonemill.plans.tables import Tables
from tonemill.schema import PROBABILITIES, REVIEW_KEY
from tonemill.sources.exports import write_side_output
from tonemill.sources.folders import new_work_folder
from tonemill.sources.keyed_table import Warehouse

_VERDICT = ("prediction", *PROBABILITIES)


def train_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full training pipeline with logistic regression."""
    return _train_and_score(Tables(spark, data_dir), "logistic_regression")


def train_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full training pipeline with naive Bayes, the cheapest classifier to fit."""
    return _train_and_score(Tables(spark, data_dir), "naive_bayes")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full training pipeline with a random forest of 300 trees of depth 10."""
    return _train_and_score(Tables(spark, data_dir), "random_forest")


def tune_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search 18 logistic regression configurations on balanced data and evaluate the best.

    Returns every stored review with its train and test copy counts and the best model's prediction
    and hyperparameters. Copies of a review can leak across the train/test split, so the test
    metrics are optimistic and the model is not published.
    """
    tables = Tables(spark, data_dir)
    tuned = tune(tables.texts("stored_reviews"), _recipe(tables), split_first=False)
    _score_new_texts(tables, tuned.run.model)
    scored = tuned.run.model.score(tuned.rows)
    params = [
        F.lit(value).alias(name)
        for name, value in vars(tuned.search.best.learner).items()
    ]
    return scored.select(
        *REVIEW_KEY, "label", "train_copies", "test_copies", *_VERDICT, *params
    )


def configured_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the dump, then train and evaluate two models with stricter labels and custom settings.

    Only five-star reviews are positive and four-star reviews are neutral, the classes are fully
    balanced, and 30% of the copies are held out. Returns counts of reviews, train and test copies
    and correct test predictions per model and label, plus the forest's tree count and depth.
    """
    tables = Tables(spark, data_dir)
    warehouse = Warehouse.in_work_folder(spark, "application")
    settings = app.Settings(
        warehouse=warehouse.location,
        namespace=warehouse.namespace,
        dump=tables.dump_folder(),
        lexicon=tables.word_list_folder(),
        stop_words=tables.path("stop_words"),
        positive_from=5,
        negative_up_to=3,
        neutral_at=4,
        balancing_factor=1.0,
        test_share=0.3,
        split_first=False,
        reg_param=0.01,
        max_iter=200,
        trees=200,
        max_depth=12,
        save_model=False,
    )
    app.run(spark, replace(settings, mode="sync"))
    rows = []
    for name in ("logistic_regression", "random_forest"):
        split, run = app.Application(
            spark, replace(settings, mode="train", classifier=name)
        ).fit()
        classifier = run.model.classifier
        forest_shape = (
            classifier.routes()[-2:] if isinstance(classifier, Forest) else (None, None)
        )
        count_exprs = [F.count("*"), F.sum("train_copies"), F.sum("test_copies")]
        for label, *counts in split.rows.groupBy("label").agg(*count_exprs).collect():
            num_correct = run.scores.confusion[int(label)][int(label)]
            rows.append((name, label, *counts, num_correct, *forest_shape))
    return create_local_dataframe(
        spark,
        rows,
        "model_name string, label double, reviews bigint, train_copies bigint, "
        "test_copies bigint, correct bigint, trees int, depth int",
    )


def cross_validate_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three-fold F1 scores of 18 configurations to show the effect of regularization.

    The best configuration is flagged, refitted on all reviews and saved.
    """
    tables = Tables(spark, data_dir)
    reviews = tables.texts("stored_reviews")
    search = cross_validate(
        reviews, _recipe(tables), weight=class_weight(class_sizes(reviews))
    )
    _create_model_store(spark).save(search.model, mean_f1=search.best.mean_f1)
    return create_local_dataframe(
        spark,
        [
            (
                *vars(trial.learner).values(),
                trial.fold_f1,
                trial.mean_f1,
                trial is search.best,
            )
            for trial in search.trials
        ],
        "reg_param double, elastic_net double, max_iter int, "
        "fold_f1 array<double>, mean_f1 double, is_best boolean",
    )


def weighted_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train logistic regression with class weights instead of oversampling to handle imbalance.

    Returns every review with its prediction and, for training rows, its weight.
    """
    tables = Tables(spark, data_dir)
    split, config = _build_split_and_recipe(tables)
    weight = class_weight(class_sizes(split.training))
    model = fit_model(
        split.training, config.fit(split.training), LogisticLearner(), weight
    )
    train_weight = F.when(~F.col("is_test"), weight).alias("class_weight")
    return model.score(split.rows).select(
        *REVIEW_KEY, "label", "is_test", train_weight, *_VERDICT
    )


def word2vec_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train logistic regression on dense review embeddings and word counts.

    The word vectors are fitted on the training set only.
    """
    tables = Tables(spark, data_dir)
    split, config = _build_split_and_recipe(tables)
    features = EmbeddingFeatures(
        WordVectors.fit(split.training, config.analyzer), config.lexicon
    )
    df = features.embedded(split.rows, [*REVIEW_KEY, "label", "is_test"])
    model = fit_model(
        df.filter(~F.col("is_test")), features, LogisticLearner(), is_stored=True
    )
    return model.score(df).select(*REVIEW_KEY, "label", "is_test", *_VERDICT)


def naive_bayes_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit naive Bayes on all reviews and return the log likelihood per class and feature."""
    model = _fit_on_all_reviews(Tables(spark, data_dir), NaiveBayesLearner())
    return spark.createDataFrame(model.class_weights()).select(
        "label",
        "kind",
        "name",
        F.col("weight").alias("log_likelihood"),
        F.col("intercept").alias("log_prior"),
    )


def naive_bayes_new_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit naive Bayes on all reviews and return each new message's prediction and log score."""
    tables = Tables(spark, data_dir)
    scored = _fit_on_all_reviews(tables, NaiveBayesLearner()).score(
        _read_distinct_new_texts(tables)
    )
    return scored.select("text_id", "prediction", F.array_max("scores").alias("score"))


def model_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload a model through a store that already contains another model.

    Returns the original and reloaded model's outputs for each message, which should match.
    """
    tables = Tables(spark, data_dir)
    reviews = tables.texts("stored_reviews")
    store = _create_model_store(spark)
    features = _recipe(tables).fit(reviews)
    examples = Examples.of(reviews, features)
    store.save(SentimentModel(features, NaiveBayesLearner().fit(examples)))
    model = SentimentModel(features, LogisticLearner().fit(examples))
    store.save(model)
    output_cols = ["prediction", "probability"]
    rename_map = {name: f"loaded_{name}" for name in output_cols}
    reloaded = (
        store.load()
        .score(_read_distinct_new_texts(tables))
        .select("text_id", "body", *output_cols)
    )
    comparison = model.score(reloaded.withColumnsRenamed(rename_map))
    return comparison.select("text_id", *output_cols, *rename_map.values())


def train_past_test_later(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on stored reviews and evaluate on each load's unseen reviews to detect model drift."""
    tables = Tables(spark, data_dir)
    model = _fit_on_all_reviews(tables, LogisticLearner())
    incoming_reviews = label_reviews(tables.texts("raw_reviews"))
    return experiments.evaluate_by_load(
        model, tables.read("stored_reviews"), incoming_reviews
    )


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the test metrics of all three classifiers on the same split and features."""
    tables = Tables(spark, data_dir)
    learners = {name: create_learner(name) for name in LEARNERS}
    return experiments.compare_learners(*_build_split_and_recipe(tables), learners)


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test metrics using term features, word count features, and both."""
    tables = Tables(spark, data_dir)
    return experiments.compare_feature_sets(
        *_build_split_and_recipe(tables), LogisticLearner()
    )


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test metrics after fitting on 10, 25, 50 and 100% of the training set."""
    tables = Tables(spark, data_dir)
    return experiments.compare_training_sizes(
        *_build_split_and_recipe(tables), LogisticLearner()
    )


def logistic_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression on all reviews and return the 25 most predictive terms per class."""
    tables = Tables(spark, data_dir)
    reviews = tables.texts("stored_reviews")
    features = _recipe(tables).fit(reviews)
    examples = Examples.of(reviews, features)
    return inspection.top_terms(
        SentimentModel(features, LogisticLearner().fit(examples)), examples
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest on all reviews and rank every feature by Gini importance."""
    model = _fit_on_all_reviews(Tables(spark, data_dir), ForestLearner())
    return inspection.feature_importances(spark, model)


def word_count_softmax_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a 12-parameter softmax model on word counts and return each class's odds multipliers."""
    tables = Tables(spark, data_dir)
    return fit_word_count_factors(
        tables.lexicon().with_word_counts(tables.texts("stored_reviews"))
    )


def _recipe(tables: Tables) -> FeatureConfig:
    return FeatureConfig(tables.analyzer(), tables.lexicon())


def _build_split_and_recipe(tables: Tables) -> tuple[HoldoutSplit, FeatureConfig]:
    config = _recipe(tables)
    return HoldoutSplit(config.analyse(tables.texts("stored_reviews"))), config


def _create_model_store(spark: SparkSession) -> ModelStore:
    return ModelStore(spark, new_work_folder(spark, "model"))


def _fit_on_all_reviews(tables: Tables, learner: Learner) -> SentimentModel:
    reviews = tables.texts("stored_reviews")
    return fit_model(reviews, _recipe(tables).fit(reviews), learner)


def _train_and_score(tables: Tables, classifier: str) -> DataFrame:
    learner = create_learner(classifier)
    split, config = _build_split_and_recipe(tables)
    model = train(split, config, learner, _create_model_store(tables.spark)).model
    _score_new_texts(tables, model)
    return model.score(split.rows).select(*REVIEW_KEY, "label", "is_test", *_VERDICT)


def _score_new_texts(tables: Tables, model: SentimentModel) -> None:
    scored = model.score(label_texts(tables.texts("new_texts")))
    write_side_output(
        scored.select("text_id", "label", *_VERDICT), "new_text_predictions"
    )


def _read_distinct_new_texts(tables: Tables) -> DataFrame:
    return tables.read("new_texts").select("text_id", "body").distinct()
