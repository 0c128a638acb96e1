"""Batch jobs that use a saved model: scoring, explanations and drift monitoring."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemill import app
from tonemill.models import inspection, serving
from tonemill.models.linear import LogisticLearner
from tonemill.models.store import ModelStore
from tonemill.models.training import FeatureConfig, fit_model
from tonemill.operators.loading import PendingLoads
from tonemill.operators.reviews import label_texts
from tonemill.operators.sizing import checkpoint
from tonemill.plans.tables import Tables
from tonemill.schema import PROBABILITIES, REVIEW_KEY, WORD_COUNTS
from tonemill.sources.exports import write_side_output
from tonemill.sources.folders import new_work_folder
from tonemill.sources.keyed_table import Warehouse, estimate_bucket_count


def batch_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score new texts with the published model, returning predictions and the senders' labels."""
    tables = Tables(spark, data_dir)
    scored = tables.saved_model().score(label_texts(tables.texts("new_texts")))
    return scored.select("text_id", "label", *WORD_COUNTS, "prediction", *PROBABILITIES)


def score_stored_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the published model's prediction and class probabilities for every stored review."""
    tables = Tables(spark, data_dir)
    scored = tables.saved_model().score(tables.texts("stored_reviews"))
    return scored.select(*REVIEW_KEY, "label", "prediction", *PROBABILITIES)


def refresh_review_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally apply all loads to a prediction table, scoring only new and changed texts.

    The job stops before the last load and resumes from the table's record of applied loads. Each
    row includes the number of times the review was scored and the last load that triggered scoring.
    """
    tables = Tables(spark, data_dir)
    model = tables.saved_model()
    raw_reviews = tables.read("raw_reviews")
    num_buckets = estimate_bucket_count(tables.read("stored_reviews"))
    warehouse = Warehouse.in_work_folder(spark, "predictions", num_buckets)
    for num_deferred_loads in (1, 0):
        table = warehouse.create_if_absent(
            "predictions", serving.PREDICTION_TABLE_LAYOUT
        )
        predictions = serving.PredictionTable(table, model)
        predictions.fill(tables.texts("stored_reviews"))
        pending = PendingLoads(raw_reviews, table)
        pending.apply(max(len(pending) - num_deferred_loads, 0), predictions.refresh)
    return predictions.read()


def route_uncertain_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept high-confidence predictions and queue the remaining messages for manual review.

    Each class's threshold is the lowest confidence at which its precision on the stored reviews
    exceeds 90%. The review queue is written as a side output.
    """
    tables = Tables(spark, data_dir)
    model = tables.saved_model()
    thresholds = serving.fit_confidence_thresholds(
        model.score(tables.texts("stored_reviews"))
    )
    messages = tables.read("new_texts").select("text_id", "body").distinct()
    output_cols = ["text_id", "prediction", "confidence", "threshold", "accepted"]
    routed = checkpoint(
        serving.apply_confidence_thresholds(model.score(messages), thresholds).select(
            *output_cols, "body"
        )
    )
    write_side_output(routed.filter("NOT accepted").drop("accepted"), "uncertain_texts")
    return routed.select(*output_cols)


def challenge_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a challenger on all reviews and promote it only if it outperforms the published model.

    Both models score each distinct labelled message. Every row also includes their accuracies and
    whether the challenger was promoted.
    """
    tables = Tables(spark, data_dir)
    store = ModelStore(spark, new_work_folder(spark, "model"))
    store.save(tables.saved_model())
    config = FeatureConfig(tables.analyzer(), tables.lexicon())
    reviews = config.analyse(tables.texts("stored_reviews"))
    challenger = fit_model(reviews, config.fit(reviews), LogisticLearner())
    messages = (
        label_texts(tables.read("new_texts"))
        .select("text_id", "label", "body")
        .distinct()
    )
    result = serving.promote_if_better(store, challenger, messages)
    result_cols = ("live_accuracy", "challenger_accuracy", "promoted")
    return result.verdicts.withColumns(
        {name: F.lit(getattr(result, name)) for name in result_cols}
    )


def explain_term_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three terms with the largest absolute score contribution for each message."""
    tables = Tables(spark, data_dir)
    return inspection.explain_texts(
        tables.read("new_texts"), tables.read("saved_model")
    )


def vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly out-of-vocabulary rate of incoming terms as a retraining signal."""
    tables = Tables(spark, data_dir)
    return inspection.weekly_drift(
        tables.read("new_texts"), tables.read("saved_model"), tables.analyzer()
    )


def sync_train_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the application's modes in sequence, from the review dump to predictions.

    The store is seeded with the published model, which is replaced only if the new model's test
    accuracy exceeds 0.9. Every row also includes the training summary.
    """
    tables = Tables(spark, data_dir)
    warehouse = Warehouse.in_work_folder(spark, "application")
    settings = app.Settings(
        warehouse=warehouse.location,
        namespace=warehouse.namespace,
        model_store=warehouse.folder("model"),
        dump=tables.dump_folder(),
        lexicon=tables.path("lexicon"),
        stop_words=tables.path("stop_words"),
        weights=tables.path("saved_model"),
        texts=tables.path("new_texts"),
    )
    app.run(spark, replace(settings, mode="import-model"))
    app.run(spark, replace(settings, mode="sync"))
    training_result = app.run(spark, replace(settings, mode="train"))
    summary = training_result.select("table_rows", "test_accuracy", "model_replaced")
    constants = [
        F.lit(value).cast(field.dataType).alias(field.name)
        for field, value in zip(summary.schema, summary.first())
    ]
    predictions = app.run(spark, replace(settings, mode="infer"))
    return (
        predictions.select("text_id", "label", "prediction")
        .distinct()
        .select("*", *constants)
    )
