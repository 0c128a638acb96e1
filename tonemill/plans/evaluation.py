"""Jobs that evaluate past training runs from their logged holdout predictions."""

from pyspark.sql import DataFrame, SparkSession

from tonemill.operators import metrics, runs
from tonemill.plans.tables import Tables
from tonemill.schema import REVIEW_KEY

_BY_RUN = ("run_id",)


def accuracy_and_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and support-weighted F1 for each run."""
    summary = metrics.evaluate(_read_prediction_log(spark, data_dir), _BY_RUN)
    return summary.select("run_id", "scored", "accuracy", "weighted_f1")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion matrix: always nine rows per run, including zero counts."""
    return metrics.compute_confusion_matrix(
        _read_prediction_log(spark, data_dir), _BY_RUN
    )


def class_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per run and class to expose underperforming classes."""
    return metrics.build_classification_report(
        _read_prediction_log(spark, data_dir), _BY_RUN
    )


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each run's calibration as accuracy per confidence bin of width 0.1."""
    return metrics.compute_calibration(_read_prediction_log(spark, data_dir), _BY_RUN)


def class_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC per run and class."""
    return metrics.compute_roc_auc(_read_prediction_log(spark, data_dir), _BY_RUN)


def publish_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which runs exceeded the 0.9 accuracy threshold and which model was live after each."""
    return runs.build_publication_history(_read_prediction_log(spark, data_dir))


def run_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predictions and their correctness on shared reviews for every pair of runs."""
    return runs.compute_pairwise_disagreement(_read_prediction_log(spark, data_dir))


def preview_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of five predictions per run, with review text and stars."""
    sample = runs.preview(
        _read_prediction_log(spark, data_dir), _reviews(spark, data_dir)
    )
    return sample.select(
        "run_id", *REVIEW_KEY, "body", "stars", "label", "prediction", "probability"
    )


def confident_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most confident misclassifications per run and class for manual inspection."""
    errors = runs.get_high_confidence_errors(
        _read_prediction_log(spark, data_dir), _reviews(spark, data_dir)
    )
    return errors.select(
        "run_id",
        "label",
        "error_rank",
        *REVIEW_KEY,
        "prediction",
        "confidence",
        "stars",
        "body"
    )


def accuracy_by_stars_and_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's accuracy by star rating and review length (short, medium or long)."""
    return runs.compute_accuracy_by_slice(
        _read_prediction_log(spark, data_dir), _reviews(spark, data_dir)
    )


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read("prediction_log")


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read("stored_reviews")
