"""Jobs that limit, split, balance and weight the training data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemill.operators.reviews import cap_reviews
from tonemill.operators.sampling import (
    ClassOversampler,
    TrainingSet,
    compute_split_leakage,
    with_class_weight,
    with_split,
)
from tonemill.plans.tables import Tables
from tonemill.schema import REVIEW_KEY
from tonemill.sources.exports import write_side_output


def cap_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 30,000 reviews in key order, for quick, reproducible experiments."""
    return cap_reviews(_read_stored_reviews(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the deterministic 20% holdout set used by the training jobs."""
    return with_split(
        _read_stored_reviews(spark, data_dir).select(*REVIEW_KEY, "label")
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add inverse-frequency class weights so that every class contributes equally to training."""
    return with_class_weight(
        _read_stored_reviews(spark, data_dir).select(*REVIEW_KEY, "label")
    )


def balance_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each class's size, the shared target size and the required oversampling fraction."""
    return ClassOversampler(_read_stored_reviews(spark, data_dir)).targets()


def oversample_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a corpus with minority classes oversampled to about 80% of the majority class.

    Returns every stored review with the number of times it was sampled, and reports the class
    sizes before and after oversampling.
    """
    reviews = _read_stored_reviews(spark, data_dir)
    oversampler = ClassOversampler(reviews)
    with_copies = reviews.withColumn("copies", oversampler.copies())
    write_side_output(oversampler.repeat(with_copies), "balanced_reviews")
    oversampler.report_sizes(with_copies, F.col("copies"))
    return with_copies.select(*REVIEW_KEY, "label", "copies")


def balanced_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a balanced, weighted training set and a disjoint test set.

    Returns every stored review with its split, plus the fold, copies and weight of training rows.
    """
    dataset = TrainingSet(_read_stored_reviews(spark, data_dir))
    write_side_output(dataset.training_copies(), "training_copies")
    write_side_output(dataset.test_rows(), "test_rows")
    return dataset.rows.select(
        *REVIEW_KEY, "label", "is_test", "fold", "copies", "class_weight"
    )


def oversampling_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the train/test leakage per class caused by oversampling before splitting."""
    reviews = _read_stored_reviews(spark, data_dir)
    return compute_split_leakage(
        reviews.withColumns(ClassOversampler(reviews).split_copies())
    )


def _read_stored_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read("stored_reviews")
