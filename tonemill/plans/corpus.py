"""Profiling jobs for the stored reviews: class balance, versions, businesses and corpus size."""

from pyspark.sql import DataFrame, SparkSession

from tonemill.operators import businesses, sketches
from tonemill.operators.reviews import summarize_edit_transitions, number_versions
from tonemill.operators.sampling import count_by_class
from tonemill.operators.vocabulary import Vocabulary
from tonemill.plans.tables import Tables
from tonemill.schema import REVIEW_KEY


def corpus_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored reviews by class, returning one row per observed label."""
    return count_by_class(Tables(spark, data_dir).read("stored_reviews"))


def review_version_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the versions of each review id, with ``version_no`` 1 as the latest."""
    reviews = Tables(spark, data_dir).read("stored_reviews")
    return number_versions(reviews.select(*REVIEW_KEY, "label", "stars"))


def review_edit_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize label transitions between consecutive versions of a review.

    Returns one row per (old, new) label pair, with the mean star change and mean days elapsed.
    """
    return summarize_edit_transitions(Tables(spark, data_dir).read("stored_reviews"))


def business_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate class counts, mean stars and sentiment word counts per business.

    Edited reviews are deduplicated to their latest version.
    """
    tables = Tables(spark, data_dir)
    return businesses.summarize_sentiment(
        tables.texts("stored_reviews"), tables.lexicon()
    )


def business_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly share of negative reviews per business.

    Each row also includes the share over the preceding three calendar months, to help detect
    declining sentiment.
    """
    return businesses.compute_monthly_trend(
        Tables(spark, data_dir).read("stored_reviews")
    )


def business_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top five terms by TF-IDF for each business and class."""
    tables = Tables(spark, data_dir)
    reviews = tables.texts("stored_reviews")
    analyzer = tables.analyzer()
    return businesses.extract_keywords(
        reviews, analyzer, Vocabulary.fit(reviews, analyzer)
    )


def approx_class_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users, businesses and words, per class and overall.

    Distinct counts use HyperLogLog; only the review count is exact.
    """
    return sketches.estimate_class_cardinalities(
        Tables(spark, data_dir).texts("stored_reviews")
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which terms make up at least 0.1% of the corpus, such as boilerplate and filler."""
    tables = Tables(spark, data_dir)
    return sketches.estimate_frequent_terms(
        tables.texts("stored_reviews"), tables.analyzer()
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate review length quantiles in words, with one row per label and quantile.

    Use this to check whether a class has longer reviews, which would inflate its word counts.
    """
    return sketches.estimate_length_quantiles(
        Tables(spark, data_dir).texts("stored_reviews")
    )
