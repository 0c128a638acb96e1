"""Streaming jobs, backfilled by replaying full tables in batches with restarts in between."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tonemill.plans.tables import Tables
from tonemill.streaming import reviews, texts
from tonemill.streaming.replay import replay


def stream_ingest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming reviews and their word counts into a review table.

    Invalid rows are quarantined. The final table is independent of the order in which loads arrive.
    """
    tables = Tables(spark, data_dir)
    job = partial(reviews.ingest_reviews, lexicon=tables.lexicon())
    return replay(tables.texts("raw_reviews"), job)


def stream_daily_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming reviews per review day, with totals for each class and for unlabelled rows."""
    return replay(Tables(spark, data_dir).read("raw_reviews"), reviews.daily_classes)


def stream_business_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain sentiment aggregates per business, retracting reviews superseded by corrections."""
    return replay(Tables(spark, data_dir).read("raw_reviews"), reviews.business_totals)


def stream_term_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain term and document frequencies, so building a vocabulary needs no text scan."""
    tables = Tables(spark, data_dir)
    job = partial(reviews.term_totals, analyzer=tables.analyzer())
    return replay(tables.texts("raw_reviews"), job)


def stream_score_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming messages and score them with the published model."""
    tables = Tables(spark, data_dir)
    job = partial(texts.score_texts, model=tables.saved_model())
    return replay(tables.texts("new_texts"), job)


def stream_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the published model's daily accuracy against the senders' labels."""
    tables = Tables(spark, data_dir)
    job = partial(texts.daily_accuracy, model=tables.saved_model())
    return replay(tables.texts("new_texts"), job)


def stream_word_count_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sentiment words in incoming texts over 24-hour windows that slide every six hours."""
    tables = Tables(spark, data_dir)
    job = partial(texts.word_count_windows, lexicon=tables.lexicon())
    return replay(tables.texts("new_texts"), job)
