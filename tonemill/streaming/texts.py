"""Streaming jobs for incoming texts. Messages may be duplicated or arrive arbitrarily late."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonemill.functions.dates import utc_day
from tonemill.models.model import SentimentModel
from tonemill.operators.lexicon import Lexicon, word_count_aggregates
from tonemill.operators.metrics import is_correct
from tonemill.operators.ordering import deduplicate_within_batches
from tonemill.operators.reviews import label_texts
from tonemill.schema import PROBABILITIES, WORD_COUNTS
from tonemill.sources.folders import HadoopFileSystem
from tonemill.sources.keyed_table import Warehouse
from tonemill.streaming.job import StreamJob, upsert_streaming_aggregates


def deduplicate_messages(texts: DataFrame) -> DataFrame:
    """Deduplicate the stream by ``text_id``, keeping one state entry per ID indefinitely.

    Streaming deduplication has no map-side step, so bursts of duplicates are reduced before
    the shuffle.
    """
    return deduplicate_within_batches(texts, ["text_id"]).dropDuplicates(["text_id"])


def score_texts(
    texts: DataFrame,
    warehouse: Warehouse,
    model: SentimentModel,
    name: str = "predictions",
) -> StreamJob:
    """Append one prediction per message to a Parquet sink, exactly once."""
    output_path = f"{warehouse.folder(name)}/data"
    HadoopFileSystem(warehouse.spark).make_folder(output_path)
    scored_df = model.score(texts.select("text_id", "body"))
    predictions_df = deduplicate_messages(
        scored_df.select("text_id", "prediction", *PROBABILITIES)
    )
    writer = predictions_df.writeStream.format("parquet").option("path", output_path)
    reader = warehouse.spark.read.schema(predictions_df.schema)
    return StreamJob(
        warehouse, name, {"rows": writer}, lambda: reader.parquet(output_path)
    )


def daily_accuracy(
    texts: DataFrame, warehouse: Warehouse, model: SentimentModel
) -> StreamJob:
    """Maintain model accuracy per UTC day over messages with a sender-provided label."""
    scored_df = model.score(label_texts(texts.filter(F.col("sent_at").isNotNull())))
    outcomes_df = scored_df.select(
        "text_id", utc_day("sent_at").alias("sent_day"), is_correct().alias("right")
    )
    daily_df = (
        deduplicate_messages(outcomes_df)
        .groupBy("sent_day")
        .agg(F.count("*").alias("texts"), F.count_if("right").alias("correct"))
        .withColumn("accuracy", F.col("correct") / F.col("texts"))
    )
    return upsert_streaming_aggregates(
        daily_df, warehouse, "daily_accuracy", "sent_day", buckets=1
    )


def word_count_windows(
    texts: DataFrame,
    warehouse: Warehouse,
    lexicon: Lexicon,
    length: str = "24 hours",
    slide: str = "6 hours",
) -> StreamJob:
    """Maintain lexicon word counts over sliding event-time windows on ``sent_at``."""
    word_counts_df = lexicon.with_word_counts(
        texts.filter(F.col("sent_at").isNotNull())
    )
    totals_df = (
        deduplicate_messages(word_counts_df.select("text_id", "sent_at", *WORD_COUNTS))
        .groupBy(F.window("sent_at", length, slide))
        .agg(F.count("*").alias("texts"), *word_count_aggregates())
    )
    bounds = [
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
    ]
    windows_df = totals_df.select(*bounds, "*").drop("window")
    return upsert_streaming_aggregates(
        windows_df, warehouse, "word_count_windows", "window_start", buckets=1
    )
