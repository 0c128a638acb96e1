"""Per-business review aggregations. Every step aggregates before it shuffles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonemill.functions.dates import utc_day
from tonemill.functions.labels import class_counts
from tonemill.functions.text import Analyzer
from tonemill.operators.lexicon import Lexicon, word_count_aggregates
from tonemill.operators.ordering import top_n_per_group
from tonemill.operators.vocabulary import Vocabulary
from tonemill.schema import NEGATIVE, WORD_COUNTS


def summarize_sentiment(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Aggregate class counts, mean stars and lexicon word counts per business.

    Only the latest version of each review is used. Words are counted first, so the shuffle moves
    a few counts instead of the review bodies.
    """
    latest_values = [
        F.max_by(col, "date").alias(col) for col in ("label", "stars", *WORD_COUNTS)
    ]
    latest_reviews = (
        lexicon.with_word_counts(reviews)
        .groupBy("review_id", "business_id")
        .agg(*latest_values, F.max("date").alias("date"))
    )
    return latest_reviews.groupBy("business_id").agg(
        F.count("*").alias("reviews"),
        *class_counts(),
        F.avg("stars").alias("mean_stars"),
        *word_count_aggregates(),
        F.max("date").alias("last_date"),
    )


def compute_monthly_trend(reviews: DataFrame, prior_months: int = 3) -> DataFrame:
    """Compute each business's negative review share per UTC month and over the preceding months."""
    month_start = F.trunc(utc_day("date"), "month").alias("month_start")
    monthly = reviews.groupBy("business_id", month_start).agg(
        F.count("*").alias("reviews"),
        F.count_if(F.col("label") == NEGATIVE).alias("negative"),
    )
    # The window processes one row per month, regardless of how many reviews a business has.
    window = (
        Window.partitionBy("business_id")
        .orderBy("month")
        .rangeBetween(-prior_months, -1)
    )
    prior_reviews = F.sum("reviews").over(window)
    return monthly.withColumn(
        "month", F.year("month_start") * 12 + F.month("month_start")
    ).select(
        "business_id",
        "month_start",
        "reviews",
        (F.col("negative") / F.col("reviews")).alias("negative_share"),
        F.coalesce(prior_reviews, F.lit(0)).alias("prior_reviews"),
        (F.sum("negative").over(window) / prior_reviews).alias("prior_negative_share"),
    )


def extract_keywords(
    reviews: DataFrame, analyzer: Analyzer, vocabulary: Vocabulary, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` non-empty terms by total TF-IDF for each business and label."""
    group_cols = ["business_id", "label"]
    terms = reviews.select(*group_cols, F.explode(analyzer.terms()).alias("term"))
    scores = (
        vocabulary.look_up(terms.filter(F.col("term") != ""))
        .groupBy(*group_cols, "term")
        .agg(
            F.count("*").alias("occurrences"),
            (F.count("*") * F.max("idf")).alias("score"),
        )
    )
    top_terms = top_n_per_group(
        scores, group_cols, [F.desc("score"), "term"], top_n, "term_rank"
    )
    return top_terms.select(*group_cols, "term_rank", "term", "occurrences", "score")
