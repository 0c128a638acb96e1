"""Auditing the lexicon against a corpus and finding candidate words to add."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonemill.functions.labels import class_counts, lookup_by_class
from tonemill.functions.text import Analyzer, letter_words
from tonemill.operators.lexicon import Lexicon, is_matchable, word_count_aggregates
from tonemill.operators.sampling import class_sizes
from tonemill.operators.sizing import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    cached,
    checkpoint,
    join_by_frequency,
    with_row_id,
)
from tonemill.operators.vocabulary import explode_terms
from tonemill.schema import CLASSES, NEGATIVE, NEUTRAL, POSITIVE

MIN_REVIEWS = 5
SEED_SCORES = {NEGATIVE: 0.0, POSITIVE: 1.0, NEUTRAL: 0.5}


def compute_star_agreement(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return the review count and total lexicon word counts for each label."""
    counted_df = lexicon.with_word_counts(reviews)
    return counted_df.groupBy("label").agg(
        F.count("*").alias("reviews"), *word_count_aggregates()
    )


def predict_from_counts(df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add a ``prediction`` by comparing positive and negative word counts; ties are neutral."""
    margin = F.col("positive_word_counts") - F.col("negative_word_counts")
    labels_by_sign = F.lit([NEGATIVE, NEUTRAL, POSITIVE])
    return lexicon.with_word_counts(df).withColumn(
        "prediction", labels_by_sign[F.signum(margin).cast("int") + 1]
    )


def compute_word_usage(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return each lexicon word's ``matchable`` flag, occurrences and review counts per class."""
    words = explode_terms(reviews, letter_words("body"), ["label"])
    usage = (
        lexicon.look_up(words.withColumnRenamed("term", "word"), "left_semi")
        .groupBy("word")
        .agg(
            F.count("*").alias("occurrences"),
            *class_counts(F.col("is_first").cast("int")),
        )
    )
    count_cols = ["occurrences", *(f"{name}_reviews" for name in CLASSES)]
    return (
        lexicon.table.withColumn("matchable", is_matchable(F.col("word")))
        .join(usage, "word", "left")
        .fillna(0, count_cols)
    )


def compare_lexicon_versions(
    reviews: DataFrame, old: Lexicon, new: Lexicon
) -> DataFrame:
    """Return added, dropped and reclassified words, with the number of reviews containing each."""
    before = F.col("old_sentiment")
    after = F.col("new_sentiment")
    joined_df = old.table.withColumnRenamed("sentiment", "old_sentiment").join(
        new.table.withColumnRenamed("sentiment", "new_sentiment"), "word", "full"
    )
    change = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "dropped")
        .otherwise("reclassed")
    )
    changes = checkpoint(
        joined_df.filter(~before.eqNullSafe(after)).withColumn("change", change)
    )
    words = reviews.select(
        F.explode(F.array_distinct(letter_words("body"))).alias("word")
    )
    matched_df = words.join(broadcast_if_small(changes), "word", "left_semi")
    review_counts = matched_df.groupBy("word").agg(F.count("*").alias("reviews"))
    return changes.join(review_counts, "word", "left").fillna(0, ["reviews"])


def find_candidate_words(
    reviews: DataFrame,
    lexicon: Lexicon,
    analyzer: Analyzer,
    min_reviews: int = MIN_REVIEWS,
) -> DataFrame:
    """Score out-of-lexicon words by their likelihood ratio in positive versus negative reviews.

    ``positive_ratio`` is the ratio of the two relative document frequencies, with add-one
    smoothing. Values above 1 indicate positive sentiment.
    """
    polar_df = reviews.filter(F.col("label").isin(POSITIVE, NEGATIVE))
    label_counts = class_sizes(polar_df)
    words = polar_df.select(
        "label", F.explode(F.array_distinct(letter_words("body"))).alias("word")
    )
    review_counts = words.groupBy("word").agg(*class_counts())
    positive = F.col("positive_reviews")
    negative = F.col("negative_reviews")
    is_content_word = ~analyzer.is_stop_word(F.col("word"))
    frequent_words = review_counts.filter(
        is_content_word & (positive + negative >= min_reviews)
    )
    positive_share = (positive + 1) / (label_counts.get(POSITIVE, 0) + 2)
    negative_share = (negative + 1) / (label_counts.get(NEGATIVE, 0) + 2)
    return lexicon.look_up(frequent_words, "left_anti").select(
        "word",
        positive,
        negative,
        (positive_share / negative_share).alias("positive_ratio"),
    )


def propagate_polarity(
    reviews: DataFrame,
    lexicon: Lexicon,
    analyzer: Analyzer,
    passes: int = 10,
    min_reviews: int = MIN_REVIEWS,
    max_broadcast_words: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Score out-of-lexicon words from 0 (negative) to 1 (positive) by label propagation.

    Each iteration assigns every review the mean score of its distinct words, then assigns every
    out-of-lexicon word the mean score of its reviews. Lexicon words keep their seed score. Star
    ratings are not used.
    """
    distinct_words = analyzer.without_stop_words(F.array_distinct(letter_words("body")))
    indexed_reviews = with_row_id(reviews.select(distinct_words.alias("words")))
    review_words = indexed_reviews.select("row_id", F.explode("words").alias("word"))
    word_index = _build_word_index(review_words, lexicon)
    word_count = word_index.count()

    def join_words(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
        return join_by_frequency(
            df, lookup_df, key, "reviews", word_count, max_broadcast_words
        )

    initial_score = F.coalesce("seed", F.lit(SEED_SCORES[NEUTRAL]))
    scores = word_index.select("word_id", "reviews", initial_score.alias("score"))
    edges = join_words(review_words, word_index, "word").select(
        "row_id", "word_id", "seed"
    )
    # Keep the edges partitioned by review, so each iteration shuffles only partial sums per word.
    with cached(
        edges.repartition(indexed_reviews.rdd.getNumPartitions(), "row_id")
    ) as edges:
        for _ in range(passes):
            scores = checkpoint(
                _update_word_scores(edges, join_words(edges, scores, "word_id"))
            )
    candidates = word_index.filter(
        F.col("seed").isNull() & (F.col("reviews") >= min_reviews)
    )
    return candidates.join(scores.drop("reviews"), "word_id").select(
        "word", "reviews", "score"
    )


def _build_word_index(review_words: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return each word with an ID, its ``reviews`` count and, for lexicon words, its ``seed``."""
    review_counts = review_words.groupBy("word").agg(F.count("*").alias("reviews"))
    seed = lookup_by_class(F.col("sentiment"), SEED_SCORES)
    return with_row_id(
        lexicon.look_up(review_counts, "left").withColumn("seed", seed), "word_id"
    )


def _update_word_scores(edges: DataFrame, scored_edges: DataFrame) -> DataFrame:
    review_scores = scored_edges.groupBy("row_id").agg(F.avg("score").alias("score"))
    return (
        edges.join(review_scores.hint("shuffle_hash"), "row_id")
        .groupBy("word_id")
        .agg(
            F.count("*").alias("reviews"),
            F.avg(F.coalesce("seed", "score")).alias("score"),
        )
    )
