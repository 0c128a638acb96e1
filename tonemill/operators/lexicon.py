"""Building the sentiment lexicon and counting its words in texts."""

import hashlib
import json
from collections.abc import Sequence
from functools import cached_property
from itertools import accumulate, pairwise

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonemill.functions.text import WHITESPACE, letter_words, tally
from tonemill.functions.vectors import entries, build_count_vectorizer
from tonemill.operators.sizing import MAX_BROADCAST_ROWS, collect_bounded
from tonemill.schema import (
    CLASSES,
    NEGATIVE,
    NEUTRAL,
    POSITIVE,
    WORD_CLASSES,
    WORD_COUNTS,
)

# A polarity is neutral if its absolute value is at most this threshold.
NEUTRAL_BAND = 0.1
DECIMAL_PATTERN = r"\A\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


def classify_entries(
    word_list: DataFrame, neutral_band: float = NEUTRAL_BAND
) -> DataFrame:
    """Convert a scored word list to deduplicated ``(word, sentiment)`` rows.

    Words are trimmed and lowercased. Among a word's entries with a numeric ``polarity``, the one
    with the highest ``line_no`` takes precedence.
    """
    polarity = F.col("polarity").try_cast("double")
    sentiment = (
        F.when(polarity > neutral_band, POSITIVE)
        .when(polarity < -neutral_band, NEGATIVE)
        .otherwise(NEUTRAL)
    )
    valid_df = word_list.filter(F.col("word").isNotNull() & _has_numeric_polarity())
    return valid_df.groupBy(
        F.lower(F.btrim("word", F.lit(WHITESPACE))).alias("word")
    ).agg(F.max_by(sentiment, "line_no").alias("sentiment"))


def get_invalid_entries(word_list: DataFrame) -> DataFrame:
    """Return entries with a non-null word that are excluded for having a non-numeric polarity."""
    return word_list.filter(F.col("word").isNotNull() & ~_has_numeric_polarity())


def _has_numeric_polarity() -> Column:
    polarity = F.col("polarity")
    is_finite = F.abs(polarity.try_cast("double")) < float("inf")
    return F.coalesce(polarity.rlike(DECIMAL_PATTERN) & is_finite, F.lit(False))


def is_matchable(word: Column) -> Column:
    """Check whether a lexicon word can match a token; emoticons and phrases cannot."""
    return word.rlike(r"\A[a-z]+\z")


def word_count_aggregates() -> list[Column]:
    """Return sum expressions for the three word counts, aliased as ``<class>_words``."""
    return [
        F.sum(col).alias(f"{name}_words")
        for name, col in zip(WORD_CLASSES, WORD_COUNTS)
    ]


class Lexicon:
    """A ``(word, sentiment)`` lookup table with one row per word, for matching against texts.

    The table is broadcast, so words are counted without a shuffle in both batch and streaming
    queries. Its size is independent of the number of reviews; a lexicon with more than
    ``max_words`` words is rejected.
    """

    def __init__(self, table: DataFrame, max_words: int = MAX_BROADCAST_ROWS):
        self.spark = table.sparkSession
        words = table.select("word", "sentiment")
        self._collected = collect_bounded(words, max_words, "the lexicon").sort_by(
            "word"
        )

    @cached_property
    def table(self) -> DataFrame:
        """The words and their classes as a DataFrame, without the original lineage."""
        return self.spark.createDataFrame(self._collected)

    @cached_property
    def fingerprint(self) -> str:
        """A SHA-256 digest of all words and their classes."""
        return hashlib.sha256(
            json.dumps(self._collected.to_pydict()).encode()
        ).hexdigest()

    def look_up(
        self,
        df: DataFrame,
        how: str = "inner",
        word_col: str = "word",
        output_col: str = "sentiment",
    ) -> DataFrame:
        """Broadcast join the lexicon on ``word_col``, adding the sentiment as ``output_col``."""
        return df.join(
            F.broadcast(self.table.toDF(word_col, output_col)), word_col, how
        )

    def with_word_counts(self, df: DataFrame, text_col: str = "body") -> DataFrame:
        """Add or replace the neutral, positive and negative word counts of each text.

        Every occurrence is counted, words outside the lexicon are ignored, and negation is not
        handled.
        """
        vectorizer, spans = self._counter
        vectorized_df = vectorizer.transform(
            df.withColumn("_words", letter_words(text_col))
        )
        hits_df = vectorized_df.withColumn("_hits", entries("_hits"))
        counts = {
            col: _sum_hits_in_range("_hits", *span)
            for col, span in zip(WORD_COUNTS, spans)
        }
        return hits_df.withColumns(counts).drop("_words", "_hits")

    def hits(
        self, df: DataFrame, keep_cols: Sequence[str], text_col: str = "body"
    ) -> DataFrame:
        """Return ``keep_cols``, word, sentiment and occurrences for each text and matched word."""
        word_counts = F.inline(tally(letter_words(text_col))).alias(
            "word", "occurrences"
        )
        words = df.select(*keep_cols, word_counts)
        return self.look_up(words).select(
            *keep_cols, "word", "sentiment", "occurrences"
        )

    @cached_property
    def _counter(self) -> tuple[CountVectorizerModel, list[tuple[int, int]]]:
        """A count vectorizer with its vocabulary grouped by class, and each class's index range."""
        pairs = list(zip(*self._collected.to_pydict().values()))
        words_by_class = [
            [
                word
                for word, sentiment in pairs
                if sentiment == CLASSES[name] and word.isalpha()
            ]
            for name in WORD_CLASSES
        ]
        vocabulary = [word for class_words in words_by_class for word in class_words]
        spans = list(pairwise(accumulate(map(len, words_by_class), initial=0)))
        return build_count_vectorizer(self.spark, vocabulary, "_words", "_hits"), spans


def _sum_hits_in_range(hits_col: str, start: int, end: int) -> Column:
    hits_in_range = (
        f"filter({hits_col}, hit -> hit.position >= {start} AND hit.position < {end})"
    )
    return F.expr(
        f"bigint(aggregate({hits_in_range}, 0D, (total, hit) -> total + hit.value))"
    )
