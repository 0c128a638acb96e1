"""Jobs that build the sentiment lexicon, apply it and audit it against the reviews."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tonemill.operators import lexicon_audit
from tonemill.operators.lexicon import Lexicon, classify_entries, get_invalid_entries
from tonemill.operators.metrics import compute_confusion_matrix
from tonemill.operators.reviews import label_reviews
from tonemill.plans.tables import Tables
from tonemill.schema import REVIEW_KEY, WORD_COUNTS
from tonemill.sources.exports import write_side_output
from tonemill.sources.word_list import parse_word_list

logger = logging.getLogger(__name__)


def build_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lexicon used for all word counts from the word list, with one class per word.

    Entries with a non-numeric polarity are skipped and written to a side output.
    """
    entries = Tables(spark, data_dir).read("lexicon")
    invalid_entries = get_invalid_entries(entries).select("line_no", "word", "polarity")
    if count := invalid_entries.count():
        logger.warning("skipped %d entries without a numeric polarity", count)
    write_side_output(invalid_entries, "skipped_lexicon_entries")
    return classify_entries(entries)


def sentiment_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three sentiment word counts per stored review, with zeros if nothing matches."""
    tables = Tables(spark, data_dir)
    with_counts = tables.lexicon().with_word_counts(tables.texts("stored_reviews"))
    return with_counts.select(*REVIEW_KEY, "label", *WORD_COUNTS)


def sentiment_word_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per review and matched lexicon word, for debugging word counts."""
    tables = Tables(spark, data_dir)
    return tables.lexicon().hits(tables.texts("stored_reviews"), REVIEW_KEY)


def lexicon_star_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare star ratings with lexicon sentiment to sanity-check raw reviews before loading.

    Returns one row per class, with its review count and the totals of the three word counts.
    """
    tables = Tables(spark, data_dir)
    labelled = label_reviews(tables.texts("raw_reviews"))
    return lexicon_audit.compute_star_agreement(labelled, tables.lexicon())


def lexicon_baseline_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 3x3 confusion matrix of an untrained baseline that predicts from word counts."""
    tables = Tables(spark, data_dir)
    reviews = tables.texts("stored_reviews")
    return compute_confusion_matrix(
        lexicon_audit.predict_from_counts(reviews, tables.lexicon())
    )


def lexicon_word_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute usage statistics to identify unused or misclassified lexicon words.

    Returns every word with a flag for whether it can ever match, its occurrence count and its
    document frequency per class.
    """
    tables = Tables(spark, data_dir)
    return lexicon_audit.compute_word_usage(
        tables.texts("stored_reviews"), tables.lexicon()
    )


def lexicon_edition_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the current and new lexicons, counting the reviews that contain each changed word."""
    tables = Tables(spark, data_dir)
    new_lexicon = Lexicon(
        classify_entries(parse_word_list(tables.read("lexicon_lines")))
    )
    reviews = tables.texts("stored_reviews")
    return lexicon_audit.compare_lexicon_versions(
        reviews, tables.lexicon(), new_lexicon
    )


def lexicon_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new lexicon words based on review labels.

    Each out-of-lexicon word found in at least five reviews is scored by the ratio of its share of
    positive reviews to its share of negative reviews.
    """
    tables = Tables(spark, data_dir)
    reviews = tables.texts("stored_reviews")
    return lexicon_audit.find_candidate_words(
        reviews, tables.lexicon(), tables.analyzer()
    )


def lexicon_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new lexicon words based on word co-occurrence, ignoring review labels.

    Each out-of-lexicon word found in at least five reviews is scored from 0 (negative) to
    1 (positive) by ten iterations of label propagation.
    """
    tables = Tables(spark, data_dir)
    reviews = tables.texts("stored_reviews")
    return lexicon_audit.propagate_polarity(
        reviews, tables.lexicon(), tables.analyzer()
    )
