"""Validation and labelling of raw review records, and operations on stored review versions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonemill.functions.dates import SECONDS_PER_DAY, parse_review_time
from tonemill.functions.labels import (
    StarLabelRule,
    label_from_name,
    label_from_stars,
    whole_stars,
)
from tonemill.operators.ordering import OrderedGroups, take_ordered

# When records share a key, deduplication keeps the one that sorts highest on these columns.
CONTENT_PRECEDENCE = ("rating", "body", "user_id")
LOAD_PRECEDENCE = ("load_id", *CONTENT_PRECEDENCE)

TRAINING_ROW_CAP = 30_000


def label_reviews(raw: DataFrame, rule: StarLabelRule = StarLabelRule()) -> DataFrame:
    """Cast and label raw records, dropping those whose stars do not map to a class.

    ``text`` is renamed to ``body``, an unparseable ``date`` becomes null, and ``stars`` is
    truncated after labelling; ``rating`` preserves the original value.
    """
    stars = F.col("stars")
    typed_cols = {
        "rating": stars,
        "label": label_from_stars(stars, rule),
        "stars": whole_stars(stars),
        "date": parse_review_time(F.col("date")),
    }
    reviews = raw.withColumnRenamed("text", "body").withColumns(typed_cols)
    return reviews.filter(F.col("label").isNotNull())


def get_valid_reviews(
    raw: DataFrame, rule: StarLabelRule = StarLabelRule()
) -> DataFrame:
    """Return labelled records with a complete key, ready to load into the review table."""
    return label_reviews(raw.filter(rejection_reason(rule).isNull()), rule)


def get_rejected_reviews(
    raw: DataFrame, rule: StarLabelRule = StarLabelRule()
) -> DataFrame:
    """Return invalid records unchanged, with the first failed check added as ``reason``."""
    return raw.withColumn("reason", rejection_reason(rule)).filter(
        F.col("reason").isNotNull()
    )


def rejection_reason(rule: StarLabelRule = StarLabelRule()) -> Column:
    """Return the first validation check a raw record fails, or null if it is valid."""
    return (
        F.when(F.col("stars").isNull(), "no_stars")
        .when(label_from_stars(F.col("stars"), rule).isNull(), "no_label")
        .when(F.col("review_id").isNull(), "no_review_id")
        .when(parse_review_time(F.col("date")).isNull(), "bad_date")
        .when(F.col("business_id").isNull(), "no_business_id")
    )


def label_texts(texts: DataFrame) -> DataFrame:
    """Add ``label`` from ``label_str``, dropping rows that do not exactly match a class name."""
    labelled = texts.withColumn("label", label_from_name(F.col("label_str")))
    return labelled.filter(F.col("label").isNotNull())


def version_order() -> list[Column]:
    """Return ascending sort keys that put a review's latest version first."""
    return [-F.unix_micros("date"), F.col("business_id")]


def key_order() -> list[Column]:
    """Return ascending sort keys for the review table: by review ID, then latest version first."""
    return [F.col("review_id"), *version_order()]


def cap_reviews(reviews: DataFrame, max_rows: int = TRAINING_ROW_CAP) -> DataFrame:
    """Return the first ``max_rows`` reviews in key order, regardless of physical table layout."""
    return take_ordered(reviews, key_order(), max_rows)


def number_versions(reviews: DataFrame) -> DataFrame:
    """Add ``version_no`` (1 is the latest) and ``versions`` (the row count) per review ID."""
    with_counts = OrderedGroups(reviews, ["review_id"], version_order()).with_sums(
        rows=F.lit(1)
    )
    return with_counts.select(
        *reviews.columns,
        (F.col("rows_before") + 1).alias("version_no"),
        F.col("rows_total").alias("versions"),
    )


def resolve_requested_versions(
    matched_reviews: DataFrame, review_ids: DataFrame
) -> DataFrame:
    """Add ``version_no`` to ``matched_reviews``, plus a version 0 row for each unmatched ID."""
    unmatched_ids = (
        review_ids.dropna()
        .distinct()
        .join(matched_reviews.select("review_id").distinct(), "review_id", "left_anti")
    )
    versions = number_versions(matched_reviews).unionByName(
        unmatched_ids, allowMissingColumns=True
    )
    other_cols = matched_reviews.drop("review_id").columns
    return versions.fillna(0, ["version_no"]).select(
        "review_id", "version_no", *other_cols
    )


def summarize_edit_transitions(reviews: DataFrame) -> DataFrame:
    """Summarize label transitions between consecutive versions of the same review and business."""
    versions = OrderedGroups(
        reviews, ["review_id", "business_id"], [F.unix_micros("date")]
    )
    edits = versions.with_previous("label", "stars", "date").filter(
        F.col("previous").isNotNull()
    )
    elapsed_seconds = (F.unix_micros("date") - F.unix_micros("previous.date")) / 1e6
    return edits.groupBy(
        F.col("previous.label").alias("from_label"), F.col("label").alias("to_label")
    ).agg(
        F.count("*").alias("edits"),
        F.avg(F.col("stars").cast("double") - F.col("previous.stars")).alias(
            "mean_star_change"
        ),
        F.avg(elapsed_seconds / SECONDS_PER_DAY).alias("mean_days"),
    )
