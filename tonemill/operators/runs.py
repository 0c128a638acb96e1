"""Reports on a log of hold-out predictions from several training runs.

The log has one row per ``run_id`` and review key, plus exact duplicates of oversampled rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonemill.operators.metrics import evaluate, is_correct, probability_of
from tonemill.operators.ordering import top_n_per_group
from tonemill.operators.reviews import key_order
from tonemill.operators.sizing import broadcast_if_small, checkpoint
from tonemill.schema import REVIEW_KEY

# A model is published only if its accuracy is strictly above this threshold.
PUBLISH_THRESHOLD = 0.9
PREVIEW_ROWS = 5
PREVIEW_LOOKAHEAD = 200
ERRORS_PER_CLASS = 20
# Minimum body length, in code points, for the "medium" and "long" length bands.
MEDIUM_LENGTH = 200
LONG_LENGTH = 1_000


def build_publication_history(
    log: DataFrame, threshold: float = PUBLISH_THRESHOLD
) -> DataFrame:
    """Return each run's accuracy, publication status and the latest published run at that point."""
    runs = evaluate(log, ["run_id"]).select(
        "run_id", "accuracy", (F.col("accuracy") > threshold).alias("published")
    )
    # The unpartitioned window only processes one row per training run, not the full log.
    last_published = F.max(F.when(F.col("published"), F.col("run_id")))
    return runs.withColumn("live_run_id", last_published.over(Window.orderBy("run_id")))


def preview(
    log: DataFrame,
    reviews: DataFrame,
    n: int = PREVIEW_ROWS,
    lookahead: int = PREVIEW_LOOKAHEAD,
) -> DataFrame:
    """Return each run's first ``n`` predictions in key order that match a stored review.

    The result includes the review's body and stars. Matches are almost always within the run's
    first ``lookahead`` log rows, which can be looked up without shuffling either table. Otherwise,
    this falls back to joining the full log.
    """
    candidates = top_n_per_group(
        _scored(log), ["run_id"], key_order(), lookahead, "place"
    )
    candidates = checkpoint(_join_review_columns(candidates, reviews))
    is_matched = F.col("stars").isNotNull()
    match_count = F.size(F.collect_set(F.when(is_matched, F.struct(*REVIEW_KEY))))
    needs_fallback = (F.max("place") == lookahead) & (match_count < n)
    if (
        candidates.groupBy("run_id")
        .agg(needs_fallback.alias("short"))
        .filter("short")
        .isEmpty()
    ):
        matched = _deduplicate_log(candidates.filter(is_matched).drop("place"))
        return top_n_per_group(matched, ["run_id"], key_order(), n)
    matched = _deduplicate_log(_scored(log)).join(
        reviews, list(REVIEW_KEY), "left_semi"
    )
    return _join_review_columns(
        top_n_per_group(matched, ["run_id"], key_order(), n), reviews
    )


def get_high_confidence_errors(
    log: DataFrame, reviews: DataFrame, n: int = ERRORS_PER_CLASS
) -> DataFrame:
    """Return the ``n`` most confident misclassifications per run and label, with body and stars."""
    misclassified = log.filter(~is_correct() & F.col("probability").isNotNull())
    errors = misclassified.withColumn("confidence", probability_of("prediction")).drop(
        "probability"
    )
    order_by = [F.desc("confidence"), *REVIEW_KEY]
    top_errors = top_n_per_group(
        _deduplicate_log(errors), ["run_id", "label"], order_by, n, "error_rank"
    )
    return _join_review_columns(top_errors, reviews)


def compute_accuracy_by_slice(log: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute each run's accuracy by the stored review's stars and length band."""
    length = F.length("body")
    band = (
        F.when(length >= LONG_LENGTH, "long")
        .when(length >= MEDIUM_LENGTH, "medium")
        .otherwise("short")
    )
    slices = reviews.select(*REVIEW_KEY, "stars", band.alias("length_band"))
    outcomes = (
        _scored(log)
        .groupBy("run_id", *REVIEW_KEY)
        .agg(F.count("*").alias("scored"), F.count_if(is_correct()).alias("correct"))
    )
    accuracy = F.sum("correct") / F.sum("scored")
    return (
        outcomes.join(slices, list(REVIEW_KEY))
        .groupBy("run_id", "stars", "length_band")
        .agg(F.sum("scored").alias("scored"), accuracy.alias("accuracy"))
    )


def compute_pairwise_disagreement(log: DataFrame) -> DataFrame:
    """Compare the predictions of each pair of runs on the reviews that both scored.

    Reviews with identical per-run outcomes are pre-aggregated, so runs are compared once per
    distinct outcome pattern rather than once per review. A pattern has at most one entry per run.
    """
    outcome = F.struct("run_id", "prediction", is_correct().alias("right"))
    patterns = (
        _scored(log)
        .groupBy(*REVIEW_KEY)
        .agg(F.sort_array(F.collect_set(outcome)).alias("runs"))
        .filter(F.size("runs") > 1)
        .groupBy("runs")
        .agg(F.count("*").alias("reviews"))
    )
    exploded = patterns.select("*", F.posexplode("runs").alias("at", "a"))
    pairs = exploded.withColumn(
        "b", F.explode(F.slice("runs", F.col("at") + 2, F.size("runs")))
    )
    a_correct = F.col("a.right")
    b_correct = F.col("b.right")
    cases = {
        "shared": F.lit(True),
        "disagree": F.col("a.prediction") != F.col("b.prediction"),
        "both_right": a_correct & b_correct,
        "only_a_right": a_correct & ~b_correct,
        "only_b_right": ~a_correct & b_correct,
        "both_wrong": ~a_correct & ~b_correct,
    }
    return pairs.groupBy(
        F.col("a.run_id").alias("run_a"), F.col("b.run_id").alias("run_b")
    ).agg(
        *(
            F.sum(F.col("reviews") * case.cast("int")).alias(name)
            for name, case in cases.items()
        )
    )


def _scored(log: DataFrame) -> DataFrame:
    return log.filter(F.col("prediction").isNotNull())


def _deduplicate_log(log: DataFrame) -> DataFrame:
    return log.dropDuplicates(["run_id", *REVIEW_KEY])


def _join_review_columns(
    log_subset: DataFrame,
    reviews: DataFrame,
    columns: Sequence[str] = ("body", "stars"),
) -> DataFrame:
    """Left-join review columns to a small log subset, prefiltering with a broadcast semi-join."""
    join_key = list(REVIEW_KEY)
    log_subset = checkpoint(log_subset)
    matched_reviews = reviews.join(
        broadcast_if_small(log_subset.select(join_key)), join_key, "left_semi"
    )
    return log_subset.join(
        matched_reviews.select(*join_key, *columns), join_key, "left"
    )
