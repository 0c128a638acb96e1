"""Approximate corpus profiling with fixed-size sketches. Only the sketches are shuffled."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonemill.functions.labels import class_name
from tonemill.functions.text import Analyzer, letter_words
from tonemill.operators.sizing import merge_group

# 2**14 registers give a standard error of 0.8%.
HLL_PRECISION = 14
LENGTH_QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def estimate_class_cardinalities(reviews: DataFrame) -> DataFrame:
    """Count reviews and estimate distinct users, businesses and words, per class and overall."""
    words = reviews.select(
        "*", F.posexplode_outer(letter_words("body")).alias("at", "word")
    )
    is_first_review_row = F.coalesce("at", F.lit(0)) == 0
    sketch_inputs = {
        "users": F.when(is_first_review_row, F.col("user_id")),
        "businesses": F.when(is_first_review_row, F.col("business_id")),
        "words": F.col("word"),
    }
    sketches = words.groupBy(
        class_name(F.col("label")).alias("scope"), merge_group()
    ).agg(
        F.count_if(is_first_review_row).alias("reviews"),
        *(
            F.hll_sketch_agg(value, HLL_PRECISION).alias(name)
            for name, value in sketch_inputs.items()
        ),
    )
    # A rollup of empty input has no grand total, so add a placeholder row and filter it out later.
    placeholder = reviews.sparkSession.sql("SELECT '' AS scope, 0L AS reviews")
    merged = (
        sketches.unionByName(placeholder, allowMissingColumns=True)
        .rollup("scope")
        .agg(
            F.sum("reviews").alias("reviews"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ),
        )
    )
    return merged.fillna("all", ["scope"]).filter(F.col("scope") != "")


def estimate_frequent_terms(
    reviews: DataFrame,
    analyzer: Analyzer,
    min_share: float = 0.001,
    max_error: float = 0.0002,
) -> DataFrame:
    """Estimate which terms account for at least ``min_share`` of all term occurrences.

    There are no false negatives, no term below ``min_share - max_error`` is reported, and
    ``occurrences`` is accurate to within ``max_error * total_terms``.
    """
    # The sketch only overestimates, by at most 3.5 * total / slots, and has a load factor of 0.75.
    max_tracked_terms = math.ceil(0.75 * 3.5 / max_error)
    max_reported_terms = math.ceil(1 / (min_share - max_error))
    terms = reviews.select(F.explode(analyzer.terms()).alias("term"))
    sketches = terms.groupBy(merge_group()).agg(
        F.expr(f"approx_top_k_accumulate(term, {max_tracked_terms})").alias("sketch"),
        F.count("*").alias("total_terms"),
    )
    # Group by a constant so a corpus with no terms, and therefore no sketch, produces no rows.
    merged = sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_tracked_terms})").alias("sketch"),
        F.sum("total_terms").alias("total_terms"),
    )
    top_terms = F.expr(f"approx_top_k_estimate(sketch, {max_reported_terms})")
    estimates = merged.select(
        F.inline(top_terms).alias("term", "occurrences"), "total_terms"
    )
    return estimates.filter(F.col("occurrences") / F.col("total_terms") >= min_share)


def estimate_length_quantiles(
    reviews: DataFrame,
    quantiles: Sequence[float] = LENGTH_QUANTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate review word count quantiles per label, with ranks accurate to ``rank_error``."""
    word_count = F.size(letter_words("body")).cast("bigint")
    summaries = reviews.groupBy("label").agg(
        F.count("*").alias("reviews"),
        F.percentile_approx(
            word_count, list(quantiles), math.ceil(1 / rank_error)
        ).alias("lengths"),
    )
    pairs = F.arrays_zip(F.lit(list(quantiles)), "lengths")
    rows = summaries.select("*", F.inline(pairs).alias("quantile", "word_count"))
    return rows.select("label", "quantile", "reviews", "word_count")
