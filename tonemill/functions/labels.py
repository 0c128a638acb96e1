"""Label encoding from star ratings and class names, plus per-class lookups and counts."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tonemill.schema import CLASSES, NEGATIVE, NEUTRAL, POSITIVE

LARGEST_BIGINT = float(2**63)


@dataclass(frozen=True)
class StarLabelRule:
    """Thresholds for mapping star ratings to class labels."""

    positive_from: float = 4
    negative_up_to: float = 2
    neutral_at: float = 3


def label_from_stars(stars: Column, rule: StarLabelRule = StarLabelRule()) -> Column:
    """Map a rating to its label, or null if it is missing or between thresholds (e.g. 3.5)."""
    return (
        F.when(F.isnan(stars), None)
        .when(stars >= rule.positive_from, POSITIVE)
        .when(stars <= rule.negative_up_to, NEGATIVE)
        .when(stars == rule.neutral_at, NEUTRAL)
    )


def label_from_name(name: Column) -> Column:
    """Map an exact class name (lowercase, no spaces) to its label, or null if none matches."""
    return F.coalesce(
        *(F.when(name == known_name, code) for known_name, code in CLASSES.items())
    )


def class_name(label: Column) -> Column:
    """Return the class name for a label."""
    return lookup_by_class(label, {code: name for name, code in CLASSES.items()})


def whole_stars(stars: Column) -> Column:
    """Truncate a rating toward zero, clamping it to the bigint range to avoid overflow."""
    clamped = F.when(F.abs(stars) > LARGEST_BIGINT, F.signum(stars) * LARGEST_BIGINT)
    return clamped.otherwise(stars).try_cast("bigint")


def lookup_by_class(label: Column, values_by_label: Mapping[float, object]) -> Column:
    """Return the value or column mapped to the row's label, or null if the label is unmapped."""
    cases = [F.when(label == code, value) for code, value in values_by_label.items()]
    return F.coalesce(*cases) if cases else F.lit(None)


def class_counts(weight: Column | int = 1) -> list[Column]:
    """Build the ``negative_reviews``, ``positive_reviews`` and ``neutral_reviews`` aggregates."""
    return [
        F.sum(F.when(F.col("label") == code, weight).otherwise(0)).alias(
            f"{name}_reviews"
        )
        for name, code in CLASSES.items()
    ]
