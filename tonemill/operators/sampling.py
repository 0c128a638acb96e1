"""Splitting, oversampling and weighting of labelled rows.

Random values are derived from a hash of the row key, so sampling is deterministic and needs no
shuffle. Oversampling is stored in a ``copies`` column, so each text is analysed only once
regardless of how often it is sampled.
"""

import logging
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonemill.functions.draws import DEFAULT_SEED, poisson, uniform
from tonemill.functions.labels import class_counts, lookup_by_class
from tonemill.operators.sizing import create_local_dataframe
from tonemill.schema import CLASSES, REVIEW_KEY
from tonemill.sources.exports import write_side_output

logger = logging.getLogger(__name__)

TEST_FRACTION = 0.2
FOLDS = 3
BALANCING_FACTOR = 0.8
WEIGHT_SMOOTHING = 1e-6
COPIES_PER_CHUNK = 1_000


def count_by_class(reviews: DataFrame) -> DataFrame:
    """Count the reviews for each label present."""
    return reviews.groupBy("label").agg(F.count("*").alias("reviews"))


def class_sizes(reviews: DataFrame, copies: Column | int = 1) -> dict[float, int]:
    """Return the row count of each non-empty class, weighted by ``copies``."""
    sizes = reviews.agg(*class_counts(copies)).first()
    return {label: size for label, size in zip(CLASSES.values(), sizes) if size}


def with_split(
    reviews: DataFrame,
    test_share: float = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
    key: Sequence[str] = REVIEW_KEY,
) -> DataFrame:
    """Add an unstratified ``is_test`` flag. ``key=["review_id"]`` keeps versions in one split."""
    return reviews.withColumn("is_test", uniform(key, "split", seed) < test_share)


def with_fold(
    reviews: DataFrame,
    folds: int = FOLDS,
    seed: int = DEFAULT_SEED,
    key: Sequence[str] = REVIEW_KEY,
) -> DataFrame:
    """Add a zero-based cross-validation ``fold``, independent of the train/test split."""
    return reviews.withColumn(
        "fold", F.floor(uniform(key, "fold", seed) * folds).cast("int")
    )


def class_weight(sizes: Mapping[float, int]) -> Column:
    """Return the inverse frequency of the row's class, giving every class equal total weight."""
    total = sum(sizes.values())
    weights = {
        label: total / (sizes.get(label, 0) + WEIGHT_SMOOTHING)
        for label in CLASSES.values()
    }
    return lookup_by_class(F.col("label"), weights)


def with_class_weight(reviews: DataFrame) -> DataFrame:
    """Add ``class_weight`` based on the class sizes in ``reviews``."""
    return reviews.withColumn("class_weight", class_weight(class_sizes(reviews)))


def compute_split_leakage(sampled: DataFrame) -> DataFrame:
    """Count, per label, the ``test_copies`` of reviews that also have ``train_copies``."""
    leaked_copies = F.when(F.col("train_copies") > 0, F.col("test_copies")).otherwise(0)
    return sampled.groupBy("label").agg(
        F.count("*").alias("reviews"),
        F.sum("train_copies").alias("train_copies"),
        F.sum("test_copies").alias("test_copies"),
        F.sum(leaked_copies).alias("leaked_copies"),
        F.try_divide(F.sum(leaked_copies), F.sum("test_copies")).alias("leaked_share"),
    )


class ClassOversampler:
    """Oversamples minority classes to a fraction of the majority class size, without downsampling.

    A class below the target is replaced by a sample with replacement whose expected size is the
    target, so some of its rows are sampled several times and some not at all.
    """

    def __init__(
        self,
        reviews: DataFrame,
        balancing_factor: float = BALANCING_FACTOR,
        seed: int = DEFAULT_SEED,
        key: Sequence[str] = REVIEW_KEY,
    ):
        self._spark = reviews.sparkSession
        self._seed = seed
        self._key = key
        self.sizes = class_sizes(reviews)
        self.target = math.floor(max(self.sizes.values(), default=0) * balancing_factor)
        self.fractions = {
            label: self.target / size
            for label, size in self.sizes.items()
            if size < self.target
        }

    def targets(self) -> DataFrame:
        """Return the row count, target size and expected copies per row for each class present."""
        rows = [
            (label, size, self.target, self.fractions.get(label, 1.0))
            for label, size in self.sizes.items()
        ]
        schema = "label double, reviews bigint, target bigint, fraction double"
        return create_local_dataframe(self._spark, rows, schema)

    def copies(self) -> Column:
        """Return the number of times each row occurs in the balanced data."""
        return self._draw(1.0, "copies", untouched=F.lit(1))

    def split_copies(self, test_share: float = TEST_FRACTION) -> dict[str, Column]:
        """Return ``train_copies`` and ``test_copies``, assigning each copy independently.

        Randomly splitting a Poisson count gives two independent Poisson counts, so the copies
        never need to be materialized.
        """
        is_test = uniform(self._key, "split", self._seed) < test_share
        return {
            "train_copies": self._draw(
                1 - test_share, "train copies", untouched=~is_test
            ),
            "test_copies": self._draw(test_share, "test copies", untouched=is_test),
        }

    def report_sizes(self, rows: DataFrame, copies: Column) -> dict[float, int]:
        """Log and export class sizes before and after oversampling, and return the new sizes."""
        sizes = class_sizes(rows, copies)
        logger.info("class sizes before balancing: %s; after: %s", self.sizes, sizes)
        report = [
            (label, size, sizes.get(label, 0)) for label, size in self.sizes.items()
        ]
        schema = "label double, before bigint, after bigint"
        write_side_output(
            create_local_dataframe(self._spark, report, schema), "class_sizes"
        )
        return sizes

    def repeat(self, rows: DataFrame) -> DataFrame:
        """Replicate each row ``copies`` times and drop the ``copies`` column."""
        copies = F.col("copies")
        sampled = rows.filter(copies > 0)
        if max(self.fractions.values(), default=1) > COPIES_PER_CHUNK:
            # Rows of a tiny class have many copies, so chunk and repartition first to avoid skew.
            chunk_size = F.lit(COPIES_PER_CHUNK)
            offsets = F.sequence(F.lit(0), copies - 1, chunk_size)
            chunks = F.transform(
                offsets, lambda offset: F.least(copies - offset, chunk_size)
            )
            num_partitions = max(
                rows.rdd.getNumPartitions(), self._spark.sparkContext.defaultParallelism
            )
            sampled = sampled.withColumn("copies", F.explode(chunks)).repartition(
                num_partitions
            )
        replicated = sampled.withColumn(
            "_copy", F.explode(F.sequence(F.lit(1), copies))
        )
        return replicated.drop("copies", "_copy")

    def _draw(self, share: float, purpose: str, untouched: Column) -> Column:
        copies_by_class = {
            label: poisson(share * fraction, self._key, purpose, self._seed)
            for label, fraction in self.fractions.items()
        }
        return F.coalesce(
            lookup_by_class(F.col("label"), copies_by_class), untouched.cast("bigint")
        )


class TrainingSet:
    """A leakage-free split: only training rows are oversampled, weighted and assigned to folds.

    ``rows`` contains each review once, with ``is_test``, ``fold``, ``copies`` and ``class_weight``.
    """

    def __init__(
        self,
        reviews: DataFrame,
        test_share: float = TEST_FRACTION,
        balancing_factor: float = BALANCING_FACTOR,
        folds: int = FOLDS,
        seed: int = DEFAULT_SEED,
    ):
        split = with_fold(with_split(reviews, test_share, seed), folds, seed)
        is_train = ~F.col("is_test")
        self._balancer = ClassOversampler(
            split.filter(is_train), balancing_factor, seed
        )
        copies = F.when(is_train, self._balancer.copies()).otherwise(1)
        sampled = split.withColumn("copies", copies)
        sizes = self._balancer.report_sizes(sampled.filter(is_train), F.col("copies"))
        self.rows = sampled.withColumns(
            {
                "fold": F.when(is_train, F.col("fold")),
                "class_weight": F.when(is_train, class_weight(sizes)),
            }
        )

    def training_copies(self) -> DataFrame:
        """Return one row per training copy, with its fold and class weight."""
        return self._balancer.repeat(self.rows.filter(~F.col("is_test"))).drop(
            "is_test"
        )

    def test_rows(self) -> DataFrame:
        """Return the held-out reviews unchanged."""
        return self.rows.filter("is_test").drop(
            "is_test", "fold", "copies", "class_weight"
        )
