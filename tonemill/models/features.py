"""Text feature extraction and training examples for classifiers."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonemill.functions.text import Analyzer
from tonemill.functions.vectors import build_count_vectorizer
from tonemill.operators.lexicon import Lexicon
from tonemill.operators.sampling import class_sizes
from tonemill.operators.sizing import checkpoint
from tonemill.operators.vocabulary import VOCABULARY_SIZE, TermCounts, Vocabulary
from tonemill.schema import REVIEW_KEY, WORD_CLASSES, WORD_COUNTS

# Each task returns a full gradient on every iteration, so tiny tasks cost more than they save.
MIN_EXAMPLES_PER_TASK = 15_000

# Word counts are appended to the terms as repeated marker tokens, so a single CountVectorizer
# stage builds the whole vector. The markers cannot collide with real terms.
_COUNT_MARKERS = [f"\t{name}" for name in WORD_CLASSES]


class Featurizer(Protocol):
    """A transformer that adds a ``features`` vector of length ``size`` to rows with a ``body``."""

    @property
    def size(self) -> int: ...

    def transform(self, df: DataFrame) -> DataFrame: ...


@dataclass(frozen=True, eq=False)
class TfidfFeatures:
    """TF-IDF of ``terms``, followed by the unscaled neutral, positive and negative word counts."""

    analyzer: Analyzer
    lexicon: Lexicon
    terms: Sequence[str]
    idf: np.ndarray

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        analyzer: Analyzer,
        lexicon: Lexicon,
        vocabulary_size: int = VOCABULARY_SIZE,
        row_weight: Column | None = None,
    ) -> "TfidfFeatures":
        counts = TermCounts(
            df, analyzer, [F.lit(1) if row_weight is None else row_weight]
        )
        return cls.from_vocabulary(
            counts.vocabulary(0, vocabulary_size), analyzer, lexicon
        )

    @classmethod
    def from_vocabulary(
        cls, vocabulary: Vocabulary, analyzer: Analyzer, lexicon: Lexicon
    ) -> "TfidfFeatures":
        table = vocabulary.table.toArrow().sort_by("term_index")
        return cls(
            analyzer, lexicon, table["term"].to_pylist(), table["idf"].to_numpy()
        )

    @classmethod
    def from_description(
        cls, table: pa.Table, analyzer: Analyzer, lexicon: Lexicon
    ) -> "TfidfFeatures":
        """Rebuild the featurizer from the table returned by :meth:`describe`."""
        terms = table.filter(pc.equal(table["kind"], "term")).sort_by("feature_id")
        return cls(
            analyzer, lexicon, terms["name"].to_pylist(), terms["idf"].to_numpy()
        )

    @property
    def size(self) -> int:
        return len(self.terms) + len(WORD_CLASSES)

    @property
    def units(self) -> np.ndarray:
        """Per-feature scaling factors: the IDF for terms and 1 for word counts."""
        return np.concatenate([self.idf, np.ones(len(WORD_CLASSES))])

    def describe(self) -> pa.Table:
        """Return one metadata row per feature: feature_id, kind, name and idf."""
        return pa.table(
            {
                "feature_id": np.arange(self.size, dtype=np.int64),
                "kind": ["term"] * len(self.terms) + ["count"] * len(WORD_CLASSES),
                "name": [*self.terms, *WORD_CLASSES],
                "idf": self.units,
            }
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the sparse ``features`` vector, without a shuffle."""
        terms = [self.analyzer.terms_of(df)] if self.terms else []
        word_counts_df = ensure_word_counts(df, self.lexicon)
        terms_df = word_counts_df.withColumn("_terms", F.concat(*terms, *self._markers))
        return self._pipeline.transform(terms_df).drop("_terms", "_counts")

    @cached_property
    def _markers(self) -> list[Column]:
        return [
            F.array_repeat(F.lit(marker), F.col(count_col).cast("int"))
            for marker, count_col in zip(_COUNT_MARKERS, WORD_COUNTS)
        ]

    @cached_property
    def _pipeline(self) -> PipelineModel:
        vocabulary = [*self.terms, *_COUNT_MARKERS]
        vectorizer = build_count_vectorizer(
            self.lexicon.spark, vocabulary, "_terms", "_counts"
        )
        scaler = ElementwiseProduct(
            scalingVec=Vectors.dense(self.units),
            inputCol="_counts",
            outputCol="features",
        )
        return PipelineModel([vectorizer, scaler])


def ensure_word_counts(df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add the lexicon word count columns unless they already exist, as in a synced table."""
    return df if set(WORD_COUNTS) <= set(df.columns) else lexicon.with_word_counts(df)


@dataclass(frozen=True)
class Examples:
    """Training ``rows`` (label, weight, features, key_hash), their featurizer and class counts."""

    rows: DataFrame
    features: Featurizer
    class_sizes: dict[float, int]

    @classmethod
    def of(
        cls,
        reviews: DataFrame,
        featurizer: Featurizer,
        weight: Column | float = 1.0,
        read_once: bool = False,
    ) -> "Examples":
        """Featurize labelled reviews once for reuse across fits.

        The result is checkpointed unless ``read_once`` is set. This avoids re-analysing text after
        an executor is lost and shipping the vocabulary with each of a fit's hundreds of jobs.
        """
        features_df = featurizer.transform(reviews).select(
            "label",
            F.lit(weight).cast("double").alias("weight"),
            "features",
            F.xxhash64(*REVIEW_KEY).alias("key_hash"),
        )
        rows = features_df if read_once else checkpoint(features_df)
        return cls(rows, featurizer, class_sizes(rows))

    def in_few_tasks(
        self, rows_per_task: int = MIN_EXAMPLES_PER_TASK, fewest: int = 2
    ) -> "Examples":
        """Coalesce small partitions. Large inputs keep their existing partitioning."""
        num_partitions = math.ceil(sum(self.class_sizes.values()) / rows_per_task)
        return replace(self, rows=self.rows.coalesce(max(num_partitions, fewest)))
