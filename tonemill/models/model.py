"""A fitted sentiment model: everything needed to classify raw text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonemill.models.features import Featurizer
from tonemill.models.forest import Forest
from tonemill.models.linear import LinearClassifier
from tonemill.schema import PROBABILITIES

Classifier = LinearClassifier | Forest


@dataclass(frozen=True)
class SentimentModel:
    """A featurizer and a classifier. Scoring needs no shuffle and supports streaming DataFrames."""

    features: Featurizer
    classifier: Classifier

    def score(self, texts: DataFrame) -> DataFrame:
        """Add word counts, ``prediction``, ``probability`` and ``p_<class>`` for each ``body``."""
        predictions = self.classifier.predict(self.features.transform(texts)).drop(
            "features"
        )
        probability_cols = {
            name: F.col("probability")[code] for code, name in enumerate(PROBABILITIES)
        }
        return predictions.withColumns(probability_cols)

    def class_weights(self) -> pa.Table:
        """Return a linear TF-IDF model's features with ``weight`` and ``intercept``, per label."""
        feature_table = self.features.describe()
        codes = np.repeat(np.array(self.classifier.labels, int), len(feature_table))
        feature_ids = np.arange(len(codes)) % len(feature_table)
        return (
            feature_table.take(feature_ids)
            .append_column("label", pa.array(codes.astype(float)))
            .append_column(
                "weight", pa.array(self.classifier.weights[codes, feature_ids])
            )
            .append_column("intercept", pa.array(self.classifier.intercepts[codes]))
        )
