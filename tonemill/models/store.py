"""Saving, publishing and loading models.

A linear model is stored as a *weights table* with one row per feature. Each row has a ``kind``
(``term``, ``count`` or ``intercept``), a ``name``, an ``idf`` and one weight per class.
"""

from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tonemill.functions.text import Analyzer
from tonemill.models.features import TfidfFeatures
from tonemill.models.forest import MAX_NODES, Forest
from tonemill.models.linear import LinearClassifier
from tonemill.models.model import SentimentModel
from tonemill.operators.lexicon import Lexicon
from tonemill.operators.runs import PUBLISH_THRESHOLD
from tonemill.operators.sizing import collect_bounded
from tonemill.operators.vocabulary import MAX_TERMS
from tonemill.schema import MODEL_WEIGHTS, WEIGHT_COLUMNS, WORD_CLASSES
from tonemill.sources.folders import HadoopFileSystem
from tonemill.sources.revisions import RevisionStore

# Number of non-term rows in a weights table: the word counts and the intercept.
_NON_TERM_ROWS = len(WORD_CLASSES) + 1


class ModelNotFoundError(FileNotFoundError):
    """Raised when no model exists at the expected location."""


def load_weights_table(
    spark: SparkSession, path: str, lexicon: Lexicon, max_terms: int = MAX_TERMS
) -> SentimentModel:
    """Load a linear model that was published as a standalone weights table.

    The model scores non-empty tokens and does not remove stop words. Because it is broadcast, a
    model with more than ``max_terms`` terms is rejected.
    """
    if not HadoopFileSystem(spark).exists(path):
        raise ModelNotFoundError(f"there is no model at {path}")
    weights_df = spark.read.schema(MODEL_WEIGHTS).parquet(path)
    valid_df = weights_df.where(
        (F.col("kind") != "term") | F.col("name").rlike(r"\A\S+\z")
    )
    table = collect_bounded(
        valid_df, max_terms + _NON_TERM_ROWS, f"the model at {path}"
    )
    if not table.num_rows:
        raise ModelNotFoundError(f"the model at {path} is empty")
    return _linear_model_from_table(table, Analyzer(), lexicon)


class ModelStore:
    """Versioned storage for the current TF-IDF model, on any file system Spark supports.

    Each model is saved as a new revision that includes its vocabulary, stop words and lexicon. It
    replaces the previous revision only after the write completes.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self._spark = spark
        self._revisions = RevisionStore(spark, root)

    def publish(
        self,
        model: SentimentModel,
        accuracy: float,
        threshold: float = PUBLISH_THRESHOLD,
    ) -> bool:
        """Save the model if ``accuracy > threshold``, and return whether it was saved."""
        if accuracy > threshold:
            self.save(model, accuracy=accuracy)
        return accuracy > threshold

    def save(self, model: SentimentModel, **metadata: object) -> None:
        """Save ``model`` as the latest revision."""
        if not isinstance(model.features, TfidfFeatures):
            raise TypeError("a model store holds TF-IDF models only")
        features = model.features
        classifier = model.classifier
        if isinstance(classifier, Forest):
            nodes = pa.Table.from_pandas(classifier.nodes.reset_index(names="node"))
            kind = "forest"
            tables = {"features": features.describe(), "nodes": nodes}
        else:
            kind = "linear"
            tables = {"weights": _build_weights_table(features, classifier)}
        with self._revisions.new(
            kind=kind, analyzer=asdict(features.analyzer), **metadata
        ) as record:
            revision_dir = self._revisions.folder(record["revision"])
            features.lexicon.table.write.parquet(f"{revision_dir}/lexicon")
            for name, table in tables.items():
                self._spark.createDataFrame(table).write.parquet(
                    f"{revision_dir}/{name}"
                )

    def load(self) -> SentimentModel:
        """Load the latest model using only the files in this store."""
        record = self._revisions.latest()
        if not record:
            raise ModelNotFoundError(f"no model has been saved in {self.root}")
        revision_dir = self._revisions.folder(record["revision"])

        def read_table(
            name: str, max_rows: int = MAX_TERMS + _NON_TERM_ROWS
        ) -> pa.Table:
            path = f"{revision_dir}/{name}"
            return collect_bounded(self._spark.read.parquet(path), max_rows, path)

        analyzer = Analyzer(**record["analyzer"])
        lexicon = Lexicon(self._spark.read.parquet(f"{revision_dir}/lexicon"))
        if record["kind"] == "linear":
            return _linear_model_from_table(read_table("weights"), analyzer, lexicon)
        features = TfidfFeatures.from_description(
            read_table("features"), analyzer, lexicon
        )
        nodes = read_table("nodes", MAX_NODES).sort_by("node").drop("node")
        return SentimentModel(features, Forest(nodes.to_pandas(), features.units))


def _build_weights_table(
    features: TfidfFeatures, classifier: LinearClassifier
) -> pa.Table:
    intercept = {
        "feature_id": features.size,
        "kind": "intercept",
        "name": "intercept",
        "idf": 1.0,
    }
    table = pa.concat_tables([features.describe(), pa.Table.from_pylist([intercept])])
    for name, weights, bias in zip(
        WEIGHT_COLUMNS, classifier.weights, classifier.intercepts
    ):
        table = table.append_column(name, pa.array(np.append(weights, bias)))
    return table


def _linear_model_from_table(
    table: pa.Table, analyzer: Analyzer, lexicon: Lexicon
) -> SentimentModel:
    pdf = table.sort_by("feature_id").to_pandas().set_index("name")
    terms, counts, intercepts = (
        pdf.loc[pdf["kind"] == kind, WEIGHT_COLUMNS]
        for kind in ("term", "count", "intercept")
    )
    weights = np.vstack([terms, counts.reindex(WORD_CLASSES, fill_value=0.0)])
    classifier = LinearClassifier(
        np.ascontiguousarray(weights.T), intercepts.sum().to_numpy()
    )
    return SentimentModel(
        TfidfFeatures.from_description(table, analyzer, lexicon), classifier
    )
