"""Model serving: incremental scoring, confidence thresholds and challenger promotion."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonemill.functions.search import search_sorted
from tonemill.models.model import SentimentModel
from tonemill.models.store import ModelStore
from tonemill.operators.ordering import top_n_per_group
from tonemill.operators.reviews import CONTENT_PRECEDENCE
from tonemill.operators.runs import PUBLISH_THRESHOLD
from tonemill.operators.sizing import checkpoint, with_materialized_column
from tonemill.schema import PROBABILITIES, REVIEW_KEY
from tonemill.sources.keyed_table import KeyedTable, TableLayout

MIN_PRECISION_PERCENT = 90
CONFIDENCE_THRESHOLDS = [step / 100 for step in range(100)]

_PREDICTION_COLUMNS = ("prediction", *PROBABILITIES)

# Store a digest instead of the text to keep the table narrow.
PREDICTION_TABLE_LAYOUT = TableLayout(
    "review_id string, date timestamp, business_id string, label double, "
    + "".join(f"{name} double, " for name in _PREDICTION_COLUMNS)
    + "times_scored bigint, scored_load bigint, body_digest binary",
    REVIEW_KEY,
    descending=["date"],
)


class PredictionTable:
    """A keyed table of one model's predictions. Only new and changed texts are scored."""

    def __init__(self, table: KeyedTable, model: SentimentModel):
        self._table = table
        self._model = model

    def read(self) -> DataFrame:
        """Return each review's label, prediction, times scored and the load that last scored it."""
        return self._table.read().drop("body_digest")

    def fill(self, reviews: DataFrame) -> None:
        """Backfill the table by scoring every review once, unless it is already initialized."""
        if not self._table.live_revisions():
            scored_df = self._scored(
                reviews.withColumn("times_scored", F.lit(0)), F.lit(None)
            )
            self._table.upsert(scored_df, keys_repeat=False)

    def refresh(self, load_df: DataFrame, **metadata: object) -> None:
        """Upsert one load's valid reviews with ``metadata``. Null and empty texts compare equal."""
        join_keys = list(REVIEW_KEY)
        deduplicated_df = top_n_per_group(
            load_df, join_keys, [F.desc(name) for name in CONTENT_PRECEDENCE]
        )
        existing_df = self._table.look_up(load_df.select(*join_keys)).drop("label")
        joined_df = checkpoint(deduplicated_df.join(existing_df, join_keys, "left"))
        is_unchanged = F.col("body_digest").eqNullSafe(_body_digest())
        rescored_df = self._scored(
            joined_df.filter(~is_unchanged).drop(*_PREDICTION_COLUMNS), F.col("load_id")
        )
        relabelled_df = joined_df.filter(is_unchanged).select(*self._table.columns)
        self._table.upsert(
            rescored_df.unionByName(relabelled_df), keys_repeat=False, **metadata
        )

    def _scored(self, reviews: DataFrame, load_id: Column) -> DataFrame:
        audit_cols = {
            "times_scored": F.coalesce("times_scored", F.lit(0)).cast("bigint") + 1,
            "scored_load": load_id.cast("bigint"),
            "body_digest": _body_digest(),
        }
        return (
            self._model.score(reviews)
            .withColumns(audit_cols)
            .select(*self._table.columns)
        )


def _body_digest() -> Column:
    return F.unhex(F.sha2(F.coalesce("body", F.lit("")), 256))


def fit_confidence_thresholds(
    scored_df: DataFrame, min_percent: int = MIN_PRECISION_PERCENT
) -> DataFrame:
    """Find the lowest threshold per ``prediction`` at which precision exceeds ``min_percent``.

    ``threshold`` is one of ``CONFIDENCE_THRESHOLDS``. Classes that never qualify are omitted.
    """
    bucket = (search_sorted(CONFIDENCE_THRESHOLDS, F.col("confidence")) - 1).alias(
        "step"
    )
    bucket_counts = (
        _with_confidence(scored_df)
        .groupBy("prediction", bucket)
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("label") == F.col("prediction")).alias("right"),
        )
    )
    window = Window.partitionBy("prediction").orderBy(F.desc("step"))
    # Thresholds of empty buckets directly below a bucket select the same rows, so use the lowest.
    lowest_bucket = F.lead("step", default=-1).over(window) + 1
    is_precise = 100 * F.sum("right").over(window) > min_percent * F.sum("rows").over(
        window
    )
    candidates = bucket_counts.select(
        "prediction", lowest_bucket.alias("lowest"), is_precise.alias("is_precise")
    )
    threshold = (F.min("lowest") / len(CONFIDENCE_THRESHOLDS)).alias("threshold")
    return candidates.filter("is_precise").groupBy("prediction").agg(threshold)


def apply_confidence_thresholds(
    scored_df: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Add ``confidence``, the predicted class's ``threshold``, and an ``accepted`` flag."""
    joined_df = _with_confidence(scored_df).join(
        F.broadcast(thresholds), "prediction", "left"
    )
    meets_threshold = F.col("confidence") >= F.col("threshold")
    return joined_df.withColumn("accepted", F.coalesce(meets_threshold, F.lit(False)))


def _with_confidence(scored_df: DataFrame) -> DataFrame:
    return with_materialized_column(scored_df, "confidence", F.array_max("probability"))


@dataclass(frozen=True)
class ModelComparison:
    """Two models' predictions (``verdicts``) on the same texts. Accuracy is 0 for empty input."""

    verdicts: DataFrame
    live_accuracy: float
    challenger_accuracy: float
    promoted: bool


def promote_if_better(
    store: ModelStore, challenger: SentimentModel, labelled_df: DataFrame
) -> ModelComparison:
    """Promote the challenger if its accuracy beats the live model and the publish threshold."""
    models = {"live_prediction": store.load(), "challenger_prediction": challenger}
    for name, model in models.items():
        labelled_df = model.score(labelled_df).select(
            *labelled_df.columns, F.col("prediction").alias(name)
        )
    predictions = checkpoint(labelled_df.drop("body"))
    accuracy_cols = [
        F.avg((F.col(name) == F.col("label")).cast("int")) for name in models
    ]
    live_accuracy, challenger_accuracy = (
        accuracy or 0.0 for accuracy in predictions.agg(*accuracy_cols).first()
    )
    promoted = store.publish(
        challenger, challenger_accuracy, threshold=max(live_accuracy, PUBLISH_THRESHOLD)
    )
    return ModelComparison(predictions, live_accuracy, challenger_accuracy, promoted)
