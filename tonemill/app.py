"""Application entry point. Modes share state only through the warehouse and the model store."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, fields
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemill import schema
from tonemill.functions.draws import DEFAULT_SEED
from tonemill.functions.labels import StarLabelRule
from tonemill.functions.text import Analyzer
from tonemill.models import training, tuning
from tonemill.models.model import SentimentModel
from tonemill.models.store import ModelStore, load_weights_table
from tonemill.operators.lexicon import Lexicon, classify_entries
from tonemill.operators.loading import (
    COUNTED_REVIEW_TABLE,
    PendingLoads,
    ingest_dump,
    read_load_ledger,
    read_with_word_counts,
    recount_words,
)
from tonemill.operators.reviews import label_texts, resolve_requested_versions
from tonemill.operators.sampling import TEST_FRACTION, count_by_class
from tonemill.operators.sizing import create_local_dataframe, repartition_small_scan
from tonemill.operators.vocabulary import VOCABULARY_SIZE, build_analyzer
from tonemill.sources.exports import ClassExport
from tonemill.sources.keyed_table import KeyedTable, Warehouse, estimate_bucket_count
from tonemill.sources.review_dump import read_dump
from tonemill.sources.word_list import read_word_list
from tonemill.streaming import reviews as review_streams
from tonemill.streaming import texts as text_streams
from tonemill.streaming.job import read_file_stream

# Maps each stream to its input schema, job builder and required Application attributes.
STREAMS = {
    "ingest": (
        schema.DELIVERED_REVIEW,
        review_streams.ingest_reviews,
        "lexicon",
        "name",
        "rule",
    ),
    "daily-classes": (schema.DELIVERED_REVIEW, review_streams.daily_classes),
    "businesses": (schema.DELIVERED_REVIEW, review_streams.business_totals),
    "terms": (schema.DELIVERED_REVIEW, review_streams.term_totals, "analyzer"),
    "score": (schema.NEW_TEXT, text_streams.score_texts, "model"),
    "accuracy": (schema.NEW_TEXT, text_streams.daily_accuracy, "model"),
    "mood": (schema.NEW_TEXT, text_streams.word_count_windows, "lexicon"),
}


class SettingsError(ValueError):
    """Raised when settings are missing or invalid for the selected mode."""


def _setting_field(help_text: str, default: object = None, **argparse_kwargs: object):
    return field(default=default, metadata={"help": help_text, **argparse_kwargs})


@dataclass(frozen=True)
class Settings:
    """Run configuration: the mode, input and output paths, and job parameters."""

    mode: str = "tune"
    warehouse: str | None = _setting_field("folder of the keyed tables")
    namespace: str = _setting_field("catalog namespace of the warehouse", "tonemill")
    table: str = _setting_field("name of the review table", "reviews")
    buckets: int | None = _setting_field(
        "buckets of a new or compacted table: about one per gigabyte"
    )
    model_store: str | None = _setting_field("folder of the live model")
    dump: str | None = _setting_field("JSON-lines file of reviews, or a folder of them")
    deliveries: str | None = _setting_field(
        "Parquet table of delivered reviews with their load_id"
    )
    export_to: str | None = _setting_field("folder of the data sets per class")
    lexicon: str | None = _setting_field(
        "tab-separated word list, or a .parquet table of its entries"
    )
    stop_words: str | None = _setting_field(
        "Parquet table of stop words; default: Spark's English list"
    )
    weights: str | None = _setting_field("Parquet weights table of a linear model")
    texts: str | None = _setting_field(
        "Parquet table with body; if it has label_str, only labelled rows"
    )
    sentences: Sequence[str] = _setting_field(
        "texts given directly, in place of a table", (), nargs="+"
    )
    labels: Sequence[str] = _setting_field(
        "the class of each sentence", (), nargs="+", choices=schema.CLASSES
    )
    review_ids: Sequence[str] = _setting_field("the reviews to look up", (), nargs="+")
    positive_from: float = _setting_field(
        "fewest stars of a positive review", StarLabelRule.positive_from
    )
    negative_up_to: float = _setting_field(
        "most stars of a negative review", StarLabelRule.negative_up_to
    )
    neutral_at: float = _setting_field(
        "stars of a neutral review", StarLabelRule.neutral_at
    )
    text_predictions: str | None = _setting_field(
        "new folder for the new model's verdicts on the texts"
    )
    classifier: str = _setting_field(
        "what to train", "logistic_regression", choices=training.LEARNERS
    )
    reg_param: float | None = _setting_field(
        "L2 penalty of logistic regression; default: 0.0001"
    )
    max_iter: int | None = _setting_field(
        "most iterations of logistic regression; default: 100"
    )
    trees: int | None = _setting_field("trees of the random forest; default: 300")
    max_depth: int | None = _setting_field("greatest depth of a tree; default: 10")
    test_share: float = _setting_field(
        "share of the reviews that is held out", TEST_FRACTION
    )
    balancing_factor: float | None = _setting_field(
        "oversample small classes to this share of the largest; default: 0.8 in tune, else none"
    )
    save_model: bool = _setting_field(
        "publish the model if its accuracy is above 0.9", True
    )
    split_first: bool = _setting_field("set the test rows aside before balancing", True)
    max_rows: int | None = _setting_field(
        "train on at most this many reviews, the first in key order"
    )
    vocabulary_size: int = _setting_field("number of terms", VOCABULARY_SIZE)
    ngram_size: int = _setting_field("tokens per term", 1)
    seed: int = _setting_field(
        "seed of the split, the folds and the oversampling", DEFAULT_SEED
    )
    stream: str | None = _setting_field("which streaming job", choices=STREAMS)
    inbox: str | None = _setting_field(
        "folder in which the stream's Parquet files arrive"
    )
    every: str | None = _setting_field(
        "keep running at this interval, such as '1 minute'"
    )


class Application:
    """Implements each run mode using the resources configured in ``settings``."""

    def __init__(self, spark: SparkSession, settings: Settings):
        self.spark = spark
        self.settings = settings

    def sync(self) -> DataFrame:
        """Upsert a JSON-lines dump into the review table."""
        dump_df = read_dump(self.spark, self._required("dump"))
        table = self._table_for(dump_df)
        ingest_dump(
            dump_df,
            self.lexicon,
            table,
            self.warehouse.quarantine(self.name),
            self.rule,
        )
        return table.read()

    def load(self) -> DataFrame:
        """Apply pending loads to the review table and return its full load history."""
        deliveries_df = self.spark.read.parquet(self._required("deliveries"))
        table = self._table_for(deliveries_df)
        quarantine = self.warehouse.quarantine(self.name)
        PendingLoads(deliveries_df, table, self.lexicon, quarantine, self.rule).apply()
        return read_load_ledger(table).orderBy("load_id")

    def lookup(self) -> DataFrame:
        """Look up reviews by ID and return each review's versions, newest first."""
        ids = self.settings.review_ids
        requested_df = create_local_dataframe(
            self.spark, [[id_] for id_ in ids], "review_id string"
        )
        versions_df = resolve_requested_versions(self.table.find(*ids), requested_df)
        return versions_df.orderBy("review_id", "version_no")

    def export(self) -> DataFrame:
        """Write the table as one dataset per class, replacing the previous export."""
        export = ClassExport(self.spark, self._required("export_to"))
        export.write(self.table.read())
        return create_local_dataframe(
            self.spark, export.folders().items(), "class string, folder string"
        )

    def recount(self) -> DataFrame:
        """Update the table's word counts for a new version of the lexicon."""
        return recount_words(self.table, self.lexicon)

    def compact(self) -> DataFrame:
        """Compact the table's revisions into one and return the folders no longer in use."""
        self.table.compact(buckets=self.settings.buckets)
        unused_folders = [[folder] for folder in self.table.unused_folders()]
        return create_local_dataframe(
            self.spark, unused_folders, "unused_folder string"
        )

    def statistics(self) -> DataFrame:
        """Count the table's reviews per class."""
        return count_by_class(self.table.read())

    def train(self) -> DataFrame:
        """Train and evaluate a classifier, and publish it if it exceeds the accuracy threshold."""
        return self._conclude(self.fit()[1])

    def fit(self) -> tuple[training.HoldoutSplit, training.TrainingRun]:
        """Run the training step of ``train`` and return the holdout split and full run result."""
        learner = self._learner()
        store = self._publishing_store()
        feature_config = self._recipe()
        reviews_df = feature_config.analyse(
            read_with_word_counts(self.table, self.lexicon)
        )
        split = training.HoldoutSplit(reviews_df, **self._given(_SPLIT_SETTINGS))
        return split, training.train(split, feature_config, learner, store)

    def tune(self) -> DataFrame:
        """Like ``train``, but balance classes and tune logistic regression by cross-validation."""
        store = self._publishing_store()
        reviews_df = read_with_word_counts(self.table, self.lexicon)
        tuned = tuning.tune(
            reviews_df, self._recipe(), store=store, **self._given(_SPLIT_SETTINGS)
        )
        best_params = {
            name: F.lit(value)
            for name, value in vars(tuned.search.best.learner).items()
        }
        return self._conclude(tuned.run).withColumns(best_params)

    def import_model(self) -> DataFrame:
        """Import a published weights table as the live model."""
        model = load_weights_table(self.spark, self._required("weights"), self.lexicon)
        self.store.save(model, imported_from=self.settings.weights)
        return create_local_dataframe(
            self.spark, [[len(model.features.terms)]], "terms bigint"
        )

    def infer(self) -> DataFrame:
        """Classify texts with the live model."""
        return self._classify(self.model)

    def stream(self) -> DataFrame:
        """Run a streaming job on the files that have arrived since it last ran."""
        file_schema, build_job, *attr_names = STREAMS[self._required("stream")]
        stream_df = read_file_stream(self.spark, self._required("inbox"), file_schema)
        job = build_job(
            stream_df, self.warehouse, *(getattr(self, name) for name in attr_names)
        )
        if self.settings.every:
            job.start(self.settings.every)
            self.spark.streams.awaitAnyTermination()
        else:
            job.catch_up()
        return job.result()

    @cached_property
    def warehouse(self) -> Warehouse:
        location = self._required("warehouse")
        return Warehouse(
            self.spark, location, self.settings.namespace, self.settings.buckets
        )

    @property
    def name(self) -> str:
        return self.settings.table

    @cached_property
    def table(self) -> KeyedTable:
        return self.warehouse.open(self.name)

    @cached_property
    def rule(self) -> StarLabelRule:
        return StarLabelRule(**self._given(_STAR_SETTINGS))

    @cached_property
    def lexicon(self) -> Lexicon:
        path = self._required("lexicon")
        is_parquet = path.rstrip("/").endswith(".parquet")
        entries_df = (
            self.spark.read.parquet(path)
            if is_parquet
            else read_word_list(self.spark, path)
        )
        return Lexicon(classify_entries(entries_df))

    @cached_property
    def analyzer(self) -> Analyzer:
        path = self.settings.stop_words
        stop_words_df = self.spark.read.parquet(path) if path else None
        return build_analyzer(stop_words_df, self.settings.ngram_size)

    @cached_property
    def store(self) -> ModelStore:
        return ModelStore(self.spark, self._required("model_store"))

    @cached_property
    def model(self) -> SentimentModel:
        return self.store.load()

    def _required(self, name: str) -> str:
        value = getattr(self.settings, name)
        if value is None:
            raise SettingsError(f"mode {self.settings.mode} needs the setting {name}")
        return value

    def _given(self, names: Sequence[str]) -> dict:
        """Return the named settings, omitting None values so that the callee's defaults apply."""
        values = {name: getattr(self.settings, name, None) for name in names}
        return {name: value for name, value in values.items() if value is not None}

    def _learner(self) -> training.Learner:
        name = self.settings.classifier
        param_names = [param.name for param in fields(training.create_learner(name))]
        return training.create_learner(name, **self._given(param_names))

    def _table_for(self, source_df: DataFrame) -> KeyedTable:
        num_buckets = self.settings.buckets or estimate_bucket_count(source_df)
        return self.warehouse.create_if_absent(
            self.name, COUNTED_REVIEW_TABLE, num_buckets
        )

    def _recipe(self) -> training.FeatureConfig:
        return training.FeatureConfig(
            self.analyzer, self.lexicon, self.settings.vocabulary_size
        )

    def _publishing_store(self) -> ModelStore | None:
        return self.store if self.settings.save_model else None

    def _classify(self, model: SentimentModel) -> DataFrame:
        sentences = self.settings.sentences
        labels = self.settings.labels
        if labels and len(labels) != len(sentences):
            raise SettingsError("labels needs one class for each of the sentences")
        if labels:
            rows = zip(sentences, labels)
            texts_df = create_local_dataframe(
                self.spark, rows, "body string, label_str string"
            )
        elif sentences:
            texts_df = create_local_dataframe(self.spark, zip(sentences), "body string")
        else:
            # Drop precomputed word counts, as their lexicon may differ from the model's.
            texts_df = repartition_small_scan(
                self.spark.read.parquet(self._required("texts"))
            )
            texts_df = texts_df.drop(*schema.WORD_COUNTS)
        return model.score(
            label_texts(texts_df) if "label_str" in texts_df.columns else texts_df
        )

    def _conclude(self, training_run: training.TrainingRun) -> DataFrame:
        """Write the new model's predictions if requested and return a one-row run summary."""
        if self.settings.text_predictions:
            self._classify(training_run.model).write.parquet(
                self.settings.text_predictions
            )
        scores = training_run.scores
        metrics = [scores.test_rows, scores.accuracy, scores.weighted_f1]
        return create_local_dataframe(
            self.spark,
            [[self.table.read().count(), *metrics, training_run.published]],
            "table_rows bigint, test_rows bigint, test_accuracy double, weighted_f1 double, "
            "model_replaced boolean",
        )


@dataclass(frozen=True)
class Mode:
    """A run mode with its required (``needs``) and optional (``takes``) settings."""

    run: Callable[[Application], DataFrame]
    needs: tuple[str, ...]
    takes: tuple[str, ...] = ()


_TABLE_SETTINGS = ("namespace", "table")
_FEATURE_SETTINGS = ("stop_words", "vocabulary_size", "ngram_size")
_STAR_SETTINGS = ("positive_from", "negative_up_to", "neutral_at")
_LOAD_SETTINGS = (*_TABLE_SETTINGS, *_STAR_SETTINGS, "buckets")
_SPLIT_SETTINGS = ("test_share", "balancing_factor", "split_first", "max_rows", "seed")
_RUN_SETTINGS = (
    *_TABLE_SETTINGS,
    *_FEATURE_SETTINGS,
    *_SPLIT_SETTINGS,
    "model_store",
    "save_model",
    "texts",
    "text_predictions",
)
_LEARNER_SETTINGS = ("classifier", "reg_param", "max_iter", "trees", "max_depth")

MODES = {
    "sync": Mode(Application.sync, ("warehouse", "dump", "lexicon"), _LOAD_SETTINGS),
    "load": Mode(
        Application.load, ("warehouse", "deliveries", "lexicon"), _LOAD_SETTINGS
    ),
    "lookup": Mode(Application.lookup, ("warehouse", "review_ids"), _TABLE_SETTINGS),
    "export": Mode(Application.export, ("warehouse", "export_to"), _TABLE_SETTINGS),
    "recount": Mode(Application.recount, ("warehouse", "lexicon"), _TABLE_SETTINGS),
    "compact": Mode(Application.compact, ("warehouse",), (*_TABLE_SETTINGS, "buckets")),
    "statistics": Mode(Application.statistics, ("warehouse",), _TABLE_SETTINGS),
    "train": Mode(
        Application.train,
        ("warehouse", "lexicon"),
        (*_RUN_SETTINGS, *_LEARNER_SETTINGS),
    ),
    "tune": Mode(Application.tune, ("warehouse", "lexicon"), _RUN_SETTINGS),
    "import-model": Mode(
        Application.import_model, ("model_store", "weights", "lexicon")
    ),
    "infer": Mode(
        Application.infer, ("model_store",), ("texts", "sentences", "labels")
    ),
    "stream": Mode(
        Application.stream,
        ("stream", "inbox", "warehouse"),
        (*_LOAD_SETTINGS, "lexicon", "stop_words", "model_store", "every"),
    ),
}


def run(spark: SparkSession, settings: Settings) -> DataFrame:
    """Run the mode specified in ``settings`` and return its result."""
    if settings.mode not in MODES:
        raise SettingsError(
            f"unknown mode {settings.mode!r}; choose from {', '.join(MODES)}"
        )
    return MODES[settings.mode].run(Application(spark, settings))
