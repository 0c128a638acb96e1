"""Read the Parquet tables in a data directory with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from tonemill import schema
from tonemill.functions.text import Analyzer
from tonemill.models.model import SentimentModel
from tonemill.models.store import load_weights_table
from tonemill.operators.lexicon import Lexicon, classify_entries
from tonemill.operators.sizing import repartition_small_scan
from tonemill.operators.vocabulary import build_analyzer
from tonemill.sources.folders import new_work_folder
from tonemill.sources.review_dump import write_dump
from tonemill.sources.word_list import write_word_list

TABLE_SCHEMAS = {
    "stored_reviews": schema.REVIEW,
    "raw_reviews": schema.DELIVERED_REVIEW,
    "review_lines": "line_id bigint, file_name string, line string",
    "new_texts": schema.NEW_TEXT,
    "prediction_log": (
        "run_id bigint, review_id string, date timestamp, business_id string, "
        "label double, prediction double, probability array<double>"
    ),
    "lexicon": "line_no bigint, word string, polarity string, std_dev string, scores_raw string",
    "lexicon_lines": "line_no bigint, line string",
    "stop_words": "word string",
    "saved_model": schema.MODEL_WEIGHTS,
}


class Tables:
    """Reader for a directory that stores each table in ``TABLE_SCHEMAS`` as ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._data_dir = data_dir

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self._data_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def texts(self, name: str) -> DataFrame:
        """Read a table for text analysis, repartitioning small inputs to use every core."""
        return repartition_small_scan(self.read(name))

    def dump_folder(self) -> str:
        """Write ``review_lines`` as JSON Lines files to a new work folder and return its path."""
        folder = new_work_folder(self.spark, "review_dump")
        write_dump(self.read("review_lines"), folder)
        return folder

    def word_list_folder(self) -> str:
        """Write ``lexicon_lines`` as a word list file to a new work folder and return its path."""
        folder = new_work_folder(self.spark, "word_list")
        write_word_list(self.read("lexicon_lines"), folder)
        return folder

    def lexicon(self) -> Lexicon:
        """Build the lexicon from the table of word list entries."""
        return Lexicon(classify_entries(self.read("lexicon")))

    def analyzer(self, ngram_size: int = 1) -> Analyzer:
        """Build an analyzer that removes the words in the ``stop_words`` table."""
        return build_analyzer(self.read("stop_words"), ngram_size)

    def saved_model(self) -> SentimentModel:
        """Load the published model, using this directory's lexicon for word counts."""
        return load_weights_table(self.spark, self.path("saved_model"), self.lexicon())
