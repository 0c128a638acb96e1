"""Jobs that ingest reviews, texts and word lists, and export reviews."""

from pyspark.sql import DataFrame, SparkSession

from tonemill.operators import loading
from tonemill.operators.lexicon import Lexicon, classify_entries
from tonemill.operators.reviews import (
    label_reviews,
    label_texts,
    get_rejected_reviews,
    resolve_requested_versions,
)
from tonemill.operators.sizing import checkpoint, with_row_id
from tonemill.plans.tables import Tables
from tonemill.schema import REVIEW_COLUMNS, WORD_COUNTS
from tonemill.sources import review_dump, word_list
from tonemill.sources.exports import ClassExport, Quarantine
from tonemill.sources.folders import new_work_folder
from tonemill.sources.keyed_table import KeyedTable, Warehouse, estimate_bucket_count


def scan_review_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived JSON dump files into one row per non-blank line.

    A line that is not exactly one review object is kept, with ``malformed`` set and null
    fields, so that corrupt records can be traced to their source file.
    """
    return review_dump.read_dump(spark, Tables(spark, data_dir).dump_folder()).drop(
        "line"
    )


def scan_lexicon_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived word list TSV file without cleaning it.

    ``entry_no`` records the original order, because the last entry takes precedence when a word
    is duplicated.
    """
    folder = Tables(spark, data_dir).word_list_folder()
    return word_list.number_entries(word_list.read_word_list(spark, folder))


def dump_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load, counting each dump file's valid lines and its rejected lines by reason."""
    lines = Tables(spark, data_dir).texts("review_lines")
    return loading.summarize_dump_outcomes(review_dump.parse_review_lines(lines))


def label_raw_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw reviews to the training schema and derive labels from their star ratings.

    Ratings that fall between classes are dropped. Keys are not validated or deduplicated.
    """
    return label_reviews(Tables(spark, data_dir).read("raw_reviews")).select(
        *REVIEW_COLUMNS
    )


def quarantine_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid raw reviews to a quarantine folder so that they can be fixed upstream.

    Rows are written unchanged, plus a ``reason`` column naming the first failed check.
    """
    quarantine = Quarantine(spark, new_work_folder(spark, "quarantine"))
    quarantine.add(
        get_rejected_reviews(Tables(spark, data_dir).read("raw_reviews")), "load_id"
    )
    return quarantine.read()


def prepare_new_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare model input from the new texts that have a valid label.

    Adds the encoded label, the three sentiment word counts and a ``row_id`` that is unique even
    across duplicate rows.
    """
    tables = Tables(spark, data_dir)
    with_counts = tables.lexicon().with_word_counts(
        label_texts(tables.texts("new_texts"))
    )
    columns = ["text_id", "body", "label", *WORD_COUNTS]
    return with_row_id(with_counts.select(*columns)).select("row_id", *columns)


def ingest_review_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the review table from the dump files and the latest word list.

    Reviews are deduplicated by key and stored with a label and word counts; invalid lines are
    quarantined. Returns the resulting table contents.
    """
    tables = Tables(spark, data_dir)
    lexicon = Lexicon(
        classify_entries(word_list.read_word_list(spark, tables.word_list_folder()))
    )
    warehouse = _create_warehouse(tables, "review_lines")
    table = warehouse.create_if_absent("reviews", loading.COUNTED_REVIEW_TABLE)
    dump = review_dump.read_dump(spark, tables.dump_folder())
    loading.ingest_dump(dump, lexicon, table, warehouse.quarantine("reviews"))
    return table.read()


def upsert_review_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Atomically upsert all raw review loads into the stored reviews.

    An incoming row replaces the stored row with the same key, and later loads take precedence.
    Returns the resulting table contents.
    """
    return _build_merged_table(Tables(spark, data_dir)).read()


def lookup_review_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the versions of each incoming review id in the merged table, ranked latest first.

    An id that is missing from the table because its rows were rejected gets version 0.
    """
    tables = Tables(spark, data_dir)
    review_ids = tables.read("raw_reviews").select("review_id")
    return resolve_requested_versions(
        checkpoint(_build_merged_table(tables).look_up(review_ids)), review_ids
    )


def resume_review_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply loads incrementally, tracking progress in a ledger so an interrupted job can resume.

    Simulates a restart by stopping before the last load and reopening the table. Returns the
    ledger, with counts of rows read, rejected, inserted and replaced per load.
    """
    tables = Tables(spark, data_dir)
    raw_reviews = tables.read("raw_reviews")
    warehouse = _create_warehouse(tables, "stored_reviews")
    first_run = loading.PendingLoads(
        raw_reviews, _create_stored_reviews_table(tables, warehouse)
    )
    first_run.apply(max_loads=max(len(first_run) - 1, 0))
    reopened_table = warehouse.open("reviews")
    loading.PendingLoads(raw_reviews, reopened_table).apply()
    return loading.read_load_ledger(reopened_table)


def recount_with_new_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute word counts with the new lexicon without a full table rewrite.

    Returns the old and new counts for the updated reviews only.
    """
    tables = Tables(spark, data_dir)
    warehouse = _create_warehouse(tables, "stored_reviews")
    table = warehouse.create_if_absent("reviews", loading.COUNTED_REVIEW_TABLE)
    reviews = tables.texts("stored_reviews")
    loading.upsert_with_word_counts(table, reviews, tables.lexicon(), keys_repeat=False)
    new_lexicon = Lexicon(
        classify_entries(word_list.parse_word_list(tables.read("lexicon_lines")))
    )
    return loading.recount_words(table, new_lexicon)


def export_reviews_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export reviews to one Parquet folder per class so that consumers can read a single class.

    Returns the full export read back from disk, which must equal the input.
    """
    export = ClassExport(spark, new_work_folder(spark, "reviews_by_class"))
    export.write(Tables(spark, data_dir).read("stored_reviews"))
    return export.read()


def _create_warehouse(tables: Tables, source: str) -> Warehouse:
    return Warehouse.in_work_folder(
        tables.spark, "reviews", estimate_bucket_count(tables.read(source))
    )


def _build_merged_table(tables: Tables) -> KeyedTable:
    warehouse = _create_warehouse(tables, "stored_reviews")
    table = _create_stored_reviews_table(tables, warehouse)
    loading.merge_loads(
        tables.read("raw_reviews"), table, warehouse.quarantine("reviews")
    )
    return table


def _create_stored_reviews_table(tables: Tables, warehouse: Warehouse) -> KeyedTable:
    table = warehouse.create_if_absent("reviews", loading.REVIEW_TABLE)
    if not table.live_revisions():
        table.upsert(tables.read("stored_reviews"), keys_repeat=False)
    return table
