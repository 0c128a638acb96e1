"""Upserting dumps, incremental loads and recomputed word counts into the keyed review table."""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonemill import schema
from tonemill.functions.labels import StarLabelRule
from tonemill.operators.lexicon import Lexicon
from tonemill.operators.reviews import (
    CONTENT_PRECEDENCE,
    LOAD_PRECEDENCE,
    label_reviews,
    get_rejected_reviews,
    rejection_reason,
    get_valid_reviews,
)
from tonemill.operators.sizing import (
    checkpoint,
    collect_bounded,
    with_materialized_column,
)
from tonemill.operators.staging import staging
from tonemill.schema import REVIEW_KEY, WORD_CLASSES, WORD_COUNTS
from tonemill.sources.exports import Quarantine
from tonemill.sources.folders import new_work_folder
from tonemill.sources.keyed_table import KeyedTable, TableLayout

logger = logging.getLogger(__name__)

REVIEW_TABLE = TableLayout(schema.REVIEW, REVIEW_KEY, descending=["date"])
COUNTED_REVIEW_TABLE = TableLayout(
    schema.COUNTED_REVIEW, REVIEW_KEY, descending=["date"]
)

LEDGER_SCHEMA = (
    "load_id bigint, rows_read bigint, rejected bigint, inserted bigint, replaced bigint, "
    "table_rows bigint"
)
MAX_PENDING_LOADS = 1_000_000


def upsert_with_word_counts(
    table: KeyedTable, reviews: DataFrame, lexicon: Lexicon, **kwargs: object
) -> None:
    """Upsert reviews with their word counts, and record the lexicon's fingerprint."""
    fingerprints = sorted({*table.properties.get("lexicons", []), lexicon.fingerprint})
    table.upsert(
        lexicon.with_word_counts(reviews),
        properties={"lexicons": fingerprints},
        **kwargs,
    )


def read_with_word_counts(table: KeyedTable, lexicon: Lexicon) -> DataFrame:
    """Read the table's reviews with word counts for ``lexicon``, recomputing them if stale."""
    if table.properties.get("lexicons") == [lexicon.fingerprint]:
        return table.read()
    logger.warning(
        "%s was counted with another lexicon; a recount would save work", table.name
    )
    return lexicon.with_word_counts(table.read())


def ingest_dump(
    dump: DataFrame,
    lexicon: Lexicon,
    table: KeyedTable,
    quarantine: Quarantine,
    rule: StarLabelRule = StarLabelRule(),
) -> None:
    """Upsert a parsed dump's valid reviews with word counts, and quarantine the rejected lines."""
    is_rejected = F.col("reason").isNotNull()
    validated_df = dump.withColumn("reason", _line_rejection_reason(rule))
    with staging(dump.sparkSession, "parsed_dump") as stage:
        staged_df = stage(
            validated_df.withColumn("line", F.when(is_rejected, F.col("line")))
        )
        quarantine.add(
            staged_df.filter(is_rejected).select("file_name", "line", "reason"),
            "file_name",
        )
        valid_df = label_reviews(staged_df.filter(~is_rejected), rule)
        upsert_with_word_counts(table, valid_df, lexicon, prefer=CONTENT_PRECEDENCE)


def summarize_dump_outcomes(dump: DataFrame) -> DataFrame:
    """Return each file's line count and share per ``outcome`` (valid or a rejection reason)."""
    outcome = F.coalesce(_line_rejection_reason(), F.lit("valid")).alias("outcome")
    line_counts = dump.groupBy("file_name", outcome).agg(F.count("*").alias("lines"))
    file_total = F.sum("lines").over(Window.partitionBy("file_name"))
    return line_counts.withColumn("share", F.col("lines") / file_total)


def _line_rejection_reason(rule: StarLabelRule = StarLabelRule()) -> Column:
    return F.when(F.col("malformed"), "malformed").otherwise(rejection_reason(rule))


def merge_loads(
    deliveries: DataFrame, table: KeyedTable, quarantine: Quarantine
) -> None:
    """Merge the valid rows of all loads in a single upsert, and quarantine the rejected rows."""
    quarantine.add(get_rejected_reviews(deliveries), "load_id")
    table.upsert(get_valid_reviews(deliveries), prefer=LOAD_PRECEDENCE)


def recount_words(table: KeyedTable, lexicon: Lexicon) -> DataFrame:
    """Recompute the stored word counts with ``lexicon``, upserting only the rows that change.

    Returns the keys of those rows with their counts as ``old_<class>`` and ``new_<class>``.
    """
    old_cols = [f"old_{name}" for name in WORD_CLASSES]
    new_cols = [f"new_{name}" for name in WORD_CLASSES]
    existing_df = table.read().withColumnsRenamed(dict(zip(WORD_COUNTS, old_cols)))
    recounted_df = lexicon.with_word_counts(existing_df)
    counts = F.struct(
        *(F.col(col).alias(name) for col, name in zip(WORD_COUNTS, new_cols))
    )
    df = with_materialized_column(recounted_df, "new", counts).select(
        *existing_df.columns, "new.*"
    )
    changed_df = checkpoint(df.filter(F.array(*old_cols) != F.array(*new_cols)))
    updates_df = changed_df.withColumnsRenamed(dict(zip(new_cols, WORD_COUNTS)))
    table.upsert(
        updates_df, keys_repeat=False, properties={"lexicons": [lexicon.fingerprint]}
    )
    return changed_df.select(*REVIEW_KEY, *old_cols, *new_cols)


def read_load_ledger(table: KeyedTable) -> DataFrame:
    """Return the row counts recorded for each committed load."""
    return table.revisions.history(LEDGER_SCHEMA).filter(F.col("load_id").isNotNull())


class PendingLoads:
    """Loads not yet committed to a table, to be applied in ``load_id`` order.

    A load's rows and its ledger entry are committed atomically, so a job restarted at any point
    neither skips a load nor records one twice. A table with word counts requires a ``lexicon``.
    If a ``quarantine`` is given, invalid rows are written to it first.
    """

    def __init__(
        self,
        deliveries: DataFrame,
        table: KeyedTable,
        lexicon: Lexicon | None = None,
        quarantine: Quarantine | None = None,
        rule: StarLabelRule = StarLabelRule(),
    ):
        spark = deliveries.sparkSession
        deliveries = _filter_pending_loads(deliveries, read_load_ledger(table))
        valid_df = get_valid_reviews(deliveries, rule)
        # Partition by load_id, so that applying one load does not scan the others.
        staging_dir = new_work_folder(spark, "pending_loads")
        valid_df.write.partitionBy("load_id").parquet(staging_dir)
        self._valid = spark.read.schema(valid_df.schema).parquet(staging_dir)
        self._table = table
        self._lexicon = lexicon
        ledger_df = _build_ledger_entries(deliveries, self._valid, table.read())
        entries = collect_bounded(
            ledger_df, MAX_PENDING_LOADS, "the list of pending loads"
        )
        self._lines = entries.sort_by("load_id").to_pylist()
        if quarantine is not None and self._lines:
            quarantine.add(get_rejected_reviews(deliveries, rule), "load_id")

    def __len__(self) -> int:
        return len(self._lines)

    def apply(
        self, max_loads: int | None = None, upsert: Callable | None = None
    ) -> None:
        """Upsert the pending loads sequentially, stopping after ``max_loads`` if given.

        Pass a custom ``upsert`` for a table that does not store reviews. It receives a load's
        valid reviews, plus the commit metadata as keyword arguments.
        """
        for entry in self._lines[:max_loads]:
            load_df = self._valid.filter(F.col("load_id") == entry["load_id"])
            (upsert or self._upsert_reviews)(load_df, **entry)
            self._lines.remove(entry)
            logger.info("applied load %s", entry)

    def _upsert_reviews(self, df: DataFrame, **metadata: object) -> None:
        if self._lexicon is None:
            self._table.upsert(df, prefer=CONTENT_PRECEDENCE, **metadata)
        else:
            upsert_with_word_counts(
                self._table, df, self._lexicon, prefer=CONTENT_PRECEDENCE, **metadata
            )


def _filter_pending_loads(deliveries: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Return the loads after the last committed one.

    Raises ``ValueError`` for a late-arriving earlier load, as it could overwrite corrections.
    """
    last_load_id = ledger_df.agg(F.max("load_id")).first()[0]
    if last_load_id is None:
        return deliveries
    is_pending = F.col("load_id") > last_load_id
    earlier_loads = deliveries.filter(~is_pending).select("load_id").distinct()
    if late_load := earlier_loads.join(ledger_df, "load_id", "left_anti").first():
        raise ValueError(
            f"load {late_load.load_id} turned up after load {last_load_id} was applied"
        )
    return deliveries.filter(is_pending)


def _build_ledger_entries(
    deliveries: DataFrame, valid_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Build the ledger entries for all pending loads in one pass over the table's keys.

    A key that is not yet in the table counts as inserted by the first load that contains it. In
    all other cases it counts as replaced.
    """
    key_cols = list(REVIEW_KEY)
    incoming_keys = valid_df.groupBy("load_id", *key_cols).agg(
        F.count("*").alias("valid")
    )
    first_loads = incoming_keys.groupBy(key_cols).agg(F.min("load_id").alias("load_id"))
    new_keys = first_loads.join(existing_df, key_cols, "left_anti")
    totals = deliveries.groupBy("load_id").agg(F.count("*").alias("rows_read"))
    accepted = incoming_keys.groupBy("load_id").agg(
        F.sum("valid").alias("valid"), F.count("*").alias("keys")
    )
    inserted = new_keys.groupBy("load_id").agg(F.count("*").alias("inserted"))
    stats = (
        totals.join(accepted, "load_id", "left")
        .join(inserted, "load_id", "left")
        .fillna(0)
    )
    existing_count = existing_df.agg(F.count("*")).scalar()
    return stats.select(
        "load_id",
        "rows_read",
        (F.col("rows_read") - F.col("valid")).alias("rejected"),
        "inserted",
        (F.col("keys") - F.col("inserted")).alias("replaced"),
        (existing_count + F.sum("inserted").over(Window.orderBy("load_id"))).alias(
            "table_rows"
        ),
    )
