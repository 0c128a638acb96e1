"""Streaming jobs for incoming reviews, where a later load may correct any earlier review.

The latest version of each review (by load precedence) and all running totals are kept in Spark's
state store. A micro-batch accesses only the state for its own keys and reads no table, so its
cost does not grow with history.
"""

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tonemill.functions.dates import parse_review_time, utc_day
from tonemill.functions.labels import (
    StarLabelRule,
    class_counts,
    label_from_stars,
    whole_stars,
)
from tonemill.functions.text import Analyzer
from tonemill.operators.lexicon import Lexicon
from tonemill.operators.loading import COUNTED_REVIEW_TABLE, upsert_with_word_counts
from tonemill.operators.ordering import deduplicate_within_batches
from tonemill.operators.reviews import (
    LOAD_PRECEDENCE,
    get_rejected_reviews,
    get_valid_reviews,
)
from tonemill.operators.vocabulary import compute_term_statistics
from tonemill.schema import REVIEW_KEY
from tonemill.sources.keyed_table import Warehouse
from tonemill.streaming.job import StreamJob, upsert_streaming_aggregates

# Gives records with a null load_id the lowest precedence.
_LOAD_ID_SENTINEL = -(2**63)


def ingest_reviews(
    deliveries: DataFrame,
    warehouse: Warehouse,
    lexicon: Lexicon,
    name: str = "reviews",
    rule: StarLabelRule = StarLabelRule(),
) -> StreamJob:
    """Upsert each micro-batch's valid reviews with their word counts, and quarantine invalid ones.

    The highest-precedence record seen for each key is written, so arrival order does not matter.
    The target table is shared with dump imports and batch loads.
    """
    table = warehouse.create_if_absent(name, COUNTED_REVIEW_TABLE)
    valid_df = get_valid_reviews(deliveries, rule)
    latest_record = F.max(F.struct(*LOAD_PRECEDENCE, "label", "stars")).alias("best")
    latest_df = (
        valid_df.groupBy(*REVIEW_KEY).agg(latest_record).select(*REVIEW_KEY, "best.*")
    )
    writers = {
        "rejects": get_rejected_reviews(deliveries, rule).writeStream.foreachBatch(
            warehouse.quarantine(name).add_batch
        ),
        "rows": latest_df.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: upsert_with_word_counts(
                table, batch_df, lexicon, keys_repeat=False
            )
        ),
    }
    return StreamJob(warehouse, name, writers, table.read)


def daily_classes(deliveries: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Maintain row counts per review day and class, including duplicates."""
    labelled_df = deliveries.select(
        utc_day(parse_review_time(F.col("date"))).alias("review_day"),
        label_from_stars(F.col("stars")).alias("label"),
    ).where(F.col("review_day").isNotNull())
    daily_df = labelled_df.groupBy("review_day").agg(
        F.count("*").alias("reviews"),
        *class_counts(),
        F.count_if(F.isnull("label")).alias("unlabelled"),
    )
    return upsert_streaming_aggregates(
        daily_df, warehouse, "daily_classes", "review_day", buckets=1
    )


def business_totals(
    deliveries: DataFrame, warehouse: Warehouse, name: str = "business_totals"
) -> StreamJob:
    """Maintain class counts and mean stars per business over the latest version of each review."""
    sign, rating = F.col("sign"), F.col("rating")
    changelog_df = _build_changelog(deliveries, F.lit("")).withColumn(
        "label", label_from_stars(rating)
    )
    total_stars = F.sum(whole_stars(rating).cast("decimal(20, 0)") * sign)
    totals_df = changelog_df.groupBy("business_id").agg(
        F.sum(sign).alias("reviews"),
        *class_counts(sign),
        (total_stars.cast("double") / F.sum(sign)).alias("mean_stars"),
    )
    return upsert_streaming_aggregates(totals_df, warehouse, name, "business_id")


def term_totals(
    deliveries: DataFrame,
    warehouse: Warehouse,
    analyzer: Analyzer,
    name: str = "term_totals",
) -> StreamJob:
    """Maintain term counts and document frequencies over the latest version of each review.

    A term is removed from the table when its document frequency drops to zero.
    """
    changelog_df = _build_changelog(deliveries, F.coalesce("body", F.lit("")))
    totals_df = compute_term_statistics(changelog_df, analyzer, F.col("sign"))
    return upsert_streaming_aggregates(
        totals_df, warehouse, name, "term", visible="doc_freq > 0"
    )


def _build_changelog(deliveries: DataFrame, body: Column) -> DataFrame:
    """Emit each key's new latest record with ``sign`` 1, and retract the superseded one with -1.

    Rows also contain ``business_id``, ``rating`` and ``body``. Sums weighted by ``sign`` equal
    sums over the latest record per key.

    Spark converts every column to and from pandas once per key, which costs far more than the
    comparison. To reduce this overhead, the key is serialized as one string and the record as
    another, formatted as ``sign load_id rating body``.
    """
    precedence = ["load_id", "rating", "body"]

    def parse_sort_key(record: str) -> tuple[int, float, str]:
        _, load_id, rating, text = record.split(" ", 3)
        return int(load_id), float(rating), text

    def update_latest_record(
        key: tuple, pdf_iter: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        previous = list(state.getOption or ())
        latest = previous
        for pdf in pdf_iter:
            incoming = pdf.to_numpy()[:, 1].tolist()
            latest = [max(latest + incoming, key=parse_sort_key)]
        if latest != previous:
            state.update(tuple(latest))
            changes = latest + [f"-{record}" for record in previous]
            yield (
                pdf
                if changes == incoming
                else pd.DataFrame({"key": key[0], "delivery": changes})
            )

    valid_df = get_valid_reviews(deliveries).withColumns(
        {"date": F.unix_micros("date"), "body": body}
    )
    load_id_col = F.coalesce("load_id", F.lit(_LOAD_ID_SENTINEL))
    serialized_df = deduplicate_within_batches(
        valid_df.select(*REVIEW_KEY, *precedence), REVIEW_KEY, precedence
    ).select(
        F.concat_ws(" ", F.hex("review_id"), "date", "business_id").alias("key"),
        F.concat_ws(" ", F.lit(1), load_id_col, "rating", "body").alias("delivery"),
    )
    changelog_df = serialized_df.groupBy("key").applyInPandasWithState(
        update_latest_record,
        outputStructType="key string, delivery string",
        stateStructType="delivery string",
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    fields = F.split("delivery", " ", 4)
    return changelog_df.select(
        F.split("key", " ", 3)[2].alias("business_id"),
        fields[2].cast("double").alias("rating"),
        fields[3].alias("body"),
        fields[0].cast("int").alias("sign"),
    )
