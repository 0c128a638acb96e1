"""Tests for streaming updates, late data and mid-batch failures. All data is synthetic."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import day, rows_of
from tonemill import schema
from tonemill.functions.text import Analyzer
from tonemill.sources.keyed_table import KeyedTable
from tonemill.streaming import reviews, texts
from tonemill.streaming.job import SHUFFLE_PARTITIONS, read_file_stream


def delivery(review_id, stars, text, load_id):
    return review_id, None, "shop", stars, text, "2024-01-01 00:00:00", load_id


@pytest.fixture
def feed(spark, frame, warehouse):
    """Provide a helper that writes rows to one input file, runs a new job and collects its result."""
    input_dir = warehouse.folder("inbox")

    def run(build_job, file_schema, rows, *resources):
        if rows:
            frame(file_schema, rows).coalesce(1).write.mode("append").parquet(input_dir)
        job = build_job(
            read_file_stream(spark, input_dir, file_schema), warehouse, *resources
        )
        job.catch_up()
        return rows_of(job.result())

    return run


def test_update_retracts_previous_row_from_totals(feed):
    def run_batch(*rows):
        return feed(reviews.business_totals, schema.DELIVERED_REVIEW, rows)

    assert run_batch(delivery("a", 5, "", 2), delivery("b", 4.9, "", 2)) == [
        ("shop", 2, 0, 2, 0, 4.5)
    ]
    corrected = [("shop", 2, 1, 1, 0, 2.5)]
    assert run_batch(delivery("a", 1, "", 3), delivery("b", 4.9, "", 2)) == corrected
    assert run_batch(delivery("a", 3, "an earlier load, arriving late", 1)) == corrected


def test_out_of_order_ingest_keeps_latest_load_and_quarantines_rejects(
    feed, warehouse, lexicon
):
    def run_batch(*rows):
        stored_rows = feed(
            reviews.ingest_reviews, schema.DELIVERED_REVIEW, rows, lexicon
        )
        return [body for _, body, *_ in stored_rows]

    assert run_batch(delivery("a", 5, "newer", 5), delivery("b", 5, None, 1)) == [
        "newer",
        None,
    ]
    late = [
        delivery("a", 5, "late", 4),
        delivery("b", 5, "text", 1),
        delivery("c", None, "", 1),
    ]
    assert run_batch(*late) == ["newer", "text"]
    assert rows_of(warehouse.quarantine("reviews").read(), "review_id") == [("c",)]


def test_batch_updates_state_only_for_its_keys(spark, frame, warehouse, monkeypatch):
    input_dir = warehouse.folder("inbox")

    def write_reviews(indices):
        rows = [delivery(f"r{i}", 5, f"term{i}", 1) for i in indices]
        frame(schema.DELIVERED_REVIEW, rows).coalesce(1).write.mode("append").parquet(
            input_dir
        )

    write_reviews(range(200))
    job = reviews.term_totals(
        read_file_stream(spark, input_dir, schema.DELIVERED_REVIEW),
        warehouse,
        Analyzer(),
    )
    monkeypatch.delattr(KeyedTable, "read")
    job.catch_up()
    write_reviews([200])
    (query,) = job.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        state_operators = query.recentProgress[0].stateOperators
    finally:
        query.stop()
    assert [(op.numRowsTotal, op.numRowsUpdated) for op in state_operators] == [
        (201, 1)
    ] * 2


def test_string_encoded_state_preserves_distinct_keys_and_numeric_order(
    spark, feed, warehouse
):
    def run_batch(*rows):
        batch = [
            (review_id, None, business_id, stars, None, "2024-01-01 00:00:00", load_id)
            for review_id, business_id, stars, load_id in rows
        ]
        return feed(reviews.business_totals, schema.DELIVERED_REVIEW, batch)

    micros = f"{day(0).timestamp():.0f}000000"
    key_a = ("a", f"{micros} é ")
    key_b = (f"a {micros}", "é ")
    run_batch((*key_a, 5, 9), (*key_b, 5, -1))
    assert run_batch((*key_a, 1, 10), (*key_b, 1, -2)) == [
        (key_a[1], 1, 1, 0, 0, 1.0),
        (key_b[1], 1, 0, 1, 0, 5.0),
    ]
    checkpoint = f"{warehouse.folder('business_totals')}/progress/rows"
    operators_df = spark.read.format("state-metadata").load(checkpoint)
    (operator,) = operators_df.where(
        "operatorName = 'applyInPandasWithState'"
    ).collect()
    state_df = spark.read.format("statestore").load(checkpoint, operatorId=operator[0])
    assert len(state_df.select("key.*").columns) == 1


def test_duplicate_messages_share_one_state_entry(spark, feed, warehouse, lexicon):
    for _ in range(2):
        feed(
            texts.word_count_windows,
            schema.NEW_TEXT,
            [(1, "good", None, day(0))] * 50,
            lexicon,
        )
    checkpoint = f"{warehouse.folder('word_count_windows')}/progress/rows"
    operators_df = (
        spark.read.format("state-metadata")
        .load(checkpoint)
        .where("operatorName = 'dedupe'")
    )
    (operator,) = operators_df.collect()
    assert (
        spark.read.format("statestore").load(checkpoint, operatorId=operator[0]).count()
        == 1
    )


@pytest.mark.parametrize("commits_first", [False, True])
def test_retried_batch_is_applied_exactly_once(
    spark, feed, warehouse, monkeypatch, commits_first
):
    def run_batch(*rows):
        return feed(reviews.term_totals, schema.DELIVERED_REVIEW, rows, Analyzer())

    assert run_batch(delivery("a", 5, "old old kept", 1)) == [
        ("kept", 1, 1),
        ("old", 2, 1),
    ]
    original_upsert = KeyedTable.upsert

    def failing_upsert(table, *args, **kwargs):
        if commits_first:
            original_upsert(table, *args, **kwargs)
        raise OSError("machine lost")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="machine lost"
    ):
        patch.setattr(KeyedTable, "upsert", failing_upsert)
        run_batch(delivery("a", 5, "new kept", 2), delivery("b", 5, "kept", 2))
    assert run_batch() == [("kept", 2, 2), ("new", 1, 1)]
    assert spark.table(f"{warehouse.namespace}.term_totals").count() == 2


def test_late_and_duplicate_texts_are_counted_once_per_event_time_window(feed, lexicon):
    def run_batch(*rows):
        return feed(texts.word_count_windows, schema.NEW_TEXT, rows, lexicon)

    recent = (1, "good", None, day(300))
    first = run_batch(recent, recent)
    assert [row[2:] for row in first] == [(1, 0, 1, 0)] * 4
    late = [
        (day(start), day(start + 1), 1, 0, 0, 2) for start in (-0.75, -0.5, -0.25, 0)
    ]
    assert (
        run_batch(recent, (2, "bad bad", None, day(0)), (3, "bad", None, None))
        == late + first
    )


def test_running_stream_reads_new_files_and_preserves_session_config(
    spark, frame, warehouse
):
    input_dir = warehouse.folder("inbox")
    original_partitions = spark.conf.get(SHUFFLE_PARTITIONS)
    writer = frame(schema.DELIVERED_REVIEW, [delivery("a", 5, "", 1)]).write.mode(
        "append"
    )
    writer.parquet(input_dir)
    job = reviews.daily_classes(
        read_file_stream(spark, input_dir, schema.DELIVERED_REVIEW), warehouse
    )
    (query,) = job.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert rows_of(job.result(), "positive_reviews") == [(1,)]
        writer.parquet(input_dir)
        query.processAllAvailable()
        assert rows_of(job.result(), "positive_reviews") == [(2,)]
        assert (
            query.lastProgress.stateOperators[0].numShufflePartitions
            == warehouse.buckets
        )
    finally:
        query.stop()
    assert spark.conf.get(SHUFFLE_PARTITIONS) == original_partitions
