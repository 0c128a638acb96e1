"""Test the side outputs that jobs write in addition to the rows they return."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, rows_of, run_sql
from tonemill.plans import ingestion, ingestion_sql, sampling, scoring, streams
from tonemill.plans.tables import Tables
from tonemill.schema import REVIEW_KEY
from tonemill.sources.keyed_table import Warehouse


def test_balanced_reviews_match_sampled_copy_counts(spark, tiny_data, delivered):
    sampled = sampling.oversample_classes(spark, tiny_data)
    written = delivered("balanced_reviews").groupBy(*REVIEW_KEY, "label").count()
    assert rows_of(written) == rows_of(sampled.filter("copies > 0"))
    sizes = sampled.groupBy("label").agg(F.count("*"), F.sum("copies"))
    assert rows_of(delivered("class_sizes")) == rows_of(sizes)


def test_training_copies_and_test_rows_are_written_separately(
    spark, tiny_data, delivered
):
    df = sampling.balanced_training_set(spark, tiny_data)
    group_columns = [*REVIEW_KEY, "fold", "class_weight"]
    copies = delivered("training_copies").groupBy(*group_columns).count()
    train_df = df.filter("NOT is_test AND copies > 0")
    test_df = df.filter("is_test")
    assert rows_of(copies) == rows_of(train_df, *group_columns, "copies")
    assert rows_of(delivered("test_rows"), *REVIEW_KEY) == rows_of(test_df, *REVIEW_KEY)


@pytest.mark.parametrize(
    "job", [ingestion.upsert_review_loads, streams.stream_ingest_reviews]
)
def test_every_rejected_record_is_quarantined(
    spark, tiny_data, warehouse, monkeypatch, job
):
    monkeypatch.setattr(Warehouse, "in_work_folder", lambda *_: warehouse)
    job(spark, tiny_data)
    expected = run_sql(tiny_data, ingestion_sql.QUARANTINE_REVIEWS)
    assert_same_rows(warehouse.quarantine("reviews").read(), expected)


def test_uncertain_texts_are_queued_with_body(spark, small_data, delivered):
    uncertain = scoring.route_uncertain_texts(spark, small_data).filter("NOT accepted")
    texts = Tables(spark, small_data).read("new_texts").distinct()
    columns = ("text_id", "body", "prediction")
    queued_rows = rows_of(delivered("uncertain_texts"), *columns)
    assert queued_rows == rows_of(uncertain.join(texts, "text_id"), *columns) != []
