"""Tests for staging tables and for joins and deduplication on skewed keys."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.support import physical_plan, rows_of
from tonemill.operators import staging
from tonemill.operators.ordering import deduplicate_within_batches
from tonemill.sources.folders import HadoopFileSystem


def test_staged_tables_are_deleted_on_exit_and_stored_tables_persist(spark):
    with staging.staging(spark, "test") as stage:
        staged_df = stage(spark.range(3))
        (staged_file, *_), stored_df = staged_df.inputFiles(), staging.stored(
            staged_df, "test"
        )
    assert not HadoopFileSystem(spark).exists(staged_file)
    assert rows_of(stored_df) == [(0,), (1,), (2,)]


def test_broadcast_threshold_uses_bytes_not_row_count(frame):
    assert staging.fits_in_memory(
        frame("text string", [["short"], [None]]), max_bytes=200
    )
    assert not staging.fits_in_memory(
        frame("text string", [["long" * 50]]), max_bytes=200
    )
    assert not staging.fits_in_memory(
        frame("numbers array<int>", [[[1] * 50]]), max_bytes=200
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("frequency", [None, "uses"])
def test_salted_join_matches_regular_join(spark, monkeypatch, how, frequency):
    monkeypatch.setattr(staging, "HOT_KEY_LIMIT", 10)
    df = spark.range(300).select(
        "id", F.greatest(F.col("id") - 250, F.lit(0)).alias("key")
    )
    lookup_df = df.filter("key < 40").groupBy("key").agg(F.count("*").alias("uses"))
    joined_df = staging.join_skewed(df, lookup_df, ["key"], how, frequency, max_bytes=0)
    assert "_part" in physical_plan(joined_df)
    assert rows_of(joined_df) == rows_of(df.join(lookup_df, "key", how))


def test_batch_deduplication_keeps_max_row_per_key_without_shuffle(frame):
    values = [(1, None), (1, "😀"), (1, "￮"), (None, "a"), (None, "b"), (2, None)]
    df = deduplicate_within_batches(
        frame("key int, text string", values).coalesce(1), ["key"], ["text"]
    )
    assert "Exchange" not in physical_plan(df)
    assert rows_of(df) == [(None, "b"), (1, "😀"), (2, None)]


def test_rolling_table_is_deleted_after_next_write(spark):
    with staging.rolling(spark, "test") as stage:
        first_df = stage(spark.range(3))
        first_file = first_df.inputFiles()[0]
        second_df = stage(first_df.filter("id > 0"))
        second_file = second_df.inputFiles()[0]
        assert not HadoopFileSystem(spark).exists(first_file)
        assert rows_of(second_df) == [(1,), (2,)]
    assert not HadoopFileSystem(spark).exists(second_file)


@pytest.mark.parametrize("words", [1, staging.KEY_FILTER_WORDS])
def test_split_by_keys_preserves_rows_and_has_no_false_negatives(
    spark, monkeypatch, words
):
    monkeypatch.setattr(staging, "KEY_FILTER_WORDS", words)
    df = spark.range(-200, 200)
    keys_df = spark.range(-10, 10)
    candidates, unmatched = map(rows_of, staging.split_by_keys(df, keys_df, "id"))
    assert sorted(candidates + unmatched) == rows_of(df)
    assert set(rows_of(keys_df)) <= set(candidates) and len(candidates) < len(unmatched)


def test_relayed_routes_rows_by_step_and_deletes_consumed_files(frame):
    names_by_step, consumed_files = [], []

    def process_step(step, df):
        assert not any(file.exists() for file in consumed_files)
        names_by_step.append([name for (name,) in rows_of(df)])
        consumed_files.extend(Path(urlparse(file).path) for file in df.inputFiles())
        return df.withColumn("_step", F.lit(min(step + 3, 4)))

    input_df = frame("name string, _step int", [("a", 0), ("b", 2), ("c", 4)])
    with staging.relayed(input_df, 4, process_step, "test") as result_df:
        assert rows_of(result_df) == [("a",), ("b",), ("c",)]
    assert consumed_files and names_by_step == [["a"], [], ["b"], ["a"]]
