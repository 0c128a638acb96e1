"""Test that splits, oversampling and weights have the expected sizes and are deterministic."""

import math

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, physical_plan, rows_of
from tonemill.operators.sampling import (
    ClassOversampler,
    TrainingSet,
    class_sizes,
    with_split,
)
from tonemill.plans import sampling
from tonemill.plans.tables import Tables
from tonemill.schema import REVIEW_KEY


@pytest.fixture(scope="module")
def reviews(spark, small_data):
    return Tables(spark, small_data).read("stored_reviews")


def assert_balanced(df):
    sizes = df.groupby("label").size()
    copies = df.groupby("label")["copies"].sum()
    target = math.floor(0.8 * sizes.max())
    for label, size in sizes.items():
        if size < target:
            assert abs(copies[label] - target) <= 5 * math.sqrt(target)
        else:
            assert (df.loc[df["label"] == label, "copies"] == 1).all()


def test_split_holds_out_20_percent_per_class_and_year(spark, small_data):
    df = sampling.train_test_split(spark, small_data).toPandas()
    for group_key in (df["label"], df["date"].dt.year, lambda _: "all"):
        for _, is_test in df.groupby(group_key)["is_test"]:
            assert abs(is_test.sum() - 0.2 * len(is_test)) <= 2 * math.sqrt(
                len(is_test)
            )


def test_split_by_review_id_keeps_versions_together(reviews):
    splits = (
        with_split(reviews, key=["review_id"]).select("review_id", "is_test").distinct()
    )
    assert splits.count() == reviews.select("review_id").distinct().count()


def test_minority_classes_are_oversampled_to_target(spark, small_data):
    df = sampling.oversample_classes(spark, small_data).toPandas()
    assert_balanced(df)
    assert df["copies"].min() == 0


def test_only_training_split_is_balanced_weighted_and_assigned_folds(spark, small_data):
    df = sampling.balanced_training_set(spark, small_data).toPandas()
    test_df = df[df["is_test"]]
    train_df = df[~df["is_test"]]
    assert (test_df["copies"] == 1).all() and test_df[
        ["fold", "class_weight"]
    ].isna().all(axis=None)
    assert_balanced(train_df)
    tolerance = 2 * math.sqrt(len(df))
    assert list(train_df.groupby("fold").size()) == pytest.approx(
        [len(train_df) / 3] * 3, abs=tolerance
    )
    class_copies = train_df.groupby("label")["copies"].transform("sum")
    expected = train_df["copies"].sum() / (class_copies + 1e-6)
    assert list(train_df["class_weight"]) == pytest.approx(list(expected), rel=1e-12)


def test_sampling_avoids_shuffle_and_is_independent_of_partitioning(reviews):
    df = TrainingSet(reviews).rows
    assert "Exchange" not in physical_plan(df)
    assert_same_rows(TrainingSet(reviews.repartition(7)).rows, df)
    assert rows_of(TrainingSet(reviews, seed=1).rows) != rows_of(df)


def test_training_copies_match_counts_and_exclude_test_rows(reviews):
    dataset = TrainingSet(reviews)
    key = list(REVIEW_KEY)
    copies = dataset.training_copies().groupBy(key).agg(F.count("*").alias("copies"))
    assert_same_rows(
        copies, dataset.rows.where("NOT is_test AND copies > 0").select(*key, "copies")
    )
    assert dataset.test_rows().join(copies, key).isEmpty()


def test_single_row_is_replicated_across_partitions(spark):
    df = spark.range(20_001).withColumn("label", (F.col("id") > 0).cast("double"))
    sampler = ClassOversampler(df, key=["id"])
    assert rows_of(sampler.targets()) == [
        (0.0, 1, 16_000, 16_000.0),
        (1.0, 20_000, 16_000, 1.0),
    ]
    sampled = df.withColumn("copies", sampler.copies())
    repeated = sampler.repeat(sampled).withColumn("task", F.spark_partition_id())
    assert class_sizes(repeated) == class_sizes(sampled, F.col("copies"))
    assert repeated.where(F.col("label") == 0).select("task").distinct().count() > 1


def test_split_after_oversampling_leaks_only_oversampled_classes(
    spark, small_data, reviews
):
    sampled = reviews.withColumns(ClassOversampler(reviews).split_copies()).toPandas()
    report = (
        sampling.oversampling_leakage(spark, small_data).toPandas().set_index("label")
    )
    for label, class_df in sampled.groupby("label"):
        leaked = class_df.loc[class_df["train_copies"] > 0, "test_copies"].sum()
        assert (
            report.at[label, "leaked_share"] == leaked / class_df["test_copies"].sum()
        )
    assert report.at[1.0, "leaked_copies"] == 0
    assert report.at[2.0, "leaked_share"] > 0.9
