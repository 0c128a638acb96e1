"""Test that sliced window functions match native windows and split skewed groups."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, physical_plan
from tonemill.operators.ordering import OrderedGroups, take_ordered, top_n_per_group
from tonemill.operators.sizing import (
    broadcast_if_small,
    collect_bounded,
    join_by_frequency,
    repartition_small_scan,
)

ORDER = ["major", "minor"]


@pytest.fixture(scope="module")
def skewed(spark):
    """Build a hot group (1/3 of rows), a group tied on ``major`` (about 1/10) and a long tail."""
    row_id = F.col("id")
    group = F.when(row_id % 3 == 0, "hot").when(row_id % 7 == 0, "tied")
    return spark.range(6_000).select(
        group.otherwise((row_id % 900).cast("string")).alias("group"),
        F.when(row_id % 7 == 0, 0).otherwise(F.hash(row_id) % 50).alias("major"),
        F.md5(row_id.cast("string")).alias("minor"),
        (row_id % 5).alias("value"),
    )


@pytest.mark.parametrize("group", [["group"], []])
@pytest.mark.parametrize("rows_per_slice", [1, 40, 1_000_000])
def test_with_sums_matches_native_window(skewed, group, rows_per_slice):
    window = Window.partitionBy(*group).orderBy(*ORDER)
    expected = skewed.withColumns(
        {
            "v_before": F.sum("value").over(window) - F.col("value"),
            "v_total": F.sum("value").over(Window.partitionBy(*group)),
        }
    )
    groups = OrderedGroups(
        skewed, group, list(map(F.col, ORDER)), rows_per_slice=rows_per_slice
    )
    assert_same_rows(groups.with_sums(v=F.col("value")), expected)


@pytest.mark.parametrize("rows_per_slice", [1, 40, 1_000_000])
def test_with_previous_matches_lag(skewed, rows_per_slice):
    expected = skewed.select(
        "minor", F.lag("minor").over(Window.partitionBy("group").orderBy(*ORDER))
    )
    groups = OrderedGroups(
        skewed, ["group"], list(map(F.col, ORDER)), rows_per_slice=rows_per_slice
    )
    actual = groups.with_previous("minor").select("minor", "previous.minor")
    assert_same_rows(actual.toDF("row", "previous"), expected.toDF("row", "previous"))


def test_skewed_group_is_split_into_small_slices(skewed):
    groups = OrderedGroups(
        skewed, ["group"], list(map(F.col, ORDER)), rows_per_slice=40
    )
    max_size = (
        groups._sliced.groupBy("_group", "_slice")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_size < 400
    assert "from_json" not in physical_plan(groups._sliced)


@pytest.mark.parametrize("count", [1, 70, 500, 5_999, 10_000])
def test_take_ordered_matches_sort_and_limit(skewed, count):
    order = [F.col("group"), -F.col("major"), F.col("minor")]
    assert_same_rows(
        take_ordered(skewed, order, count), skewed.orderBy(*order).limit(count)
    )


def test_top_n_per_group_limits_before_shuffle(skewed):
    plan = physical_plan(top_n_per_group(skewed, ["group"], ORDER, 5))
    assert "Partial" in plan[plan.index("Exchange") :]


def test_join_by_frequency_matches_inner_join_above_broadcast_limit(skewed):
    lookup = skewed.filter(F.col("group") != "tied").groupBy("group").count()
    joined = join_by_frequency(
        skewed, lookup, "group", "count", lookup.count(), max_rows=10
    )
    assert_same_rows(joined, skewed.join(lookup, "group"))


def test_large_dataframe_is_neither_broadcast_nor_collected(skewed):
    assert broadcast_if_small(skewed, max_rows=10) is skewed
    with pytest.raises(ValueError, match="the rows has more than 10"):
        collect_bounded(skewed, 10, "the rows")


def test_repartition_small_scan_skips_input_with_enough_partitions(spark):
    partitioned_df = spark.range(0, 100, 1, 64)
    assert repartition_small_scan(partitioned_df) is partitioned_df
    assert repartition_small_scan(spark.range(0, 100, 1, 1)).rdd.getNumPartitions() > 1
