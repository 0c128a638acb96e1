"""Test transfer plans against their lower bounds, and file resharding on synthetic text."""

from itertools import zip_longest

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.samples import as_multiset
from tests.support import physical_plan, rows_of
from tonemill.llm.resharding import ShardedTable, document_size
from tonemill.llm.transfers import plan_transfers

SIZES_STRATEGY = st.lists(st.integers(0, 50), min_size=1, max_size=8)


@given(SIZES_STRATEGY, SIZES_STRATEGY)
def test_plan_minimizes_total_and_cross_zone_bytes_moved(sizes, capacities):
    capacities[-1] += max(sum(sizes) - sum(capacities), 0)
    plan = plan_transfers(sizes, capacities, zone_of=lambda shard: shard % 3)
    for shard, (size, capacity) in enumerate(
        zip_longest(sizes, capacities, fillvalue=0)
    ):
        assert (
            sum(transfer.size for transfer in plan if transfer.source == shard) == size
        )
        assert (
            sum(transfer.size for transfer in plan if transfer.target == shard)
            <= capacity
        )
    excess = [
        size - capacity
        for size, capacity in zip_longest(sizes, capacities, fillvalue=0)
    ]
    moved_bytes = sum(
        transfer.size for transfer in plan if transfer.source != transfer.target
    )
    cross_zone_bytes = sum(
        transfer.size for transfer in plan if transfer.source % 3 != transfer.target % 3
    )
    assert moved_bytes == sum(max(amount, 0) for amount in excess)
    assert cross_zone_bytes == sum(max(sum(excess[zone::3]), 0) for zone in range(3))


def test_rejects_insufficient_capacity():
    with pytest.raises(ValueError, match="do not fit"):
        plan_transfers([5, 5], [9])


def shard_sizes(table: ShardedTable) -> list[tuple]:
    """Return each shard's size in bytes, after asserting that its slots are contiguous."""
    shards = table.read().groupBy("shard")
    for _, slots in rows_of(shards.agg(F.collect_list("slot"))):
        assert sorted(slots) == list(range(len(slots)))
    return rows_of(shards.agg(F.sum(document_size("document.text"))))


def test_reshard_rewrites_only_files_that_lose_rows(spark, documents, tmp_path):
    input_df = documents(["same"] * 120)
    input_df.coalesce(1).write.parquet(f"{tmp_path}/input")
    four_shards = ShardedTable.of_parquet(spark, f"{tmp_path}/input").reshard(
        4, f"{tmp_path}/four"
    )
    assert shard_sizes(four_shards) == [(shard, 600) for shard in range(4)]

    five_shards = four_shards.reshard([600, 700, 200, 600, 300], f"{tmp_path}/five")
    assert shard_sizes(five_shards) == list(enumerate([600, 700, 200, 600, 300]))
    assert [
        file.shard for file in four_shards.files if file not in five_shards.files
    ] == [2]

    two_shards = ShardedTable.open(spark, f"{tmp_path}/five").reshard(
        2, f"{tmp_path}/two"
    )
    assert shard_sizes(two_shards) == [(0, 1_200), (1, 1_200)]
    assert rows_of(two_shards.read().select("document.*")) == rows_of(input_df)
    assert "Exchange hash" not in physical_plan(two_shards.read())
    assert four_shards.read().count() == 120


def test_reshard_preserves_all_columns_of_edge_case_rows(spark, awkward, tmp_path):
    awkward.write.parquet(f"{tmp_path}/odd name%20")
    table = ShardedTable.of_parquet(spark, f"{tmp_path}/odd name%20").reshard(
        3, f"{tmp_path}/n w"
    )
    assert {shard for shard, _ in shard_sizes(table)} <= {0, 1, 2}
    assert table.read().schema["document"].dataType.names == awkward.columns
    assert as_multiset(table.read().select("document.*")) == as_multiset(awkward)
