"""Size-aware helpers for collecting, broadcasting, caching and repartitioning DataFrames."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tonemill.sources.folders import get_shared_folder

# Assumes narrow rows: a key or word plus a few numeric columns.
MAX_BROADCAST_ROWS = 1_000_000
MERGE_GROUPS = 256


def collect_if_small(rows: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``rows`` as an Arrow table, or return ``None`` if the count exceeds ``max_rows``."""
    table = rows.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect data expected to be small, such as a model; raise if it exceeds ``max_rows``."""
    table = collect_if_small(rows, max_rows)
    if table is None:
        raise ValueError(f"{description} has more than {max_rows:,} rows")
    return table


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it needs no Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Count ``rows`` and add a broadcast hint if there are at most ``max_rows``."""
    return F.broadcast(rows) if rows.count() <= max_rows else rows


def join_by_frequency(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    frequency_col: str,
    lookup_count: int,
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Inner-join to a ``lookup`` of any size on a highly skewed key, such as a word.

    ``lookup`` has ``lookup_count`` rows, one per key, with each key's row count in
    ``frequency_col``. If it is too large to broadcast in full, only hot keys are broadcast: those
    with more than ``1 / max_rows`` of all rows, so there are always fewer than ``max_rows`` of
    them. The remaining keys use a shuffle join.
    """
    if lookup_count <= max_rows:
        return rows.join(F.broadcast(lookup), key)
    total_rows = lookup.agg(F.sum(frequency_col)).first()[0]
    hot_lookup = lookup.where(F.col(frequency_col) > total_rows / max_rows)
    rare_key_rows = rows.join(F.broadcast(hot_lookup.select(key)), key, "left_anti")
    return rows.join(F.broadcast(hot_lookup), key).unionByName(
        rare_key_rows.join(lookup, key)
    )


def with_row_id(rows: DataFrame, name: str = "row_id") -> DataFrame:
    """Add a unique ID to every row, including duplicates.

    Generated IDs depend on partitioning, so the result is checkpointed to keep them stable.
    """
    return checkpoint(rows.withColumn(name, F.monotonically_increasing_id()))


def with_materialized_column(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column without it being re-evaluated by downstream steps.

    Spark inlines a regular column's expression into every filter that references it, but cannot
    inline the output of a generator.
    """
    return rows.withColumn(name, F.explode(F.array(value)))


def merge_group() -> Column:
    """Bucket partitions for two-stage aggregation, so no single task merges all partial results."""
    return F.pmod(F.spark_partition_id(), MERGE_GROUPS).alias("merge_group")


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a file scan that would leave most cores idle; return larger scans unchanged."""
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(parallelism)
        if 2 * scan.rdd.getNumPartitions() <= parallelism
        else scan
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` in memory or on disk, and unpersist when the context exits."""
    rows.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield rows
    finally:
        rows.unpersist()
