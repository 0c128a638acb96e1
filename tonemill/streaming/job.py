"""Shared streaming job utilities: file sources, checkpointing and access to results."""

from collections.abc import Callable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tonemill.session import with_settings
from tonemill.sources.keyed_table import TableLayout, Warehouse

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# Spark rejects some chains of stateful operators because a watermark could drop rows between them.
# These streams have no watermark, so the check is safe to disable.
_WATERMARK_CHECK = "spark.sql.streaming.statefulOperator.checkCorrectness.enabled"


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    **options: object,
) -> DataFrame:
    """Read files under ``path`` recursively as a streaming DataFrame."""
    reader = spark.readStream.format(file_format).schema(schema)
    return reader.options(recursiveFileLookup=True, **options).load(path)


@dataclass(frozen=True)
class StreamJob:
    """Stream writers for the warehouse output ``name``, and a callable that reads that output.

    Each writer's checkpoint is stored alongside the output, so a job rebuilt on the same warehouse
    resumes where the previous run stopped.
    """

    warehouse: Warehouse
    name: str
    writers: Mapping[str, DataStreamWriter]
    result: Callable[[], DataFrame]

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        with ExitStack() as stack:
            queries = []
            for writer_name in self.writers:
                queries.append(self._start(writer_name, availableNow=True))
                stack.callback(queries[-1].stop)
            for query in queries:
                query.awaitTermination()

    def start(self, every: str = "1 minute") -> list[StreamingQuery]:
        """Start and return queries that run at the trigger interval ``every`` until stopped."""
        return [
            self._start(writer_name, processingTime=every)
            for writer_name in self.writers
        ]

    def _start(self, writer_name: str, **trigger: object) -> StreamingQuery:
        """Start a query with one state store partition per warehouse bucket.

        A query's shuffle partition count is fixed on its first run and never adapts to the data.
        The query copies the session config at startup, so the original values are then restored.
        """
        settings = {SHUFFLE_PARTITIONS: self.warehouse.buckets, _WATERMARK_CHECK: False}
        with with_settings(self.warehouse.spark, settings):
            checkpoint = f"{self.warehouse.folder(self.name)}/progress/{writer_name}"
            return (
                self.writers[writer_name]
                .trigger(**trigger)
                .start(checkpointLocation=checkpoint)
            )


def upsert_streaming_aggregates(
    aggregates_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    key: str,
    buckets: int | None = None,
    visible: str = "true",
) -> StreamJob:
    """Build a job that upserts a streaming aggregate with one row per ``key`` into a keyed table.

    Each micro-batch upserts its updated totals, so reprocessing is idempotent. There is no
    watermark, so late data is always included.
    """
    schema = ", ".join(f"{column} {dtype}" for column, dtype in aggregates_df.dtypes)
    table = warehouse.create_if_absent(
        name, TableLayout(schema, [key], visible=visible), buckets
    )
    writer = aggregates_df.writeStream.outputMode("update")
    writer = writer.foreachBatch(
        lambda batch_df, _: table.upsert(batch_df, keys_repeat=False)
    )
    return StreamJob(warehouse, name, {"rows": writer}, table.read)
