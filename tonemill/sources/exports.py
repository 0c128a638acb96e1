"""Datasets for downstream consumers: side outputs, reviews by class, and rejected rows."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tonemill.functions.labels import class_name
from tonemill.schema import CLASSES
from tonemill.sources.folders import HadoopFileSystem, new_work_folder
from tonemill.sources.revisions import RevisionStore

logger = logging.getLogger(__name__)


def write_side_output(df: DataFrame, name: str) -> str:
    """Write a job's side output to a new work folder, then log and return its path."""
    folder = new_work_folder(df.sparkSession, name)
    df.write.parquet(folder)
    logger.info("wrote %s to %s", name, folder)
    return folder


class ClassExport:
    """A Parquet export of reviews partitioned by class. Each export replaces the previous one."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self._revisions = RevisionStore(spark, root)

    def write(self, reviews: DataFrame) -> None:
        """Export reviews in one pass without a shuffle. Every partition keeps all input columns."""
        with self._revisions.new(schema=reviews.schema.jsonValue()) as metadata:
            with_class = reviews.withColumn("class", class_name(F.col("label")))
            folder = self._revisions.folder(metadata["revision"])
            with_class.write.mode("append").partitionBy("class").parquet(folder)

    def folders(self) -> dict[str, str]:
        """Return the partition path of each non-empty class in the current export."""
        path = self._revisions.folder(self._current()["revision"])
        entries = HadoopFileSystem(self._spark).names(path)
        return {
            name: f"{path}/class={name}"
            for name in CLASSES
            if f"class={name}" in entries
        }

    def read(self) -> DataFrame:
        """Read the partitions of the current export and union them by column name."""
        schema = StructType.fromJson(self._current()["schema"])
        dfs = [
            self._spark.read.schema(schema).parquet(path)
            for path in self.folders().values()
        ]
        return reduce(
            DataFrame.unionByName, dfs or [self._spark.createDataFrame([], schema)]
        )

    def _current(self) -> dict:
        metadata = self._revisions.latest()
        if not metadata:
            raise FileNotFoundError(f"nothing has been exported to {self._root}")
        return metadata


class Quarantine:
    """A store for rejected rows. Reprocessing a load does not write duplicates."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self._revisions = RevisionStore(spark, root)

    def add(self, rejected: DataFrame, source: str) -> None:
        """Quarantine rows. ``source`` names the column that identifies each row's load or file.

        Loads are deduplicated by that identifier and a hash of their rejected rows. A redelivered
        file is therefore skipped, while a new file that reuses an existing name is added.
        """
        checksum = F.sum(F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38, 0)"))
        loads = rejected.groupBy(source).agg(
            F.xxhash64(source, checksum).alias("_load")
        )
        if self._revisions.latest():
            existing_loads = self._spark.read.schema("_load bigint").parquet(
                *self._folders()
            )
            loads = loads.join(existing_loads.distinct(), "_load", "left_anti")
        new_loads = loads.withColumnRenamed(source, "_source")
        self._write(
            rejected.join(new_loads, F.col(source).eqNullSafe(F.col("_source"))).drop(
                "_source"
            )
        )

    def add_batch(self, rejected: DataFrame, batch_id: int) -> None:
        """Quarantine a micro-batch's rejected rows, skipping a retry of the last batch added."""
        if self._revisions.latest().get("last_batch") != batch_id:
            self._write(rejected, last_batch=batch_id)

    def read(self) -> DataFrame:
        """Read all quarantined rows."""
        folders = self._folders()
        if not folders:
            raise FileNotFoundError(f"no load has been checked into {self._root}")
        reader = self._spark.read.option("mergeSchema", len(folders) > 1)
        return reader.parquet(*folders).drop("_load")

    def _folders(self) -> list[str]:
        return [
            self._revisions.folder(revision) for revision in self._revisions.committed()
        ]

    def _write(self, rejected: DataFrame, **extra_metadata: object) -> None:
        with self._revisions.new(
            **self._revisions.latest() | extra_metadata
        ) as metadata:
            # Few rows are rejected, so rebalance to avoid writing a small file per scan task.
            compacted = rejected.hint("rebalance")
            compacted.write.mode("append").parquet(
                self._revisions.folder(metadata["revision"])
            )
