"""Backfill a streaming job from a table."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonemill.functions.draws import DEFAULT_SEED
from tonemill.sources.folders import HadoopFileSystem
from tonemill.sources.keyed_table import Warehouse, estimate_bucket_count
from tonemill.streaming.job import StreamJob, read_file_stream

BATCHES = 3


def replay(
    df: DataFrame,
    build_job: Callable[[DataFrame, Warehouse], StreamJob],
    num_batches: int = BATCHES,
) -> DataFrame:
    """Replay ``df`` through a job as a file stream and return the final result.

    Rows are assigned to batches at random to balance batch sizes; no job depends on arrival
    order. The job is stopped after each batch, then rebuilt and resumed from its checkpoint.
    """
    spark = df.sparkSession
    fs = HadoopFileSystem(spark)
    warehouse = Warehouse.in_work_folder(spark, "replay", estimate_bucket_count(df))
    staging_path = warehouse.folder("waiting")
    input_path = warehouse.folder("inbox")
    batched_df = df.withColumn("batch", F.floor(F.rand(DEFAULT_SEED) * num_batches))
    batched_df.write.partitionBy("batch").parquet(staging_path)
    fs.make_folder(input_path)
    stream_df = read_file_stream(spark, input_path, df.schema.toDDL())
    job = None
    for name in fs.names(staging_path):
        if name.startswith("batch="):
            fs.move(f"{staging_path}/{name}", f"{input_path}/{name}")
            job = build_job(stream_df, warehouse)
            job.catch_up()
    return (job or build_job(stream_df, warehouse)).result()
