"""Stage checkpoints that let an interrupted run resume after its last completed stage."""

import json
import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tonemill.operators.staging import materialize_to_folder
from tonemill.sources.folders import HadoopFileSystem

logger = logging.getLogger(__name__)


class CheckpointStore:
    """Stores stage checkpoints in ``folder`` for a run over the tables in ``data_dir``.

    A stage is complete once its manifest exists; the manifest is written after the table. Each
    attempt writes a separate table, so output from failed attempts is neither read nor deleted.
    The input must not change between attempts. Checkpoints from another ``data_dir`` are rejected.
    """

    def __init__(self, spark: SparkSession, folder: str, data_dir: str):
        self._spark = spark
        self._folder = folder
        self._files = HadoopFileSystem(spark)
        self._input = self._files.qualified(data_dir)

    def result_of(self, stage_name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return a stage's checkpointed result, computing it only if no attempt has completed it."""
        manifest_path = f"{self._folder}/{stage_name}.json"
        if not self._files.exists(manifest_path):
            table_name = f"{stage_name}_{uuid.uuid4().hex}"
            row_count = materialize_to_folder(
                compute(), f"{self._folder}/{table_name}"
            ).count()
            manifest = {"input": self._input, "table": table_name, "rows": row_count}
            self._files.write_text(manifest_path, json.dumps(manifest))
        manifest = json.loads(self._files.read_text(manifest_path))
        if manifest["input"] != self._input:
            raise ValueError(f"{self._folder} holds a run over {manifest['input']}")
        logger.info("%s kept %d documents", stage_name, manifest["rows"])
        return self._spark.read.parquet(f"{self._folder}/{manifest['table']}")
