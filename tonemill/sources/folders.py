"""Directory and small-file utilities for any Hadoop-compatible file system."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared directory for checkpoints and intermediate tables.

    It must be configured on a cluster. Only local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tonemill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique working path under the shared directory."""
    return f"{get_shared_folder(spark)}/tonemill/{purpose}_{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a scratch directory and delete it when the context exits."""
    folder = new_work_folder(spark, purpose)
    fs, path = HadoopFileSystem(spark)._resolve(folder)
    fs.mkdirs(path)
    try:
        yield folder
    finally:
        fs.delete(path, True)


@contextmanager
def scratch_parts(
    spark: SparkSession, purpose: str
) -> Iterator[tuple[str, Callable[[int], None]]]:
    """Yield a scratch directory and a callback to delete one ``_step`` partition of its tables."""
    with scratch_folder(spark, purpose) as folder:

        def delete_step_partitions(step: int) -> None:
            fs, pattern = HadoopFileSystem(spark)._resolve(f"{folder}/*/_step={step:d}")
            for status in fs.globStatus(pattern):
                fs.delete(status.getPath(), True)

        yield folder, delete_step_partitions


class HadoopFileSystem:
    """Thin wrapper around the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark._jsc.hadoopConfiguration()

    def qualified(self, location: str) -> str:
        """Return the fully qualified URI of a location."""
        fs, path = self._resolve(location)
        return fs.makeQualified(path).toString()

    def exists(self, location: str) -> bool:
        fs, path = self._resolve(location)
        return fs.exists(path)

    def any_match(self, pattern: str) -> bool:
        """Return whether any path matches a glob pattern."""
        fs, path = self._resolve(pattern)
        return bool(fs.globStatus(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        fs, path = self._resolve(folder)
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def make_folder(self, folder: str) -> None:
        fs, path = self._resolve(folder)
        fs.mkdirs(path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. Raise ``FileExistsError`` if the target exists."""
        fs, path = self._resolve(target)
        if fs.exists(path):
            raise FileExistsError(target)
        if not fs.rename(self._path(source), path):
            raise OSError(f"could not move {source} to {target}")

    def read_text(self, file: str) -> str:
        fs, path = self._resolve(file)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, file: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_file = f"{file.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        fs, path = self._resolve(temp_file)
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_file, file)

    def _resolve(self, location: str):
        path = self._path(location)
        return path.getFileSystem(self._configuration), path
