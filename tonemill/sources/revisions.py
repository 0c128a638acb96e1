"""Versioned, append-only storage for outputs."""

import json
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tonemill.sources.folders import HadoopFileSystem


class RevisionStore:
    """Immutable, numbered revision directories and their commit log under one root.

    A revision becomes visible only through its commit record, which is written last. Readers
    never see a partial revision, and a failed write leaves earlier revisions intact. Commits are
    numbered consecutively, so the latest can be found without a directory listing. Assumes a
    single writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.data_folder = f"{root}/data"
        self._commit_folder = f"{root}/commits"
        self._spark = spark
        self._files = HadoopFileSystem(spark)
        self._known_commits = 0

    def folder(self, revision: int) -> str:
        """Return the data directory of a revision."""
        return f"{self.data_folder}/revision={revision}"

    @contextmanager
    def new(self, **metadata: object) -> Iterator[dict]:
        """Yield the next revision's commit record, and commit it if the block succeeds.

        The record contains ``revision`` and the ``metadata`` fields; the caller may add more.
        """
        revision = self.latest().get("revision", 0) + 1
        commit_path = self._commit_file(self._known_commits + 1)
        while self._files.exists(self.folder(revision)):
            revision += 1
        self._files.make_folder(self.folder(revision))
        record = {**metadata, "revision": revision}
        yield record
        self._files.write_text(commit_path, json.dumps(record))

    def latest(self) -> dict:
        """Return the latest commit record, or an empty dict if there is none."""
        stride = 1
        while stride:
            if self._files.exists(self._commit_file(self._known_commits + stride)):
                self._known_commits += stride
                stride *= 2
            else:
                stride //= 2
        if not self._known_commits:
            return {}
        return json.loads(self._files.read_text(self._commit_file(self._known_commits)))

    def committed(self) -> list[int]:
        """Return the committed revision numbers, oldest first. This scans the whole commit log."""
        return sorted(self.history("revision bigint").toArrow()["revision"].to_pylist())

    def history(self, schema: str) -> DataFrame:
        """Read all commit records with the given ``schema``."""
        paths = [self._commit_folder] if self.latest() else []
        return self._spark.read.schema(schema).json(paths)

    def _commit_file(self, commit_number: int) -> str:
        return f"{self._commit_folder}/{commit_number:012d}.json"
