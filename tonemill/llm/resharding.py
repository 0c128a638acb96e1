"""Reshard a stored corpus with minimal data movement.

A sharded table is a list of Parquet files, each assigned to one shard. Resharding plans transfers
from shard sizes alone, splits the old shards into the corresponding row blocks, and rewrites only
the files with an outgoing block. Text is never shuffled, and existing files are left intact.
"""

import json
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Hashable, Sequence
from itertools import accumulate
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tonemill.llm.transfers import Transfer, plan_transfers
from tonemill.operators.ordering import OrderedGroups
from tonemill.operators.sizing import collect_bounded, create_local_dataframe
from tonemill.operators.staging import staging
from tonemill.sources.folders import HadoopFileSystem

ROW_OVERHEAD_BYTES = 16
# Caps the file and shard counts, which bounds every list collected or broadcast in this module.
MAX_FILES = 1_000_000


def document_size(text: Column | str = "text") -> Column:
    """Return a document's size in bytes, including row overhead. Null text counts as empty."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_OVERHEAD_BYTES


class ShardFile(NamedTuple):
    """One file of a sharded table."""

    shard: int
    uri: str
    rows: int


class ShardedTable:
    """Documents stored in numbered shards. Rows within a shard follow the order of ``files``.

    Rows are identified by file and row index, so null or duplicate ids and texts need no special
    handling, and all columns pass through unchanged. An empty table has no files.
    """

    def __init__(
        self, spark: SparkSession, schema: StructType, files: Sequence[ShardFile]
    ):
        self._spark = spark
        self._schema = schema
        self.files = list(files)

    @classmethod
    def of_parquet(cls, spark: SparkSession, path: str) -> "ShardedTable":
        """Create a table with one shard per non-empty file under ``path``, numbered in URI order.

        The schema comes from the files. Partition columns are not inferred from directory names.
        """
        df = spark.read.option("recursiveFileLookup", True).parquet(path)
        files = [ShardFile(shard, *file) for shard, file in enumerate(_count_rows(df))]
        return cls(spark, df.schema, files)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "ShardedTable":
        """Load a table from the manifest written by ``reshard``."""
        manifest = json.loads(
            HadoopFileSystem(spark).read_text(f"{folder}/manifest.json")
        )
        files = [ShardFile(*file) for file in manifest["files"]]
        return cls(spark, StructType.fromJson(manifest["schema"]), files)

    def read(self) -> DataFrame:
        """Return each row as a ``document`` struct with its ``shard`` and zero-based ``slot``."""
        shard_row_counts, offsets = Counter(), []
        for file in self.files:
            offsets.append((file.uri, file.shard, shard_row_counts[file.shard]))
            shard_row_counts[file.shard] += file.rows
        offsets_df = self._listed(offsets, "uri string, shard int, first_slot long")
        slot = (F.col("first_slot") + F.col("row")).alias("slot")
        return (
            self._scan(self.files)
            .join(offsets_df, "uri")
            .select("shard", slot, "document")
        )

    def reshard(
        self,
        capacities: int | Sequence[int],
        folder: str,
        zone_of: Callable[[int], Hashable] = lambda shard: 0,
    ) -> "ShardedTable":
        """Redistribute rows, given per-shard capacities in bytes or a number of equal shards.

        Rows are never split: each is assigned by its middle byte, so a shard deviates from its
        planned size by at most half a document per block boundary. New files are written to
        ``folder``, followed by the manifest, which references unchanged files at their original
        locations. See ``plan_transfers`` for ``zone_of``.
        """
        file_ids = [(file.uri, file_id) for file_id, file in enumerate(self.files)]
        df = self._scan(self.files).join(
            self._listed(file_ids, "uri string, file int"), "uri"
        )
        with staging(self._spark, "resharding") as stage:
            rows_df = stage(
                df.select("file", "row", document_size("document.text").alias("size"))
            )
            file_sizes = dict(rows_df.groupBy("file").agg(F.sum("size")).collect())
            sizes = [0] * (1 + max((file.shard for file in self.files), default=-1))
            for file_id, file in enumerate(self.files):
                sizes[file.shard] += file_sizes[file_id]
            transfers = plan_transfers(
                sizes, _expand_capacities(capacities, sum(sizes)), zone_of
            )
            blocks = self._cut_blocks(rows_df, file_sizes, transfers)
        affected = {
            file_id
            for file_id, target, *_ in blocks
            if target != self.files[file_id].shard
        }
        unchanged = [
            file for file_id, file in enumerate(self.files) if file_id not in affected
        ]
        blocks_to_rewrite = [block for block in blocks if block[0] in affected]
        files = unchanged + self._rewrite(blocks_to_rewrite, f"{folder}/files")
        manifest = {
            "schema": self._schema.jsonValue(),
            "files": files,
            "transfers": transfers,
        }
        HadoopFileSystem(self._spark).write_text(
            f"{folder}/manifest.json", json.dumps(manifest)
        )
        return ShardedTable.open(self._spark, folder)

    def _cut_blocks(
        self,
        rows_df: DataFrame,
        file_sizes: dict[int, int],
        transfers: Sequence[Transfer],
    ) -> list[tuple[int, int, int, int]]:
        """Split files into (file, target shard, first row, last row) blocks.

        Data that stays in its shard is taken from the start of that shard.
        """
        by_source = defaultdict(list)
        for transfer in sorted(transfers, key=lambda t: t.source != t.target):
            by_source[transfer.source].append(transfer)
        splits = {
            shard: [0, *accumulate(t.size for t in group)]
            for shard, group in by_source.items()
        }
        shard_offsets, spans = Counter(), []
        for file_id, file in enumerate(self.files):
            start = shard_offsets[file.shard]
            bounds = splits[file.shard]
            shard_offsets[file.shard] = end = start + file_sizes[file_id]
            for block in range(
                bisect_right(bounds, start) - 1, bisect_left(bounds, end)
            ):
                target = by_source[file.shard][block].target
                spans.append(
                    (file_id, target, bounds[block] - start, bounds[block + 1] - start)
                )
        offsets_df = OrderedGroups(rows_df, ["file"], [F.col("row")]).with_sums(
            bytes=F.col("size")
        )
        midpoint = F.col("bytes_before") + F.shiftright("size", 1)
        spans_df = self._listed(spans, "file int, target int, low long, high long")
        assigned_df = offsets_df.join(spans_df, "file").filter(
            midpoint.between(F.col("low"), F.col("high") - 1)
        )
        return (
            assigned_df.groupBy("file", "target")
            .agg(F.min("row"), F.max("row"))
            .collect()
        )

    def _rewrite(
        self, blocks: Sequence[tuple[int, int, int, int]], folder: str
    ) -> list[ShardFile]:
        """Write the blocks partitioned by target shard and return the new files."""
        if not blocks:
            return []
        shard_column = "shard"
        while shard_column in map(str.lower, self._schema.names):
            shard_column += "_"
        uri_blocks = [(self.files[file_id].uri, *rest) for file_id, *rest in blocks]
        blocks_df = self._listed(
            uri_blocks, "uri string, target int, first long, last long"
        )
        df = self._scan(
            [self.files[file_id] for file_id in {block[0] for block in blocks}]
        )
        assigned_df = df.join(blocks_df, "uri").filter(
            F.col("row").between(F.col("first"), F.col("last"))
        )
        documents_df = assigned_df.select(
            "document.*", F.col("target").alias(shard_column)
        )
        documents_df.write.partitionBy(shard_column).parquet(folder)
        row_counts = _count_rows(self._spark.read.schema(self._schema).parquet(folder))
        shard_pattern = re.compile(r"=(\d+)/[^/]+$")
        return [
            ShardFile(int(shard_pattern.search(uri)[1]), uri, rows)
            for uri, rows in row_counts
        ]

    def _scan(self, files: Sequence[ShardFile]) -> DataFrame:
        """Read the files as ``uri``, ``row`` (index within the file) and a ``document`` struct."""
        paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file.uri)) for file in files
        ]
        df = self._spark.read.schema(self._schema).parquet(*paths)
        metadata = df.metadataColumn("_metadata")
        uri = metadata["file_path"].alias("uri")
        row = metadata["row_index"].alias("row")
        return df.select(uri, row, F.struct("*").alias("document"))

    def _listed(self, rows: Sequence[tuple], schema: str) -> DataFrame:
        return F.broadcast(create_local_dataframe(self._spark, rows, schema))


def _expand_capacities(
    capacities: int | Sequence[int], total_bytes: int
) -> Sequence[int]:
    count = capacities if isinstance(capacities, int) else len(capacities)
    if not 0 < count <= MAX_FILES:
        raise ValueError(f"the number of shards must be from 1 to {MAX_FILES:,}")
    if isinstance(capacities, int):
        return [
            total_bytes // count + (shard < total_bytes % count)
            for shard in range(count)
        ]
    return capacities


def _count_rows(df: DataFrame) -> list[tuple[str, int]]:
    uris_df = df.select(df.metadataColumn("_metadata")["file_path"].alias("uri"))
    counts = collect_bounded(
        uris_df.groupBy("uri").count(), MAX_FILES, "the list of files"
    )
    return sorted(zip(counts["uri"].to_pylist(), counts["count"].to_pylist()))
