"""Primary-key catalog tables backed by plain Parquet.

An upsert appends a new partition to a storage table, so its cost scales with the batch size, not
the table size. The view ``<name>`` exposes the latest row per key. Partitions are bucketed by the
first key column and sorted by the full key, so the view avoids shuffling or sorting the bulk of
the table, and rows with the same bucket key are colocated.
"""

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tonemill.operators.ordering import deduplicate_within_batches
from tonemill.operators.staging import broadcast_if_fits
from tonemill.sources.exports import Quarantine
from tonemill.sources.folders import HadoopFileSystem, new_work_folder
from tonemill.sources.revisions import RevisionStore

# Spark's default limit on the number of buckets per table.
MAX_BUCKETS = 100_000
FOLD_EVERY = 16
# If more changed rows than this share a bucket key, reads join on the full primary key instead.
MAX_SIBLINGS = 1_000


def estimate_bucket_count(source_df: DataFrame) -> int:
    """Estimate the bucket count for a table about the size of the input files of ``source_df``."""
    parallelism = source_df.sparkSession.sparkContext.defaultParallelism
    return min(max(source_df.rdd.getNumPartitions(), parallelism), MAX_BUCKETS)


@dataclass(frozen=True)
class TableLayout:
    """Schema and primary key. Key columns are non-null and sort ascending unless in ``descending``.

    Upserting a row that fails the SQL predicate ``visible`` deletes its key.
    """

    schema: str
    key: Sequence[str]
    descending: Sequence[str] = ()
    visible: str = "true"


class KeyedTable:
    """A last-write-wins table with one row per key. Obtain instances from a :class:`Warehouse`."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        layout: TableLayout,
        buckets: int,
    ):
        self.name = name
        self.layout = layout
        self.columns = StructType.fromDDL(layout.schema).names
        self.revisions = RevisionStore(spark, location)
        self._spark = spark
        self._empty = {"live": [], "buckets": buckets, "siblings": 0, "properties": {}}
        self._registered: dict | None = None
        HadoopFileSystem(spark).make_folder(self.revisions.data_folder)
        self._state()

    @property
    def buckets(self) -> int:
        return self._state()["buckets"]

    @property
    def properties(self) -> dict:
        """Table-level properties committed by previous upserts."""
        return self._state()["properties"]

    def live_revisions(self) -> dict[int, int]:
        """Return the upsert count of each live revision, oldest first."""
        return dict(self._state()["live"])

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later upserts."""
        return self._spark.sql(self._visible_sql(self._state()))

    def find(self, *values: object) -> DataFrame:
        """Filter on a small set of values of the first key column, using bucket pruning."""
        return self.read().filter(F.col(self.layout.key[0]).isin(*values))

    def look_up(self, keys: DataFrame) -> DataFrame:
        """Return the rows matching ``keys``, which contains some or all of the key columns."""
        return self.read().join(
            broadcast_if_fits(keys.distinct()), keys.columns, "left_semi"
        )

    def upsert(
        self,
        rows: DataFrame,
        prefer: Sequence[str] = (),
        keys_repeat: bool = True,
        properties: Mapping[str, object] | None = None,
        **metadata: object,
    ) -> None:
        """Atomically upsert ``rows``, fully replacing existing rows with the same key.

        Duplicate keys in ``rows`` resolve to the greatest ``prefer`` values, with the remaining
        columns as tiebreakers. Pass ``keys_repeat=False`` to skip deduplication when keys are
        known to be unique. ``properties`` and ``metadata`` are committed with the rows.
        """
        while self._folding_is_due():
            self.compact(newest=FOLD_EVERY)
        precedence = (
            list(dict.fromkeys([*prefer, *self.columns])) if keys_repeat else []
        )
        if keys_repeat:
            rows = deduplicate_within_batches(
                rows.select(*precedence), self.layout.key, precedence
            )
        state = self._state()
        state = state | {"properties": {**state["properties"], **(properties or {})}}
        self._add_revision(
            self.arranged(rows, state["buckets"], precedence), state, 1, metadata
        )

    def arranged(
        self, rows: DataFrame, buckets: int, precedence: Sequence[str] = ()
    ) -> DataFrame:
        """Bucket the rows and number them within each bucket key, using a single shuffle.

        If ``precedence`` columns are given, deduplicate by keeping the greatest row per key.
        """
        key = self.layout.key
        order = [
            F.desc(name) if name in self.layout.descending else F.asc(name)
            for name in key
        ]
        window = Window.partitionBy(key[0])
        rows = rows.repartition(buckets, key[0])
        if precedence:
            prev_key = F.lag(F.struct(*key)).over(
                window.orderBy(*order, *map(F.desc, precedence))
            )
            rows = rows.withColumn(
                "_wins", ~prev_key.eqNullSafe(F.struct(*key))
            ).filter("_wins")
        row_number = F.row_number().over(window.orderBy(*order))
        return rows.select(*self.columns, row_number.alias("_place"))

    def compact(self, newest: int | None = None, buckets: int | None = None) -> None:
        """Compact all revisions, or only the last ``newest``, into one.

        Passing ``buckets`` sets the bucket count and always selects all revisions.
        """
        state = self._state()
        start = max(len(state["live"]) - newest, 0) if newest and not buckets else 0
        retained = state["live"][:start]
        to_compact = dict(state["live"][start:])
        new_state = state | {"live": retained, "buckets": buckets or state["buckets"]}
        if len(to_compact) > 1 or new_state["buckets"] != state["buckets"]:
            query = (
                self._latest_sql(state, list(to_compact))
                if retained
                else self._visible_sql(state)
            )
            compacted_df = self.arranged(self._spark.sql(query), new_state["buckets"])
            self._add_revision(compacted_df, new_state, sum(to_compact.values()), {})

    def unused_folders(self) -> list[str]:
        """Return the directories of revisions superseded by compaction.

        They are retained for in-flight readers; cleanup is left to the table owner.
        """
        live = self.live_revisions()
        return [
            self.revisions.folder(rev)
            for rev in self.revisions.committed()
            if rev not in live
        ]

    def _folding_is_due(self) -> bool:
        """Return whether the last ``FOLD_EVERY`` delta revisions have equal upsert counts.

        Tiered compaction that excludes the base revision keeps write amplification low.
        """
        upsert_counts = list(self.live_revisions().values())[1:][-FOLD_EVERY:]
        return len(upsert_counts) == FOLD_EVERY and len(set(upsert_counts)) == 1

    def _add_revision(
        self, rows: DataFrame, state: dict, num_upserts: int, metadata: dict
    ) -> None:
        storage_table = self._create_storage(state)
        with self.revisions.new(**metadata) as record:
            revision = record["revision"]
            partition = f"{storage_table} PARTITION (revision = {revision})"
            rows.sparkSession.sql(
                f"INSERT INTO {partition} SELECT * FROM {{rows}}", rows=rows
            )
            live = [*state["live"], [revision, num_upserts]]
            max_group_size = state["siblings"] if len(live) > 1 else 0
            if len(live) > 1 and len(self.layout.key) > 1:
                revision_df = self._spark.table(storage_table).filter(
                    F.col("revision") == revision
                )
                max_group_size = max(
                    max_group_size, revision_df.agg(F.max("_place")).first()[0] or 0
                )
            record["state"] = state | {"live": live, "siblings": max_group_size}
        self._state()

    def _state(self) -> dict:
        """Return the latest committed state, syncing the catalog if it has changed."""
        state = self.revisions.latest().get("state", self._empty)
        if state != self._registered:
            storage_table = self._create_storage(state)
            if partitions := [
                f"PARTITION (revision = {rev})" for rev, _ in state["live"]
            ]:
                self._spark.sql(
                    f"ALTER TABLE {storage_table} ADD IF NOT EXISTS {' '.join(partitions)}"
                )
            self._spark.sql(
                f"CREATE OR REPLACE VIEW {self.name} AS {self._visible_sql(state)}"
            )
            self._registered = state
        return state

    def _storage(self, state: dict) -> str:
        return f"{self.name}_in_{state['buckets']}_buckets"

    def _create_storage(self, state: dict) -> str:
        bucket_col = self.layout.key[0]
        self._spark.sql(f"""CREATE TABLE IF NOT EXISTS {self._storage(state)}
            ({self.layout.schema}, _place int, revision bigint)
            USING parquet PARTITIONED BY (revision)
            CLUSTERED BY ({bucket_col}) SORTED BY ({bucket_col}, _place) INTO {state["buckets"]} BUCKETS
            LOCATION {_quote_sql_string(self.revisions.data_folder)}""")
        return self._storage(state)

    def _rows_sql(self, state: dict, revisions: list[int]) -> str:
        predicate = (
            f"revision IN ({', '.join(map(str, revisions))})" if revisions else "false"
        )
        return f"(SELECT * FROM {self._storage(state)} WHERE {predicate})"

    def _latest_sql(self, state: dict, revisions: list[int]) -> str:
        columns = ", ".join(self.columns)
        subquery = self._rows_sql(state, revisions)
        if len(revisions) < 2:
            return f"SELECT {columns} FROM {subquery}"
        window = f"PARTITION BY {', '.join(self.layout.key)} ORDER BY revision DESC"
        return f"""SELECT {columns}
            FROM (SELECT *, row_number() OVER ({window}) AS _rank FROM {subquery}) WHERE _rank = 1"""

    def _visible_sql(self, state: dict) -> str:
        """Build the merge-on-read query: the latest delta rows plus the unmatched base rows.

        A bucketed join avoids a shuffle only if the bucket column is the entire join key. The
        other key columns therefore use range predicates, unless so many rows share a bucket key
        that comparing them pairwise would be too expensive.
        """
        revisions = [rev for rev, _ in state["live"]]
        query = self._latest_sql(state, revisions[1:] or revisions)
        if len(revisions) > 1:
            join_conditions = [
                (
                    f"old.{name} BETWEEN new.{name} AND new.{name}"
                    if name != self.layout.key[0] and state["siblings"] <= MAX_SIBLINGS
                    else f"old.{name} = new.{name}"
                )
                for name in self.layout.key
            ]
            query += f""" UNION ALL SELECT /*+ SHUFFLE_HASH(new) */ {", ".join(self.columns)}
                FROM {self._rows_sql(state, revisions[:1])} old
                ANTI JOIN {self._rows_sql(state, revisions[1:])} new ON {" AND ".join(join_conditions)}"""
        return f"SELECT * FROM ({query}) WHERE {self.layout.visible}"


class Warehouse:
    """A catalog namespace of keyed tables under one directory, created if it does not exist.

    The directory holds all data and metadata, so tables can be reopened from an empty catalog.
    New tables get ``buckets`` buckets, by default one per core; target about 1 GB per bucket.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        namespace: str,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.buckets = buckets or spark.sparkContext.defaultParallelism
        self.namespace = _validate_identifier(namespace)
        self._files = HadoopFileSystem(spark)
        self.location = self._files.qualified(location)
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {_quote_sql_string(self.location)}"
        )
        catalog_location = dict(spark.sql(f"DESCRIBE NAMESPACE {namespace}").collect())[
            "Location"
        ]
        if self._files.qualified(unquote(catalog_location)) != self.location:
            raise ValueError(
                f"namespace {namespace} already lives at {catalog_location}"
            )

    @classmethod
    def in_work_folder(
        cls, spark: SparkSession, purpose: str, buckets: int | None = None
    ) -> "Warehouse":
        """Create an empty warehouse under the shared directory."""
        folder = new_work_folder(spark, purpose)
        return cls(spark, folder, folder.rpartition("/")[2], buckets)

    def folder(self, name: str) -> str:
        """Return the path of a table or other output in this warehouse."""
        return f"{self.location}/{name}"

    def quarantine(self, name: str) -> Quarantine:
        """Return the quarantine for rows rejected from the table ``name``."""
        return Quarantine(self.spark, f"{self.folder(name)}/quarantine")

    def create_if_absent(
        self, name: str, layout: TableLayout, buckets: int | None = None
    ) -> KeyedTable:
        """Open a table, creating an empty one if it does not exist."""
        if not self._files.exists(self._definition_file(name)):
            definition = {"layout": asdict(layout), "buckets": buckets or self.buckets}
            self._files.write_text(self._definition_file(name), json.dumps(definition))
        table = self.open(name)
        if json.dumps(asdict(table.layout)) != json.dumps(asdict(layout)):
            raise ValueError(
                f"table {table.name} exists with another layout: {table.layout}"
            )
        return table

    def open(self, name: str) -> KeyedTable:
        """Open an existing table."""
        if not self._files.exists(self._definition_file(name)):
            raise FileNotFoundError(f"there is no table {name} in {self.location}")
        definition = json.loads(self._files.read_text(self._definition_file(name)))
        layout = TableLayout(**definition["layout"])
        qualified_name = f"{self.namespace}.{name}"
        return KeyedTable(
            self.spark, qualified_name, self.folder(name), layout, definition["buckets"]
        )

    def _definition_file(self, name: str) -> str:
        return f"{self.folder(_validate_identifier(name))}/definition.json"


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
        raise ValueError(
            f"{name!r} is not a name of lower-case letters, digits and underscores"
        )
    return name


def _quote_sql_string(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
