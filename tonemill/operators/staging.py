"""Staging of intermediate tables in the shared folder, and skew-tolerant joins."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField

from tonemill.session import with_settings
from tonemill.sources.folders import (
    HadoopFileSystem,
    new_work_folder,
    scratch_folder,
    scratch_parts,
)

MAX_BROADCAST_BYTES = 16 * 2**20
# A join key is hot if its row count exceeds both HOT_KEY_LIMIT and total rows / HOT_KEY_LIMIT.
HOT_KEY_LIMIT = 10_000
# Maximum size of the key filter bitmap, in 64-bit words.
KEY_FILTER_WORDS = 2**18

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ROW_OVERHEAD_BYTES = 32

Stage = Callable[..., DataFrame]


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to a new work folder and read them back, so they survive executor loss."""
    return materialize_to_folder(rows, new_work_folder(rows.sparkSession, purpose))


def materialize_to_folder(
    rows: DataFrame, folder: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` to a new ``folder`` and read them back, cleaning up upstream shuffle files."""
    spark = rows.sparkSession
    with with_settings(spark, {_SHUFFLE_CLEANUP: True}):
        rows.write.parquet(folder, partitionBy=partition_by, compression="zstd")
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def staging(spark: SparkSession, purpose: str) -> Iterator[Stage]:
    """Yield a function like ``stored`` whose tables are only valid until the context exits."""
    table_ids = count()
    with scratch_folder(spark, purpose) as folder:
        yield lambda rows, **options: materialize_to_folder(
            rows, f"{folder}/{next(table_ids)}", **options
        )


@contextmanager
def rolling(spark: SparkSession, purpose: str) -> Iterator[Stage]:
    """Like ``staging``, but each table is only valid until the next one has been written."""
    with ExitStack() as stack:

        def replace_table(rows: DataFrame) -> DataFrame:
            with stack.pop_all():
                return stack.enter_context(staging(spark, purpose))(rows)

        yield replace_table


@contextmanager
def relayed(
    rows: DataFrame,
    steps: int,
    advance: Callable[[int, DataFrame], DataFrame],
    purpose: str,
) -> Iterator[DataFrame]:
    """Route rows through numbered steps and yield those that reach ``_step == steps``.

    Rows are partitioned by ``_step``, the step that processes them next. ``advance`` transforms a
    step's input into rows for later steps, after which that input is released. Rows pending for a
    later step are neither read nor copied in the meantime.
    """
    spark = rows.sparkSession
    schema = rows.drop("_step").schema
    with scratch_parts(spark, purpose) as (folder, release_step):

        def read_step_input(step: int) -> DataFrame:
            partition_glob = f"{folder}/*/_step={step}"
            if not HadoopFileSystem(spark).any_match(partition_glob):
                return rows.drop("_step").limit(0)
            return spark.read.schema(schema).parquet(partition_glob)

        materialize_to_folder(rows, f"{folder}/start", partition_by="_step")
        for step in range(steps):
            materialize_to_folder(
                advance(step, read_step_input(step)),
                f"{folder}/{step}",
                partition_by="_step",
            )
            release_step(step)
        yield read_step_input(steps)


def split_by_keys(
    rows: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches against ``keys`` on ``key``.

    The keys are hashed into a bounded-size bitmap (a single-hash Bloom filter) that is broadcast
    to avoid shuffling ``rows``. The false positive rate grows with the number of keys.
    """
    bit_index = F.pmod(F.xxhash64(key), 64 * KEY_FILTER_WORDS).cast("int")
    word_index = F.shiftright(bit_index, 6)
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index % 64)
    bitmap = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    joined = rows.join(F.broadcast(bitmap), word_index == F.col("_word"), "left")
    is_set = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    return tuple(
        joined.filter(condition).drop("_word", "_bits")
        for condition in (is_set, ~is_set)
    )


def fits_in_memory(table: DataFrame, max_bytes: int | None = None) -> bool:
    """Check whether a table of numbers, strings and numeric arrays is small enough to broadcast."""
    row_bytes = sum(map(_width, table.schema), F.lit(_ROW_OVERHEAD_BYTES).cast("long"))
    limit = MAX_BROADCAST_BYTES if max_bytes is None else max_bytes
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= limit


def broadcast_if_fits(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size of ``table`` is within the broadcast limit."""
    return F.broadcast(table) if fits_in_memory(table) else table


def join_skewed(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    frequency: str | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a ``lookup`` with few rows per key.

    The lookup is broadcast if it fits. Otherwise, rows with a hot key are salted by a hash of their
    content, and the matching lookup rows are replicated for every salt value. ``frequency`` names
    a ``lookup`` column of precomputed row counts per key, which avoids counting them here.
    """
    key = list(key)
    if fits_in_memory(lookup, max_bytes):
        return rows.join(F.broadcast(lookup), key, how)
    if frequency is None:
        key_counts = rows.groupBy(*key).agg(F.count("*").alias("_rows"))
        total_rows = rows.count()
    else:
        key_counts = lookup.select(*key, F.col(frequency).alias("_rows"))
        total_rows = key_counts.agg(F.sum("_rows")).first()[0] or 0
    salts_per_key = F.ceil(
        F.col("_rows") / max(HOT_KEY_LIMIT, total_rows / HOT_KEY_LIMIT)
    )
    # Safe to broadcast: by definition, there are fewer than HOT_KEY_LIMIT hot keys.
    hot_keys = F.broadcast(
        key_counts.filter(salts_per_key > 1)
        .groupBy(*key)
        .agg(F.max(salts_per_key).alias("_parts"))
    )
    salt_count = F.coalesce("_parts", F.lit(1))
    salted_rows = rows.join(hot_keys, key, "left").select(
        *rows.columns, F.pmod(F.xxhash64(*rows.columns), salt_count).alias("_part")
    )
    replicated_lookup = lookup.join(hot_keys, key, "left").select(
        *lookup.columns, F.explode(F.sequence(F.lit(0), salt_count - 1)).alias("_part")
    )
    return salted_rows.join(replicated_lookup, [*key, "_part"], how).drop("_part")


def _width(field: StructField) -> Column:
    if isinstance(field.dataType, StringType | BinaryType):
        return 8 + F.coalesce(F.octet_length(field.name), F.lit(0))
    if isinstance(field.dataType, ArrayType):
        return 24 + 8 * F.coalesce(F.array_size(field.name), F.lit(0))
    return F.lit(8)
