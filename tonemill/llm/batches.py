"""Helpers for processing Arrow batches with NumPy on executors, in size-limited blocks."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

# Intermediate arrays are many times larger than the input text, so split batches into blocks.
BLOCK_BYTES = 2**19
BATCH_BYTES = 8 * 2**20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Apply ``mapInArrow`` with batches limited by both byte size and row count."""
    _set_default_batch_limit(df.sparkSession)
    return df.mapInArrow(func, schema)


def apply_block_udf(
    func_factory: Callable[[], Callable[..., pa.Array]],
    return_type: str,
    *input_cols: Column
) -> Column:
    """Apply an Arrow UDF to binary or array columns, one block of rows at a time.

    ``func_factory`` is called once per task and returns the function that processes each block.
    """

    def compute(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            slices = blocks(sum(map(lengths, columns)))
            yield pa.concat_arrays(
                [func(*(col[block] for col in columns)) for block in slices]
            )

    _set_default_batch_limit(SparkSession.active())
    return F.arrow_udf(compute, return_type)(*input_cols)


def blocks(sizes: np.ndarray, max_size: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield row slices with a total size up to ``max_size``; an oversized row gets its own slice."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def rebatch(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup batches into ``blocks`` by the byte size of ``column``, preserving row order."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += int(lengths(batch[column]).sum()) + len(batch)
        if buffered_bytes > max_bytes:
            combined = pa.concat_batches(buffer)
            sizes = lengths(combined[column]) + 1
            *full_blocks, last_block = blocks(sizes, max_bytes)
            yield from (combined[block] for block in full_blocks)
            buffer = [combined[last_block]]
            buffered_bytes = int(sizes[last_block].sum())
    if buffered_bytes:
        yield pa.concat_batches(buffer)


def flatten(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a binary array and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of ``flatten``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array whose element ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths(values: pa.Array) -> np.ndarray:
    """Return the length of each binary value or list."""
    return np.diff(
        values.offsets if pa.types.is_list(values.type) else flatten(values)[1]
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class Tokens(NamedTuple):
    """The source text index, byte offsets and 64-bit hash of each token in a block of texts."""

    owner: np.ndarray
    start: np.ndarray
    end: np.ndarray
    digest: np.ndarray


def tokenize_bytes(data: np.ndarray, offsets: np.ndarray, class_table: bytes) -> Tokens:
    """Split texts into maximal runs of the same byte class, treating class 0 as a delimiter."""
    byte_classes = translate(data, class_table)
    is_boundary = np.append(changes(byte_classes), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_indices = np.flatnonzero(byte_classes[boundaries[:-1]])
    starts = boundaries[token_indices]
    encoded = binary_array(data, boundaries).take(token_indices).dictionary_encode()
    unique_tokens = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxh3_64_intdigest, unique_tokens), np.uint64, len(unique_tokens)
    )
    text_indices = np.repeat(
        np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets))
    )
    return Tokens(
        text_indices,
        starts,
        boundaries[token_indices + 1],
        hashes[encoded.indices.to_numpy()],
    )


def _set_default_batch_limit(spark: SparkSession) -> None:
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, str(BATCH_BYTES))
