"""Subtractable document fingerprints built on invertible Bloom lookup tables (IBLTs) of paragraphs.

Each paragraph is inserted into one cell per subtable (Goodrich and Mitzenmacher, 2011).
Subtracting the tables of two versions cancels their shared paragraphs. The rest are decoded by
peeling: a pure cell, which holds a single paragraph, yields its digest, and removing that paragraph
makes more cells pure. The required table size therefore depends on the diff size, not text length.

A paragraph is a non-empty line. Duplicates are counted and order is ignored. Null text is treated
as empty. All functions operate row by row, independently of ids and other columns.
"""

import base64
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tonemill.llm.batches import (
    apply_block_udf,
    changes,
    flatten,
    list_array,
    mix64,
    tokenize_bytes,
)
from tonemill.llm.corpus import encode_utf8

NUM_SUBTABLES = 3
CELLS_PER_SUBTABLE = 8
GROWTH_FACTOR = 4

DIFF_SCHEMA = (
    "struct<likeness: double, removed: array<bigint>, added: array<bigint>, cells: int>"
)

# Each cell stores these four sums over its paragraphs, modulo 2**64.
_FIELDS = _COUNT, _DIGEST, _SIZE, _CHECK = range(4)
_LINE_KINDS = bytes(byte not in b"\r\n" for byte in range(256))


class _Paragraphs(NamedTuple):
    owner: np.ndarray
    sign: np.ndarray
    digest: np.ndarray
    size: np.ndarray

    def take(self, indexer: np.ndarray) -> "_Paragraphs":
        return _Paragraphs(*(column[indexer] for column in self))


def fingerprint(
    text: Column | str, cells_per_subtable: int = CELLS_PER_SUBTABLE
) -> Column:
    """Return the text's IBLT as a Base64 string whose length is independent of the text."""

    def encode(texts: pa.Array) -> pa.Array:
        tables = _build_tables(texts, cells_per_subtable).astype("<u8")
        return pa.array(
            [base64.b64encode(table).decode() for table in tables], pa.string()
        )

    return apply_block_udf(lambda: encode, "string", encode_utf8(text))


def paragraph_digests(text: Column | str) -> Column:
    """Return the digests that identify the text's paragraphs in a diff, in document order."""

    def compute_digests(texts: pa.Array) -> pa.Array:
        return _digest_lists(_hash_paragraphs(texts), len(texts))

    return apply_block_udf(lambda: compute_digests, "array<bigint>", encode_utf8(text))


def compare_fingerprints(
    old: Column | str, new: Column | str, cells_per_subtable: int = CELLS_PER_SUBTABLE
) -> Column:
    """Diff two versions using only their stored fingerprints, returning a ``DIFF_SCHEMA`` struct.

    The result is null if either fingerprint is null or the diff is too large for the table size.
    """
    shape = (NUM_SUBTABLES, cells_per_subtable, len(_FIELDS))

    def decode(fingerprints: pa.Array) -> np.ndarray:
        tables = np.zeros((len(fingerprints), *shape), np.uint64)
        for table, encoded in zip(tables, fingerprints.to_pylist()):
            if encoded:
                table[:] = np.frombuffer(base64.b64decode(encoded), "<u8").reshape(
                    shape
                )
        return tables

    def compare(old_fingerprints: pa.Array, new_fingerprints: pa.Array) -> pa.Array:
        return _decode_differences(decode(old_fingerprints), decode(new_fingerprints))

    diff = apply_block_udf(
        lambda: compare, DIFF_SCHEMA, encode_utf8(old), encode_utf8(new)
    )
    return F.when(F.isnotnull(old) & F.isnotnull(new), diff)


def compare_versions(
    old: Column | str, new: Column | str, cells_per_subtable: int = CELLS_PER_SUBTABLE
) -> Column:
    """Diff two texts as a ``DIFF_SCHEMA`` struct, retrying with larger tables if decoding fails.

    ``likeness`` is the byte-weighted Jaccard similarity of their paragraphs, or 1 if neither text
    has any. ``cells`` is the size of the table that decoded successfully.
    """
    return apply_block_udf(
        lambda: _make_comparator(cells_per_subtable),
        DIFF_SCHEMA,
        encode_utf8(old),
        encode_utf8(new),
    )


def _make_comparator(width: int) -> Callable[[pa.Array, pa.Array], pa.Array]:
    def compare(old_texts: pa.Array, new_texts: pa.Array) -> pa.Array:
        diffs = _decode_differences(
            _build_tables(old_texts, width), _build_tables(new_texts, width)
        )
        failed = np.flatnonzero(diffs.is_null())
        if not len(failed):
            return diffs
        retried = _make_comparator(GROWTH_FACTOR * width)(
            old_texts.take(failed), new_texts.take(failed)
        )
        order = np.arange(len(diffs))
        order[failed] = len(diffs) + np.arange(len(failed))
        return pa.concat_arrays([diffs, retried]).take(order)

    return compare


def _hash_paragraphs(texts: pa.Array) -> _Paragraphs:
    """Hash each paragraph, salted by occurrence index since identical entries cannot be peeled."""
    lines = tokenize_bytes(*flatten(texts), _LINE_KINDS)
    order = np.lexsort([lines.digest, lines.owner])
    positions = np.arange(len(order))
    group_starts = np.maximum.accumulate(
        positions * changes(lines.digest[order], lines.owner[order])
    )
    occurrence_index = np.empty(len(order), np.uint64)
    occurrence_index[order] = positions - group_starts
    size = (lines.end - lines.start).astype(np.uint64)
    return _Paragraphs(
        lines.owner, np.ones_like(size), mix64(lines.digest + occurrence_index), size
    )


def _compute_checksums(paragraphs: _Paragraphs) -> np.ndarray:
    return mix64(paragraphs.digest + mix64(paragraphs.size))


def _insert_paragraphs(tables: np.ndarray, paragraphs: _Paragraphs) -> None:
    doc_index, sign, digest, size = paragraphs
    checksum = _compute_checksums(paragraphs)
    entries = np.column_stack([sign, sign * digest, sign * size, sign * checksum])
    for subtable in range(NUM_SUBTABLES):
        cell = (mix64(checksum + subtable) % tables.shape[2]).astype(np.int64)
        np.add.at(tables, (doc_index, subtable, cell), entries)


def _build_tables(texts: pa.Array, width: int) -> np.ndarray:
    tables = np.zeros((len(texts), NUM_SUBTABLES, width, len(_FIELDS)), np.uint64)
    _insert_paragraphs(tables, _hash_paragraphs(texts))
    return tables


def _peel(tables: np.ndarray) -> _Paragraphs:
    """Iteratively extract the paragraphs in pure cells, removing them from ``tables`` in place."""
    peeled = []
    # Each pass permanently empties a cell. This bound also ensures termination on corrupt input.
    for _ in range(NUM_SUBTABLES * tables.shape[2]):
        candidate_cells = np.nonzero(np.abs(tables[..., _COUNT].view(np.int64)) == 1)
        sign, digest, size, checksum = tables[candidate_cells].T
        pure = _Paragraphs(candidate_cells[0], sign, sign * digest, sign * size)
        pure = pure.take(_compute_checksums(pure) == sign * checksum)
        pure = pure.take(np.lexsort([pure.digest, pure.owner]))
        pure = pure.take(changes(pure.digest, pure.owner))
        peeled.append(pure)
        if not len(pure.owner):
            break
        _insert_paragraphs(tables, pure._replace(sign=-pure.sign))
    decoded = _Paragraphs(*map(np.concatenate, zip(*peeled)))
    return decoded.take(np.lexsort([decoded.digest.view(np.int64), decoded.owner]))


def _decode_differences(old_tables: np.ndarray, new_tables: np.ndarray) -> pa.Array:
    num_docs, num_subtables, width, _ = old_tables.shape
    residual = old_tables - new_tables
    changed = _peel(residual)
    removed = changed.take(changed.sign == 1)
    added = changed.take(changed.sign != 1)
    old_bytes = old_tables[:, 0, :, _SIZE].sum(axis=1).astype(float)
    shared_bytes = old_bytes - np.bincount(removed.owner, removed.size, num_docs)
    union_bytes = old_bytes + np.bincount(added.owner, added.size, num_docs)
    fields = {
        "likeness": np.divide(
            shared_bytes, union_bytes, out=np.ones(num_docs), where=union_bytes > 0
        ),
        "removed": _digest_lists(removed, num_docs),
        "added": _digest_lists(added, num_docs),
        "cells": np.full(num_docs, num_subtables * width, np.int32),
    }
    decode_failed = pa.array(residual.any(axis=(1, 2, 3)))
    return pa.StructArray.from_arrays(
        list(fields.values()), list(fields), mask=decode_failed
    )


def _digest_lists(paragraphs: _Paragraphs, num_docs: int) -> pa.Array:
    offsets = np.searchsorted(paragraphs.owner, np.arange(num_docs + 1))
    return list_array(paragraphs.digest.view(np.int64), offsets)
