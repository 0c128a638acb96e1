"""Executor-side steps of the search for duplicate byte windows.

A window is the ``length`` bytes starting at a given offset. Its anchor is the hash of one of its
short substrings, selected by content alone, so equal windows have equal anchors. A passage is a run
of consecutive windows anchored on the same substring.
"""

from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

from tonemill.llm.batches import (
    binary_array,
    sizes_to_offsets,
    changes,
    flatten,
    list_array,
    mix64,
    concat_ranges,
    rebatch,
)
from tonemill.llm.suffix_arrays import (
    build_lcp_array,
    pack_uint64_prefixes,
    build_suffix_array,
)

PASSAGES = "key long, start long, windows int, anchor long"
REPEATS = "key long, start long, end long"
# Rows with an ``end`` are duplicates. The rest hold first occurrences to compare across shards.
FINDINGS = (
    f"{REPEATS}, anchor long, part long, shard long, data binary, ranks array<int>"
)
# Shorter anchors are shared by more windows; longer anchors match less often by chance.
ANCHOR_SHARE = 0.32

_ANCHOR_BLOCK_BYTES = 2**16
_MERGE_BLOCK_BYTES = 2**18
_NOT_SENT = -1


def find_passages(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split text segments (``key``, ``start``, ``data``) into ``PASSAGES`` rows."""
    for batch in filter(len, batches):
        blocks = rebatch([batch], "data", _ANCHOR_BLOCK_BYTES)
        yield pa.concat_batches([_winnow_passages(block, length) for block in blocks])


def search_shards(
    length: int, shard_bytes: int, part_passages: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack regions (``key``, ``start``, ``data``, ``passages``) into shards; yield ``FINDINGS``."""
    for regions in rebatch(batches, "data", shard_bytes):
        shard = _Shard(
            regions.sort_by([("key", "ascending"), ("start", "ascending")]), length
        )
        tables = [pa.table(shard.repeats()), shard.unsettled(part_passages)]
        yield from pa.concat_tables(
            tables, promote_options="default"
        ).combine_chunks().to_batches()


def merge_shards(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find cross-shard duplicates (``REPEATS``) in candidates sorted by anchor, part and shard.

    Each shard's windows are ordered by its suffix array. These sorted runs are merged pairwise
    using binary search. Only the distinct windows of the current part are kept between batches.
    """
    carryover = None
    carryover_key = None
    last_group = 0
    for rows in rebatch(batches, "data", _MERGE_BLOCK_BYTES):
        anchors = np.asarray(rows["anchor"])
        parts = np.asarray(rows["part"])
        continues_group = (anchors[0], parts[0]) == carryover_key
        group_ids = last_group - continues_group + np.cumsum(changes(anchors, parts))
        runs = deque(_build_sorted_runs(rows, group_ids, length))
        duplicates = []
        while len(runs) > 1:
            runs.append(_merge_sorted_runs(runs.popleft(), runs.popleft(), duplicates))
        merged = (
            _merge_sorted_runs(carryover, runs[0], duplicates)
            if continues_group
            else runs[0]
        )
        last_group = int(group_ids[-1])
        carryover_key = (anchors[-1], parts[-1])
        carryover = merged[merged["text"] >= last_group.to_bytes(8)]
        if duplicates:
            keys, starts = map(np.concatenate, zip(*duplicates))
            order = np.lexsort([starts, keys])
            yield _merge_windows(keys[order], starts[order], length)


def _substring_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every ``width``-byte substring of ``data``."""
    covered = min(width, 8)
    hashes = pack_uint64_prefixes(data) >> (64 - 8 * covered)
    while covered < width:
        step = min(covered, width - covered)
        hashes = mix64(hashes[:-step] + np.uint64(covered)) + hashes[step:]
        covered += step
    return mix64(hashes[: max(len(data) - width + 1, 0)])


def _winnow_passages(segments: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Find passages by winnowing: anchor each window on its leftmost minimum-hash substring."""
    data, offsets = flatten(segments["data"])
    width = max(round(ANCHOR_SHARE * length), 1)
    hashes = _substring_hashes(data, width)
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    hashes_per_window, covered = length - width + 1, 1
    while covered < hashes_per_window:
        step = min(covered, hashes_per_window - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    is_start = changes(minima)
    is_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_start)
    row = np.searchsorted(offsets, starts, "right") - 1
    counts = (
        np.minimum(np.append(starts[1:], len(is_start)), offsets[row + 1] - length + 1)
        - starts
    )
    passages = {
        "key": segments["key"].take(row),
        "start": np.asarray(segments["start"])[row] + starts - offsets[row],
        "windows": counts.astype(np.int32),
        "anchor": hashes[minima[starts].astype(np.uint32)].view(np.int64),
    }
    return pa.record_batch(passages).filter(counts > 0)


def _merge_windows(keys: np.ndarray, starts: np.ndarray, length: int) -> pa.RecordBatch:
    """Merge consecutive windows into ``REPEATS`` ranges. Input must be sorted by key and start."""
    run_starts = np.flatnonzero(changes(keys, starts - np.arange(len(starts))))
    ends = starts[run_starts] + np.diff(run_starts, append=len(starts)) + length - 1
    return pa.record_batch(
        {"key": keys[run_starts], "start": starts[run_starts], "end": ends}
    )


class _Shard:
    """Regions in corpus order, with their windows ranked by a shared suffix array."""

    def __init__(self, regions: pa.RecordBatch, length: int):
        self._length = length
        self._data, offsets = flatten(regions["data"])
        passages = regions["passages"].flatten()
        starts, counts, self._anchors, self._uses = (
            np.asarray(passages.field(name))
            for name in ("start", "windows", "anchor", "uses")
        )
        region_idx = np.repeat(
            np.arange(len(regions)), regions["passages"].value_lengths()
        )
        self._keys = np.asarray(regions["key"])[region_idx]
        self._shifts = (np.asarray(regions["start"]) - offsets[:-1])[region_idx]
        self._passage = np.repeat(np.arange(len(passages)), counts)
        self._at = concat_ranges(starts - self._shifts, counts)

        suffix_array = build_suffix_array(self._data, length)
        ranks = np.empty(len(suffix_array), np.int32)
        ranks[suffix_array] = np.cumsum(
            build_lcp_array(self._data, suffix_array, length) < length
        )
        self._ranks = ranks[self._at]
        first_positions = np.full(len(suffix_array) + 1, len(suffix_array))
        np.minimum.at(first_positions, self._ranks, self._at)
        self._is_first = first_positions[self._ranks] == self._at

    def repeats(self) -> pa.RecordBatch:
        """Return the ranges of windows that duplicate an earlier window in this shard."""
        passage = self._passage[~self._is_first]
        positions = self._at[~self._is_first]
        return _merge_windows(
            self._keys[passage], positions + self._shifts[passage], self._length
        )

    def unsettled(self, part_passages: int) -> pa.Table:
        """Return this shard's first occurrences whose anchor also appears in other shards.

        Windows of an anchor with more than ``part_passages`` uses are hash-partitioned by content.
        """
        _, inverse, local_uses = np.unique(
            self._anchors, return_inverse=True, return_counts=True
        )
        candidates = np.flatnonzero(
            self._is_first & (local_uses[inverse] < self._uses)[self._passage]
        )
        part_counts = -(-self._uses[self._passage[candidates]] // part_passages)
        parts = np.zeros(len(candidates), np.int64)
        if (part_counts > 1).any():
            hashes = _substring_hashes(self._data, self._length).view(np.int64)
            parts = hashes[self._at[candidates]] % part_counts
        order = np.lexsort([parts, self._passage[candidates]])
        candidates = candidates[order]
        parts = parts[order]

        positions = self._at[candidates]
        is_row_start = changes(self._passage[candidates], parts)
        row = np.cumsum(is_row_start) - 1
        passage = self._passage[candidates[is_row_start]]
        first = positions[is_row_start]
        last = positions[np.roll(is_row_start, -1)]
        rank_offsets = sizes_to_offsets(last - first + 1)
        sizes = last - first + self._length
        ranks = np.full(rank_offsets[-1], _NOT_SENT, np.int32)
        ranks[rank_offsets[row] + positions - first[row]] = self._ranks[candidates]
        shard_id = xxh3_64_intdigest(np.array([self._keys[0], self._shifts[0]])) >> 1
        return pa.table(
            {
                "key": self._keys[passage],
                "start": first + self._shifts[passage],
                "anchor": self._anchors[passage],
                "part": parts[is_row_start],
                "shard": np.full(len(first), shard_id, np.int64),
                "data": binary_array(
                    self._data[concat_ranges(first, sizes)], sizes_to_offsets(sizes)
                ),
                "ranks": list_array(ranks, rank_offsets),
            }
        )


def _build_sorted_runs(
    rows: pa.RecordBatch, group_ids: np.ndarray, length: int
) -> list[np.ndarray]:
    """Build sorted runs: run n has the windows of each group's n-th shard, prefixed by group ID."""
    data, data_offsets = flatten(rows["data"])
    counts = np.asarray(rows["ranks"].value_lengths())
    ranks = np.asarray(rows["ranks"].flatten())
    shard_idx = np.cumsum(changes(group_ids, np.asarray(rows["shard"])))
    run_ids = shard_idx - np.maximum.accumulate(shard_idx * changes(group_ids))
    candidates = np.flatnonzero(ranks != _NOT_SENT)
    row = np.repeat(np.arange(len(rows)), counts)[candidates]
    order = np.lexsort([ranks[candidates], group_ids[row], run_ids[row]])
    row, offset = row[order], (candidates - sizes_to_offsets(counts)[row])[order]

    prefix = group_ids[row].astype(">i8").view(np.uint8).reshape(-1, 8)
    texts = np.hstack(
        [prefix, sliding_window_view(data, length)[data_offsets[row] + offset]]
    )
    windows = np.empty(
        len(row), [("text", f"S{8 + length}"), ("key", "i8"), ("start", "i8")]
    )
    windows["text"] = texts.view(windows.dtype["text"]).ravel()
    windows["key"] = np.asarray(rows["key"])[row]
    windows["start"] = np.asarray(rows["start"])[row] + offset
    return np.split(windows, np.flatnonzero(changes(run_ids[row]))[1:])


def _merge_sorted_runs(
    left: np.ndarray, right: np.ndarray, duplicates: list
) -> np.ndarray:
    """Merge two sorted runs, keeping first occurrences and appending the rest to ``duplicates``."""
    insert_idx = np.searchsorted(left["text"], right["text"])
    is_equal = left["text"].take(insert_idx, mode="clip") == right["text"]
    left_dups = left[insert_idx[is_equal]]
    right_dups = right[is_equal]
    keep_left = (left_dups["key"] < right_dups["key"]) | (
        (left_dups["key"] == right_dups["key"])
        & (left_dups["start"] < right_dups["start"])
    )
    duplicates.append(
        [
            np.where(keep_left, right_dups[name], left_dups[name])
            for name in ("key", "start")
        ]
    )
    left[insert_idx[is_equal][~keep_left]] = right_dups[~keep_left]
    return np.insert(left, insert_idx[~is_equal], right[~is_equal])
