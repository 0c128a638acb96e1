"""Build the suffix array and longest common prefix (LCP) array for one shard of bytes."""

import numpy as np

from tonemill.llm.batches import changes

# Two ranks and a position are packed into a 64-bit sort key, which limits the shard size.
_FIELD_BITS = 21
MAX_SHARD_BYTES = 2**_FIELD_BITS - 1
# The initial sort key holds a prefix of this many bytes, plus three bits for its unpadded length.
_INITIAL_DEPTH = 5


def pack_uint64_prefixes(data: np.ndarray) -> np.ndarray:
    """Pack the eight bytes at each position into an order-preserving, zero-padded uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix positions sorted by at least the first ``depth`` bytes of each suffix.

    Uses prefix doubling (Larsson and Sadakane, 2007). Suffixes with the same ``h``-byte prefix form
    a group, ranked by its index in the array. Sorting a group by the ranks at offset ``h`` orders
    it by ``2 h`` bytes. Singleton groups are already sorted and are skipped in later rounds.
    """
    size = len(data)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"a shard holds at most {MAX_SHARD_BYTES:,} bytes")
    suffix_array = np.empty(size, np.int64)
    rank = np.zeros(size + 1, np.uint32)
    indices = suffixes = np.arange(size)
    prefix_lengths = np.minimum(size - suffixes, _INITIAL_DEPTH).astype(np.uint64)
    keys = pack_uint64_prefixes(data) >> (64 - 8 * _INITIAL_DEPTH) << 3 | prefix_lengths
    sorted_depth = _INITIAL_DEPTH
    while len(indices):
        packed = np.sort(keys << _FIELD_BITS | suffixes.view(np.uint64))
        suffix_array[indices] = suffixes = (packed & MAX_SHARD_BYTES).view(np.int64)
        if sorted_depth >= depth:
            break
        is_group_start = changes(packed >> _FIELD_BITS)
        rank[suffixes] = np.maximum.accumulate((indices + 1) * is_group_start)
        unsorted = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        indices = indices[unsorted]
        suffixes = suffixes[unsorted]
        next_rank = rank.take(suffixes + sorted_depth, mode="clip")
        keys = rank[suffixes].astype(np.uint64) << _FIELD_BITS | next_rank
        sorted_depth *= 2
    return suffix_array


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in the array, capped at ``limit``.

    As in Kasai et al. (2001), suffixes are processed in text order so that matches can be reused:
    advancing one position shortens a match by one byte. Prefixes are therefore compared only at
    the end of each run of consecutive positions whose predecessors are also consecutive.
    """
    size = len(data)
    predecessors = np.full(size, size)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    is_run_end = np.ones(size, bool)
    is_mismatch = data != data.take(predecessors, mode="clip")
    is_run_end[:-1] = (predecessors[1:] != predecessors[:-1] + 1) | is_mismatch[:-1]
    run_ends = np.flatnonzero(is_run_end)
    match_ends = run_ends + _match_lengths(
        pack_uint64_prefixes(data), run_ends, predecessors[run_ends], limit
    )
    lengths = np.repeat(match_ends, np.diff(run_ends, prepend=-1)) - np.arange(size)
    return np.minimum(lengths, limit)[suffix_array]


def _match_lengths(
    words: np.ndarray, left: np.ndarray, right: np.ndarray, limit: int
) -> np.ndarray:
    """Return the common prefix length of each position pair, comparing eight bytes at a time."""
    max_lengths = np.minimum(len(words) - np.maximum(left, right), limit)
    lengths = np.zeros(len(left), np.int64)
    active, offset = np.flatnonzero(max_lengths), 0
    while len(active):
        difference = (
            words[left[active] + offset] ^ words[right[active] + offset]
        ).byteswap()
        equal_bits = np.bitwise_count(~difference & (difference - np.uint64(1)))
        lengths[active] += equal_bits >> 3
        active = active[equal_bits == 64]
        offset = offset + 8
        active = active[max_lengths[active] > offset]
    return np.minimum(lengths, max_lengths)
