"""HyperMinHash sketches of shingle sets (Yu and Weber, 2017), computed per block of documents.

The top bits of a shingle's hash select a bucket. Each bucket's minimum hash is compressed into a
16-bit register holding the leading-zero count and the bits after the first set bit: its exponent
and mantissa. A register value of 0 marks an empty bucket.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from tonemill.llm.batches import flatten, mix64, tokenize_bytes, translate

BUCKET_BITS = 8
BUCKETS = 2**BUCKET_BITS
MANTISSA_BITS = 10
REGISTER_DTYPE = np.dtype("<u2")

_FLOAT_BITS = 53
_LOWERCASE_TABLE = bytes(range(256)).lower()
_WORD_KINDS = bytes(not bytes([byte]).isspace() for byte in range(256))
_BUCKET_INDICES = np.arange(BUCKETS, dtype=np.uint64)
# Each bucket's probe sequence for densification: a permutation of all buckets.
_DENSIFICATION_ORDER = np.argsort(
    mix64(mix64(_BUCKET_INDICES)[:, None] + _BUCKET_INDICES)
).astype(np.uint8)


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``shingle_size`` words as ascending 64-bit hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer words
    yields a single shingle, or none if it has no words.
    """
    data, offsets = flatten(texts)
    words = tokenize_bytes(translate(data, _LOWERCASE_TABLE), offsets, _WORD_KINDS)
    word_offsets = np.searchsorted(words.owner, np.arange(len(offsets)))
    remaining = word_offsets[words.owner + 1] - np.arange(len(words.owner))
    hashes = mix64(words.digest)
    for step in range(1, shingle_size):
        hashes = np.where(
            remaining > step, mix64(hashes + np.roll(words.digest, -step)), hashes
        )
    hash_sets = []
    for start, end in pairwise(word_offsets.tolist()):
        shingles = np.sort(
            hashes[start : max(end - shingle_size + 1, min(start + 1, end))]
        )
        hash_sets.append(
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        )
    return hash_sets


def compute_registers(hash_sets: list[np.ndarray]) -> np.ndarray:
    """Return one row of ``BUCKETS`` registers for each set of shingle hashes."""
    bucket_starts = _BUCKET_INDICES << (64 - BUCKET_BITS)
    min_hashes = np.tile(~bucket_starts, (len(hash_sets), 1))
    for row, hashes in zip(min_hashes, hash_sets):
        if len(hashes):
            hashes.take(hashes.searchsorted(bucket_starts), mode="clip", out=row)
    fraction, exponent = np.frexp(
        (min_hashes << BUCKET_BITS >> (64 - _FLOAT_BITS) | 1).astype(float)
    )
    leading_zeros = _FLOAT_BITS - exponent
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int32)
    is_filled = min_hashes >> (64 - BUCKET_BITS) == _BUCKET_INDICES
    return np.where(
        is_filled, (leading_zeros + 1) << MANTISSA_BITS | mantissa, 0
    ).astype(REGISTER_DTYPE)


def band_hashes(registers: np.ndarray, band_size: int) -> np.ndarray:
    """Hash each LSH band of ``band_size`` registers. Sketches must be non-empty.

    Densification fills each empty bucket from the first non-empty one in its fixed probe sequence
    (Shrivastava, 2017). Otherwise all short texts would collide on their empty bands.
    """
    values = registers.astype(np.uint64) << BUCKET_BITS | _BUCKET_INDICES
    rows, buckets = np.nonzero(registers == 0)
    for probe in _DENSIFICATION_ORDER.T:
        if not len(rows):
            break
        sources = probe[buckets]
        is_filled = registers[rows, sources] != 0
        values[rows[is_filled], buckets[is_filled]] = values[
            rows[is_filled], sources[is_filled]
        ]
        rows = rows[~is_filled]
        buckets = buckets[~is_filled]
    band_count = BUCKETS // band_size
    hashes = mix64(_BUCKET_INDICES[:band_count])
    for step in range(band_size):
        hashes = mix64(hashes + values[:, step : band_count * band_size : band_size])
    return hashes


def estimate_jaccard(
    left: np.ndarray, left_sizes: np.ndarray, right: np.ndarray, right_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the estimated Jaccard similarity and number of buckets used for each left-right pair.

    Different hashes can truncate to the same register value, so the estimate subtracts the
    expected number of collisions between unrelated sets of the given sizes.
    """
    both_empty = (left == 0).astype(np.float32) @ (right == 0).astype(np.float32).T
    matches = (
        np.array([(right == row).sum(axis=1, dtype=np.int16) for row in left])
        - both_empty
    )
    same_zeros_prob = (
        _leading_zero_probabilities(left_sizes)
        @ _leading_zero_probabilities(right_sizes).T
    )
    expected_collisions = BUCKETS * same_zeros_prob / 2**MANTISSA_BITS
    used_buckets = BUCKETS - both_empty
    return (matches - expected_collisions) / (
        used_buckets - expected_collisions
    ), used_buckets


def _leading_zero_probabilities(sizes: np.ndarray) -> np.ndarray:
    """Return the probability distribution of a register's leading-zero count for each set size."""
    thresholds = 0.5 ** np.arange(_FLOAT_BITS + 1) / BUCKETS
    return np.diff(np.exp(sizes[:, None] * np.log1p(-thresholds)))
