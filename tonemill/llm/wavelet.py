"""Wavelet matrix for one shard of token ids.

There is one bit plane per id bit, most significant first. Between planes, the ids are stably
partitioned by the current bit, zeros before ones. A rank query therefore maps a position from one
plane to the next, so the sequence can be queried without decoding it.
"""

import numpy as np

# The rank directory stores one 32-bit count per block, a space overhead of 1/16 per plane.
BLOCK_BITS = 512

_WORD_STARTS = np.arange(0, BLOCK_BITS, 64)


class BitPlane:
    """A bit vector with constant-time rank and binary-search select."""

    def __init__(self, blocks: np.ndarray, block_ranks: np.ndarray, length: int):
        self._blocks = blocks
        self._ones_before = block_ranks.astype(np.int64)
        self._length = length
        self.zeros = length - int(self.rank(np.array([length]))[0])

    def bits(self) -> np.ndarray:
        """Unpack the plane into a boolean array."""
        packed = self._blocks.view(np.uint8)
        return np.unpackbits(packed, count=self._length, bitorder="little").view(bool)

    def bits_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._blocks.view(np.uint8).ravel()[positions >> 3] >> (positions & 7) & 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block, offsets = np.divmod(positions, BLOCK_BITS)
        excess_bits = 64 - np.clip(offsets[:, None] - _WORD_STARTS, 0, 64)
        words = self._blocks[block] << excess_bits.astype(np.uint64)
        return self._ones_before[block] + np.bitwise_count(words).sum(
            axis=1, dtype=np.int64
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th ``bit`` for each zero-based k in ``ranks``."""
        block_starts = BLOCK_BITS * np.arange(len(self._blocks))
        directory = self._ones_before if bit else block_starts - self._ones_before
        positions = block_starts[np.searchsorted(directory, ranks, "right") - 1]
        step = BLOCK_BITS
        while step := step // 2:
            ones = self.rank(positions + step)
            candidate_ranks = ones if bit else positions + step - ones
            positions = positions + step * (candidate_ranks <= ranks)
        return positions

    def descend(self, bits: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Map positions to the next plane for ids with the given ``bits`` in this plane."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class WaveletMatrix:
    """A sequence of ``length`` ids, backed by the two byte strings returned by ``pack``."""

    def __init__(self, planes: bytes, directory: bytes, length: int):
        block_count = length // BLOCK_BITS + 1
        blocks = np.frombuffer(planes, "<u8").reshape(
            -1, block_count, len(_WORD_STARTS)
        )
        counts = np.frombuffer(directory, "<u4").reshape(-1, block_count)
        self._planes = [
            BitPlane(*parts, length) for parts in zip(blocks, counts, strict=True)
        ]
        self.length = length

    @staticmethod
    def pack(ids: np.ndarray) -> tuple[bytes, bytes]:
        """Serialize a non-empty sequence into bit planes and their rank directory."""
        max_id = max(int(ids.max()), 1)
        ids = ids.astype(np.min_scalar_type(max_id))
        shape = (max_id.bit_length(), len(ids) // BLOCK_BITS + 1, len(_WORD_STARTS))
        planes = np.zeros(shape, "<u8")
        for plane, shift in zip(planes, reversed(range(len(planes)))):
            bits = (ids & (1 << shift)) != 0
            packed = np.packbits(bits, bitorder="little")
            plane.view(np.uint8).ravel()[: len(packed)] = packed
            ids = np.concatenate([ids.compress(~bits), ids.compress(bits)])
        popcounts = np.bitwise_count(planes).sum(axis=2)
        return (
            planes.tobytes(),
            (popcounts.cumsum(axis=1) - popcounts).astype("<u4").tobytes(),
        )

    def decode(self) -> np.ndarray:
        """Decode the full sequence by inverting the stable partitions, last plane first."""
        ids = np.zeros(self.length, np.min_scalar_type(2 ** len(self._planes) - 1))
        for shift, plane in enumerate(reversed(self._planes)):
            bits = plane.bits()
            partitioned_ids = ids
            ids = np.empty_like(ids)
            ids[np.flatnonzero(~bits)] = partitioned_ids[: plane.zeros]
            ids[np.flatnonzero(bits)] = partitioned_ids[plane.zeros :] | (1 << shift)
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token id at each position."""
        ids = np.zeros(len(positions), np.int64)
        for plane in self._planes:
            bits = plane.bits_at(positions)
            ids = ids << 1 | bits
            positions = plane.descend(bits, positions)
        return ids

    def count(self, token: int) -> int:
        """Count the occurrences of a token id."""
        return len(self._bottom_range(token))

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of a token id in ascending order."""
        bottom_range = self._bottom_range(token)
        positions = np.arange(bottom_range.start, bottom_range.stop)
        for shift, plane in enumerate(reversed(self._planes)):
            bit = token >> shift & 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _bottom_range(self, token: int) -> range:
        """Return the contiguous range a token id occupies after the final stable partition."""
        if not 0 <= token < 2 ** len(self._planes):
            return range(0)
        bounds = np.array([0, self.length])
        for plane, shift in zip(self._planes, reversed(range(len(self._planes)))):
            bounds = plane.descend(token >> shift & 1, bounds)
        return range(*bounds)
