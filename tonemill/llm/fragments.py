"""Text encoding that deduplicates and caches fragments to avoid tokenizing repeated words."""

import os
from collections.abc import Callable, Iterable
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa

from tonemill.llm.batches import binary_array, sizes_to_offsets, flatten, translate

# The regex that byte-level BPE uses to split text into independently encoded pre-tokens.
PRE_TOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TOKEN_ID_DTYPE = np.dtype("<u4")
MAX_CACHE_BYTES = 64 * 2**20
# Larger blocks have fewer distinct fragments per byte.
BLOCK_BYTES = 2**21

_CACHE_ENTRY_BYTES = 120
_FRAGMENTS_PER_CALL = 256
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_IS_LETTER = bytes(bytes([byte]).isalpha() for byte in range(256))
_IS_VISIBLE = bytes(
    byte > 0x20 and byte not in _UNICODE_SPACE_LEAD_BYTES for byte in range(256)
)


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return a vocabulary file's path in ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return Path(tokenizer_dir, filename)


class FragmentEncoder:
    """Caching encoder for valid UTF-8, equivalent to a tokenizer using ``PRE_TOKENIZER_PATTERN``.

    Texts are split at two kinds of boundary where that pattern always splits: between an ASCII
    letter and an ASCII non-letter, and before a space followed by a visible character. Token ids
    of recent fragments are cached, so ``encode`` is only called for cache misses. ``token_sizes``
    maps each token id to its length in bytes.
    """

    def __init__(self, encode: Callable[[str], Iterable[int]], token_sizes: np.ndarray):
        self._encode = encode
        self._token_sizes = token_sizes
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        data, text_offsets = flatten(texts)
        boundaries = _find_fragment_boundaries(data, text_offsets)
        fragments = binary_array(data, boundaries).dictionary_encode()
        unique_fragments = fragments.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed = pa.array(self._packed_ids(unique_fragments), pa.large_binary())
        ids, id_offsets = flatten(packed.take(fragments.indices))
        return (
            ids.view(TOKEN_ID_DTYPE),
            id_offsets[np.searchsorted(boundaries, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _packed_ids(self, fragments: list[bytes]) -> list[bytes]:
        if self._known_bytes > MAX_CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        packed = list(map(self._known.get, fragments))
        miss_indices = [index for index, ids in enumerate(packed) if ids is None]
        uncached = [fragments[index] for index in miss_indices]
        for index, fragment, ids in zip(
            miss_indices, uncached, self._encode_each(uncached)
        ):
            packed[index] = self._known[fragment] = ids
        return packed

    def _encode_each(self, fragments: list[bytes]) -> np.ndarray:
        """Encode fragments, batching adjacent ones when concatenation preserves their boundary."""
        text = b"".join(fragments)
        offsets = sizes_to_offsets(list(map(len, fragments)))
        is_batch_boundary = ~np.isin(
            offsets,
            _find_fragment_boundaries(np.frombuffer(text, np.uint8), offsets[:0]),
        )
        is_batch_boundary[::_FRAGMENTS_PER_CALL] = is_batch_boundary[-1] = True
        batches = (
            text[start:end].decode()
            for start, end in pairwise(offsets[is_batch_boundary].tolist())
        )
        ids = np.fromiter(
            chain.from_iterable(map(self._encode, batches)), TOKEN_ID_DTYPE
        )
        id_offsets = np.searchsorted(sizes_to_offsets(self._token_sizes[ids]), offsets)
        self._known_bytes += (
            _CACHE_ENTRY_BYTES * len(fragments) + len(text) + ids.nbytes
        )
        return binary_array(ids, TOKEN_ID_DTYPE.itemsize * id_offsets).to_numpy(
            zero_copy_only=False
        )


def _find_fragment_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    is_letter = translate(data, _IS_LETTER).view(bool)
    is_visible = translate(data, _IS_VISIBLE).view(bool)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[:-2] |= (data[:-1] == ord(" ")) & is_visible[1:]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
