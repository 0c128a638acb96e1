"""Byte-level BPE using a SentencePiece model built directly from token ranks.

SentencePiece merges the adjacent pair with the highest merged score, while rank-based BPE merges
the pair with the lowest merged rank. Mapping each byte to one character, using the negated rank as
the score and disabling normalization makes both produce the same tokens. No training is needed.
"""

import base64
import struct
from collections.abc import Callable, Iterable, Mapping
from functools import partial
from itertools import chain
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from tonemill.llm.batches import apply_block_udf, list_array
from tonemill.llm.corpus import encode_utf8
from tonemill.llm.fragments import PRE_TOKENIZER_PATTERN, FragmentEncoder

# Map bytes to code points starting at U+0100, which have no special meaning in SentencePiece.
_BYTE_TO_CHAR = {byte: 0x100 + byte for byte in range(256)}
_CHAR_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_CHAR.items()}

# Field numbers and enum values from the SentencePiece model's protobuf schema.
_MODEL_PIECE = 1
_MODEL_TRAINER = 2
_MODEL_NORMALIZER = 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_TYPE = 1, 2, 3
_TRAINER_MODEL_TYPE = 3
_NORMALIZER_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5
_TYPE_UNKNOWN, _TYPE_BPE = 2, 2


class BytePairCodec:
    """Encodes and decodes columns with a vocabulary that maps byte strings to their ranks.

    A token's ID is its rank, and there are no special tokens. Null text is treated as empty and
    yields no IDs; invalid UTF-8 bytes become replacement characters. All methods operate row by
    row, so document IDs, duplicate rows and other columns do not affect the result.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        if not all(bytes([byte]) in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
        if len({rank for rank in ranks.values() if 0 <= rank < 2**24}) < len(ranks):
            raise ValueError(
                "ranks must differ and be below 2**24, up to which scores are exact"
            )
        ranked_tokens = sorted((rank, token) for token, rank in ranks.items() if token)
        self.model = _serialize_model(ranked_tokens)
        self._start = partial(
            _Processor, self.model, np.array([rank for rank, _ in ranked_tokens])
        )

    @classmethod
    def from_rank_file(cls, path: str | PathLike) -> "BytePairCodec":
        """Load a codec from a local file with a Base64 token and its rank on each line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, text: Column | str) -> Column:
        """Encode text as an array of token IDs."""
        make_processor = self._start
        return apply_block_udf(
            lambda: make_processor().encode,
            "array<int>",
            encode_utf8(F.make_valid_utf8(text)),
        )

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token IDs to bytes; return null for a null array or any null or unknown ID."""
        make_processor = self._start
        return apply_block_udf(lambda: make_processor().decode, "binary", token_ids)

    def encode_and_decode(self, text: Column | str) -> Column:
        """Round-trip text in one pass, returning a struct of ``ids`` and ``decoded`` bytes."""
        make_processor = self._start
        return_type = "struct<ids: array<int>, decoded: binary>"
        return apply_block_udf(
            lambda: make_processor().encode_and_decode,
            return_type,
            encode_utf8(F.make_valid_utf8(text)),
        )


class _Processor:
    """Per-task instance of the model. ``ranks`` maps SentencePiece piece IDs to token IDs."""

    def __init__(self, model: bytes, ranks: np.ndarray):
        tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._ranks = ranks.astype(np.int32)
        pieces = tokenizer.id_to_piece(list(range(len(ranks))))
        encode = partial(
            _encode_pre_tokens,
            regex.compile(PRE_TOKENIZER_PATTERN).findall,
            tokenizer.encode,
        )
        self._encode = FragmentEncoder(encode, np.array(list(map(len, pieces))))
        tokens = [None] * (ranks[-1] + 2)
        for rank, piece in zip(ranks.tolist(), pieces):
            tokens[rank] = piece.translate(_CHAR_TO_BYTE).encode("latin-1")
        self._tokens = pa.array(tokens, pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        piece_ids, offsets = self._encode(texts)
        return list_array(self._ranks[piece_ids], offsets)

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode token IDs to bytes, mapping out-of-range IDs to the trailing null sentinel."""
        offsets = token_ids.offsets.to_numpy()
        flat_ids = (
            token_ids.values[offsets[0] : offsets[-1]]
            .fill_null(-1)
            .to_numpy()
            .astype(np.uint64)
        )
        tokens = self._tokens.take(np.minimum(flat_ids, len(self._tokens) - 1))
        decoded = pc.binary_join(list_array(tokens, offsets - offsets[0]), b"")
        return pc.if_else(token_ids.is_valid(), decoded, None)

    def encode_and_decode(self, texts: pa.Array) -> pa.Array:
        token_ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [token_ids, self.decode(token_ids)], ["ids", "decoded"]
        )


def _encode_pre_tokens(split: Callable, encode: Callable, text: str) -> Iterable[int]:
    return chain.from_iterable(
        encode(_bytes_to_piece(pre_token.encode())) for pre_token in split(text)
    )


def _bytes_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


def _serialize_model(ranked_tokens: list[tuple[int, bytes]]) -> bytes:
    """Serialize a SentencePiece model. The ``<unk>`` piece is required by the format but unused."""
    pieces = [
        _encode_protobuf_field(_PIECE_TEXT, _bytes_to_piece(token).encode())
        + _encode_protobuf_field(_PIECE_SCORE, -float(rank))
        for rank, token in ranked_tokens
    ]
    pieces.append(
        _encode_protobuf_field(_PIECE_TEXT, b"<unk>")
        + _encode_protobuf_field(_PIECE_TYPE, _TYPE_UNKNOWN)
    )
    disabled_fields = (_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_SPACES, _ESCAPE_SPACES)
    normalizer = [
        _encode_protobuf_field(_NORMALIZER_NAME, b"identity"),
        *(_encode_protobuf_field(field, 0) for field in disabled_fields),
    ]
    return (
        b"".join(_encode_protobuf_field(_MODEL_PIECE, piece) for piece in pieces)
        + _encode_protobuf_field(
            _MODEL_TRAINER, _encode_protobuf_field(_TRAINER_MODEL_TYPE, _TYPE_BPE)
        )
        + _encode_protobuf_field(_MODEL_NORMALIZER, b"".join(normalizer))
    )


def _encode_protobuf_field(field_number: int, value: bytes | float | int) -> bytes:
    """Encode a protobuf field. The low three bits of the tag hold the wire type."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
