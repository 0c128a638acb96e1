"""Test the serialized BPE model against tiktoken on synthetic texts, including random noise."""

import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.support import rows_of
from tonemill.llm.byte_pairs import BytePairCodec
from tonemill.llm.jobs import load_multilingual_codec

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
TEXT_FRAGMENTS = [
    *" \t\n\r\x00\x1c\x85\xa0 　▁'.!7é日😀",
    "  ",
    "'s",
    "'LL",
    "the",
    "<unk>",
]


@pytest.fixture(scope="module")
def codec():
    return load_multilingual_codec()


def test_noise_and_edge_cases_match_tiktoken_and_round_trip(documents, awkward, codec):
    rng = random.Random(0)
    noise = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 12))) for _ in range(3_000)
    ]
    docs = awkward.unionByName(
        documents([*noise, "a" * 20_000]), allowMissingColumns=True
    )
    round_trip = codec.encode_and_decode("text")
    df = docs.select(
        "text", round_trip.ids, round_trip.decoded, codec.decode(codec.encode("text"))
    )
    texts, ids, decoded, decoded_separately = zip(*rows_of(df))
    assert list(ids) == brute_force.encode_with_tiktoken(texts)
    assert (
        decoded == decoded_separately == tuple((text or "").encode() for text in texts)
    )


def test_piece_scores_are_negated_ranks_and_ranks_may_have_gaps(documents):
    codec = BytePairCodec(SINGLE_BYTE_RANKS | {b"bc": 300, b"ab": 400, b"abc": 900})
    model = sentencepiece.SentencePieceProcessor(model_proto=codec.model)
    assert model.get_score([1, 256, 257, 258]) == [-1, -300, -400, -900]
    assert rows_of(documents(["abcab"]).select(codec.encode("text"))) == [([900, 400],)]


def test_unknown_and_null_ids_decode_to_null(frame):
    codec = BytePairCodec(SINGLE_BYTE_RANKS | {b"ab": 400})
    id_lists = [[400, 255], [], [399], [401], [-1], [None], None]
    rows = (
        frame("ids array<int>", zip(id_lists))
        .coalesce(1)
        .select(codec.decode("ids"))
        .collect()
    )
    assert [data for (data,) in rows] == [b"ab\xff", b"", None, None, None, None, None]


def test_invalid_utf8_becomes_replacement_characters(spark, codec):
    invalid_utf8 = F.unhex(F.lit("61FF")).cast("string")
    (decoded,) = (
        spark.range(1).select(codec.encode_and_decode(invalid_utf8).decoded).first()
    )
    assert decoded == "a�".encode()


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256 single bytes"):
        BytePairCodec({b"a": 0})
