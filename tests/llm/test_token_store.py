"""Test wavelet matrices against arrays and TokenStore against the tokenizer on synthetic text."""

from collections import Counter

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.samples import AWKWARD_IDS, AWKWARD_TEXTS, as_multiset
from tests.support import rows_of
from tonemill.llm import token_store
from tonemill.llm.fragments import resolve_tokenizer_path
from tonemill.llm.jobs import STORE_TOKENIZER_FILE
from tonemill.llm.token_store import TokenStore
from tonemill.llm.wavelet import WaveletMatrix


@pytest.mark.parametrize("length", [1, 511, 512, 513, 5_000])
@pytest.mark.parametrize("alphabet", [1, 3, 256, 70_000])
def test_wavelet_matrix_queries_match_source_array(length, alphabet):
    ids = np.random.default_rng(length).integers(alphabet, size=length)
    matrix = WaveletMatrix(*WaveletMatrix.pack(ids), length)
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    for token in {-1, 0, 2, int(ids[-1]), 2**40}:
        assert (
            matrix.occurrences(token).tolist() == np.flatnonzero(ids == token).tolist()
        )
        assert matrix.count(token) == np.sum(ids == token)


def test_wavelet_matrix_has_low_storage_overhead():
    assert sum(map(len, WaveletMatrix.pack(np.arange(2**13)))) < 1.15 * 2**13 * 13 / 8


@pytest.fixture(scope="module")
def folder(awkward, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("tokens")
    TokenStore.write(
        awkward,
        str(store_dir),
        resolve_tokenizer_path(STORE_TOKENIZER_FILE),
        0,
        shard_tokens=400,
    )
    return store_dir


@pytest.fixture(scope="module")
def sequences():
    return brute_force.encode_with_tokenizers(AWKWARD_TEXTS)


def test_edge_case_rows_round_trip_in_order_with_one_file_per_shard(
    spark, folder, sequences
):
    start_offsets = np.cumsum([0, *map(len, sequences)]).tolist()
    assert as_multiset(TokenStore(spark, str(folder)).documents()) == as_multiset(
        (doc_id, start, len(ids), np.array(ids, "<u4").tobytes())
        for doc_id, start, ids in zip(AWKWARD_IDS, start_offsets, sequences)
    )
    shards = spark.read.parquet(f"{folder}/shards")
    assert shards.count() == len(shards.inputFiles()) > 4


def test_token_counts_occurrences_and_random_access(
    spark, folder, sequences, monkeypatch
):
    monkeypatch.setattr(token_store, "PAGE_TOKENS", 300)
    store = TokenStore(spark, str(folder))
    all_tokens = sum(sequences, [])
    query_tokens = [0, all_tokens[5], 50_000]
    assert dict(rows_of(store.count(query_tokens))) == Counter(
        token for token in all_tokens if token in query_tokens
    )
    doc_offsets = [
        (doc_id, offset)
        for doc_id, ids in zip(AWKWARD_IDS, sequences)
        for offset in range(len(ids))
    ]
    assert as_multiset(store.occurrences(query_tokens)) == as_multiset(
        (token, pos, *doc_offsets[pos])
        for pos, token in enumerate(all_tokens)
        if token in query_tokens
    )
    positions = spark.range(-7, len(all_tokens) + 20, 7).toDF("position")
    assert rows_of(store.tokens_at(positions)) == list(enumerate(all_tokens))[::7]


def test_rejects_lossy_tokenizer(awkward, tmp_path):
    with pytest.raises(ValueError, match="byte-level"):
        TokenStore.write(
            awkward, str(tmp_path), resolve_tokenizer_path("word_bpe_49k.json"), 0
        )
