"""Test suffix arrays and substring deduplication against brute force on synthetic texts."""

import random
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.samples import AWKWARD_IDS, AWKWARD_TEXTS, as_multiset, generate_text
from tonemill.llm import repeated_bytes, window_search
from tonemill.llm.repeated_bytes import remove_repeated_bytes
from tonemill.llm.suffix_arrays import build_lcp_array, build_suffix_array

BYTE_FRAGMENT_STRATEGY = st.sampled_from([b"\0", b"\xff", b"ab", b"a" * 9, b"\0" * 11])


@settings(deadline=None)
@given(
    st.lists(BYTE_FRAGMENT_STRATEGY, min_size=1, max_size=25).map(b"".join),
    st.integers(1, 300),
)
def test_suffix_array_is_sorted_and_lcp_array_is_correct(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    prefixes = [text[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(text))) and prefixes == sorted(
        prefixes
    )
    expected_lcp = [0, *(len(commonprefix(pair)) for pair in pairwise(prefixes))]
    assert build_lcp_array(data, suffix_array, depth).tolist() == expected_lcp


def expected(ids, texts, length):
    for doc_id, text, (spans, remaining) in zip(
        ids, texts, brute_force.repeated_bytes(texts, length)
    ):
        n_bytes = len((text or "").encode())
        yield doc_id, n_bytes, n_bytes - len(remaining), spans, remaining


@pytest.mark.parametrize("length", [12, 100])
def test_small_shards_and_split_anchors_match_reference(
    documents, monkeypatch, as_if_huge, length
):
    monkeypatch.setattr(repeated_bytes, "STRETCH_WINDOWS", 150)
    monkeypatch.setattr(repeated_bytes, "PART_BYTES", 500)
    monkeypatch.setattr(repeated_bytes, "PART_PASSAGES", 8)
    monkeypatch.setattr(window_search, "_MERGE_BLOCK_BYTES", 2_000)
    rng = random.Random(length)
    fragments = [
        generate_text(n_words, n_words) for n_words in (1, 2, 8, 13, 15, 30)
    ] + ["é", "\0" * 70, "ab" * 60]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in range(80)]
    texts += ["x" * (length - 1), "x" * length, "y" * (length + 1), *[texts[1]] * 40]
    result = remove_repeated_bytes(documents(texts), length, shard_bytes=700)
    assert as_multiset(result) == as_multiset(
        expected(range(len(texts)), texts, length)
    )


def test_handles_edge_case_rows(awkward):
    result = remove_repeated_bytes(awkward)
    assert as_multiset(result) == as_multiset(expected(AWKWARD_IDS, AWKWARD_TEXTS, 100))
