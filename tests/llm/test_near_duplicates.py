"""Test HyperMinHash sketches, connected components and near-duplicate grouping.

Groups are checked against a brute-force reference. All texts are synthetic.
"""

import random

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.samples import (
    AWKWARD_IDS,
    EDGE_CASE_ROWS,
    AWKWARD_TEXTS,
    as_multiset,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows_of
from tonemill.llm import hyperminhash, near_duplicates
from tonemill.llm.components import connected_components
from tonemill.llm.near_duplicates import NearDuplicates, SimilarityConfig
from tonemill.operators.staging import staging


def overlapping_sketches(n_shared: int, n_unique: int, n_pairs: int):
    hashes = np.random.default_rng(0).integers(
        2**64, size=(n_pairs, n_shared + 2 * n_unique), dtype="u8"
    )
    sides = hashes[:, : n_shared + n_unique], hashes[:, n_unique:]
    return [hyperminhash.compute_registers(list(np.sort(side))) for side in sides]


def test_register_stores_leading_zeros_and_mantissa_of_min_hash():
    hashes = np.array(
        [3 << 56 | 0b00001_0110000001_111 << 38, 3 << 56 | 1 << 55], np.uint64
    )
    filled, empty = hyperminhash.compute_registers([hashes, hashes[:0]])
    assert filled[3] == (4 + 1) << 10 | 0b0110000001
    assert np.count_nonzero(filled) == 1 and not empty.any()


@pytest.mark.parametrize(("shared", "own"), [(8, 1), (400, 50), (4_000, 2_000)])
def test_jaccard_estimates_are_unbiased(shared, own):
    left, right = overlapping_sketches(shared, own, 200)
    sizes = np.full(200, shared + own)
    estimate, _ = hyperminhash.estimate_jaccard(left, sizes, right, sizes)
    assert estimate.diagonal().mean() == pytest.approx(
        shared / (shared + 2 * own), abs=0.01
    )


def test_jaccard_estimate_corrects_for_collisions_between_disjoint_sets():
    left, right = overlapping_sketches(0, 5_000, 200)
    sizes = np.full(200, 5_000)
    estimate, _ = hyperminhash.estimate_jaccard(left, sizes, right, sizes)
    assert abs(estimate.mean()) < 0.15 * (left[:, None] == right).mean()


@pytest.mark.parametrize(("shared", "own"), [(8, 1), (400, 50)])
def test_sets_at_threshold_share_lsh_band_and_disjoint_sets_do_not(shared, own):
    sketches = overlapping_sketches(shared, own, 2_000)
    left, right = (
        hyperminhash.band_hashes(side, SimilarityConfig().band_size)
        for side in sketches
    )
    assert (left == right).any(axis=1).all() and not (left == right[::-1]).any()


def test_connected_components_of_shuffled_chain_and_star(spark, frame):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 130)),
        (7, 7),
        (500, 500),
    ]
    with staging(spark, "test") as stage:
        roots = rows_of(connected_components(frame("a long, b long", edges), stage))
    star = [(node, 100) for node in [*range(101, 130), 999]]
    assert roots == [(node, 0) for node in range(1, 40)] + star


def expected_groups(ids, texts, width):
    roots = brute_force.near_duplicate_roots(texts, width)
    return [
        (ids[index], len(brute_force.shingles(text, width)), ids[root], root == index)
        for index, (text, root) in enumerate(zip(texts, roots))
    ]


def test_finds_all_duplicates_among_many_texts_near_threshold(
    documents, monkeypatch, as_if_huge
):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 8)
    rng = random.Random(0)
    base_words = generate_text(100).split()

    def replace_words(words, count):
        positions = rng.sample(range(len(words)), count)
        return [
            f"new{rng.random()}" if i in positions else word
            for i, word in enumerate(words)
        ]

    variants = [replace_words(base_words, rng.randint(3, 5)) for _ in range(90)]
    near_copies = [replace_words(words, 5) for words in variants[-40:]]
    texts = [" ".join(words) for words in variants + near_copies + variants[-1:] * 60]
    texts += ["a b c d e", "a b c d e f", "a b c d e f g h"]
    groups = NearDuplicates(documents(texts), SimilarityConfig(2, 80)).groups()
    assert rows_of(groups) == expected_groups(range(len(texts)), texts, 2)


def test_finds_pairs_when_first_bucket_member_is_dissimilar(documents, monkeypatch):
    def hash_to_single_bucket(registers, _):
        return np.zeros((len(registers), 1), np.uint64)

    monkeypatch.setattr(near_duplicates, "band_hashes", hash_to_single_bucket)
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 4)
    texts = [f"{generate_text(60, i // 2)} end{i}" for i in range(1, 30)]
    groups = NearDuplicates(documents(texts)).groups()
    assert rows_of(groups) == expected_groups(range(len(texts)), texts, 5)


def test_texts_sharing_a_template_are_not_compared_pairwise(documents, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 10)
    tile_row_counts = []
    original_attach = near_duplicates._attach

    def attach_spy(members, by_key):
        tile_row_counts.append(members.filter("low_block > 0").count())
        return original_attach(members, by_key)

    monkeypatch.setattr(near_duplicates, "_attach", attach_spy)
    texts = [
        f"{generate_text(100)} {generate_text(18, seed)}" for seed in range(1, 200)
    ]
    texts += [
        f"{texts[-1]} again",
        *(f"{generate_text(100)} {generate_text(11, seed)}" for seed in (200, 201)),
    ]
    groups = NearDuplicates(documents(texts), SimilarityConfig(2, 80)).groups()
    assert rows_of(groups) == expected_groups(range(len(texts)), texts, 2)
    assert groups.filter("NOT kept").count() == 2 and not any(tile_row_counts)


def test_comparisons_do_not_rescan_full_corpus(documents, monkeypatch):
    lookup_sizes = []
    original_attach = near_duplicates._attach

    def attach_spy(members, by_key):
        lookup_sizes.append(by_key.count())
        return original_attach(members, by_key)

    monkeypatch.setattr(near_duplicates, "_attach", attach_spy)
    texts = [
        *(generate_text(100, seed) for seed in range(50)),
        f"{generate_text(100, 7)} again",
    ]
    groups = NearDuplicates(documents(texts)).groups()
    assert rows_of(groups.filter("NOT kept"), "doc_id", "component_id") == [(50, 7)]
    assert set(lookup_sizes) == {2}


def test_handles_edge_case_rows(awkward):
    dedup = NearDuplicates(awkward)
    expected = expected_groups(AWKWARD_IDS, AWKWARD_TEXTS, 5)
    assert as_multiset(dedup.groups()) == as_multiset(expected)
    kept_rows = [row for row, (*_, is_kept) in zip(EDGE_CASE_ROWS, expected) if is_kept]
    assert dedup.kept_documents().columns == awkward.columns
    assert as_multiset(dedup.kept_documents()) == as_multiset(
        with_conflicting_columns(kept_rows)
    )
