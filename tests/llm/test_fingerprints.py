"""Test paragraph sketch subtraction and decoding by peeling on synthetic texts."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import AWKWARD_TEXTS, generate_text
from tests.support import rows_of
from tonemill.llm.fingerprints import (
    CELLS_PER_SUBTABLE,
    NUM_SUBTABLES,
    compare_fingerprints,
    compare_versions,
    fingerprint,
    paragraph_digests,
)

VERSION_PAIR_SCHEMA = "old string, new string"


def likeness(*texts) -> float:
    old, new = (Counter((text or "").encode().splitlines()) for text in texts)
    intersection, union = (
        sum(map(len, lines.elements())) for lines in (old & new, old | new)
    )
    return intersection / union if union else 1.0


def test_peeling_recovers_exact_paragraph_diff(frame):
    texts = [*AWKWARD_TEXTS, "same\n" * 7, "same\r\n" * 3 + "one"]
    pairs = frame(
        VERSION_PAIR_SCHEMA, [(old, new) for old in texts for new in texts[::2]]
    )
    digests = map(paragraph_digests, pairs.columns)
    rows = pairs.select("*", *digests, compare_versions("old", "new")).collect()
    for old, new, old_digests, new_digests, diff in rows:
        assert diff.removed == sorted(set(old_digests) - set(new_digests))
        assert diff.added == sorted(set(new_digests) - set(old_digests))
        assert diff.likeness == pytest.approx(likeness(old, new))


def test_sketch_size_scales_with_diff_size_not_text_length(frame):
    long_text = generate_text(50_000)
    pairs = frame(
        VERSION_PAIR_SCHEMA,
        [
            (long_text, f"{long_text}\nadded"),
            (generate_text(2_000, 1), generate_text(2_000, 2)),
        ],
    )
    (small_diff_cells,), (large_diff_cells,) = rows_of(
        pairs.select(compare_versions("old", "new").cells)
    )
    assert small_diff_cells == NUM_SUBTABLES * CELLS_PER_SUBTABLE < large_diff_cells


def test_stored_fingerprints_recover_small_diffs(frame):
    pairs = frame(
        VERSION_PAIR_SCHEMA,
        [
            (generate_text(900), generate_text(890)),
            (generate_text(900), generate_text(900, 1)),
        ],
    )
    stored_diff = compare_fingerprints(fingerprint("old"), fingerprint("new"))
    null_diff = compare_fingerprints(fingerprint("old"), F.lit(None))
    small, large = pairs.select(
        stored_diff, compare_versions("old", "new"), null_diff
    ).collect()
    assert small[0] == small[1] and len(small[0].removed) == 1
    assert large[0] is None and large[1].likeness == 0 and small[2] is None


def test_fingerprints_depend_only_on_paragraphs(awkward):
    rows = rows_of(awkward.select("text", fingerprint("text")))
    assert len({len(fp) for _, fp in rows}) == 1
    for text, fp in rows:
        assert all(
            (fp == other_fp) == (likeness(text, other) == 1) for other, other_fp in rows
        )


def test_empty_input_returns_no_rows(frame):
    empty_df = frame(VERSION_PAIR_SCHEMA, [])
    assert (
        empty_df.select(fingerprint("old"), compare_versions("old", "new")).collect()
        == []
    )
