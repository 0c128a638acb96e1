"""Test the line suffix array and repeated-line removal against brute force on synthetic text."""

import random
from collections import Counter
from itertools import takewhile
from os.path import commonprefix

import pytest

from tests.llm import brute_force
from tests.llm.samples import (
    AWKWARD_IDS,
    AWKWARD_TEXTS,
    as_multiset,
    with_conflicting_columns,
)
from tests.support import physical_plan, rows_of
from tonemill.llm import line_suffixes
from tonemill.llm.corpus import Corpus
from tonemill.llm.line_suffixes import LineSuffixArray
from tonemill.llm.repeated_lines import RepeatedLines, hash_lines
from tonemill.operators.staging import staging


def test_ranks_and_lcp_lengths_match_sorted_suffixes(spark, documents, monkeypatch):
    monkeypatch.setattr(line_suffixes, "BLOCK_BITS", 3)
    sequences = ["abcabcabcabcabd", "abcabcabcabXabd", "aaaaaaaaaaaaaa", "dcba", "dcba"]
    corpus = Corpus(documents(["\n".join(lines) for lines in sequences]))
    with staging(spark, "test") as stage:
        suffix_array = LineSuffixArray(stage(hash_lines(corpus)), stage)
        rows = suffix_array.suffixes.collect()
        entries = suffix_array.entries().orderBy("rank").collect()
    line_ids = {sequences[row.key][row.position]: row.history[0] for row in rows}
    suffixes = [
        [
            line_ids[line]
            for line in takewhile("X".__ne__, sequences[row.key][row.position :])
        ]
        for row in rows
    ]
    sorted_suffixes = sorted(suffixes)
    assert len(rows) == len("".join(sequences)) - 1
    assert [row.rank for row in rows] == list(map(sorted_suffixes.index, suffixes))
    assert {entry.rank: entry.copies for entry in entries} == Counter(
        row.rank for row in rows
    )
    lcp_lengths = [
        len(commonprefix(sorted_suffixes[entry.rank - 1 : entry.rank + 1]))
        for entry in entries[1:]
    ]
    assert [entry.common for entry in entries] == [0, *lcp_lengths]


def expected(ids, texts, min_lines=1, min_chars=0):
    results = brute_force.repeated_lines(texts, min_lines, min_chars)
    for doc_id, text, (spans, cleaned_text) in zip(ids, texts, results):
        removed_chars = sum(span["end"] - span["start"] for span in spans)
        yield doc_id, (
            text.count("\n") + 1 if text else 0
        ), removed_chars, spans, cleaned_text


def random_texts(seed: int) -> list[str]:
    rng = random.Random(seed)
    lines = ["a", "a", "b", "c", "", " \t", "a long line", "another long line"]
    texts = [rng.choices([*lines, f"own{n}"], k=rng.randint(0, 7)) for n in range(60)]
    return ["\n".join(text) for text in texts + texts[3:4] * 30]


def test_single_line_runs_match_brute_force(documents):
    texts = random_texts(1)
    report = RepeatedLines(documents(texts), min_lines=1).report()
    assert as_multiset(report) == as_multiset(
        expected(range(len(texts)), texts, min_lines=1)
    )
    assert "Python" not in physical_plan(report)


def test_short_repeated_footer_is_kept_only_in_first_document(documents):
    bodies = [f"body {i}" for i in range(120)]
    texts = [f"{body}\nBack to top" for body in bodies]
    deduplicator = RepeatedLines(documents([*texts, "Back to top", "x\nown\nx"]))
    expected_texts = [texts[0], *bodies[1:], "", "x\nown"]
    assert rows_of(deduplicator.report(), "doc_id", "text") == list(
        enumerate(expected_texts)
    )
    assert rows_of(deduplicator.cleaned_documents()) == [
        row for row in enumerate(expected_texts) if row[1]
    ]


def test_runs_and_long_lines_match_brute_force_without_broadcast(documents, as_if_huge):
    texts = random_texts(2)
    report = RepeatedLines(documents(texts), min_lines=3, min_chars=11).report()
    assert as_multiset(report) == as_multiset(expected(range(len(texts)), texts, 3, 11))


@pytest.mark.parametrize("floors", [{}, {"min_lines": 2, "min_chars": 100}])
def test_edge_case_rows_match_brute_force(awkward, floors):
    deduplicator = RepeatedLines(awkward, **floors)
    expected_report = list(expected(AWKWARD_IDS, AWKWARD_TEXTS, **floors))
    assert as_multiset(deduplicator.report()) == as_multiset(expected_report)
    expected_docs = [
        (doc_id, text)
        for doc_id, _, removed_chars, _, text in expected_report
        if text or not removed_chars
    ]
    assert (
        len(expected_docs) == len(expected_report) - 2
        and deduplicator.cleaned_documents().columns == awkward.columns
    )
    assert as_multiset(deduplicator.cleaned_documents()) == as_multiset(
        with_conflicting_columns(expected_docs)
    )


def test_n_chars_is_recomputed_only_for_shortened_texts(frame):
    rows = [(0, "a\nb", 99), (1, "a\nb\né😀", 6), (2, None, None), (3, "c", None)]
    input_df = frame("doc_id bigint, text string, n_chars bigint", rows)
    cleaned_df = RepeatedLines(input_df).cleaned_documents()
    assert cleaned_df.dtypes == input_df.dtypes
    assert as_multiset(cleaned_df) == as_multiset([rows[0], (1, "é😀", 2), *rows[2:]])


def test_joins_texts_to_spans_without_sort_merge_join(documents, as_if_huge):
    texts = ["a\nfooter", "b\nfooter", "c", None]
    report = RepeatedLines(documents(texts)).report()
    plan = physical_plan(report)
    assert "SortMergeJoin" not in plan and "Union" in plan
    assert rows_of(report, "doc_id", "text") == [
        (0, texts[0]),
        (1, "b"),
        (2, "c"),
        (3, None),
    ]


def test_rejects_zero_min_lines(awkward):
    with pytest.raises(ValueError, match="at least one line"):
        RepeatedLines(awkward, min_lines=0)
