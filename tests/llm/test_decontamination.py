"""Test benchmark n-gram matching against a brute-force reference on synthetic texts and items."""

import random

from tests.llm import brute_force
from tests.llm.samples import (
    AWKWARD_IDS,
    EDGE_CASE_ROWS,
    AWKWARD_TEXTS,
    as_multiset,
    generate_text,
    with_conflicting_columns,
)
from tests.support import physical_plan, rows_of
from tonemill.llm import decontamination
from tonemill.llm.decontamination import BenchmarkOverlap

BENCHMARK_SCHEMA = "item_id bigint, text string"


def expected(ids, texts, items, width):
    for doc_id, (n_words, spans, item_ids) in zip(
        ids, brute_force.benchmark_hits(texts, items, width)
    ):
        yield doc_id, n_words, sum(
            span["end"] - span["start"] for span in spans
        ), spans, item_ids


def test_matches_items_of_any_length_without_broadcast(
    frame, documents, monkeypatch, as_if_huge
):
    monkeypatch.setattr(decontamination, "MAX_SHINGLE_BROADCAST_BYTES", -1)
    rng = random.Random(0)

    def generate_words(count):
        return "".join(
            rng.choices(["a ", "A, ", "a_", "é\n", "É-", "😀\xa07 "], k=count)
        )

    texts = [generate_words(rng.randint(0, 30)) for _ in range(80)]
    items = [(length % 9, generate_words(length)) for length in range(1, 14)]
    report = BenchmarkOverlap(
        documents(texts), frame(BENCHMARK_SCHEMA, items), 5, shingle_words=3
    ).report()
    assert as_multiset(report) == as_multiset(expected(range(80), texts, items, 5))
    assert "Python" not in physical_plan(report)


def test_lower_containment_threshold_matches_window_with_one_word_changed(
    frame, documents
):
    item = generate_text(10).split()
    single_edits = [[*item[:i], "other", *item[i + 1 :]] for i in range(10)]
    double_edit = ["two", *item[1:9], "changes"]
    docs = documents(
        [" ".join(words) for words in [*single_edits, double_edit, item[1:]]]
    )
    benchmark = frame(BENCHMARK_SCHEMA, [(1, " ".join(item))])
    overlap = BenchmarkOverlap(docs, benchmark, min_percent=90, shingle_words=1)
    assert rows_of(overlap.clean_documents(), "doc_id") == [(10,), (11,)]


def test_handles_edge_cases_in_documents_and_benchmark(frame, awkward):
    items = [
        (1, None),
        (2, "?!"),
        (None, "ONE"),
        (10, generate_text(20, 1)),
        (9, generate_text(15, 1)),
    ] * 2
    overlap = BenchmarkOverlap(
        awkward, frame(BENCHMARK_SCHEMA, items).selectExpr("*", "1 AS words")
    )
    expected_report = list(expected(AWKWARD_IDS, AWKWARD_TEXTS, items, 10))
    assert as_multiset(overlap.report()) == as_multiset(expected_report)
    clean = [
        row
        for row, (_, _, hits, *_) in zip(EDGE_CASE_ROWS, expected_report)
        if not hits
    ]
    assert overlap.clean_documents().columns == awkward.columns
    assert as_multiset(overlap.clean_documents()) == as_multiset(
        with_conflicting_columns(clean)
    )


def test_empty_benchmark_produces_no_matches(frame, documents):
    report = BenchmarkOverlap(
        documents(["two words"]), frame(BENCHMARK_SCHEMA, [])
    ).report()
    assert rows_of(report) == [(0, 2, 0, [], [])]
