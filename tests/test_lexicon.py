"""Tests for lexicon construction and word counting. All words and texts are synthetic."""

import pytest

from tests.support import assert_same_rows, physical_plan, rows_of
from tonemill.operators.lexicon import Lexicon, classify_entries, get_invalid_entries
from tonemill.operators.lexicon_audit import propagate_polarity
from tonemill.plans.lexicon import build_lexicon
from tonemill.plans.tables import Tables
from tonemill.schema import WORD_COUNTS

LEXICON_SCHEMA = "line_no bigint, word string, polarity string"
EXPECTED_COUNTS = {
    "GOOD good, good!": (0, 3, 0),
    "not good": (0, 1, 0),
    "good\nbad okay": (1, 1, 1),
    "good,bad g00d :) bád": (0, 0, 0),
    "": (0, 0, 0),
    None: (0, 0, 0),
}


def test_neutral_polarity_range_is_inclusive(frame):
    classes = {
        "0.11": 1,
        "+2": 1,
        ".5": 1,
        "0.1": 2,
        "0": 2,
        "-0.10": 2,
        "-0.11": 0,
        " -3. ": 0,
    }
    entries = frame(LEXICON_SCHEMA, [(1, polarity, polarity) for polarity in classes])
    assert dict(rows_of(classify_entries(entries))) == {
        k.strip(): v for k, v in classes.items()
    }


def test_scientific_notation_is_valid_when_finite(frame):
    entries = frame(
        LEXICON_SCHEMA,
        [(1, polarity, polarity) for polarity in ("1e3", "-2.5E-1", "1e999")],
    )
    assert rows_of(classify_entries(entries)) == [("-2.5e-1", 0), ("1e3", 1)]
    assert rows_of(get_invalid_entries(entries), "polarity") == [("1e999",)]


def test_every_skipped_entry_is_reported(spark, frame, tmp_path, delivered):
    invalid_rows = [(line_no, f"word{line_no}", "n/a") for line_no in range(120)]
    frame(LEXICON_SCHEMA, [*invalid_rows, (-1, "good", "1")]).write.parquet(
        str(tmp_path / "lexicon.parquet")
    )
    assert rows_of(build_lexicon(spark, str(tmp_path))) == [("good", 1)]
    assert rows_of(delivered("skipped_lexicon_entries")) == invalid_rows


def test_deduplication_keeps_last_valid_entry_per_word(frame):
    valid_rows = [(2, "\tGood ", "-2"), (1, "good", "2"), (3, " ", "1"), (4, None, "1")]
    invalid_rows = [
        (5, "good", "1,5"),
        (6, "good", None),
        (7, "good", "NaN"),
        (8, "good", "1d"),
    ]
    entries = frame(LEXICON_SCHEMA, valid_rows + invalid_rows)
    assert rows_of(classify_entries(entries)) == [("", 1.0), ("good", 0.0)]
    assert rows_of(get_invalid_entries(entries)) == invalid_rows


def test_rejects_lexicon_too_large_to_broadcast(lexicon):
    with pytest.raises(ValueError, match="more than 2 rows"):
        Lexicon(lexicon.table, max_words=2)


def test_words_are_counted_by_class(frame, lexicon):
    texts = frame("body string", [[body] for body in EXPECTED_COUNTS] * 2)
    word_counts = lexicon.with_word_counts(texts)
    assert word_counts.columns == ["body", *WORD_COUNTS]
    assert [(body, *EXPECTED_COUNTS[body]) for (body,) in rows_of(texts)] == rows_of(
        word_counts
    )


def test_empty_lexicon_returns_zero_counts(frame, lexicon):
    word_counts = Lexicon(lexicon.table.limit(0)).with_word_counts(
        frame("body string", [["good  one"]])
    )
    assert rows_of(word_counts) == [("good  one", 0, 0, 0)]


def test_word_counting_tokenizes_once_without_shuffle(spark, tiny_data, lexicon):
    plan = physical_plan(
        lexicon.with_word_counts(Tables(spark, tiny_data).read("stored_reviews"))
    )
    assert "Exchange" not in plan
    assert plan.count("regexp_replace") == 1


def test_polarity_propagation_is_unchanged_above_broadcast_limit(spark, tiny_data):
    tables = Tables(spark, tiny_data)
    inputs = (tables.read("stored_reviews"), tables.lexicon(), tables.analyzer())
    assert_same_rows(
        propagate_polarity(*inputs, passes=2, min_reviews=1, max_broadcast_words=50),
        propagate_polarity(*inputs, passes=2, min_reviews=1),
    )
