"""Test column expressions on edge-case inputs."""

import math
import re
from collections import Counter
from datetime import UTC, date, datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import NGram, StopWordsRemover, Tokenizer
from pyspark.sql import functions as F

from tonemill.functions.dates import parse_review_time, utc_day
from tonemill.functions.draws import poisson, uniform
from tonemill.functions.labels import label_from_name, label_from_stars, whole_stars
from tonemill.functions.text import Analyzer, letter_words, ngrams, tally, tokens
from tonemill.functions.vectors import argmax, softmax

TEXTS_STRATEGY = st.lists(
    st.text("abAB éİ'.!1\t\n\r\x0b\f\xa0 😀", max_size=12), min_size=30, max_size=60
)


@pytest.fixture(scope="module")
def apply(frame):
    """Provide a helper that evaluates a single-column function on a list of values."""

    def evaluate(column_fn, data_type, values):
        df = frame(f"value {data_type}", [[value] for value in values])
        return df.select(column_fn(F.col("value"))).toArrow().column(0).to_pylist()

    return evaluate


def test_letter_words_strips_non_letters_without_splitting(apply):
    texts = ["Don't GO", "good,bad", "g00d :) bád", "a\xa0b", " 123 ", "", None]
    expected = [["dont", "go"], ["goodbad"], ["gd", "bd"], ["ab"], [], [], []]
    assert apply(letter_words, "string", texts) == expected


def test_tokens_drops_only_trailing_empty_strings(apply):
    texts = ["A  b!", " a", "a \t", "", None, " \n", "ΟΔΟΣ"]
    expected = [["a", "", "b!"], ["", "a"], ["a"], [""], [""], [], ["οδος"]]
    assert apply(tokens, "string", texts) == expected


@given(texts=TEXTS_STRATEGY)
@settings(max_examples=5, deadline=None, database=None)
def test_letter_words_matches_python_reference(apply, texts):
    expected = [re.sub(r"[^a-z \t-\r]", "", text.lower()).split() for text in texts]
    assert apply(letter_words, "string", texts) == expected


@given(texts=TEXTS_STRATEGY, size=st.integers(1, 3))
@settings(max_examples=5, deadline=None, database=None)
def test_analyzer_matches_spark_ml_stages(frame, texts, size):
    df = frame("body string", [[text] for text in texts])
    for stage in (
        Tokenizer(inputCol="body", outputCol="words"),
        StopWordsRemover(inputCol="words", outputCol="kept", stopWords=["a", "ab"]),
        NGram(inputCol="kept", outputCol="expected", n=size),
    ):
        df = stage.transform(df)
    rows = df.select(
        "expected", Analyzer(("a", "ab"), size).terms().alias("terms")
    ).collect()
    assert [row.terms for row in rows] == [row.expected for row in rows]


def test_ngram_size_must_be_positive(spark):
    with pytest.raises(ValueError, match="at least 1"):
        ngrams(F.col("terms"), 0)


def test_tally_counts_each_term(apply):
    term_lists = [[], [""], ["b", "a", "b", "", "b", ""], ["a"] * 3]
    term_counts = [
        [(entry["term"], entry["term_count"]) for entry in entries]
        for entries in apply(tally, "array<string>", term_lists)
    ]
    assert term_counts == [sorted(Counter(terms).items()) for terms in term_lists]


def test_long_text_is_fully_processed_in_linear_time(apply):
    text = " ".join(f"w{i}" for i in range(200_000))
    assert apply(
        lambda body: F.size(tally(Analyzer((), 2).terms(body))), "string", [text]
    ) == [199_999]


def test_label_is_null_for_stars_between_class_thresholds(apply):
    stars = [-1, 0, 2, 2.5, 3, 3.5, 4, 4.5, 6, None, math.nan]
    assert apply(label_from_stars, "double", stars) == [
        0,
        0,
        0,
        None,
        2,
        None,
        1,
        1,
        1,
        None,
        None,
    ]


def test_class_names_must_match_exactly(apply):
    names = ["negative", "positive", "neutral", "Positive", " neutral", None]
    assert apply(label_from_name, "string", names) == [0, 1, 2, None, None, None]


def test_whole_stars_truncates_and_clamps_on_overflow(apply):
    stars = [4.7, -0.5, -1.5, 1e300, -1e300, None]
    assert apply(whole_stars, "double", stars) == [4, 0, -1, 2**63 - 1, -(2**63), None]


def test_review_timestamps_are_parsed_as_utc(apply):
    # The second timestamp falls in a daylight saving gap in the session time zone.
    parsed = apply(
        parse_review_time, "string", ["2024-02-29 23:59:59", "2024-03-10 02:30:00"]
    )
    assert parsed == [
        datetime(2024, 2, 29, 23, 59, 59, tzinfo=UTC),
        datetime(2024, 3, 10, 2, 30, tzinfo=UTC),
    ]


def test_invalid_and_malformed_timestamps_parse_to_null(apply):
    texts = [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 23:59:60",
        "0000-01-01 00:00:00",
        "2024-1-01 00:00:00",
        "2024-01-01T00:00:00",
        "2024-01-01 00:00:00.5",
        "2024-01-01 00:00:00\n",
        " 2024-01-01 00:00:00",
        "2024-01-01",
        "",
        None,
    ]
    assert apply(parse_review_time, "string", texts) == [None] * len(texts)


def test_utc_day_handles_pre_epoch_timestamps(apply):
    timestamps = [
        datetime(2024, 1, 1, 0, 30, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 5, UTC),
    ]
    assert apply(utc_day, "timestamp", timestamps) == [
        date(2024, 1, 1),
        date(1969, 12, 31),
    ]


def test_softmax_is_stable_and_argmax_breaks_ties_by_lowest_index(apply):
    scores = [[1e6, 1e6, -math.inf], [-1e6, 0.0, 0.0]]
    assert apply(lambda logits: softmax(logits, 3), "array<double>", scores) == [
        [0.5, 0.5, 0],
        [0, 0.5, 0.5],
    ]
    assert apply(argmax, "array<double>", scores) == [0, 1]


def test_samples_with_different_salts_are_uniform_and_independent(spark):
    samples = (
        spark.range(50_000).select(uniform(["id"], "a"), uniform(["id"], "b")).toArrow()
    )
    samples_a, samples_b = (column.to_numpy() for column in samples.columns)
    assert 0 <= samples_a.min() and samples_a.max() < 1
    assert np.histogram(samples_a, 10, (0, 1))[0] == pytest.approx(
        [5000] * 10, rel=0.06
    )
    assert abs(np.corrcoef(samples_a, samples_b)[0, 1]) < 0.02


@pytest.mark.parametrize("mean", [0.2, 4.3, 50, 800, 1e6])
def test_poisson_has_expected_mean_and_variance(spark, mean):
    samples = (
        spark.range(50_000)
        .select(poisson(mean, ["id"], "test"))
        .toArrow()
        .column(0)
        .to_numpy()
    )
    assert samples.mean() == pytest.approx(mean, abs=4 * math.sqrt(mean / len(samples)))
    assert samples.var() == pytest.approx(mean, rel=0.05)
    assert (samples == 0).mean() == pytest.approx(math.exp(-mean), abs=0.01)
