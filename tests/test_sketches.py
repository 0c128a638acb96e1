"""Test that sketch estimates stay within their documented error bounds."""

import pytest

from tests.support import rows_of, run_sql
from tonemill import schema
from tonemill.operators.sketches import estimate_class_cardinalities
from tonemill.plans import corpus, corpus_sql


@pytest.fixture(scope="module", params=["sf0.001", "sf0.1"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_cardinalities(spark, data_dir):
    exact = rows_of(run_sql(data_dir, corpus_sql.EXACT_CARDINALITIES))
    estimated = rows_of(corpus.approx_class_cardinalities(spark, data_dir))
    for estimated_row, exact_row in zip(estimated, exact, strict=True):
        assert estimated_row[:2] == exact_row[:2]
        assert estimated_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_frequent_terms(spark, data_dir):
    exact = dict(rows_of(run_sql(data_dir, corpus_sql.EXACT_TERM_OCCURRENCES)))
    total = sum(exact.values())
    estimated = rows_of(corpus.approx_frequent_terms(spark, data_dir))
    assert {term for term, count in exact.items() if count >= 0.001 * total} <= {
        term for term, *_ in estimated
    }
    for term, occurrences, total_terms in estimated:
        assert total_terms == total
        assert exact[term] >= 0.0008 * total
        assert abs(occurrences - exact[term]) <= 0.0002 * total


def test_length_quantiles(spark, data_dir):
    exact = run_sql(data_dir, corpus_sql.REVIEW_LENGTHS).to_pandas()
    estimated = rows_of(corpus.approx_length_quantiles(spark, data_dir))
    assert len(estimated) == 18
    for label, quantile, review_count, word_count in estimated:
        lengths = exact.loc[exact["label"] == label, "word_count"]
        assert review_count == len(lengths) and (lengths == word_count).any()
        assert (lengths < word_count).mean() <= quantile + 0.005
        assert (lengths <= word_count).mean() >= quantile - 0.005


def test_empty_table_returns_zero_total_row(frame):
    assert rows_of(estimate_class_cardinalities(frame(schema.REVIEW, []))) == [
        ("all", 0, 0, 0, 0)
    ]
