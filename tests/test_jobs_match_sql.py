"""Test that every job with an exact result matches its DuckDB reference query."""

import os

import pytest

from tests.support import assert_same_rows, run_sql, get_reference_sql
from tonemill.plans import ingestion, ingestion_sql
from tonemill.plans.registry import JOBS


@pytest.fixture(params=["sf0.01", pytest.param("odd", marks=pytest.mark.exhaustive)])
def data_dir(request, data_root):
    dataset_dir = f"{data_root}/{request.param}"
    if not os.path.isdir(dataset_dir):
        pytest.skip(f"there is no {dataset_dir}")
    return dataset_dir


@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_reference_sql(spark, data_dir, name):
    assert_same_rows(
        JOBS[name](spark, data_dir), run_sql(data_dir, get_reference_sql(name))
    )


def test_prepared_texts_match_reference_sql_and_have_unique_row_ids(spark, data_dir):
    prepared = ingestion.prepare_new_texts(spark, data_dir).toArrow()
    assert len(prepared["row_id"].drop_null().unique()) == len(prepared)
    expected = run_sql(data_dir, ingestion_sql.COUNTED_LABELLED_TEXTS)
    assert_same_rows(prepared.drop("row_id"), expected)
