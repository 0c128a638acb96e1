"""Test the corpus pipeline stages on injected cases. All texts are synthetic, some low quality."""

import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_ROWS, as_multiset, generate_text
from tests.support import rows_of

CLEAN_TEXTS = [generate_text(40, seed) for seed in range(100, 140)]
LOW_QUALITY_TEXTS = [
    "!! ".join(generate_text(30, seed).split()).upper() for seed in range(200, 220)
]
BENCHMARK_ITEM = generate_text(12, 300)
LONG_TEXT = generate_text(200, 301, per_line=200)
INJECTED_TEXTS = {
    "junk": "!! ".join(generate_text(30, 302).split()).upper(),
    "copy": CLEAN_TEXTS[0],
    "quoting": f"{generate_text(24, 303)}\n{CLEAN_TEXTS[1]}",
    "essay": LONG_TEXT,
    "near copy": f"{LONG_TEXT} indeed",
    "leak": f"{generate_text(24, 304)} {BENCHMARK_ITEM}",
}


@pytest.fixture(scope="module")
def data_dir(frame, documents, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = list(enumerate([1] * len(CLEAN_TEXTS) + [0] * len(LOW_QUALITY_TEXTS)))
    documents(
        [*CLEAN_TEXTS, *LOW_QUALITY_TEXTS, *INJECTED_TEXTS.values()]
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    frame("doc_id bigint, quality int", labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    frame("item_id bigint, text string", [(1, BENCHMARK_ITEM)]).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_every_planted_case_is_caught_and_clean_documents_stay(spark, data_dir):
    injected_ids = {
        name: doc_id
        for doc_id, name in enumerate(
            INJECTED_TEXTS, len(CLEAN_TEXTS) + len(LOW_QUALITY_TEXTS)
        )
    }
    expected_texts = {
        **dict(enumerate(CLEAN_TEXTS)),
        injected_ids["quoting"]: generate_text(24, 303),
        injected_ids["essay"]: LONG_TEXT,
    }
    assert rows_of(corpus_pipeline.run(spark, data_dir)) == [
        (doc_id, len(tokens), tokens, True)
        for doc_id, tokens in zip(
            expected_texts, brute_force.encode_with_tiktoken(expected_texts.values())
        )
    ]


@pytest.mark.exhaustive
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, data_dir, losing_shuffles
):
    test_every_planted_case_is_caught_and_clean_documents_stay(spark, data_dir)


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_schema_on_empty_input(spark, awkward, data_dir, name):
    result_df = dict(corpus_pipeline.STAGES)[name](spark, awkward.limit(0), data_dir)
    assert result_df.dtypes == awkward.dtypes and result_df.collect() == []


def test_first_and_last_stages_handle_edge_case_rows(spark, awkward, data_dir):
    filtered_df = corpus_pipeline.filter_by_quality(spark, awkward, data_dir)
    assert as_multiset(filtered_df) == as_multiset(awkward)
    encoded_df = corpus_pipeline.encode_tokens(spark, awkward, data_dir)
    assert rows_of(encoded_df, "decodes_to_text") == [(True,)] * len(EDGE_CASE_ROWS)
    assert (
        corpus_pipeline.encode_tokens(spark, awkward.limit(0), data_dir).collect() == []
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, data_dir, tiny_data, tmp_path, monkeypatch
):
    stage_calls = []

    def make_filter_stage(condition):
        def stage(spark, docs, sf_dir):
            stage_calls.append(condition)
            return docs.filter(condition)

        return stage

    def run_with_filters(*conditions):
        stages = [
            (f"stage_{index}", make_filter_stage(condition))
            for index, condition in enumerate(conditions)
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        corpus_pipeline.main(
            ["--data", data_dir, "--output", output_dir, "--work", work_dir]
        )

    monkeypatch.setattr(corpus_pipeline, "logging_session", lambda: spark)
    output_dir = f"{tmp_path}/output"
    work_dir = f"{tmp_path}/work"
    failing_condition = "assert_true(doc_id < 0, 'made-up failure') IS NULL"
    with pytest.raises(Exception, match="made-up failure"):
        run_with_filters("doc_id < 4", failing_condition)
    run_with_filters("doc_id < 4", "doc_id > 1")
    assert stage_calls == ["doc_id < 4", failing_condition, "doc_id > 1"]
    assert rows_of(spark.read.parquet(output_dir), "doc_id") == [(2,), (3,)]
    with pytest.raises(ValueError, match="holds a run over"):
        corpus_pipeline.run(spark, tiny_data, work_dir)
