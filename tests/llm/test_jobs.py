"""Test the built-in corpus jobs against brute-force references on sample and empty tables."""

import hashlib
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm import brute_force
from tests.support import rows_of
from tonemill.llm import jobs


def sha256(data: bytes | str) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def covered(spans: list[dict]) -> int:
    return sum(span["end"] - span["start"] for span in spans)


@pytest.fixture(scope="module")
def table(tiny_data):
    return pq.read_table(f"{tiny_data}/documents.parquet").sort_by("doc_id").to_pydict()


@pytest.fixture(scope="module")
def texts(table):
    return table["text"]


@pytest.fixture(scope="module")
def results(spark, tiny_data, table):
    """Return a job runner that asserts one row per document and returns the rows without ids."""

    def run_job(job):
        rows = rows_of(job(spark, tiny_data).drop("spans"))
        assert [row[0] for row in rows] == table["doc_id"]
        return [row[1:] for row in rows]

    return run_job


def test_predicts_quality_of_held_out_documents(spark, small_data):
    labels = jobs.read_table(spark, small_data, "labels")
    rows = jobs.quality_scores(spark, small_data).join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    for label in (0, 1):
        held_out_rows = [row for row in rows if row.held_out and row.quality == label]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.9


def test_held_out_labels_do_not_leak_into_training(spark, tiny_data, tmp_path):
    labels = jobs.read_table(spark, tiny_data, "labels")
    flipped = labels.quality.bitwiseXOR(jobs.is_held_out().cast("int"))
    labels.withColumn("quality", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    docs = jobs.read_table(spark, tiny_data, "documents")
    baseline, refit = (
        jobs.fit_quality_model(docs, str(path)) for path in (tiny_data, tmp_path)
    )
    assert (
        np.array_equal(baseline.weights, refit.weights)
        and baseline.sigmoid == refit.sigmoid
    )


def test_near_duplicate_groups(results, table, texts):
    assert results(jobs.near_duplicate_groups) == [
        (
            len(brute_force.shingles(texts[index], 2)),
            table["doc_id"][root],
            root == index,
        )
        for index, root in enumerate(brute_force.near_duplicate_roots(texts, 2))
    ]


def test_balanced_shards(results, texts):
    rows = results(jobs.balanced_shards)
    expected = [
        (len(data) + 16, zlib.crc32(data), "bytes") for data in map(str.encode, texts)
    ]
    assert [row[:3] for row in rows] == expected
    shard_sizes = np.zeros(40)
    slots_by_shard = defaultdict(list)
    for size, _, _, shard, slot, _ in rows:
        shard_sizes[shard] += size
        slots_by_shard[shard].append(slot)
    assert np.abs(shard_sizes - shard_sizes.mean()).max() <= max(rows)[0]
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_repeated_passages(results, texts):
    assert results(jobs.repeated_passages) == [
        (len(text.encode()), covered(spans), len(spans), sha256(remaining))
        for text, (spans, remaining) in zip(
            texts, brute_force.repeated_bytes(texts, 100)
        )
    ]


def test_benchmark_contamination(results, texts, tiny_data):
    items = rows_of(pq.read_table(f"{tiny_data}/benchmark.parquet"))
    assert results(jobs.benchmark_contamination) == [
        (
            n_words,
            covered(spans),
            len(ids),
            sha256(",".join(sorted(map(str, ids)))),
            bool(spans),
        )
        for n_words, spans, ids in brute_force.benchmark_hits(texts, items, 10)
    ]


def test_stored_token_ids(results, texts):
    sequences = brute_force.encode_with_tokenizers(texts)
    assert results(jobs.stored_token_ids) == [
        (start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for start, ids in zip(np.cumsum([0, *map(len, sequences)]), sequences)
    ]


def test_byte_pair_digests(results, texts):
    assert results(jobs.byte_pair_digests) == [
        (len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for text, ids in zip(texts, brute_force.encode_with_tiktoken(texts))
    ]


def test_repeated_line_runs(results, texts):
    assert results(jobs.repeated_line_runs) == [
        (text.count("\n") + 1, covered(spans), cleaned)
        for text, (spans, cleaned) in zip(
            texts, brute_force.repeated_lines(texts, 1, 0)
        )
    ]


@pytest.mark.parametrize(
    "job",
    [
        jobs.quality_scores,
        jobs.near_duplicate_groups,
        jobs.balanced_shards,
        jobs.repeated_passages,
        jobs.benchmark_contamination,
        jobs.stored_token_ids,
        jobs.byte_pair_digests,
        jobs.repeated_line_runs,
    ],
)
def test_empty_input_returns_no_rows(spark, tiny_data, tmp_path, job):
    for name in ("documents.parquet", "labels.parquet", "benchmark.parquet"):
        pq.write_table(pq.read_table(f"{tiny_data}/{name}")[:0], tmp_path / name)
    assert job(spark, str(tmp_path)).collect() == []
