"""Test the quality classifier. All texts and their corruptions are synthetic."""

from functools import partial

import numpy as np
import pytest

from tests.llm.samples import EDGE_CASE_ROWS, as_multiset, generate_text
from tests.support import rows_of
from tonemill.llm import quality
from tonemill.llm.quality import QualityModel
from tonemill.operators.sizing import checkpoint

LABELS_SCHEMA = "doc_id bigint, quality int"


def corrupt_text(text: str, mode: int) -> str:
    words = text.split()
    return [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:1] * 30)][
        mode % 3
    ]


TEXTS = [
    generate_text(30, n) if n % 4 else corrupt_text(generate_text(30, n), n)
    for n in range(240)
]
LABEL_ROWS = [(n, int(n % 4 > 0)) for n in range(240)]


@pytest.fixture(scope="module")
def model(frame, documents):
    return QualityModel.fit(documents(TEXTS), frame(LABELS_SCHEMA, LABEL_ROWS[:160]))


def test_classifies_held_out_texts_correctly(documents, model):
    accepted = rows_of(
        model.accepted(documents(TEXTS)).filter("doc_id >= 160"), "doc_id"
    )
    assert accepted == [(doc_id,) for doc_id, label in LABEL_ROWS[160:] if label]


def test_corrupted_suffix_lowers_score_of_long_text(documents, model):
    long_text = generate_text(20_000)
    scores = documents(
        [long_text, f"{long_text} {corrupt_text(generate_text(50), 1)}"]
    ).select("doc_id", model.score())
    (_, clean_score), (_, corrupted_score) = rows_of(scores)
    assert corrupted_score < clean_score


def test_coordinate_descent_minimizes_hinge_loss(monkeypatch):
    monkeypatch.setattr(quality, "TOLERANCE", 1e-5)
    monkeypatch.setattr(quality, "MAX_PASSES", 5_000)
    rng = np.random.default_rng(0)
    features = rng.random((60, 6)) < 0.5
    signs = np.where(features[:, 0] ^ (rng.random(60) < 0.2), 1.0, -1.0)
    svm = quality._fit_svm(list(map(np.flatnonzero, features)), signs, cost=1.0)
    assert svm.ratios[0] == svm.ratios.max() > 0
    scaled = features * svm.ratios[:6]
    scaled /= np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1e-12)

    def objective(coefs):
        return (
            coefs @ coefs / 2
            + np.maximum(1 - signs * (scaled @ coefs[:6] + coefs[6]), 0).sum()
        )

    fitted_coefs = np.append(svm.weights[:6], svm.bias)
    perturbed_coefs = fitted_coefs + rng.normal(scale=0.02, size=(500, 7))
    assert objective(fitted_coefs) <= min(map(objective, perturbed_coefs)) + 1e-3


def test_invalid_and_duplicate_labels_do_not_affect_model(frame, documents, model):
    invalid_labels = [(None, 0), (200, None), (201, 7), (202, 0), (202, 1), (999, 0)]
    labels = frame(LABELS_SCHEMA, 2 * LABEL_ROWS[:160] + invalid_labels)
    refit = QualityModel.fit(
        documents(TEXTS).union(documents(TEXTS)).repartition(3), labels
    )
    assert (
        np.array_equal(refit.weights, model.weights) and refit.sigmoid == model.sigmoid
    )


def test_sample_respects_example_and_indicator_limits(frame, documents):
    draw_sample = partial(
        quality._sample_examples,
        documents(TEXTS),
        frame(LABELS_SCHEMA, LABEL_ROWS),
        "quality",
    )
    assert (
        draw_sample(max_examples=50, max_indicators=10**9, stage=checkpoint).count()
        == 50
    )
    examples = draw_sample(
        max_examples=50, max_indicators=1_000, stage=checkpoint
    ).collect()
    assert 800 < sum(len(example.features) for example in examples) <= 1_000


@pytest.mark.parametrize(("labels", "share"), [([], 1 / 2), ([(1, 1), (2, 1)], 3 / 4)])
def test_scores_are_constant_when_a_class_is_missing(frame, documents, labels, share):
    docs = documents(TEXTS[:4])
    scores = docs.select(
        QualityModel.fit(docs, frame(LABELS_SCHEMA, labels)).score()
    ).distinct()
    assert rows_of(scores) == [(pytest.approx(share),)]


def test_edge_case_rows_are_scored_and_pass_through_unchanged(awkward, model):
    scores = dict(rows_of(awkward.select("text", model.score())))
    assert scores[None] == scores[""] and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert len(scores) == len({text for _, text in EDGE_CASE_ROWS})
    assert as_multiset(model.accepted(awkward, accept_from=0)) == as_multiset(awkward)
