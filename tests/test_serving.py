"""Test confidence thresholds and model promotion. All scores, weights and texts are synthetic."""

import numpy as np
import pytest

from tests.support import rows_of
from tonemill.functions.text import Analyzer
from tonemill.models import serving
from tonemill.models.features import TfidfFeatures
from tonemill.models.linear import LinearClassifier
from tonemill.models.model import SentimentModel
from tonemill.models.store import ModelStore

SCORED_SCHEMA = "label double, prediction double, probability array<double>"


def test_selects_lowest_threshold_with_precision_above_90_percent(frame):
    rows = [(1, 0, [0.57, 0.43, 0]), *[(0, 0, [0.7, 0.3, 0])] * 9, (0, 1, [0, 1, 0])]
    rows += [*[(2, 2, [0.3, 0.3, 0.4])] * 10, (0, 2, [0, 0, 1])]
    scored = frame(SCORED_SCHEMA, rows)
    thresholds = serving.fit_confidence_thresholds(scored)
    assert rows_of(thresholds) == [(0, 0.58), (2, 0)]
    routed = serving.apply_confidence_thresholds(scored.distinct(), thresholds)
    assert rows_of(routed.filter("NOT accepted"), "confidence", "threshold") == [
        (0.57, 0.58),
        (1, None),
    ]


@pytest.mark.parametrize(
    ("live_knows", "challenger_knows", "promoted"),
    [(1, 19, True), (1, 18, False), (19, 19, False), (20, 19, False)],
)
def test_promotion_requires_beating_live_model_and_publish_threshold(
    spark, frame, lexicon, tmp_path, live_knows, challenger_knows, promoted
):
    terms = [f"term{i}" for i in range(20)]

    def make_model(vocab_size, idf):
        features = TfidfFeatures(
            Analyzer(), lexicon, terms[:vocab_size], np.full(vocab_size, idf)
        )
        weights = np.outer([0, 1, 0], np.ones(features.size))
        return SentimentModel(features, LinearClassifier(weights, np.zeros(3)))

    store = ModelStore(spark, str(tmp_path))
    store.save(make_model(live_knows, idf=1.0))
    texts = frame("body string, label double", [(term, 1) for term in terms])
    result = serving.promote_if_better(
        store, make_model(challenger_knows, idf=2.0), texts
    )
    assert result.live_accuracy == live_knows / 20 and result.promoted == promoted
    assert store.load().features.idf[0] == (2 if promoted else 1)
