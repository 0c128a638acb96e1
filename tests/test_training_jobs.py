"""Tests that run the training jobs with their full settings and check holdout accuracy."""

import math

import numpy as np
import pytest

from tests.support import rows_of, run_sql
from tonemill.models.linear import LogisticLearner
from tonemill.plans import ingestion_sql, scoring, scoring_sql, training
from tonemill.plans.tables import Tables
from tonemill.schema import PROBABILITIES, REVIEW_KEY


@pytest.fixture(scope="module")
def stored(spark, small_data):
    return Tables(spark, small_data).read("stored_reviews").toArrow().to_pandas()


def collect_validated_predictions(job, spark, data_dir, stored_pdf):
    """Collect a job's output and check that each stored review has one consistent prediction."""
    pdf = job(spark, data_dir).toArrow().to_pandas()
    assert len(pdf) == len(stored_pdf)
    pdf = pdf.merge(stored_pdf, on=[*REVIEW_KEY, "label"], validate="one_to_one")
    probabilities = pdf[list(PROBABILITIES)].to_numpy()
    assert len(pdf) == len(stored_pdf) and probabilities.min() >= 0
    assert probabilities.sum(axis=1) == pytest.approx(1)
    assert (probabilities.argmax(axis=1) == pdf["prediction"]).all()
    assert (pdf.groupby(pdf["body"].fillna(""))["p_positive"].nunique() == 1).all()
    return pdf


def accuracy_above_majority(pdf) -> float:
    test_pdf = pdf[pdf["is_test"]]
    accuracy = (test_pdf["label"] == test_pdf["prediction"]).mean()
    assert accuracy >= test_pdf["label"].value_counts(normalize=True).max() + 0.05
    return accuracy


def assert_run_is_reported(read_output, data_dir, accuracy):
    (report,) = read_output("training_report").collect()
    assert report.accuracy == pytest.approx(accuracy) and len(report.preview) == 5
    assert np.trace(report.confusion) == pytest.approx(accuracy * report.test_rows)
    labelled = rows_of(
        run_sql(data_dir, ingestion_sql.COUNTED_LABELLED_TEXTS), "text_id", "label"
    )
    assert (
        rows_of(read_output("new_text_predictions").dropna(), "text_id", "label")
        == labelled
    )


@pytest.mark.parametrize(
    "job", [training.train_logistic_regression, training.train_naive_bayes]
)
def test_full_training_run_beats_majority_baseline(
    spark, small_data, stored, delivered, job
):
    accuracy = accuracy_above_majority(
        collect_validated_predictions(job, spark, small_data, stored)
    )
    assert_run_is_reported(delivered, small_data, accuracy)


def test_word2vec_beats_majority_baseline(spark, small_data, stored):
    accuracy_above_majority(
        collect_validated_predictions(
            training.word2vec_classifier, spark, small_data, stored
        )
    )


def test_weighted_fit_balances_classes(spark, small_data, stored, monkeypatch):
    # At the optimum, weighted mean probabilities match weighted class priors, even for a poor model.
    monkeypatch.setattr(
        training, "LogisticLearner", lambda: LogisticLearner(reg_param=10)
    )
    job = training.weighted_logistic_regression
    train_pdf = collect_validated_predictions(job, spark, small_data, stored).query(
        "not is_test"
    )
    mean_probs = np.average(
        train_pdf[list(PROBABILITIES)], axis=0, weights=train_pdf["class_weight"]
    )
    assert mean_probs == pytest.approx([1 / 3] * 3, abs=0.01)


def test_weighted_fit_beats_majority_baseline(spark, small_data, stored):
    pdf = collect_validated_predictions(
        training.weighted_logistic_regression, spark, small_data, stored
    )
    accuracy_above_majority(pdf)
    train_pdf = pdf[~pdf["is_test"]]
    assert pdf[pdf["is_test"]]["class_weight"].isna().all()
    assert list(train_pdf.groupby("label")["class_weight"].sum()) == pytest.approx(
        [len(train_pdf)] * 3
    )


def test_random_forest_ranks_positive_above_negative_reviews(spark, small_data, stored):
    pdf = collect_validated_predictions(
        training.train_random_forest, spark, small_data, stored
    )
    negative_scores, positive_scores = (
        pdf.query(f"is_test and label == {label}")["p_positive"] for label in (0, 1)
    )
    assert (
        np.greater.outer(positive_scores.to_numpy(), negative_scores.to_numpy()).mean()
        >= 0.8
    )


def test_tuned_model_is_accurate_on_oversampled_test_set(
    spark, small_data, stored, delivered
):
    pdf = collect_validated_predictions(
        training.tune_and_evaluate, spark, small_data, stored
    )
    copies = pdf["train_copies"] + pdf["test_copies"]
    majority_count = pdf["label"].value_counts().max()
    expected = [0.8 * majority_count, majority_count, 0.8 * majority_count]
    assert list(copies.groupby(pdf["label"]).sum()) == pytest.approx(
        expected, abs=4 * math.sqrt(majority_count)
    )
    assert pdf["test_copies"].sum() == pytest.approx(
        0.2 * copies.sum(), abs=2 * math.sqrt(copies.sum())
    )
    accuracy = np.average(pdf["label"] == pdf["prediction"], weights=pdf["test_copies"])
    assert accuracy >= 0.75
    assert_run_is_reported(delivered, small_data, accuracy)
    class_sizes = copies.groupby(pdf["label"]).agg(["count", "sum"])
    assert rows_of(delivered("class_sizes")) == list(class_sizes.itertuples(name=None))
    assert len(pdf[["reg_param", "elastic_net", "max_iter"]].drop_duplicates()) == 1


def test_cross_validation_selects_best_of_18_param_combinations(spark, small_data):
    trials = training.cross_validate_logistic(spark, small_data).collect()
    (best,) = [trial for trial in trials if trial.is_best]
    assert len({trial[:3] for trial in trials}) == 18
    assert all(len(trial.fold_f1) == 3 for trial in trials)
    assert [trial.mean_f1 for trial in trials] == pytest.approx(
        [np.mean(t.fold_f1) for t in trials]
    )
    assert best.mean_f1 == max(trial.mean_f1 for trial in trials) >= 0.75
    assert all(best.mean_f1 > trial.mean_f1 for trial in trials if trial[:2] == (1, 1))


def test_classifiers_are_compared_on_same_split(spark, small_data, stored):
    rows = training.compare_classifiers(spark, small_data).collect()
    margins = {"logistic_regression": 0.05, "naive_bayes": 0.05, "random_forest": -0.02}
    assert [row.model_name for row in rows] == list(margins)
    assert {(row.train_rows, row.test_rows) for row in rows} == {
        (len(stored) - rows[0].test_rows, rows[0].test_rows)
    }
    assert all(
        row.accuracy >= row.majority_share + margins[row.model_name] for row in rows
    )


def test_every_feature_set_beats_majority_baseline(spark, small_data):
    rows = training.feature_ablation(spark, small_data).collect()
    assert [row.feature_set for row in rows] == ["tfidf", "counts", "both"]
    assert len({row.weighted_f1 for row in rows}) == 3
    assert all(row.accuracy >= row.majority_share + 0.05 for row in rows)


def test_learning_curve_uses_expected_training_fractions(spark, small_data, stored):
    rows = training.learning_curve(spark, small_data).collect()
    full_run = rows[-1]
    assert full_run.train_rows + full_run.test_rows == len(stored)
    expected = [full_run.train_rows * percent / 100 for percent in (10, 25, 50, 100)]
    assert [row.train_rows for row in rows] == pytest.approx(
        expected, abs=3 * math.sqrt(full_run.train_rows)
    )
    assert full_run.accuracy >= full_run.majority_share + 0.05


def test_later_loads_are_evaluated_only_on_unseen_reviews(spark, small_data):
    load_metrics = training.train_past_test_later(spark, small_data).toArrow()
    unseen_counts = run_sql(
        small_data,
        """SELECT load_id, count(*) FROM raw_reviews ANTI JOIN stored_reviews USING (review_id)
        WHERE review_id IS NOT NULL AND (stars >= 4 OR stars <= 2 OR stars = 3) GROUP BY load_id""",
    )
    assert rows_of(load_metrics, "load_id", "test_rows") == rows_of(unseen_counts)
    margins = (
        load_metrics["accuracy"].to_numpy() - load_metrics["majority_share"].to_numpy()
    )
    assert np.average(margins, weights=load_metrics["test_rows"]) >= 0.05


def test_model_round_trip_preserves_predictions(spark, small_data):
    rows = training.model_round_trip(spark, small_data).collect()
    assert len({row.text_id for row in rows}) == len(rows)
    assert {row.prediction for row in rows} == {0, 1, 2}
    assert all(row[1:3] == row[3:5] for row in rows)


def test_top_terms_are_ranked_per_class(spark, small_data):
    pdf = (
        training.logistic_top_terms(spark, small_data)
        .toPandas()
        .sort_values("term_rank")
    )
    for _, terms_pdf in pdf.groupby("label"):
        assert list(terms_pdf["term_rank"]) == list(range(1, 26))
        assert (
            terms_pdf["weight"].is_monotonic_decreasing
            and terms_pdf["weight"].min() > 0
        )


def test_sentiment_word_counts_are_among_top_forest_features(spark, small_data):
    pdf = (
        training.forest_feature_importance(spark, small_data)
        .toPandas()
        .sort_values("feature_rank")
    )
    assert pdf["importance"].is_monotonic_decreasing
    assert pdf["importance"].sum() == pytest.approx(1)
    assert {"positive", "negative"} <= set(
        pdf.head(20).query("kind == 'count'")["name"]
    )


def test_configured_run_applies_its_settings(spark, small_data):
    pdf = training.configured_training_run(spark, small_data).toPandas()
    majority_count = pdf["reviews"].max()
    copies = pdf["train_copies"] + pdf["test_copies"]
    assert len(pdf) == 6 and list(copies) == pytest.approx(
        [majority_count] * 6, abs=5 * majority_count**0.5
    )
    assert pdf["test_copies"].sum() / copies.sum() == pytest.approx(0.3, abs=0.05)
    totals_pdf = pdf.groupby("model_name").sum()
    assert (totals_pdf["correct"] / totals_pdf["test_copies"] >= 0.5).all()
    assert totals_pdf[["trees", "depth"]].to_numpy().tolist() == [
        [0, 0],
        [3 * 200, 3 * 12],
    ]


def test_challenger_is_evaluated_against_published_model(spark, small_data):
    result = scoring.challenge_saved_model(spark, small_data).toArrow()
    expected = rows_of(
        run_sql(small_data, scoring_sql.BATCH_INFERENCE), "text_id", "prediction"
    )
    assert rows_of(result, "text_id", "live_prediction") == sorted(set(expected))
    pdf = result.to_pandas()
    live_acc, new_acc = (
        (pdf[f"{model}_prediction"] == pdf.label).mean()
        for model in ("live", "challenger")
    )
    (outcome,) = set(
        rows_of(result, "live_accuracy", "challenger_accuracy", "promoted")
    )
    assert outcome == (
        pytest.approx(live_acc),
        pytest.approx(new_acc),
        new_acc > max(live_acc, 0.9),
    )
    assert new_acc >= pdf["label"].value_counts(normalize=True).max() + 0.05


def test_sync_train_infer_end_to_end(spark, small_data):
    result = scoring.sync_train_infer(spark, small_data).toArrow()
    ((accuracy, replaced),) = set(rows_of(result, "test_accuracy", "model_replaced"))
    assert replaced == (accuracy > 0.9)
    columns = ["text_id", "label"] if replaced else ["text_id", "label", "prediction"]
    expected = rows_of(run_sql(small_data, scoring_sql.BATCH_INFERENCE), *columns)
    assert rows_of(result, *columns) == sorted(set(expected))
