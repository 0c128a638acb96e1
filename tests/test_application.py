"""Test the CLI end to end, from review dump to predictions. Reviews and scores are synthetic."""

import json

import pytest

from tests.support import day, rows_of
from tonemill import app, cli, schema
from tonemill.models import training
from tonemill.models.forest import ForestLearner
from tonemill.models.linear import LogisticLearner
from tonemill.sources.exports import Quarantine

PHRASES_BY_STARS = {5: "lovely visit", 1: "dismal visit", 3: "passable visit"}


@pytest.fixture(scope="module")
def home(tmp_path_factory, frame):
    base_dir = tmp_path_factory.mktemp("application")
    reviews = [
        {
            "review_id": f"r{i}-{stars}",
            "business_id": "shop",
            "date": "2024-01-01 00:00:00",
            "stars": stars,
            "text": text,
        }
        for stars, text in PHRASES_BY_STARS.items()
        for i in range(30)
    ]
    (base_dir / "dump.json").write_text("\n".join(map(json.dumps, reviews)))
    (base_dir / "words.tsv").write_text("lovely\t2\ndismal\t-2\n")
    (base_dir / "new_words.tsv").write_text("lovely\t2\ndismal\t-2\npassable\t0\n")
    texts = [(1, "So lovely", "positive", day(0)), (2, "dismal", "negative", day(0))]
    frame(schema.NEW_TEXT, texts).write.parquet(str(base_dir / "texts"))
    deliveries = [
        ("r", None, "shop", stars, "lovely", "2024-01-01 00:00:00", load_id)
        for load_id, stars in [(1, 5), (2, 5), (2, None)]
    ]
    frame(schema.DELIVERED_REVIEW, deliveries).write.parquet(
        str(base_dir / "deliveries")
    )
    return base_dir


@pytest.fixture
def command(spark, home, tmp_path_factory, monkeypatch):
    """Provide a CLI runner that expands ``~`` to ``home`` and returns the output DataFrame."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run(command_line):
        output_path = str(tmp_path_factory.mktemp("output") / "result")
        cli.main(
            [
                *(arg.replace("~", str(home)) for arg in command_line.split()),
                "--output",
                output_path,
            ]
        )
        return spark.read.parquet(output_path)

    return run


def test_end_to_end_from_dump_to_predictions(spark, home, command, capsys):
    table_args = "--warehouse ~/tables"
    infer_cmd = "infer --model-store ~/model --texts ~/texts"
    for _ in range(2):
        assert (
            command(
                f"sync {table_args} --dump ~/dump.json --lexicon ~/words.tsv"
            ).count()
            == 90
        )
    assert rows_of(command(f"statistics {table_args}")) == [(0, 30), (1, 30), (2, 30)]
    lookup_df = command(f"lookup {table_args} --review-ids r7-5 absent r7-5")
    assert rows_of(lookup_df, "version_no", "stars") == [(0, None), (1, 5)]
    assert command(f"recount {table_args} --lexicon ~/new_words.tsv").count() == 30
    assert command(f"compact {table_args} --buckets 2").count() == 3

    train_cmd = f"train {table_args} --lexicon ~/new_words.tsv --classifier naive_bayes --model-store ~/model"
    summary_columns = ("table_rows", "test_accuracy", "model_replaced")
    assert rows_of(command(f"{train_cmd} --no-save-model"), *summary_columns) == [
        (90, 1, False)
    ]
    with pytest.raises(SystemExit):
        command(infer_cmd)
    assert "no model has been saved" in capsys.readouterr().err

    summary = command(f"{train_cmd} --texts ~/texts --text-predictions ~/fresh")
    assert rows_of(summary, *summary_columns) == [(90, 1, True)]
    stream_predictions = command(
        f"stream --stream score --inbox ~/texts {table_args} --model-store ~/model"
    )
    for predictions in (
        command(infer_cmd),
        stream_predictions,
        spark.read.parquet(str(home / "fresh")),
    ):
        assert rows_of(predictions, "text_id", "prediction") == [(1, 1), (2, 0)]
    sentence_predictions = command(
        "infer --model-store ~/model --sentences passable lovely"
    )
    assert rows_of(sentence_predictions, "body", "prediction") == [
        ("lovely", 1),
        ("passable", 2),
    ]
    labelled_predictions = command(
        "infer --model-store ~/model --sentences dismal --labels neutral"
    )
    assert rows_of(labelled_predictions, "label", "prediction") == [(2, 0)]


def test_all_writers_share_table_and_star_thresholds(command):
    table_args = "--warehouse ~/tables --table shared"
    load_args = f"{table_args} --lexicon ~/words.tsv --positive-from 6 --negative-up-to 3 --neutral-at 5"
    command(f"sync {load_args} --dump ~/dump.json")
    command(f"stream {load_args} --stream ingest --inbox ~/deliveries")
    assert rows_of(command(f"statistics {table_args}")) == [(0, 60), (2, 31)]
    command(f"load {load_args} --deliveries ~/deliveries")
    assert rows_of(command(f"statistics {table_args}")) == [(0, 60), (2, 31)]
    train_cmd = f"train {table_args} --lexicon ~/new_words.tsv --classifier naive_bayes --no-save-model"
    summary = command(f"{train_cmd} --test-share 0.5 --balancing-factor 1").first()
    assert summary.table_rows == 91 and 30 < summary.test_rows < 60


def test_training_options_propagate_to_fit_model(command, monkeypatch, delivered):
    fit_calls, fit_model = [], training.fit_model
    monkeypatch.setattr(
        training, "fit_model", lambda *args: fit_calls.append(args) or fit_model(*args)
    )
    input_args = "--warehouse ~/tables --table options --lexicon ~/words.tsv"
    command(f"sync {input_args} --dump ~/dump.json")
    train_cmd = f"train {input_args} --no-save-model --reg-param 0.5 --max-iter 2 --trees 3 --max-depth 1"
    capped_summary = command(f"{train_cmd} --max-rows 9").first()
    balanced_summary = command(
        f"{train_cmd} --classifier random_forest --balancing-factor 10"
    ).first()
    (train_df, _, logistic, _), (_, _, forest, _) = fit_calls
    assert (logistic, forest) == (LogisticLearner(0.5, max_iter=2), ForestLearner(3, 1))
    assert (train_df.count(), capped_summary.table_rows, capped_summary.test_rows) == (
        9,
        90,
        balanced_summary.test_rows,
    )
    assert all(
        after > 5 * before for _, before, after in rows_of(delivered("class_sizes"))
    )


def test_deliveries_are_loaded_once_and_exported_with_word_counts(spark, home, command):
    table_args = "--warehouse ~/tables --table delivered"
    for _ in range(2):
        ledger = command(
            f"load {table_args} --deliveries ~/deliveries --lexicon ~/words.tsv"
        )
        assert rows_of(ledger, "load_id", "inserted", "replaced") == [
            (1, 1, 0),
            (2, 0, 1),
        ]
    quarantine = Quarantine(spark, str(home / "tables" / "delivered" / "quarantine"))
    assert rows_of(quarantine.read(), "load_id", "reason") == [(2, "no_stars")]
    export_dirs = dict(rows_of(command(f"export {table_args} --export-to ~/by_class")))
    assert rows_of(
        spark.read.parquet(export_dirs["positive"]), "positive_word_counts"
    ) == [(1,)]


@pytest.mark.exhaustive
def test_tuning_publishes_the_best_model(command):
    input_args = "--warehouse ~/tables --table tuned --lexicon ~/new_words.tsv"
    command(f"sync {input_args} --dump ~/dump.json")
    summary = command(f"tune {input_args} --model-store ~/tuned_model")
    assert rows_of(summary, "test_accuracy", "model_replaced", "reg_param") == [
        (1, True, 0.01)
    ]


@pytest.mark.exhaustive
def test_every_stream_runs_from_the_command_line(command, tiny_data):
    resource_args = "--model-store ~/imported --lexicon ~/words.tsv"
    command(f"import-model {resource_args} --weights {tiny_data}/saved_model.parquet")
    for name, (file_schema, *_) in app.STREAMS.items():
        inbox = "~/texts" if file_schema == schema.NEW_TEXT else "~/deliveries"
        storage_args = (
            f"--inbox {inbox} --warehouse ~/streams --namespace streams --buckets 2"
        )
        assert not command(
            f"stream --stream {name} {storage_args} {resource_args}"
        ).isEmpty()


def test_runs_registered_job_by_name(command, tiny_data):
    assert command(f"job corpus_statistics --data {tiny_data}").columns == [
        "label",
        "reviews",
    ]


def test_missing_input_error_includes_path(command, capsys):
    with pytest.raises(SystemExit):
        command("sync --warehouse ~/tables --dump ~/nowhere --lexicon ~/words.tsv")
    assert "nowhere does not exist" in capsys.readouterr().err


def test_rejects_invalid_settings_before_running(spark):
    with pytest.raises(app.SettingsError, match="unknown mode"):
        app.run(spark, app.Settings(mode="guess"))
    with pytest.raises(app.SettingsError, match="needs the setting model_store"):
        app.run(spark, app.Settings(mode="train"))
