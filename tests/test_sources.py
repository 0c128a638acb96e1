"""Tests for file formats, revisions, exports and the shared folder. All data is synthetic."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, day, rows_of
from tonemill import schema
from tonemill.sources.exports import ClassExport, Quarantine
from tonemill.sources.folders import (
    HadoopFileSystem,
    new_work_folder,
    get_shared_folder,
)
from tonemill.sources.review_dump import parse_review_lines, read_dump, write_dump
from tonemill.sources.revisions import RevisionStore
from tonemill.sources.word_list import number_entries, read_word_list

# Synthetic lines that are intentionally malformed.
MALFORMED_LINES = [
    '{"review_id":"cut off',
    '{"review_id":"a"} trailing',
    '{"review_id":"a"}{"review_id":"b"}',
    '{"review_id":"a"},{"review_id":"b"}',
    '{"review_id":"a"}]',
    '{"review_id":"a"},',
    '{"review_id":"a",}',
    '[{"review_id":"a"}]',
    "{'review_id':'a'}",
    '{"review_id":"a","stars":"4"}',
    '{"review_id":"a","stars":""}',
    '{"review_id":"a","stars":"NaN"}',
    '{"review_id":"a","stars":"null"}',
    '{"review_id":"a","stars":NaN}',
    '{"review_id":"a","stars":true}',
    '{"review_id":"a","stars":[4]}',
    '{"review_id":"a","stars":04}',
    '{"review_id":"a","text":"raw\ttab"}',
    "[]",
    "null",
    "42",
    '"text"',
    '""',
    "plain words",
]


def test_invalid_json_objects_and_non_numeric_stars_are_malformed(frame):
    parsed_df = parse_review_lines(
        frame("line string", [[line] for line in MALFORMED_LINES])
    )
    assert rows_of(parsed_df) == [
        (line, True, *[None] * 6) for line in sorted(MALFORMED_LINES)
    ]


def test_fields_are_parsed_by_exact_top_level_name(frame):
    expected = {
        "{}": (None, None, None),
        ' {"stars":null,"text":" a\\n\\u00e9 "} ': (None, None, " a\né "),
        '{"stars":4,"review_id":7,"text":{"a":[1,true]}}': ("7", 4.0, '{"a":[1,true]}'),
        '{"reply":{"stars":"x","text":"no"},"Text":"no","stars":45e-1}': (
            None,
            4.5,
            None,
        ),
        '{"stars":-0.10,"text":""}': (None, -0.1, ""),
    }
    lines_df = frame("line string", [[line] for line in [*expected, "", " \t\x0b\f"]])
    rows = rows_of(
        parse_review_lines(lines_df), "line", "malformed", "review_id", "stars", "text"
    )
    assert rows == [(line, False, *expected[line]) for line in sorted(expected)]


def test_read_dump_records_source_file_names(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"stars":1}\r\n\r\nbroken\n')
    (tmp_path / "b.json").write_text('{"stars":2}')
    expected = [("a.json", False, 1.0), ("a.json", True, None), ("b.json", False, 2.0)]
    assert (
        rows_of(read_dump(spark, str(tmp_path)), "file_name", "malformed", "stars")
        == expected
    )
    assert read_dump(spark, str(tmp_path / "b.json")).count() == 1


def test_dump_round_trip_preserves_special_file_names(spark, frame, tmp_path):
    lines = [
        (name, "{}")
        for name in ("001", "_hidden.json", ".dot", "a b+c%20=d.gz", "x[1]*")
    ]
    write_dump(frame("file_name string, line string", lines), str(tmp_path / "dump"))
    assert rows_of(
        read_dump(spark, str(tmp_path / "dump")), "file_name", "line"
    ) == sorted(lines)


def test_word_list_fields_are_read_verbatim(spark, tmp_path):
    lines = [
        '"^_^\t1.5\t0.5\t[1]',
        "",
        "\t2",
        "  ",
        "#x\t\t\\",
        " Good \tn/a\t1\t[]\textra",
    ]
    (tmp_path / "words.tsv").write_text("\n".join(lines))
    assert rows_of(
        number_entries(read_word_list(spark, str(tmp_path / "words.tsv")))
    ) == [
        (1, '"^_^', "1.5", "0.5", "[1]"),
        (2, "  ", None, None, None),
        (3, "#x", None, "\\", None),
        (4, " Good ", "n/a", "1", "[]"),
    ]


def test_word_list_order_is_preserved_across_file_splits(spark, tmp_path):
    words = [f"word{i}" for i in range(2_000)]
    (tmp_path / "words.tsv").write_text("\n".join(words))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    entries_df = number_entries(read_word_list(session, str(tmp_path / "words.tsv")))
    assert rows_of(entries_df, "entry_no", "word") == list(enumerate(words, 1))


def test_failed_revision_is_not_visible_or_reused(spark, tmp_path):
    revisions = RevisionStore(spark, str(tmp_path))
    assert revisions.latest() == {}
    with revisions.new(who="first"):
        pass
    with pytest.raises(RuntimeError), revisions.new(who="failed"):
        raise RuntimeError
    assert revisions.latest() == {"who": "first", "revision": 1}
    with revisions.new(who="third"):
        pass
    assert rows_of(revisions.history("revision int, who string")) == [
        (1, "first"),
        (3, "third"),
    ]


def test_latest_commit_is_found_without_directory_listing(spark, tmp_path, monkeypatch):
    (tmp_path / "commits").mkdir()
    for revision in range(1, 10_001):
        (tmp_path / "commits" / f"{revision:012d}.json").write_text(
            f'{{"revision": {revision}}}'
        )
    calls, exists = [], HadoopFileSystem.exists
    monkeypatch.setattr(
        HadoopFileSystem, "exists", lambda *args: calls.append(args) or exists(*args)
    )
    monkeypatch.delattr(HadoopFileSystem, "names")
    revisions = RevisionStore(spark, str(tmp_path))
    assert revisions.latest() == {"revision": 10_000} and len(calls) < 50
    calls.clear()
    with revisions.new():
        pass
    assert revisions.latest() == {"revision": 10_001} and len(calls) < 6


def test_write_text_does_not_overwrite_existing_file(spark, tmp_path):
    fs = HadoopFileSystem(spark)
    path = str(tmp_path / "note")
    fs.write_text(path, "first é")
    with pytest.raises(FileExistsError):
        fs.write_text(path, "second")
    assert fs.read_text(path) == "first é"


def test_export_fully_replaces_previous_export(spark, frame, tmp_path):
    bodies = [None, "", ' "quoted"\r\n😀 ']
    reviews_df = frame(
        schema.REVIEW,
        [("r", body, n, None, 1, day(n), "b") for n, body in enumerate(bodies)],
    )
    export = ClassExport(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        export.read()
    export.write(reviews_df)
    assert_same_rows(export.read(), reviews_df)
    neutral_df = reviews_df.filter(F.col("label") == 2)
    export.write(neutral_df)
    assert list(export.folders()) == ["neutral"]
    assert_same_rows(spark.read.parquet(export.folders()["neutral"]), neutral_df)
    export.write(reviews_df.limit(0))
    assert_same_rows(export.read(), reviews_df.limit(0))


def test_quarantine_writes_are_idempotent(spark, frame, tmp_path):
    quarantine = Quarantine(spark, str(tmp_path))
    for batch_id in (0, 0, 1):
        quarantine.add_batch(frame("batch int", [[batch_id]]), batch_id)
        quarantine.add(frame("batch int", [[None]]), "batch")
    assert rows_of(quarantine.read()) == [(None,), (0,), (1,)]


def test_quarantine_distinguishes_same_named_files_by_content(spark, frame, tmp_path):
    quarantine = Quarantine(spark, str(tmp_path))
    for line in ("monday", "tuesday", "monday"):
        quarantine.add(frame("file string, line string", [("dump.json", line)]), "file")
    assert rows_of(quarantine.read(), "line") == [("monday",), ("tuesday",)]


def test_work_folders_are_unique_and_under_shared_folder(spark):
    first = new_work_folder(spark, "test")
    second = new_work_folder(spark, "test")
    assert first != second
    assert first.startswith(
        spark.conf.get("spark.checkpoint.dir", None) or get_shared_folder(spark)
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
