"""Test upserts, their atomicity, and upsert-based loads. All reviews are synthetic."""

import json
import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import day, physical_plan, rows_of
from tonemill import schema
from tonemill.operators import loading
from tonemill.operators.lexicon import Lexicon
from tonemill.sources import keyed_table
from tonemill.sources.folders import HadoopFileSystem
from tonemill.sources.keyed_table import TableLayout, Warehouse
from tonemill.sources.review_dump import parse_review_lines

NOTES_LAYOUT = TableLayout("id int, version int, note string", ["id"])
VERSIONED_LAYOUT = TableLayout(
    NOTES_LAYOUT.schema, ["id", "version"], descending=["version"]
)
NEW_YEAR = "2024-01-01 00:00:00"


@pytest.fixture
def notes(warehouse):
    return warehouse.create_if_absent("notes", NOTES_LAYOUT)


def test_latest_upsert_replaces_entire_row(frame, notes):
    assert rows_of(notes.read()) == []
    notes.upsert(frame(NOTES_LAYOUT.schema, [(1, 9, "old"), (2, 1, "kept")]))
    snapshot_df = notes.read()
    notes.upsert(
        frame(
            NOTES_LAYOUT.schema,
            [(1, 1, None), (3, 1, "b"), (3, 2, "a"), (3, None, "z")],
        )
    )
    assert rows_of(notes.read()) == [(1, 1, None), (2, 1, "kept"), (3, 2, "a")]
    assert rows_of(snapshot_df) == [(1, 9, "old"), (2, 1, "kept")]
    assert "Exchange" not in physical_plan(notes.read())


def test_lookup_returns_latest_row_per_key(frame, notes):
    notes.upsert(frame(NOTES_LAYOUT.schema, [(1, 1, "old"), (2, 1, "other")]))
    notes.upsert(frame(NOTES_LAYOUT.schema, [(1, 1, "new")]))
    lookup_df = notes.look_up(frame("id int", [[1], [1], [9]]))
    assert "Sort" not in physical_plan(lookup_df)
    assert rows_of(lookup_df) == [(1, 1, "new")]


@pytest.fixture
def versions(frame, warehouse):
    table = warehouse.create_if_absent("versions", VERSIONED_LAYOUT, buckets=3)
    table.upsert(frame(NOTES_LAYOUT.schema, [(n % 5, n, "first") for n in range(20)]))
    table.upsert(
        frame(
            NOTES_LAYOUT.schema, [(1, 1, "second"), (1, 6, "second"), (1, 2, "second")]
        )
    )
    table.upsert(frame(NOTES_LAYOUT.schema, [(1, 6, "third")]))
    return table


EXPECTED_VERSIONS = [
    (1, "second"),
    (2, "second"),
    (6, "third"),
    (11, "first"),
    (16, "first"),
]


def test_read_does_not_shuffle_or_sort_base_revision(versions):
    changes_plan, base_plan = physical_plan(versions.read()).split("ShuffledHashJoin")
    assert "Exchange" not in changes_plan + base_plan and "Sort" not in base_plan
    assert versions.read().count() == 21


def test_joins_on_full_key_when_id_has_many_versions(versions, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_SIBLINGS", 2)
    assert re.search(
        r"ShuffledHashJoin \[id#\d+, version#", physical_plan(versions.read())
    )
    assert rows_of(versions.find(1), "version", "note") == EXPECTED_VERSIONS


def test_point_lookup_prunes_to_one_bucket(versions):
    plan = physical_plan(versions.find(1))
    assert plan.count("SelectedBucketsCount: 1 out of 3") == plan.count("FileScan")
    assert rows_of(versions.find(1), "version", "note") == EXPECTED_VERSIONS


def test_upsert_shuffles_once_regardless_of_bucket_count(frame, versions):
    bucketed_df = versions.arranged(
        frame(NOTES_LAYOUT.schema, [(1, 1, "a")]), versions.buckets, ["note"]
    )
    assert physical_plan(bucketed_df).count("Exchange") == 1


def test_compaction_rebuckets_and_preserves_version_order(spark, warehouse, versions):
    original_rows = rows_of(versions.read())
    versions.compact(buckets=1)
    reopened = warehouse.open("versions")
    assert (
        reopened.buckets == 1 and rows_of(spark.table(reopened.name)) == original_rows
    )
    revision_dir = reopened.revisions.folder(*reopened.live_revisions())
    assert (
        sum(
            name.endswith(".parquet")
            for name in HadoopFileSystem(spark).names(revision_dir)
        )
        == 1
    )
    file_rows = [row[:3] for row in spark.read.parquet(revision_dir).collect()]
    assert file_rows == sorted(original_rows, key=lambda row: (row[0], -row[1]))


def test_tombstone_permanently_deletes_key(spark, frame, warehouse):
    layout = TableLayout(NOTES_LAYOUT.schema, ["id"], visible="version > 0")
    table = warehouse.create_if_absent("notes", layout)
    for rows in ([(1, 1, "goes"), (2, 1, "stays")], [(1, 0, "")], [(3, 0, "")]):
        table.upsert(frame(NOTES_LAYOUT.schema, rows))
    table.compact(newest=2)
    assert rows_of(spark.table(table.name)) == [(2, 1, "stays")]
    table.compact()
    assert (
        spark.read.parquet(table.revisions.folder(*table.live_revisions())).count() == 1
    )


def test_failed_upsert_leaves_table_unchanged(spark, frame, notes):
    notes.upsert(frame(NOTES_LAYOUT.schema, [(1, 1, "safe")]))
    note = F.when(F.col("id") == 50, F.raise_error("lost")).otherwise("partial")
    failing_df = spark.range(100).select(
        F.col("id").cast("int"), F.lit(1).alias("version"), note.alias("note")
    )
    with pytest.raises(PySparkException, match="lost"):
        notes.upsert(failing_df)
    assert rows_of(notes.read()) == [(1, 1, "safe")]
    notes.upsert(frame(NOTES_LAYOUT.schema, [(2, 1, "next")]))
    assert notes.read().count() == 2


def test_table_can_be_reopened_from_warehouse_location(spark, frame, warehouse, notes):
    notes.upsert(frame(NOTES_LAYOUT.schema, [(1, 1, "old"), (2, 1, "kept")]))
    notes.upsert(frame(NOTES_LAYOUT.schema, [(1, 1, "new")]))
    reopened = Warehouse(
        spark, warehouse.location, f"{warehouse.namespace}_again"
    ).open("notes")
    result_df = spark.sql(f"SELECT note FROM {warehouse.namespace}_again.notes")
    assert rows_of(result_df) == [("kept",), ("new",)]
    notes.upsert(frame(NOTES_LAYOUT.schema, [(3, 1, "later")]))
    assert rows_of(reopened.read()) == rows_of(notes.read())


def test_compaction_bounds_revision_count_and_preserves_rows(frame, notes, monkeypatch):
    monkeypatch.setattr(keyed_table, "FOLD_EVERY", 2)
    for version in range(6):
        rows = [(0, version, "shared"), (version + 1, version, "own")]
        notes.upsert(frame(NOTES_LAYOUT.schema, rows), properties={"batch_id": version})
    expected = [
        (0, 5, "shared"),
        *((version + 1, version, "own") for version in range(6)),
    ]
    assert list(notes.live_revisions().values()) == [1, 4, 1]
    assert rows_of(notes.read()) == expected
    notes.compact()
    assert list(notes.live_revisions().values()) == [6]
    assert rows_of(notes.read()) == expected
    assert notes.properties["batch_id"] == 5
    assert len(notes.unused_folders()) == len(notes.revisions.committed()) - 1


def test_rejects_conflicting_definitions(spark, warehouse, notes, tmp_path):
    with pytest.raises(ValueError, match="another layout"):
        warehouse.create_if_absent("notes", TableLayout(NOTES_LAYOUT.schema, ["note"]))
    with pytest.raises(ValueError, match="already lives"):
        Warehouse(spark, str(tmp_path), warehouse.namespace)
    with pytest.raises(ValueError, match="not a name"):
        warehouse.create_if_absent("x; DROP", NOTES_LAYOUT)
    with pytest.raises(FileNotFoundError):
        warehouse.open("absent")


def test_warehouse_path_supports_special_characters(spark, frame, tmp_path):
    table = Warehouse(spark, str(tmp_path / "it's here"), "awkward").create_if_absent(
        "notes", NOTES_LAYOUT
    )
    table.upsert(frame(NOTES_LAYOUT.schema, [(1, 1, "found")]))
    assert rows_of(table.read()) == [(1, 1, "found")]


def test_ingest_dump_is_idempotent(frame, warehouse, lexicon):
    review = {"review_id": "r", "business_id": "b", "date": NEW_YEAR}
    records = [
        {**review, "stars": 4.2, "text": "zzz"},
        {**review, "stars": 4.7, "text": "Good, good. Bad"},
        {**review, "stars": 3.5},
        {**review, "stars": 5, "date": "soon"},
    ]
    lines = [("dump.json", line) for line in [*map(json.dumps, records), "{broken"]]
    dump = parse_review_lines(frame("file_name string, line string", lines))
    table = warehouse.create_if_absent("reviews", loading.COUNTED_REVIEW_TABLE)
    quarantine = warehouse.quarantine("reviews")
    for _ in range(2):
        loading.ingest_dump(dump, lexicon, table, quarantine)
        assert rows_of(table.read()) == [
            ("r", "Good, good. Bad", 1.0, None, 4, day(0), "b", 0, 2, 1)
        ]
    assert rows_of(quarantine.read(), "reason") == [
        ("bad_date",),
        ("malformed",),
        ("no_label",),
    ]


def test_ingest_dump_parses_input_once(spark, frame, warehouse, lexicon):
    lines_read = spark.sparkContext.accumulator(0)

    def count_lines(batches):
        for batch in batches:
            lines_read.add(len(batch))
            yield batch

    lines = frame(
        "file_name string, line string", [("dump.json", "{}"), ("dump.json", "{")]
    )
    dump = parse_review_lines(lines.mapInArrow(count_lines, lines.schema))
    table = warehouse.create_if_absent("reviews", loading.COUNTED_REVIEW_TABLE)
    loading.ingest_dump(dump, lexicon, table, warehouse.quarantine("reviews"))
    assert lines_read.value == 2


def make_unrated_reviews(frame, *load_ids):
    rows = [
        ("r", None, "b", None, "no stars", NEW_YEAR, load_id) for load_id in load_ids
    ]
    return frame(schema.DELIVERED_REVIEW, rows)


def test_repeated_merge_does_not_duplicate_quarantined_rows(frame, warehouse):
    table = warehouse.create_if_absent("reviews", loading.REVIEW_TABLE)
    quarantine = warehouse.quarantine("reviews")
    for load_ids in ([1, 1], [1, 1], [1, 1, 2]):
        loading.merge_loads(make_unrated_reviews(frame, *load_ids), table, quarantine)
    assert rows_of(quarantine.read(), "load_id") == [(1,), (1,), (2,)]


def test_resume_with_new_load_quarantines_each_row_once(frame, warehouse):
    table = warehouse.create_if_absent("reviews", loading.REVIEW_TABLE)
    quarantine = warehouse.quarantine("reviews")
    loading.PendingLoads(
        make_unrated_reviews(frame, 1, 2), table, quarantine=quarantine
    ).apply(1)
    loading.PendingLoads(
        make_unrated_reviews(frame, 1, 2, 3), table, quarantine=quarantine
    ).apply()
    assert rows_of(quarantine.read(), "load_id") == [(1,), (2,), (3,)]


@pytest.mark.parametrize("stop_after", [0, 1, 2, 3])
def test_load_ledger_is_independent_of_resume_point(frame, warehouse, stop_after):
    deliveries = frame(
        schema.DELIVERED_REVIEW,
        [
            ("stored", None, "b", 1, "corrected", NEW_YEAR, -4),
            ("new", None, "b", 5, "first", NEW_YEAR, -4),
            ("new", None, "b", 5, "first", NEW_YEAR, -4),
            (None, None, "b", 5, "a load with no valid row", NEW_YEAR, 7),
            ("new", None, "b", 3, "second", NEW_YEAR, 2**40),
        ],
    )
    table = warehouse.create_if_absent("reviews", loading.REVIEW_TABLE)
    table.upsert(frame(schema.REVIEW, [("stored", "original", 1, "u", 5, day(0), "b")]))
    loading.PendingLoads(deliveries, table).apply(stop_after)
    loading.PendingLoads(deliveries, warehouse.open("reviews")).apply()
    assert rows_of(loading.read_load_ledger(table)) == [
        (-4, 3, 0, 1, 1, 2),
        (7, 1, 1, 0, 0, 2),
        (2**40, 1, 0, 0, 1, 2),
    ]
    assert rows_of(table.read(), "body", "label") == [
        ("corrected", 0.0),
        ("second", 2.0),
    ]


def test_rejects_out_of_order_load(frame, warehouse):
    rows = [("r", None, "b", 5, "text", NEW_YEAR, load_id) for load_id in (2, 1)]
    table = warehouse.create_if_absent("reviews", loading.REVIEW_TABLE)
    loading.PendingLoads(frame(schema.DELIVERED_REVIEW, rows[:1]), table).apply()
    with pytest.raises(ValueError, match="load 1 turned up after load 2"):
        loading.PendingLoads(frame(schema.DELIVERED_REVIEW, rows), table)


def test_recount_rewrites_only_changed_rows(spark, frame, warehouse, lexicon):
    bodies = {"changes": "good", "cancels": "good bad", "untouched": "okay"}
    reviews = frame(
        schema.REVIEW,
        [
            (review_id, body, 1, None, 5, day(0), "b")
            for review_id, body in bodies.items()
        ],
    )
    table = warehouse.create_if_absent("reviews", loading.COUNTED_REVIEW_TABLE)
    loading.upsert_with_word_counts(table, reviews, lexicon)
    swapped_lexicon = Lexicon(
        frame("word string, sentiment double", [("good", 0), ("bad", 1), ("okay", 2)])
    )
    expected = rows_of(swapped_lexicon.with_word_counts(reviews))
    assert (
        rows_of(loading.read_with_word_counts(table, swapped_lexicon))
        == expected
        != rows_of(table.read())
    )
    assert rows_of(loading.recount_words(table, swapped_lexicon)) == [
        ("changes", day(0), "b", 0, 1, 0, 0, 0, 1)
    ]
    assert rows_of(table.read()) == expected
    assert "regexp_replace" not in physical_plan(
        loading.read_with_word_counts(table, swapped_lexicon)
    )
    assert spark.read.parquet(table.revisions.folder(2)).count() == 1
