"""Run every job on small edge-case tables and on empty tables. All rows are synthetic."""

import itertools
import json
import math
import random
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, day, rows_of, run_sql, get_reference_sql
from tonemill.plans.registry import JOBS
from tonemill.plans.tables import TABLE_SCHEMAS

BODIES = [
    None,
    "",
    " \t",
    "the",
    " Good  GOOD,bad\r\nbad\x0bokay\f ",
    "not good\xa0at all 😀 ￮",
    'Été naïve don\'t "quote" back\\slash',
    "okay okay okay fine",
    "good " * 3_000,
    "\x00 bad   fine\u0085",
]
TIMESTAMPS = [
    day(0),
    day(0.25),
    day(-1e-9),
    day(59.99),
    day(120),
    datetime(1969, 12, 31, 23, tzinfo=UTC),
]
DATE_STRINGS = ["2024-01-01 00:00:00"] * 4 + [
    "1969-12-31 23:00:00",
    "2024-02-30 00:00:00",
    "2024-01-01",
    None,
]
IDS = ["a", "A", "", "é", "😀", "￮"]
STARS = [None, -1.5, 0.0, 2.0, 2.5, 3.0, 4.2, 4.7, 60.0]
PROBABILITIES = [
    None,
    [1.0, 0.0, 0.0],
    [0.0, 1.0, 0.0],
    [0.3, 0.3, 0.4],
    [0.7, 0.1, 0.2],
]
LEXICON_ENTRIES = [
    ("good", "2"),
    ("bad", "3"),
    (" BAD ", "-1"),
    ("okay", "0.1"),
    ("good", "n/a"),
    (" ", "1"),
]


def make_fixed_tables() -> dict[str, list]:
    lexicon_lines = [
        "good\t-1",
        "bad\t1\t\t\textra",
        "",
        "  ",
        '"fine\t1',
        "fine\t+0.0",
        "\t1",
    ]
    weights = [
        ("term", "good", 1.5, -1.0, 2.0, 0.25),
        ("term", "the", 0.5, 0.5, 0.0, 0.125),
        ("term", "", 1.0, 9.0, 0.0, 0.0),
        ("term", "neutral", 1.0, 0.0, 0.0, 1.0),
        ("term", "😀", 1.0, -0.5, 0.5, 0.0),
        ("term", "￮", 1.0, 0.5, -0.5, 0.0),
        ("count", "neutral", 1.0, 0.0, 0.0, 0.75),
        ("count", "negative", 1.0, 1.0, -1.0, 0.0),
        ("intercept", "intercept", 1.0, 0.0, 0.5, 0.5),
    ]
    return {
        "lexicon": [
            (-9 + 3 * i, *entry, None, None) for i, entry in enumerate(LEXICON_ENTRIES)
        ],
        "lexicon_lines": [(50 - 7 * i, text) for i, text in enumerate(lexicon_lines)],
        "stop_words": [("the",), ("not",), ("don't",)],
        "saved_model": [(9 - i, *feature) for i, feature in enumerate(weights)],
    }


def make_edge_case_tables() -> dict[str, list]:
    """Generate tables with frequent key collisions and no positive class in the stored reviews."""
    rng = random.Random(7)
    choice = rng.choice
    keys = rng.sample(list(itertools.product(IDS, TIMESTAMPS, IDS[:3])), 70)
    stored = [
        (
            review_id,
            choice(BODIES),
            choice([0.0, 2.0]),
            choice([None, *IDS]),
            choice([-1, 1, 3, 9]),
            timestamp,
            business_id,
        )
        for review_id, timestamp, business_id in keys[:60]
    ]
    field_values = [
        [None, *IDS[:3]],
        [None, *IDS],
        [None, *IDS[:2]],
        STARS,
        BODIES,
        DATE_STRINGS,
        [-3, 1, 2**40],
    ]
    raw = [tuple(map(choice, field_values)) for _ in range(200)] + [(None,) * 6 + (5,)]
    fields = ["review_id", "user_id", "business_id", "stars", "text", "date"]
    lines = [
        json.dumps(dict(zip(fields, row)), ensure_ascii=choice([True, False]))
        for row in raw
    ]
    lines += ["", "  ", '{"stars":"4"}', '{"stars":4} more', "[{}]"]
    labels = [None, "positive", "negative", "neutral", "Neutral"]
    texts = [
        (i - 5, choice(BODIES), choice(labels), choice([None, *TIMESTAMPS]))
        for i in range(40)
    ]
    prediction_log = [
        (
            run_id,
            *key,
            choice([0.0, 1.0]),
            choice([None, 0.0, 1.0, 2.0]),
            choice(PROBABILITIES),
        )
        for run_id in (-1, 4, 2**40)
        for key in rng.sample(keys, 50)
    ] + [(9, *keys[0], 2.0, None, None)]
    return {
        "stored_reviews": stored,
        "raw_reviews": raw + raw[:20],
        "review_lines": [
            (i, choice(["1", "b c.json"]), line) for i, line in enumerate(lines)
        ],
        "new_texts": texts + texts[:9] + texts[4:5] * 20,
        "prediction_log": prediction_log + prediction_log[:30],
    }


@pytest.fixture(
    scope="module", params=["odd", pytest.param("empty", marks=pytest.mark.exhaustive)]
)
def data_dir(request, frame, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("tables")
    tables = make_fixed_tables() | (
        make_edge_case_tables() if request.param == "odd" else {}
    )
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            frame(schema, tables.get(name, [])).toArrow(),
            tables_dir / f"{name}.parquet",
        )
    return str(tables_dir)


@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_reference_sql(spark, data_dir, name):
    assert_same_rows(
        JOBS[name](spark, data_dir), run_sql(data_dir, get_reference_sql(name))
    )


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", [name for name in JOBS if not get_reference_sql(name)])
def test_job_without_reference_sql_returns_finite_values(spark, data_dir, name):
    for row in rows_of(JOBS[name](spark, data_dir)):
        assert all(math.isfinite(value) for value in row if isinstance(value, float))
