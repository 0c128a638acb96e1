from threading import Event, Thread

import pytest

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    CONFLICTING_COLUMNS,
    DOCUMENTS_SCHEMA,
    with_conflicting_columns,
)
from tonemill.operators import staging
from tonemill.session import with_settings


@pytest.fixture(scope="session")
def documents(frame):
    """Return a factory that builds a documents DataFrame from texts, with ids starting at 0."""
    return lambda texts: frame(DOCUMENTS_SCHEMA, list(enumerate(texts))).coalesce(2)


@pytest.fixture(scope="session")
def awkward(frame):
    """Return a DataFrame of edge cases.

    Covers null, extreme and duplicate ids; null, empty, duplicate and long texts; and column
    names that conflict with internal ones.
    """
    schema = ", ".join(
        [DOCUMENTS_SCHEMA, *(f"`{name}` string" for name in CONFLICTING_COLUMNS)]
    )
    return frame(schema, with_conflicting_columns(EDGE_CASE_ROWS[::-1])).coalesce(2)


@pytest.fixture
def losing_shuffles(spark):
    """Simulate executor loss by unregistering all shuffle output every few seconds."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = Event()

    def drop_shuffle_output():
        while not stop_event.wait(3):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    thread = Thread(target=drop_shuffle_output)
    thread.start()
    yield
    stop_event.set()
    thread.join()


@pytest.fixture
def as_if_huge(spark, monkeypatch):
    """Simulate a large dataset by disabling broadcast joins and lowering the hot key threshold."""
    monkeypatch.setattr(staging, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(staging, "HOT_KEY_LIMIT", 10)
    with with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield
