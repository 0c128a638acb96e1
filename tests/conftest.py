import logging
import os

import pytest
from pyspark.sql import SparkSession

from tonemill.operators.lexicon import Lexicon
from tonemill.operators.sizing import create_local_dataframe
from tonemill.sources.keyed_table import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a non-UTC time zone so that jobs that depend on the session time zone fail.
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.driver.memory", "6g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_data(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def small_data(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: create_local_dataframe(spark, rows, schema)


@pytest.fixture(scope="session")
def lexicon(frame):
    words = [
        ("good", 1.0),
        ("great", 1.0),
        ("bad", 0.0),
        ("awful", 0.0),
        ("okay", 2.0),
        (":)", 1.0),
    ]
    return Lexicon(frame("word string, sentiment double", words))


@pytest.fixture
def delivered(spark, caplog):
    """Return a function that reads the test's most recent side output with a given name."""
    caplog.set_level(logging.INFO, "tonemill")

    def read_side_output(name):
        outputs = [
            record.args for record in caplog.records if record.msg == "wrote %s to %s"
        ]
        return spark.read.parquet(dict(outputs)[name])

    return read_side_output


@pytest.fixture
def warehouse(spark):
    return Warehouse.in_work_folder(spark, "test", buckets=2)
