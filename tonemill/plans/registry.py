"""Registry of built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tonemill.plans import (
    corpus,
    evaluation,
    ingestion,
    lexicon,
    sampling,
    scoring,
    streams,
    training,
)

_MODULES = (
    ingestion,
    corpus,
    lexicon,
    sampling,
    training,
    scoring,
    evaluation,
    streams,
)

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
