"""Deterministic random sampling based on a row's key and a seed.

``rand`` and ``sample`` depend on partitioning and row order, so a task retried after an executor
failure may produce different values. These functions are stable on retry and need no shuffle.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from tonemill.functions.search import search_sorted

DEFAULT_SEED = 12345


def uniform(
    key_cols: Sequence[Column | str], salt: str, seed: int = DEFAULT_SEED
) -> Column:
    """Sample uniformly from [0, 1). Different salts give independent samples."""
    key_hash = F.xxhash64(F.lit(f"{salt}:{seed}"), *key_cols)
    return F.shiftrightunsigned(key_hash, 11) / float(2**53)


def poisson(
    mean: float, key_cols: Sequence[Column | str], salt: str, seed: int = DEFAULT_SEED
) -> Column:
    """Return a Poisson-distributed count per row, for sampling with replacement at rate ``mean``."""
    if mean == 0:
        return F.lit(0).cast("bigint")
    # The probability mass outside this range is below the resolution of the uniform sample.
    half_width = 9 * math.sqrt(mean) + 30
    counts = np.arange(
        max(math.floor(mean - half_width), 0), math.ceil(mean + half_width)
    )
    log_weights = np.concatenate([[0], np.cumsum(np.log(mean / counts[1:]))])
    cumulative_weights = np.cumsum(np.exp(log_weights - log_weights.max()))
    cdf = (cumulative_weights / cumulative_weights[-1]).tolist()
    return search_sorted(cdf, uniform(key_cols, salt, seed)).cast("bigint") + int(
        counts[0]
    )
