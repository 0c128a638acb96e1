"""Binary search in a constant list."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def search_sorted(sorted_values: Sequence[float], value: Column) -> Column:
    """Count the elements of ``sorted_values`` (ascending) that are at most ``value``.

    ``value`` is evaluated at every search step. The list is embedded in the query plan as JSON
    because building an array literal takes one JVM call per element.
    """
    element_type = (
        "bigint" if all(isinstance(x, int) for x in sorted_values) else "double"
    )
    sorted_array = F.from_json(
        F.lit(json.dumps(sorted_values)), f"array<{element_type}>"
    )

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, index + step - 1) <= value, index + step
        ).otherwise(index)

    steps = [
        2**power for power in reversed(range(max(len(sorted_values), 1).bit_length()))
    ]
    return F.aggregate(F.lit(steps), F.lit(0), advance)
