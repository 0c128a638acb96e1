"""Skew-tolerant ranking, running sums and lag operations."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tonemill.functions.draws import uniform
from tonemill.operators.sizing import merge_group

ROWS_PER_SLICE = 10_000
MAX_SLICE_BOUNDARIES = 50_000
CUTOFF_SAMPLES = 100

_POSITION_COLUMNS = ("_group", "_point")


def top_n_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int = 1,
    rank_col: str = "_rank",
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based rank in ``rank_col`` if given.

    Spark pushes limits of up to 1,000 below the shuffle, so each task emits at most ``n`` rows
    even for a very large group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return (
        rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n).drop("_rank")
    )


def deduplicate_within_batches(
    rows: DataFrame, key: Sequence[str], precedence: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate each Arrow batch by key, keeping the row with the highest ``precedence`` values.

    Requires no shuffle or state. Prevents a hot key from overloading a single task when the
    downstream shuffle has no map-side aggregation.
    """
    key = list(key)
    sort_keys = [(name, "descending") for name in dict.fromkeys([*key, *precedence])]

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_indices = pc.sort_indices(batch, sort_keys)
            keys = pa.table(
                batch.select(key)
                .take(sorted_indices)
                .append_column("_row", sorted_indices)
            )
            first_rows = keys.group_by(key, use_threads=False).aggregate(
                [("_row", "first")]
            )
            yield batch.take(first_rows["_row_first"].combine_chunks())

    return rows.mapInArrow(deduplicate_batches, rows.schema)


def take_ordered(rows: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the first ``n`` rows by ascending ``order_by``, for ``n`` in the thousands or more.

    A plain sort and limit sends ``n`` rows from every task to a single task. To avoid this, a small
    sample estimates a cutoff with about ``2 * n`` rows below it, and only those rows are sorted.
    """
    sort_key = _point(order_by)
    sampled = rows.filter(uniform(order_by, "cut-off") * 2 * n < CUTOFF_SAMPLES)
    grouped = sampled.select(sort_key.alias("point"), merge_group())
    lowest_keys = top_n_per_group(grouped, ["merge_group"], ["point"], CUTOFF_SAMPLES)
    cutoff_samples = lowest_keys.orderBy("point").take(CUTOFF_SAMPLES)
    if len(cutoff_samples) == CUTOFF_SAMPLES:
        candidates = rows.filter(
            sort_key <= _point([F.lit(value) for value in cutoff_samples[-1].point])
        )
        if candidates.count() >= n:
            rows = candidates
    return rows.orderBy(*order_by).limit(n)


class OrderedGroups:
    """Skew-tolerant window functions over groups of any size.

    A standard window processes each group in one task. This class uses a bounded sample to
    range-partition large groups into slices. The window runs per slice, and a summary with one row
    per slice supplies the values from preceding slices. If no group is large, only a standard
    window runs.

    ``order_by`` is ascending, and neither it nor ``group_cols`` may contain nulls. If ``rows`` is
    an expensive aggregate, pass its input as ``sample_from`` to sample slice boundaries from there.
    """

    def __init__(
        self,
        rows: DataFrame,
        group_cols: Sequence[str],
        order_by: Sequence[Column],
        sample_from: DataFrame | None = None,
        rows_per_slice: int = ROWS_PER_SLICE,
    ):
        self._columns = rows.columns
        self._order = order_by
        # The literal keeps the struct non-empty when there are no grouping columns.
        position_cols = {
            "_group": _point([F.lit(0), *map(F.col, group_cols)]),
            "_point": _point(order_by),
        }
        population = rows if sample_from is None else sample_from
        boundaries, boundary_count = _sample_slice_boundaries(
            population.withColumns(position_cols), rows_per_slice
        )
        self._is_cut = boundary_count > 0
        self._sliced = _with_slice(
            rows.withColumns(position_cols), boundaries, boundary_count
        )

    def with_sums(self, **values: Column) -> DataFrame:
        """Add a running sum (excluding the current row) and a group total for each value.

        ``name=value`` adds the columns ``name_before`` and ``name_total``.
        """
        slice_sums = _window_sums(
            values, Window.partitionBy("_group", "_slice").orderBy(*self._order)
        )
        rows = self._sliced.withColumns(slice_sums)
        if self._is_cut:
            slices = self._summary(
                *(F.sum(value).alias(name) for name, value in values.items())
            )
            cross_slice_sums = _window_sums(
                {name: F.col(name) for name in values}, _slice_order_window()
            )
            carryover = F.struct(
                *(value.alias(name) for name, value in cross_slice_sums.items())
            )
            rows = self._carry(rows, slices, carryover)
            for name in values:
                before_col = f"{name}_before"
                total_col = f"{name}_total"
                rows = rows.withColumns(
                    {
                        before_col: F.col(before_col)
                        + F.coalesce(f"_carried.{before_col}", F.lit(0)),
                        total_col: F.coalesce(f"_carried.{total_col}", total_col),
                    }
                )
        return rows.select(*self._columns, *slice_sums)

    def with_previous(self, *columns: str) -> DataFrame:
        """Add a ``previous`` struct of the prior row's ``columns``; null on a group's first row."""
        values = F.struct(*columns)
        slice_window = Window.partitionBy("_group", "_slice").orderBy(*self._order)
        rows = self._sliced.withColumn("previous", F.lag(values).over(slice_window))
        if self._is_cut:
            slices = self._summary(F.max_by(values, "_point").alias("_last"))
            rows = self._carry(rows, slices, F.lag("_last").over(_slice_order_window()))
            rows = rows.withColumn("previous", F.coalesce("previous", "_carried"))
        return rows.select(*self._columns, "previous")

    def _summary(self, *aggregates: Column) -> DataFrame:
        """Aggregate split groups by slice, returning at most ``2 * MAX_SLICE_BOUNDARIES`` rows."""
        split_group_rows = self._sliced.filter(F.col("_first_cut").isNotNull())
        return split_group_rows.groupBy("_group", "_slice").agg(*aggregates)

    @staticmethod
    def _carry(rows: DataFrame, slices: DataFrame, carryover: Column) -> DataFrame:
        per_slice = slices.select("_group", "_slice", carryover.alias("_carried"))
        return rows.join(F.broadcast(per_slice), ["_group", "_slice"], "left")


def _point(values: Sequence[Column]) -> Column:
    return F.struct(
        *(value.alias(f"part{index}") for index, value in enumerate(values))
    )


def _slice_order_window() -> WindowSpec:
    return Window.partitionBy("_group").orderBy("_slice")


def _window_sums(values: dict[str, Column], window: WindowSpec) -> dict[str, Column]:
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {}
    for name, value in values.items():
        sums[f"{name}_before"] = F.coalesce(
            F.sum(value).over(preceding_frame), F.lit(0)
        )
        sums[f"{name}_total"] = F.sum(value).over(full_frame)
    return sums


def _sample_slice_boundaries(
    keyed_rows: DataFrame, rows_per_slice: int
) -> tuple[Column, int]:
    """Return a sorted array of boundaries for groups sampled at least twice, and its length.

    Boundaries only affect task balance, not the results. The array is embedded in the query plan
    as a literal because a joined column would be copied into every row.
    """
    sample_rate = min(
        1 / rows_per_slice, 0.9 * MAX_SLICE_BOUNDARIES / max(keyed_rows.count(), 1)
    )
    positions = keyed_rows.select(*_POSITION_COLUMNS)
    sample = (
        positions.filter(uniform(_POSITION_COLUMNS, "cuts") < sample_rate)
        .distinct()
        .limit(MAX_SLICE_BOUNDARIES)
    )
    samples_per_group = F.count("*").over(Window.partitionBy("_group"))
    boundaries = sample.withColumn("hits", samples_per_group).filter(F.col("hits") > 1)
    sorted_boundaries = F.sort_array(F.collect_list(F.struct(*_POSITION_COLUMNS)))
    boundaries_json, boundary_count = boundaries.agg(
        F.to_json(sorted_boundaries), F.count("*")
    ).first()
    return (
        F.from_json(F.lit(boundaries_json), ArrayType(positions.schema)),
        boundary_count,
    )


def _with_slice(
    keyed_rows: DataFrame, boundaries: Column, boundary_count: int
) -> DataFrame:
    """Add ``_slice`` by binary search over the group's boundaries; 0 if the group is not split."""
    if not boundary_count:
        return keyed_rows.withColumn("_slice", F.lit(0))
    boundary_rows = keyed_rows.sparkSession.range(1).select(
        F.posexplode(boundaries["_group"]).alias("at", "_group")
    )
    index_ranges = boundary_rows.groupBy("_group").agg(
        F.min("at").alias("_first_cut"), F.max("at").alias("_last_cut")
    )

    def advance_search(low: Column, step: Column) -> Column:
        index = low + step - 1
        should_advance = (index <= F.col("_last_cut")) & (
            F.get(boundaries["_point"], index) <= F.col("_point")
        )
        return F.when(should_advance, index + 1).otherwise(low)

    steps = F.lit([2**power for power in reversed(range(boundary_count.bit_length()))])
    binary_search = F.aggregate(steps, F.col("_first_cut"), advance_search)
    slice_id = F.when(F.col("_first_cut").isNull(), 0).otherwise(binary_search)
    return keyed_rows.join(F.broadcast(index_ranges), "_group", "left").withColumn(
        "_slice", slice_id
    )
