"""A line-level suffix array and its longest common prefix (LCP) array, in pure Spark SQL.

No match can span a line that occurs only once, so documents are split into segments at such lines.
A suffix runs from a line to the end of its segment. Its rank is the number of suffixes that sort
before it, so equal suffixes share a rank, and a rank is also an index into the array.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonemill.operators.staging import Stage, broadcast_if_fits, join_skewed

# Prefix sums are computed within each of 2**BLOCK_BITS blocks, then across the block totals.
BLOCK_BITS = 14

_ENDED = -1


class LineSuffixArray:
    """Suffix array over ``lines``: ``key``, 0-based ``position`` and hash halves ``high``/``low``.

    ``suffixes`` has one row per occurrence of a repeated line, with its ``rank``, the number of
    lines ``remaining`` in its segment, and a ``history`` of ranks for prefix lengths 1, 2, 4, ...
    """

    def __init__(self, lines: DataFrame, stage: Stage):
        self._stage = stage
        self._levels = 1
        self._block_size = (lines.count() >> BLOCK_BITS) + 1
        self.suffixes = self._double(_with_segment_lengths(self._with_line_ids(lines)))

    def entries(self) -> DataFrame:
        """Return one row per distinct suffix with its ``rank``, ``remaining`` and ``copies`` count.

        ``first`` is the row of its first occurrence, and ``common`` is the length in lines of its
        LCP with the previous entry.
        """
        stage = self._stage
        occurrence = F.struct(
            "key", "position", *self.suffixes.drop("key", "position", "rank").columns
        )
        grouped = self.suffixes.groupBy("rank")
        entries = stage(
            grouped.agg(F.count("*").alias("copies"), F.min(occurrence).alias("first"))
        )
        previous = entries.selectExpr("rank + copies AS rank", "first AS previous")
        rank_matches = F.zip_with(
            "first.history", "previous.history", lambda x, y: x == y
        )
        matched_levels = F.coalesce(
            F.array_size(F.filter(rank_matches, lambda x: x)), F.lit(0)
        )
        lcp_lower_bound = F.floor(F.pow(2, matched_levels - 1)).cast("int")
        paired = stage(
            entries.join(previous, "rank", "left").withColumn("common", lcp_lower_bound)
        )
        lcp_upper_bound = F.least("first.remaining", "previous.remaining")
        may_extend = (F.col("common") > 1) & (F.col("common") < lcp_upper_bound)
        resolved = paired.filter(~may_extend).unionByName(
            self._extended(paired.filter(may_extend))
        )
        return stage(
            resolved.select("rank", "first.remaining", "copies", "first", "common")
        )

    def with_sum_before(
        self, rows: DataFrame, value_col: str, group_col: str, rank: str
    ) -> DataFrame:
        """Add ``before``: the per-group exclusive prefix sum of ``value_col`` in ``rank`` order."""
        return _with_prefix_sum(
            rows,
            value_col,
            [group_col],
            F.floor(F.col(rank) / self._block_size),
            [rank],
        )

    def _with_line_ids(self, lines: DataFrame) -> DataFrame:
        """Keep repeated lines and identify each by its initial suffix rank, in line hash order."""
        hash_cols = ["high", "low"]
        line_counts = (
            lines.groupBy(*hash_cols).agg(F.count("*").alias("uses")).filter("uses > 1")
        )
        prefix_sums = _with_prefix_sum(
            line_counts, "uses", [], F.shiftright("high", 64 - BLOCK_BITS), hash_cols
        )
        line_ids = self._stage(prefix_sums.withColumnRenamed("before", "rank"))
        return join_skewed(lines, line_ids, hash_cols, frequency="uses").drop(
            *hash_cols, "uses"
        )

    def _double(self, suffixes: DataFrame) -> DataFrame:
        """Rank suffixes by prefix doubling, breaking ties by the rank ``prefix_len`` lines ahead.

        Only distinct rank pairs are sorted, so duplicates add no sort cost. Segments shorter than
        ``prefix_len`` are fully ranked. Ranks have converged once an iteration breaks no ties.
        """
        finished, prefix_len = [], 1
        doc_window = Window.partitionBy("key").orderBy("position")
        while True:
            lead_rank = F.when(
                F.col("remaining") > prefix_len,
                F.lead("rank", prefix_len).over(doc_window),
            )
            paired = self._stage(
                suffixes.withColumn("ahead", lead_rank.otherwise(_ENDED))
            )
            active = paired.filter(F.col("extent") >= prefix_len)
            pair_counts = active.groupBy("rank", "ahead").agg(
                F.count("*").alias("uses")
            )
            rank_offsets = self.with_sum_before(pair_counts, "uses", "rank", "ahead")
            rank_updates = self._stage(rank_offsets.filter("before > 0"))
            if rank_updates.isEmpty():
                return reduce(DataFrame.unionByName, finished, paired).drop(
                    "ahead", "extent"
                )
            finished.append(paired.filter(F.col("extent") < prefix_len))
            joined = join_skewed(active, rank_updates, ["rank", "ahead"], "left")
            rank = F.col("rank") + F.coalesce("before", F.lit(0))
            ranked = joined.withColumns(
                {"rank": rank, "history": F.array_append("history", rank)}
            )
            suffixes = ranked.drop("ahead", "uses", "before")
            prefix_len = 2 * prefix_len
            self._levels += 1

    def _extended(self, pairs: DataFrame) -> DataFrame:
        """Extend ``common`` from a power of two to the exact LCP length using binary lifting."""
        keys = pairs.select(
            F.explode(F.array("first.key", "previous.key")).alias("key")
        ).distinct()
        doc_suffixes = self.suffixes.join(broadcast_if_fits(keys), "key", "left_semi")
        histories = broadcast_if_fits(
            self._stage(doc_suffixes.select("key", "position", "history"))
        )
        columns = pairs.columns
        for level in reversed(range(self._levels - 2)):
            for side in ("first", "previous"):
                join_keys = {
                    "key": F.col(side).key,
                    "position": F.col(side).position + F.col("common"),
                }
                pairs = pairs.withColumns(join_keys).join(
                    histories, list(join_keys), "left"
                )
                pairs = pairs.withColumn(f"{side}_rank", F.get("history", level)).drop(
                    "history"
                )
            step = F.when(
                F.col("first_rank") == F.col("previous_rank"), 2**level
            ).otherwise(0)
            pairs = pairs.withColumn("common", F.col("common") + step).select(*columns)
        return pairs


def _with_segment_lengths(repeated_lines: DataFrame) -> DataFrame:
    """Add the number of lines ``remaining`` in each line's segment and its length, ``extent``."""
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("position"))
    segmented = repeated_lines.withColumn("segment", F.col("position") - row_number)
    segment_window = Window.partitionBy("key", "segment")
    new_columns = {
        "remaining": F.max("position").over(segment_window) - F.col("position") + 1,
        "extent": F.count("*").over(segment_window),
        "history": F.array("rank"),
    }
    return segmented.withColumns(new_columns).drop("segment")


def _with_prefix_sum(
    rows: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    block: Column,
    order_cols: Sequence[str],
) -> DataFrame:
    """Add an exclusive prefix sum, computed in two levels so no task processes a whole group.

    ``order_cols`` must have no ties within a group.
    """
    rows = rows.withColumn("block", block)
    block_keys = [*group_cols, "block"]
    block_totals = rows.groupBy(*block_keys).agg(F.sum(value_col).alias("total"))
    block_offset = F.sum("total").over(
        Window.partitionBy(*group_cols).orderBy("block")
    ) - F.col("total")
    local_sum = F.sum(value_col).over(
        Window.partitionBy(*block_keys).orderBy(*order_cols)
    ) - F.col(value_col)
    joined = rows.join(
        block_totals.select(*block_keys, block_offset.alias("earlier")), block_keys
    )
    return joined.withColumn("before", F.col("earlier") + local_sum).drop(
        "block", "earlier"
    )
