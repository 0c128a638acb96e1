"""Deduplication of repeated runs of lines in pure Spark SQL.

In a suffix array over the corpus's lines, suffixes that start with the same run form a contiguous
interval, and their longest common prefix (LCP) values are at least the run's length. The minimum
LCP in an interval gives the longest run shared by all its suffixes. The first occurrence of that
run is kept and the rest are removed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tonemill.llm.corpus import Corpus
from tonemill.llm.line_suffixes import LineSuffixArray
from tonemill.llm.spans import merge_spans
from tonemill.operators.sizing import with_materialized_column
from tonemill.operators.staging import (
    Stage,
    join_skewed,
    split_by_keys,
    staging,
    stored,
)

MIN_LINES = 1
MIN_CHARS = 100


class RepeatedLines:
    """Finds and removes lines in ``documents`` that duplicate earlier lines.

    By default, any line seen earlier in the corpus is removed regardless of length. With a higher
    ``min_lines``, the line must belong to a run of that many lines that also starts earlier, or
    have at least ``min_chars`` characters. Lines are split on line feeds and matched exactly on
    the original input. Blank lines neither count towards nor interrupt a run, and are removed only
    when they fall between two removed lines.

    Each row is a document, ordered as in ``Corpus``, so a repeated row counts as a duplicate. Null,
    empty and blank texts are left unchanged. Other columns do not affect matching, and empty input
    produces empty results.
    """

    def __init__(
        self,
        documents: DataFrame,
        min_lines: int = MIN_LINES,
        min_chars: int = MIN_CHARS,
    ):
        if min_lines < 1:
            raise ValueError("a run has at least one line")
        self._corpus = corpus = Corpus(documents)
        with staging(corpus.spark, "repeated_lines") as stage:
            suffix_array = LineSuffixArray(stage(hash_lines(corpus)), stage)
            runs = _find_repeated_runs(suffix_array, min_lines, min_chars, stage)
            self._deleted = stored(
                merge_spans(_find_duplicate_ranges(suffix_array, runs)),
                "repeated_line_spans",
            )

    def report(self) -> DataFrame:
        """Return ``doc_id``, ``n_lines``, ``n_removed``, ``spans`` and cleaned ``text`` per document.

        ``spans`` holds the removed ``[start, end)`` ranges of zero-based line numbers.
        """
        line_count = F.when(F.col("text") != "", F.size(_split_lines())).otherwise(0)
        return self._with_spans().select(
            "doc_id",
            line_count.cast("long").alias("n_lines"),
            F.coalesce("covered", F.lit(0)).alias("n_removed"),
            F.coalesce("spans", F.array()).alias("spans"),
            _deduplicated_text().alias("text"),
        )

    def cleaned_documents(self, length_column: str = "n_chars") -> DataFrame:
        """Return the rows with duplicate lines removed, dropping those that lose all their content.

        If the table has an integer ``length_column``, it is updated to the new character count of
        each modified text. All other rows and columns are unchanged.
        """
        cleaned = with_materialized_column(
            self._with_spans(), "text", _deduplicated_text()
        )
        for field in self._corpus.carried(length_column):
            if isinstance(field.dataType, IntegralType):
                length = F.when(F.isnull("spans"), F.col(field.name)).otherwise(
                    F.length("text")
                )
                cleaned = cleaned.withColumn(
                    field.name, length.try_cast(field.dataType)
                )
        return self._corpus.restore(
            cleaned.filter(F.isnull("spans") | _has_content(F.col("text")))
        )

    def _with_spans(self) -> DataFrame:
        """Add the removed ``spans`` to every row, without shuffling rows known to be unaffected.

        The spans table grows with the corpus, so it is not broadcast. A shuffle hash join avoids
        sorting the remaining texts, which could spill them to disk a second time.
        """
        affected, unaffected = split_by_keys(self._corpus.rows, self._deleted, "key")
        joined = affected.join(self._deleted.hint("shuffle_hash"), "key", "left")
        return joined.unionByName(unaffected, allowMissingColumns=True)


def hash_lines(corpus: Corpus) -> DataFrame:
    """Hash each non-blank line. ``position`` indexes non-blank lines and ``number`` all lines."""

    def build_line_struct(line: Column, line_number: Column) -> Column:
        fields = F.struct(
            line_number.alias("number"),
            F.length(line).alias("chars"),
            F.xxhash64(F.lit(1), line).alias("high"),
            F.xxhash64(F.lit(2), line).alias("low"),
        )
        return F.when(_has_content(line), fields)

    lines = F.array_compact(F.transform(_split_lines(), build_line_struct))
    exploded = corpus.rows.select("key", F.posexplode(lines).alias("position", "line"))
    return exploded.select("key", "position", "line.*")


def _split_lines() -> Column:
    return F.split("text", "\n")


def _has_content(text: Column) -> Column:
    return text.rlike(r"\S")


def _find_repeated_runs(
    suffix_array: LineSuffixArray, min_lines: int, min_chars: int, stage: Stage
) -> DataFrame:
    """Map each ``rank`` in a repeated LCP interval to its ``run_lines`` and ``original`` location."""
    is_long_line = F.col("first.chars") >= min_chars
    min_run_lengths = F.when(is_long_line, F.lit(sorted({1, min_lines}))).otherwise(
        F.lit([min_lines])
    )
    entries = (
        suffix_array.entries()
        .withColumn("need", F.explode(min_run_lengths))
        .filter("remaining >= need")
    )
    is_interval_start = F.col("common") < F.col("need")
    flagged = entries.select(
        "rank",
        "need",
        "copies",
        F.struct("first.key", "first.position").alias("place"),
        is_interval_start.cast("int").alias("opens"),
        F.when(is_interval_start, F.col("remaining"))
        .otherwise(F.col("common"))
        .alias("shared"),
    )
    with_prefix_sum = suffix_array.with_sum_before(flagged, "opens", "need", "rank")
    members = stage(
        with_prefix_sum.withColumn("interval", F.col("before") + F.col("opens"))
    )
    min_lcp = F.min("shared")
    intervals = members.groupBy("need", "interval").agg(
        F.when(min_lcp >= min_lines, min_lcp).otherwise(1).alias("run_lines"),
        F.min("place").alias("original"),
        F.sum("copies").alias("uses"),
    )
    repeated_intervals = stage(intervals.filter("uses > 1"))
    ranks = members.select("rank", "need", "interval")
    runs = join_skewed(
        ranks, repeated_intervals, ["need", "interval"], frequency="uses"
    )
    return stage(runs.select("rank", "run_lines", "original"))


def _find_duplicate_ranges(suffix_array: LineSuffixArray, runs: DataFrame) -> DataFrame:
    """Return ``key``, ``start`` and ``end`` per duplicate line, covering blanks between duplicates."""
    suffixes = suffix_array.suffixes.select("key", "position", "number", "rank")
    is_duplicate = F.struct("key", "position") != F.col("original")
    run_end = F.when(is_duplicate, F.col("position") + F.col("run_lines"))
    window_spec = Window.partitionBy("key").orderBy("position")
    with_max_run_end = join_skewed(suffixes, runs, ["rank"], "left").select(
        "key", "position", "number", F.max(run_end).over(window_spec).alias("reach")
    )
    duplicate_lines = with_max_run_end.filter("position < reach").distinct()
    is_next_duplicate = F.lead("position").over(window_spec) == F.col("position") + 1
    end = F.when(is_next_duplicate, F.lead("number").over(window_spec)).otherwise(
        F.col("number") + 1
    )
    return duplicate_lines.select(
        "key", F.col("number").alias("start"), end.alias("end")
    )


def _deduplicated_text() -> Column:
    def build_removal_mask(span: Column, index: Column) -> Column:
        gap = span["start"] - F.coalesce(F.get("spans", index - 1)["end"], F.lit(0))
        gap_mask = F.array_repeat(F.lit(False), gap)
        return F.concat(
            gap_mask, F.array_repeat(F.lit(True), span["end"] - span["start"])
        )

    mask = F.flatten(F.transform("spans", build_removal_mask))
    lines = F.zip_with(
        _split_lines(),
        mask,
        lambda line, is_removed: F.when(is_removed, None).otherwise(line),
    )
    return F.when(F.isnull("spans"), F.col("text")).otherwise(F.array_join(lines, "\n"))
