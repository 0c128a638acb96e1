"""Ranges of words, lines or bytes within documents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_spans(ranges_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` ranges for each ``key``.

    Returns ``key``, its sorted ``spans`` and their total length as ``covered``.
    """
    window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    span_start = F.when(
        prev_max_end.isNull() | (prev_max_end < F.col("start")), F.col("start")
    )
    marked_df = ranges_df.select("key", "start", "end", span_start.alias("opens"))
    grouped_df = marked_df.select(
        "key", F.max("opens").over(window).alias("start"), "end"
    )
    merged_df = grouped_df.groupBy("key", "start").agg(F.max("end").alias("end"))
    return merged_df.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
        F.sum(F.col("end") - F.col("start")).alias("covered"),
    )
