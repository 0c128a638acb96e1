"""Read and write the sentiment word list: a headerless TSV file without quoting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemill.operators.ordering import OrderedGroups

WORD_LIST_FIELDS = ("word", "polarity", "std_dev", "scores_raw")


def read_word_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the entries of a word list, with a ``line_no`` that sorts in file order."""
    lines_df = spark.read.schema("line string").text(path)
    position = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("row_in_block"),
    )
    return parse_word_list(lines_df.select(position.alias("line_no"), "line"))


def parse_word_list(lines_df: DataFrame) -> DataFrame:
    """Split each ``line`` into the ``WORD_LIST_FIELDS`` columns, preserving raw values.

    Missing and empty fields are null, extra fields are ignored, and lines without a word are
    dropped. The CSV reader is avoided because it skips whitespace-only lines and interprets
    quote characters, which some emoticons start with.
    """
    fields = F.split("line", "\t")
    return lines_df.select(
        "line_no",
        *(
            F.nullif(F.get(fields, index), F.lit("")).alias(name)
            for index, name in enumerate(WORD_LIST_FIELDS)
        ),
    ).filter(F.col("word").isNotNull())


def number_entries(entries_df: DataFrame) -> DataFrame:
    """Assign each entry a 1-based ``entry_no`` in file order."""
    indexed_df = OrderedGroups(entries_df, [], [F.col("line_no")]).with_sums(
        entries=F.lit(1)
    )
    return indexed_df.select(
        (F.col("entries_before") + 1).alias("entry_no"), *WORD_LIST_FIELDS
    )


def write_word_list(lines_df: DataFrame, path: str) -> None:
    """Write archived ``(line_no, line)`` rows, in order, to a single file in a new directory."""
    lines_df.coalesce(1).sortWithinPartitions("line_no").select("line").write.text(path)
