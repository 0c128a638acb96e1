"""Read and write review dumps: JSON Lines files with one review per line."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemill.operators.sizing import with_materialized_column, repartition_small_scan
from tonemill.sources.folders import HadoopFileSystem

# Declare stars as a variant to distinguish the number 4 from the string "4".
DUMP_SCHEMA = {
    "review_id": "string",
    "user_id": "string",
    "business_id": "string",
    "stars": "variant",
    "text": "string",
    "date": "string",
}
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read a dump as ``file_name``, ``line``, ``malformed`` and the ``DUMP_SCHEMA`` columns.

    ``path`` is a file, a directory of files, or a directory written by :func:`write_dump`.
    """
    if HadoopFileSystem(spark).any_match(f"{path}/file_name=*"):
        lines_df = spark.read.schema("line string, file_name string").text(path)
    else:
        lines_df = (
            spark.read.schema("line string")
            .text(path)
            .select("line", "_metadata.file_name")
        )
    return parse_review_lines(repartition_small_scan(lines_df))


def write_dump(lines_df: DataFrame, path: str) -> None:
    """Write archived ``(file_name, line)`` rows as a dump in a new directory.

    The output is partitioned by ``file_name``, so multiple tasks can write a very large file.
    """
    lines_df.select("line", "file_name").write.partitionBy("file_name").text(path)


def parse_review_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each ``line`` into ``malformed`` and the ``DUMP_SCHEMA`` columns, dropping blank lines.

    A line is malformed, and its fields are null, unless it is exactly one JSON object whose
    ``stars`` is a number, null or missing.
    """
    non_blank_df = lines_df.filter(F.col("line").rlike(r"\S"))
    parsed_df = with_materialized_column(
        non_blank_df, "_record", _parse_single_json_object(F.col("line"))
    )
    record = F.col("_record")
    stars_json = F.coalesce(F.to_json(record["stars"]), F.lit("null"))
    stars = stars_json.try_cast("double")
    is_malformed = record.isNull() | (stars.isNull() & (stars_json != "null"))
    fields = {name: stars if name == "stars" else record[name] for name in DUMP_SCHEMA}
    return parsed_df.withColumn("malformed", is_malformed).select(
        *lines_df.columns,
        "malformed",
        *(
            F.when(~F.col("malformed"), value).alias(name)
            for name, value in fields.items()
        ),
    )


def _parse_single_json_object(line: Column) -> Column:
    """Parse a line as exactly one JSON object, returning null for any other content.

    Spark stops parsing after the first value, which would silently drop the second of two
    concatenated reviews. To detect this, the line is wrapped in an array and followed by a
    sentinel containing its hash. Finding the sentinel at index 1 proves the whole line was parsed.
    """
    sentinel = F.xxhash64(line).cast("string")
    json_array = F.concat(F.lit("["), line, F.lit(',{"text":"'), sentinel, F.lit('"}]'))
    fields = ", ".join(f"{name}: {dtype}" for name, dtype in DUMP_SCHEMA.items())
    parsed = F.array(F.from_json(json_array, f"array<struct<{fields}>>", STRICT_JSON))
    validated = F.filter(parsed, lambda records: F.get(records, 1)["text"] == sentinel)
    return F.get(F.get(validated, 0), 0)
