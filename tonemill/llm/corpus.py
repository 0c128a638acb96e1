"""Document table wrapper shared by the corpus-level operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField

from tonemill.operators.sizing import with_row_id
from tonemill.operators.staging import join_skewed


def encode_utf8(text: Column | str = "text") -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


class Corpus:
    """A table with ``doc_id`` and ``text`` columns and one document per row.

    ``rows`` adds a unique integer surrogate ``key``, ordered by ``doc_id`` (nulls last) and then by
    text. Identical rows get distinct keys, so one counts as a later duplicate of the other.
    Passthrough columns get internal aliases to avoid collisions with operator columns;
    ``restore`` reverts them to their original names.
    """

    def __init__(self, documents: DataFrame):
        self.spark = documents.sparkSession
        self._names = documents.columns
        self._inner_names = [
            (
                name.lower()
                if name.lower() in ("doc_id", "text")
                else f"_carried{position}"
            )
            for position, name in enumerate(self._names)
        ]
        df = documents.toDF(*self._inner_names)
        self._id_type = df.schema["doc_id"].dataType
        self._keys_are_ids = isinstance(
            self._id_type, IntegralType
        ) and _has_unique_ids(df)
        if self._keys_are_ids:
            self.rows = df.withColumn("key", F.col("doc_id").cast("long"))
        else:
            sort_cols = F.col("doc_id").asc_nulls_last(), "text", "_tie"
            self.rows = with_row_id(
                with_row_id(df, "_tie").orderBy(*sort_cols).drop("_tie"), "key"
            )

    def texts(self) -> DataFrame:
        """Return each document's ``key`` and its UTF-8 encoded text as ``data``."""
        return self.rows.select("key", encode_utf8().alias("data"))

    def with_id_of(self, df: DataFrame, key_col: str, output_col: str) -> DataFrame:
        """Look up the ``doc_id`` for each key in ``key_col`` and add it as ``output_col``."""
        if self._keys_are_ids:
            return df.withColumn(output_col, F.col(key_col).cast(self._id_type))
        lookup_df = self.rows.select(
            F.col("key").alias(key_col), F.col("doc_id").alias(output_col)
        )
        return join_skewed(df, lookup_df, [key_col])

    def carried(self, name: str) -> list[StructField]:
        """Return the fields of ``rows`` whose original name matches ``name``, ignoring case."""
        name_pairs = zip(self._names, self._inner_names)
        return [
            self.rows.schema[alias]
            for original, alias in name_pairs
            if original.lower() == name.lower()
        ]

    def restore(self, df: DataFrame) -> DataFrame:
        """Restore the original columns, in order, from a DataFrame derived from ``self.rows``."""
        return df.select(*self._inner_names).toDF(*self._names)


def _has_unique_ids(df: DataFrame) -> bool:
    id_counts = df.groupBy("doc_id").count()
    return (
        id_counts.filter(F.col("doc_id").isNull() | (F.col("count") > 1)).count() == 0
    )
