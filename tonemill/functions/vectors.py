"""Count vectorization with a fixed vocabulary, and sparse vector arithmetic."""

from collections.abc import Sequence

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def build_count_vectorizer(
    spark: SparkSession, terms: Sequence[str], input_col: str, output_col: str
) -> CountVectorizerModel:
    """Build a count vectorizer with ``terms`` as its ordered vocabulary.

    Terms must not contain newlines. The model uses a broadcast hash lookup, so it needs no shuffle
    and supports streaming. ``CountVectorizerModel.from_vocabulary`` is equivalent but makes one
    JVM call per term.
    """
    jvm = spark._jvm
    vocabulary = jvm.java.util.regex.Pattern.compile("\n").split("\n".join(terms), -1)
    model = CountVectorizerModel(
        jvm.org.apache.spark.ml.feature.CountVectorizerModel(vocabulary)
    )
    return model.setInputCol(input_col).setOutputCol(output_col)


def entries(vector: Column | str) -> Column:
    """Return a sparse vector's stored entries as ``struct<position, value>``, in index order."""
    vector_struct = F.unwrap_udt(vector)
    return F.arrays_zip(vector_struct["indices"], vector_struct["values"]).cast(
        "array<struct<position: int, value: double>>"
    )


def vector_sum(vector: Column | str) -> Column:
    """Return the sum of a vector's values."""
    return F.aggregate(
        F.unwrap_udt(vector)["values"], F.lit(0.0), lambda acc, x: acc + x
    )


def softmax(scores: Column, size: int) -> Column:
    """Compute the softmax of ``size`` scores, subtracting the maximum to avoid overflow."""
    exp_scores = [F.exp(scores[index] - F.array_max(scores)) for index in range(size)]
    total = sum(exp_scores[1:], exp_scores[0])
    return F.array(*(value / total for value in exp_scores))


def argmax(values: Column | str) -> Column:
    """Return the index of an array's maximum as a class label, using the lowest index on ties."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("double")
