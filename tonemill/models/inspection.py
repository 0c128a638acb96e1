"""Model inspection: feature importances, prediction explanations and vocabulary drift."""

import numpy as np
import pyarrow as pa
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemill.functions.dates import utc_day
from tonemill.functions.text import Analyzer, tally, tokens
from tonemill.models.features import Examples
from tonemill.models.model import SentimentModel
from tonemill.operators.ordering import top_n_per_group
from tonemill.operators.staging import join_skewed

NUM_TOP_TERMS = 25
NUM_EXPLANATION_TERMS = 3


def top_terms(
    model: SentimentModel, examples: Examples, num_terms: int = NUM_TOP_TERMS
) -> DataFrame:
    """Return a linear model's highest-weighted terms for each label.

    ``weight`` is per standard deviation of the term among the examples, the scale on which the
    model is fitted. ``tfidf_weight`` is per unit of TF-IDF, which always favors the rarest terms.
    """
    stddevs = np.zeros(model.features.size)
    if examples.class_sizes:
        stddevs = (
            examples.rows.agg(Summarizer.std(F.col("features"))).first()[0].toArray()
        )
    table = model.class_weights()
    table = table.append_column("deviation", pa.array(stddevs[table["feature_id"]]))
    features = examples.rows.sparkSession.createDataFrame(table)
    terms = features.filter(F.col("kind") == "term").select(
        "label",
        F.col("name").alias("term"),
        (F.col("weight") * F.col("deviation")).alias("weight"),
        F.col("weight").alias("tfidf_weight"),
    )
    ranked_terms = top_n_per_group(
        terms, ["label"], [F.desc("weight"), "term"], num_terms, "term_rank"
    )
    return ranked_terms.select("label", "term_rank", "term", "weight", "tfidf_weight")


def feature_importances(spark: SparkSession, model: SentimentModel) -> DataFrame:
    """Return all features of a forest, ranked by Gini importance."""
    importances = model.classifier.importances()
    order = np.argsort(-importances, kind="stable")
    features = model.features.describe().take(order)
    ranking = {
        "feature_rank": np.arange(1, len(order) + 1, dtype=np.int32),
        "kind": features["kind"],
        "name": features["name"],
        "importance": importances[order],
    }
    return spark.createDataFrame(pa.table(ranking))


def explain_texts(
    texts: DataFrame, weights: DataFrame, num_terms: int = NUM_EXPLANATION_TERMS
) -> DataFrame:
    """Return the terms with the largest absolute contribution under ``weights``, per ``text_id``.

    A positive ``contribution`` favors the positive class over the negative one.
    """
    terms = texts.dropDuplicates(["text_id"]).select(
        "text_id", F.inline(tally(F.array_remove(tokens("body"), "")))
    )
    contribution = (
        F.col("term_count") * F.col("idf") * (F.col("w_positive") - F.col("w_negative"))
    )
    known_terms = join_skewed(terms, _model_terms(weights), ["term"])
    contributions = known_terms.select(
        "text_id", "term", contribution.alias("contribution")
    )
    order_by = [F.abs("contribution").desc(), "term"]
    ranked_terms = top_n_per_group(
        contributions, ["text_id"], order_by, num_terms, "term_rank"
    )
    return ranked_terms.select("text_id", "term_rank", "term", "contribution")


def weekly_drift(texts: DataFrame, weights: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Count out-of-vocabulary terms (not in ``weights``) in the distinct texts of each UTC week."""
    dated_texts = texts.filter(F.col("sent_at").isNotNull()).select(
        "text_id", F.trunc(utc_day("sent_at"), "week").alias("week_start"), "body"
    )
    exploded_terms = F.posexplode_outer(F.array_remove(analyzer.terms(), "")).alias(
        "at", "term"
    )
    terms = dated_texts.distinct().select("text_id", "week_start", exploded_terms)
    joined_df = join_skewed(terms, _model_terms(weights), ["term"], "left")
    unknown_term = F.when(F.col("kind").isNull(), F.col("term"))
    weekly_counts = joined_df.groupBy("week_start").agg(
        F.count_if(F.coalesce("at", F.lit(0)) == 0).alias("texts"),
        F.count("term").alias("terms"),
        F.count(unknown_term).alias("unknown_terms"),
        F.count_distinct(unknown_term).alias("distinct_unknown"),
    )
    return weekly_counts.withColumn(
        "unknown_share", F.try_divide("unknown_terms", "terms")
    )


def _model_terms(weights: DataFrame) -> DataFrame:
    return weights.filter(F.col("kind") == "term").withColumnRenamed("name", "term")
