"""Term statistics, vocabulary fitting and TF-IDF computation on DataFrames."""

from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonemill.functions.text import Analyzer, is_run_boundary, tally
from tonemill.operators.ordering import take_ordered
from tonemill.operators.sizing import checkpoint, collect_bounded

VOCABULARY_SIZE = 20_000
MAX_DOCUMENT_SHARE = 0.9
MAX_STOP_WORDS = 50_000
# Bounded because the vocabulary and its model weights are broadcast to every executor.
MAX_TERMS = 2_000_000

VOCABULARY_SCHEMA = (
    "term string, term_index int, occurrences bigint, doc_freq bigint, idf double"
)


def build_analyzer(
    stop_words: DataFrame | None = None, ngram_size: int = 1
) -> Analyzer:
    """Build an analyzer from ``stop_words``, defaulting to Spark's English stop words."""
    if stop_words is None:
        words = StopWordsRemover.loadDefaultStopWords("english")
    else:
        rows = collect_bounded(
            stop_words.select("word"), MAX_STOP_WORDS, "the stop word list"
        )
        words = rows["word"].drop_null().to_pylist()
    return Analyzer(tuple(sorted(words)), ngram_size)


def explode_terms(
    texts: DataFrame, terms: Column, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Explode to one row per ``term`` occurrence, flagging its first in each text as ``is_first``.

    Counting the flagged rows gives document frequencies without a distinct over (text, term).
    """
    sorted_terms = texts.select(*keep, F.sort_array(terms).alias("_terms"))
    # A plain explode makes Spark add a non-empty filter that would tokenize every text again.
    exploded = sorted_terms.select(
        "*", F.posexplode_outer("_terms").alias("_at", "term")
    )
    is_first = is_run_boundary("_terms", F.col("_at"))
    flagged = exploded.filter(F.col("term").isNotNull()).withColumn(
        "is_first", is_first
    )
    return flagged.drop("_terms", "_at")


def compute_term_statistics(
    texts: DataFrame, analyzer: Analyzer, copies: Column | None = None
) -> DataFrame:
    """Compute ``occurrences`` and ``doc_freq`` per term, weighting texts by ``copies`` if given."""
    totals = _compute_weighted_totals(
        texts, analyzer, [F.lit(1) if copies is None else copies]
    )
    return totals.select("term", "totals0.*")


def _compute_weighted_totals(
    texts: DataFrame, analyzer: Analyzer, weights: Sequence[Column]
) -> DataFrame:
    """Aggregate statistics per ``term``, with a ``totals<n>`` struct for the n-th weight column."""
    weight_cols = [weight.alias(f"weight{i}") for i, weight in enumerate(weights)]
    totals = [
        F.struct(
            F.sum(f"weight{i}").alias("occurrences"),
            F.sum(F.col(f"weight{i}") * F.col("is_first").cast("int")).alias(
                "doc_freq"
            ),
        ).alias(f"totals{i}")
        for i in range(len(weights))
    ]
    return (
        explode_terms(texts, analyzer.terms_of(texts), weight_cols)
        .groupBy("term")
        .agg(*totals)
    )


class Vocabulary:
    """The terms used as features, stored as a table of at most ``max_terms`` rows."""

    def __init__(self, table: DataFrame, max_terms: int):
        if max_terms > MAX_TERMS:
            raise ValueError(f"a vocabulary can have at most {MAX_TERMS:,} terms")
        self.table = table

    @classmethod
    def fit(
        cls,
        texts: DataFrame,
        analyzer: Analyzer,
        size: int = VOCABULARY_SIZE,
        max_document_share: float = MAX_DOCUMENT_SHARE,
    ) -> "Vocabulary":
        """Select the ``size`` most frequent terms, excluding those above ``max_document_share``.

        Ties are broken by term for determinism. ``idf`` is ln((texts + 1) / (doc_freq + 1)).
        """
        return TermCounts(texts, analyzer, [F.lit(1)]).vocabulary(
            0, size, max_document_share
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Vocabulary":
        table = spark.read.schema(VOCABULARY_SCHEMA).parquet(folder)
        return cls(table, table.count())

    def save(self, folder: str) -> None:
        """Write the terms and their weights to a new folder as Parquet."""
        self.table.write.parquet(folder)

    def look_up(self, terms: DataFrame) -> DataFrame:
        """Inner join ``terms`` to the vocabulary on ``term``, adding the ``idf`` column."""
        return terms.join(F.broadcast(self.table.select("term", "idf")), "term")

    def tfidf(
        self, texts: DataFrame, analyzer: Analyzer, keep: Sequence[str]
    ) -> DataFrame:
        """Return ``keep``, term, term_count and unnormalized tfidf per text and vocabulary term."""
        term_counts = self.look_up(
            texts.select(*keep, F.inline(tally(analyzer.terms())))
        )
        tfidf = F.col("term_count") * F.col("idf")
        return term_counts.select(*keep, "term", "term_count", tfidf.alias("tfidf"))


class TermCounts:
    """Term counts for each weight column in ``copies``, computed in a single pass.

    The aggregate is checkpointed so that vocabulary selection cannot reduce its parallelism.
    """

    def __init__(self, texts: DataFrame, analyzer: Analyzer, copies: Sequence[Column]):
        self._totals = checkpoint(_compute_weighted_totals(texts, analyzer, copies))
        self._documents = texts.agg(*map(F.sum, copies)).first()

    def vocabulary(
        self,
        weight_index: int,
        size: int,
        max_document_share: float = MAX_DOCUMENT_SHARE,
    ) -> Vocabulary:
        """Build a vocabulary like ``Vocabulary.fit``, weighted by ``copies[weight_index]``."""
        num_docs = self._documents[weight_index] or 0
        doc_share = F.col("doc_freq") / max(num_docs, 1)
        term_stats = self._totals.select("term", f"totals{weight_index}.*")
        candidates = term_stats.filter(
            (doc_share > 0) & (doc_share <= max_document_share)
        )
        sort_keys = [-F.col("occurrences"), F.col("term")]
        table = take_ordered(candidates, sort_keys, size).select(
            "term",
            (F.row_number().over(Window.orderBy(*sort_keys)) - 1).alias("term_index"),
            "occurrences",
            "doc_freq",
            F.log((num_docs + 1) / (F.col("doc_freq") + 1)).alias("idf"),
        )
        return Vocabulary(table, size)
