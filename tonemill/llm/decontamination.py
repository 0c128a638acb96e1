"""Benchmark contamination detection using a prefix-filtered set similarity join in pure Spark SQL.

Each window of a benchmark item is a set of shingles with offsets. A document span that matches at
least ``needed`` of the ``n`` shingles must match one of any ``n - needed + 1`` of them, so only that
many of the rarest shingles (the prefix) are joined with the corpus. Each match determines a
candidate window position; candidates within the document bounds are verified word by word.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonemill.llm.corpus import Corpus
from tonemill.llm.spans import merge_spans
from tonemill.operators.sizing import with_materialized_column
from tonemill.operators.staging import (
    Stage,
    broadcast_if_fits,
    join_skewed,
    staging,
    stored,
)

WINDOW_WORDS = 10
SHINGLE_WORDS = 4
# Benchmark shingles are joined against every word in the corpus, so use a higher broadcast limit.
MAX_SHINGLE_BROADCAST_BYTES = 256 * 2**20

# A word is a sequence of ASCII digits, lowercase ASCII letters and non-ASCII characters.
_WORD = r"[0-9a-z\x{80}-\x{10FFFF}]+"


def tokenize_words(text: Column | str) -> Column:
    """Split text into words, lowercasing only ASCII letters. Null yields an empty array."""
    lowercased = F.translate(
        F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(_WORD), 0)


class BenchmarkOverlap:
    """Finds windows of ``benchmark`` items (``item_id``, ``text``) that occur in ``documents``.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    It matches a document span of the same length when at least ``min_percent`` of its shingles
    appear at the same offsets; 100 requires every word to match.

    Each row is one document, as in ``Corpus``. Null or empty text on either side has no words and
    never matches. Items with the same ID count as one; items with a null ID flag words but are
    omitted from ``item_ids``. Other columns are ignored. An empty benchmark yields no matches.
    """

    def __init__(
        self,
        documents: DataFrame,
        benchmark: DataFrame,
        window_words: int = WINDOW_WORDS,
        min_percent: int = 100,
        shingle_words: int = SHINGLE_WORDS,
    ):
        if min(window_words, shingle_words) < 1 or not 0 < min_percent <= 100:
            raise ValueError(
                "windows and shingles need a word, and min_percent is from 1 to 100"
            )
        self._corpus = corpus = Corpus(documents)
        with staging(corpus.spark, "benchmark_overlap") as stage:
            item_windows = stored(
                _item_windows(benchmark, window_words), "benchmark_windows"
            )
            windows = stage(_distinct_windows(item_windows, shingle_words, min_percent))
            shingles = _window_shingles(windows)
            widths = [
                width for (width,) in windows.select("width").distinct().collect()
            ]
            postings = stage(
                _build_postings(corpus, shingles, widths or [shingle_words])
            )
            candidates = stage(
                _find_candidates(
                    postings, _select_prefix_shingles(shingles, postings, stage)
                )
            )
            self._found = stored(
                _verify_candidates(corpus, candidates, windows, stage), "benchmark_hits"
            )
        self._items = item_windows.select("window", "item_id")

    def report(self) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``n_hit``, ``spans`` and sorted ``item_ids`` per document.

        ``spans`` holds the merged ``[start, end)`` word ranges covered by matches.
        """
        word_counts = self._corpus.rows.select(
            "key",
            "doc_id",
            F.size(tokenize_words("text")).cast("long").alias("n_words"),
        )
        matches = join_skewed(
            self._found.select("key", "window"), self._items, ["window"]
        )
        item_ids = matches.groupBy("key").agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids")
        )
        joined_df = word_counts.join(merge_spans(self._found), "key", "left").join(
            item_ids, "key", "left"
        )
        return joined_df.select(
            "doc_id",
            "n_words",
            F.coalesce("covered", F.lit(0)).alias("n_hit"),
            F.coalesce("spans", F.array()).alias("spans"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
        )

    def clean_documents(self) -> DataFrame:
        """Return the input rows that match no benchmark window, unchanged."""
        contaminated_keys = broadcast_if_fits(self._found.select("key").distinct())
        return self._corpus.restore(
            self._corpus.rows.join(contaminated_keys, "key", "left_anti")
        )


def _item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each item's sliding windows as ``item_id``, ``phrase`` and its hash, ``window``."""
    items = with_materialized_column(
        benchmark.select("item_id", "text"), "words", tokenize_words("text")
    )
    last_start = F.greatest(F.size("words") - window_words + 1, F.lit(1))
    window_starts = items.filter(F.size("words") > 0).select(
        "item_id", "words", F.explode(F.sequence(F.lit(1), last_start)).alias("start")
    )
    phrase = F.array_join(F.slice("words", F.col("start"), window_words), " ")
    phrases = window_starts.select("item_id", phrase.alias("phrase")).distinct()
    return phrases.withColumn("window", F.unhex(F.md5("phrase")))


def _distinct_windows(
    item_windows: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    window_length = F.size(F.split("phrase", " "))
    shingle_width = F.least(window_length, F.lit(shingle_words))
    shingle_count = window_length - shingle_width + 1
    derived_cols = {
        "length": window_length,
        "width": shingle_width,
        "n_shingles": shingle_count,
        "needed": F.ceil(shingle_count * min_percent / 100),
    }
    return item_windows.select("window", "phrase").distinct().withColumns(derived_cols)


def _window_shingles(windows: DataFrame) -> DataFrame:
    offsets = windows.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.col("n_shingles") - 1))
    )
    words = F.slice(F.split("phrase", " "), F.col("offset") + 1, F.col("width"))
    shingle_hash = F.aggregate(words, F.col("width").cast("long"), _extended)
    return offsets.withColumn("shingle", shingle_hash).drop("phrase")


def _extended(shingle: Column, word: Column) -> Column:
    """Update a shingle hash with the next word. The hash is seeded with the shingle width."""
    return F.xxhash64(shingle, word)


def _build_postings(
    corpus: Corpus, shingles: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Return every position in the corpus where a benchmark shingle starts."""
    tokenized_df = corpus.rows.select("key", tokenize_words("text").alias("words"))
    positions = tokenized_df.select(
        "key", "words", F.posexplode_outer("words").alias("position", "word")
    )
    hashes = []
    for width in widths:
        shingle_hash = F.lit(width).cast("long")
        for offset in range(width):
            shingle_hash = _extended(
                shingle_hash, F.get("words", F.col("position") + offset)
            )
        hashes.append(shingle_hash)
    shingle_col = (
        hashes[0] if len(hashes) == 1 else F.explode(F.array(*hashes))
    ).alias("shingle")
    corpus_shingles = positions.select(
        "key", "position", F.size("words").alias("n_words"), shingle_col
    )
    benchmark_shingles = shingles.select("shingle").distinct()
    return join_skewed(
        corpus_shingles,
        benchmark_shingles,
        ["shingle"],
        max_bytes=MAX_SHINGLE_BROADCAST_BYTES,
    )


def _select_prefix_shingles(
    shingles: DataFrame, postings: DataFrame, stage: Stage
) -> DataFrame:
    """Select each window's rarest shingles, at least one of which must appear in any match."""
    frequencies = stage(
        postings.groupBy("shingle").agg(F.count("*").alias("frequency"))
    )
    joined_df = join_skewed(shingles, frequencies, ["shingle"], "left").fillna(
        0, ["frequency"]
    )
    rarity_rank = F.row_number().over(
        Window.partitionBy("window").orderBy("frequency", "offset")
    )
    ranked_df = joined_df.withColumn("rarity", rarity_rank)
    in_prefix = F.col("rarity") <= F.col("n_shingles") - F.col("needed") + 1
    prefixes = ranked_df.filter(in_prefix & (F.col("frequency") > 0))
    return stage(prefixes.select("shingle", "frequency", "window", "offset", "length"))


def _find_candidates(postings: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Collect each document's in-bounds spans that match a prefix shingle into ``stretches``."""
    matches = join_skewed(postings, prefixes, ["shingle"], frequency="frequency")
    start = F.col("position") - F.col("offset")
    is_long_enough = F.col("n_words") >= F.col("length")
    is_in_bounds = start.between(0, F.col("n_words") - F.col("length"))
    span = F.struct(start.alias("start"), "length", "window")
    valid_matches = matches.filter(is_long_enough & is_in_bounds)
    return valid_matches.groupBy("key").agg(F.collect_list(span).alias("stretches"))


def _verify_candidates(
    corpus: Corpus, candidates: DataFrame, windows: DataFrame, stage: Stage
) -> DataFrame:
    """Keep candidates that meet the match threshold, comparing actual words instead of hashes."""
    candidate_keys = broadcast_if_fits(candidates.select("key"))
    candidate_docs = corpus.rows.select("key", "text").join(
        candidate_keys, "key", "left_semi"
    )
    tokenized_df = with_materialized_column(
        candidate_docs.join(candidates, "key"), "words", tokenize_words("text")
    )
    exploded_df = tokenized_df.select("key", "words", F.inline("stretches"))
    span_words = F.slice("words", F.col("start") + 1, F.col("length"))
    spans = stage(
        exploded_df.select("key", "start", "window", span_words.alias("stretch"))
    )

    def shingle_matches_at(position: Column) -> Column:
        expected = F.slice(F.split("phrase", " "), position, F.col("width"))
        return F.slice("stretch", position, F.col("width")) == expected

    match_count = F.size(
        F.filter(F.sequence(F.lit(1), "n_shingles"), shingle_matches_at)
    )
    matches = join_skewed(spans, windows, ["window"]).filter(
        match_count >= F.col("needed")
    )
    return matches.select(
        "key", "start", (F.col("start") + F.col("length")).alias("end"), "window"
    )
