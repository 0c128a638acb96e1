"""Text tokenization into words and terms.

*Words* contain only letters and are used for lexicon matching. *Terms* keep their punctuation
and are used as model features: ``idea!`` yields the word ``idea`` and the term ``idea!``.
Whitespace means ASCII whitespace throughout this module.
"""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\f\r"

# Enumerate the letters: Java checks listed characters in one table lookup, but ranges one by one.
NON_LETTER_OR_SPACE_PATTERN = r"[^abcdefghijklmnopqrstuvwxyz \t\n\x0b\f\r]"


def _bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a lambda."""
    return F.transform(F.array(value), func)[0]


def _null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def letter_words(text: Column | str) -> Column:
    """Lowercase text, remove everything except a-z and whitespace, and split it into words.

    Removed characters are not delimiters: ``don't`` becomes ``dont``. Null yields an empty array.
    """
    cleaned = F.regexp_replace(
        F.lower(_null_to_empty(text)), NON_LETTER_OR_SPACE_PATTERN, ""
    )
    return F.array_remove(F.split(cleaned, r"\s"), "")


def tokens(text: Column | str) -> Column:
    """Lowercase text and split it on each whitespace character, like Spark ML's ``Tokenizer``.

    Leading and interior empty tokens are kept and trailing ones are dropped. Whitespace-only text
    yields no tokens, while empty or null text yields a single empty token.
    """
    text = _null_to_empty(text)
    token_array = F.split(F.lower(F.rtrim(text, F.lit(WHITESPACE))), r"\s")
    return F.when(text.rlike(r"\A\s++\z"), F.array()).otherwise(token_array)


def ngrams(terms: Column, size: int) -> Column:
    """Return all n-grams of ``size`` consecutive terms, joined by single spaces."""
    if size < 1:
        raise ValueError(f"the n-gram size must be at least 1, not {size}")
    if size == 1:
        return terms

    def build_ngrams(items: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(items) - size + 1)
        joined = F.transform(
            starts, lambda start: F.array_join(F.slice(items, start, size), " ")
        )
        return F.when(F.size(items) >= size, joined).otherwise(F.array())

    return _bind(terms, build_ngrams)


def is_run_boundary(sorted_array: Column | str, index: Column) -> Column:
    """Check whether an element differs from the previous one; also true one past the end."""
    return ~F.get(sorted_array, index).eqNullSafe(F.get(sorted_array, index - 1))


def tally(terms: Column) -> Column:
    """Count each distinct term in an array, returning ``struct<term, term_count>`` entries.

    Counting within the row avoids the shuffle required by ``explode`` and ``groupBy``.
    """

    def run_length_encode(sorted_terms: Column) -> Column:
        boundaries = F.filter(
            F.sequence(F.lit(0), F.size(sorted_terms)),
            lambda i: is_run_boundary(sorted_terms, i),
        )
        return _bind(
            boundaries,
            lambda offsets: F.transform(
                F.array_remove(offsets, 0),
                lambda end, run_index: F.struct(
                    sorted_terms[end - 1].alias("term"),
                    (end - offsets[run_index]).cast("bigint").alias("term_count"),
                ),
            ),
        )

    return _bind(F.sort_array(terms), run_length_encode)


@dataclass(frozen=True)
class Analyzer:
    """Extracts model terms from text by tokenizing, removing stop words and building n-grams."""

    stop_words: Sequence[str] = ()
    ngram_size: int = 1

    def terms(self, text: Column | str = "body") -> Column:
        """Return the terms of ``text`` in order, including duplicates and empty terms."""
        return ngrams(self.without_stop_words(tokens(text)), self.ngram_size)

    def with_terms(self, df: DataFrame) -> DataFrame:
        """Precompute the terms of ``body`` in ``self.column``, for data persisted and read often."""
        return df.withColumn(self.column, self.terms_of(df))

    def terms_of(self, df: DataFrame) -> Column:
        """Return the terms of ``body``, reusing the precomputed ``self.column`` if present."""
        return F.col(self.column) if self.column in df.columns else self.terms()

    @cached_property
    def column(self) -> str:
        """The name of the precomputed terms column, unique to this analyzer's settings."""
        settings = repr((sorted(self.stop_words), self.ngram_size))
        return f"_terms_{hashlib.sha256(settings.encode()).hexdigest()[:16]}"

    def without_stop_words(self, words: Column) -> Column:
        """Remove stop words by exact match: ``the`` is removed, but ``the,`` is kept."""
        return (
            F.filter(words, lambda word: ~self.is_stop_word(word))
            if self.stop_words
            else words
        )

    def is_stop_word(self, word: Column) -> Column:
        return word.isin(self._stop_literals)

    @cached_property
    def _stop_literals(self) -> list[Column]:
        return [F.lit(word) for word in self.stop_words]
