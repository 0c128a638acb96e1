"""DuckDB reference queries for the lexicon jobs."""

from tonemill.plans import shared_sql as sql

_WORDS = f"""words AS (
    SELECT {sql.KEY}, label, word, count(*) AS occurrences
    FROM (SELECT *, unnest({sql.WORDS}) AS word FROM stored_reviews) GROUP BY ALL)"""

BUILD_LEXICON = f"WITH {sql.sentiments()} SELECT * FROM sentiments"

SENTIMENT_WORD_COUNTS = f"""
WITH {sql.sentiments()}, {sql.counted("stored_reviews")}
SELECT {sql.KEY}, label, {sql.WORD_COUNTS} FROM counted"""

SENTIMENT_WORD_HITS = f"""
WITH {sql.sentiments()}, {_WORDS}
SELECT {sql.KEY}, word, sentiment, occurrences FROM words JOIN sentiments USING (word)"""

LEXICON_STAR_AGREEMENT = f"""
WITH {sql.labelled()}, {sql.sentiments()}, {sql.counted("labelled")}
SELECT label, count(*) AS reviews, {sql.WORD_TOTALS} FROM counted GROUP BY label"""

LEXICON_BASELINE_CONFUSION = f"""
WITH {sql.sentiments()}, {sql.counted("stored_reviews")}
SELECT actual.code AS label, guess.code AS prediction, count(review_id) AS reviews
FROM {sql.CLASS_CODES} AS actual
JOIN {sql.CLASS_CODES} AS guess ON true
LEFT JOIN counted ON counted.label = actual.code
    AND guess.code = CASE WHEN positive_word_counts > negative_word_counts THEN 1
                          WHEN positive_word_counts < negative_word_counts THEN 0 ELSE 2 END
GROUP BY 1, 2"""

LEXICON_WORD_USAGE = f"""
WITH {sql.sentiments()}, {_WORDS}
SELECT word, sentiment, regexp_full_match(word, '[a-z]+') AS matchable,
       coalesce(sum(occurrences), 0)::BIGINT AS occurrences, {sql.CLASS_COUNTS}
FROM sentiments LEFT JOIN words USING (word)
GROUP BY word, sentiment"""

LEXICON_EDITION_IMPACT = f"""
WITH {sql.sentiments(name="was")}, {sql.sentiments(sql.WORD_LIST_ENTRIES, "now")}, {_WORDS},
changes AS (
    SELECT word, was.sentiment AS old_sentiment, now.sentiment AS new_sentiment
    FROM was FULL JOIN now USING (word)
    WHERE was.sentiment IS DISTINCT FROM now.sentiment)
SELECT word, old_sentiment, new_sentiment,
       CASE WHEN old_sentiment IS NULL THEN 'added' WHEN new_sentiment IS NULL THEN 'dropped'
            ELSE 'reclassed' END AS change,
       count(review_id) AS reviews
FROM changes LEFT JOIN words USING (word)
GROUP BY ALL"""

LEXICON_CANDIDATES = f"""
WITH {sql.sentiments()}, {_WORDS}
SELECT word, count(*) FILTER (label = 1) AS positive_reviews,
       count(*) FILTER (label = 0) AS negative_reviews,
       ((positive_reviews + 1) / (SELECT count(*) + 2 FROM stored_reviews WHERE label = 1))
       / ((negative_reviews + 1) / (SELECT count(*) + 2 FROM stored_reviews WHERE label = 0))
           AS positive_ratio
FROM words ANTI JOIN sentiments USING (word) ANTI JOIN stop_words USING (word)
WHERE label IN (0, 1)
GROUP BY word
HAVING count(*) >= 5"""

_PROPAGATION_PASSES = ",\n".join(f"""pass{iteration + 1} AS MATERIALIZED (
    SELECT word, count(*) AS reviews, avg(review_score) AS score
    FROM (SELECT word, seed,
                 avg(coalesce(seed, score)) OVER (PARTITION BY {sql.KEY}) AS review_score
          FROM links LEFT JOIN pass{iteration} USING (word))
    WHERE seed IS NULL GROUP BY word)""" for iteration in range(10))

LEXICON_EXPANSION = f"""
WITH {sql.sentiments()}, {_WORDS},
links AS MATERIALIZED (
    SELECT {sql.KEY}, word, CASE sentiment WHEN 2 THEN 0.5 ELSE sentiment END AS seed
    FROM words ANTI JOIN stop_words USING (word) LEFT JOIN sentiments USING (word)),
pass0 AS (SELECT DISTINCT word, 0.5::DOUBLE AS score FROM links),
{_PROPAGATION_PASSES}
SELECT * FROM pass10 WHERE reviews >= 5"""
