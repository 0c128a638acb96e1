"""DuckDB reference queries for the TF-IDF feature jobs."""

from tonemill.plans import shared_sql as sql

TOKENIZE_REVIEWS = f"""
SELECT {sql.KEY}, words,
       list_filter(words, lambda word: NOT list_contains(stop_list, word)) AS filtered_words
FROM (SELECT *, {sql.TOKENS} AS words, (SELECT list(word) FROM stop_words) AS stop_list
      FROM stored_reviews)"""

FIT_VOCABULARY = f"WITH {sql.terms()}, {sql.vocabulary()} SELECT * FROM vocabulary"

BIGRAM_VOCABULARY = f"""
WITH {sql.terms()},
bigrams AS (
    SELECT {sql.KEY}, term || ' ' || following AS term
    FROM (SELECT *, lead(term) OVER (PARTITION BY {sql.KEY} ORDER BY place) AS following FROM terms)
    WHERE following IS NOT NULL),
{sql.vocabulary("bigrams")}
SELECT term AS bigram, occurrences, doc_freq FROM vocabulary"""

TFIDF_FEATURES = f"""
WITH {sql.terms()}, {sql.vocabulary()}
SELECT {sql.KEY}, term, count(*) AS term_count, count(*) * max(idf) AS tfidf
FROM terms JOIN vocabulary USING (term)
GROUP BY ALL"""

NEW_TEXT_TFIDF = f"""
WITH {sql.terms()}, {sql.vocabulary()}, {sql.terms(sql.DISTINCT_TEXTS, "new_terms")}
SELECT text_id, term, count(*) AS term_count, count(*) * max(idf) AS tfidf
FROM new_terms JOIN vocabulary USING (term)
GROUP BY ALL"""

ASSEMBLE_FEATURES = f"""
WITH {sql.terms()}, {sql.vocabulary()}, {sql.sentiments()}, {sql.counted("stored_reviews")},
cells AS (
    SELECT {sql.KEY}, term_index AS position, count(*) * max(idf) AS value
    FROM terms JOIN vocabulary USING (term) GROUP BY ALL
    UNION ALL
    SELECT {sql.KEY}, ((SELECT count(*) FROM vocabulary) + unnest([0, 1, 2]))::INTEGER,
           unnest([{sql.WORD_COUNTS}])
    FROM counted)
SELECT {sql.KEY}, (SELECT count(*) + 3 FROM vocabulary)::INTEGER AS vector_size,
       coalesce(list(position ORDER BY position) FILTER (value <> 0), []) AS positions,
       coalesce(list(value ORDER BY position) FILTER (value <> 0), []) AS feature_values
FROM cells
GROUP BY {sql.KEY}"""
