"""DuckDB SQL equivalents of the scoring jobs."""

from tonemill.plans import shared_sql as sql

BATCH_INFERENCE = f"""
WITH {sql.predicted("new_texts")}
SELECT text_id, {sql.NAME_LABEL} AS label, {sql.WORD_COUNTS},
       prediction, p_negative, p_positive, p_neutral
FROM predicted
WHERE label IS NOT NULL"""

SCORE_STORED_REVIEWS = f"""
WITH {sql.predicted("stored_reviews")}
SELECT {sql.KEY}, label, prediction, p_negative, p_positive, p_neutral FROM predicted"""

REFRESH_REVIEW_PREDICTIONS = f"""
WITH {sql.labelled()},
history AS (
    SELECT {sql.KEY}, label, coalesce(body, '') AS body, NULL::BIGINT AS load_id FROM stored_reviews
    UNION ALL
    (SELECT {sql.KEY}, label, coalesce(body, ''), load_id FROM labelled
     WHERE review_id IS NOT NULL AND date IS NOT NULL AND business_id IS NOT NULL
     QUALIFY row_number() OVER (PARTITION BY {sql.KEY}, load_id ORDER BY {sql.CONTENT_ORDER}) = 1)),
steps AS (
    SELECT *, body IS DISTINCT FROM lag(body) OVER in_order AS is_scored,
           row_number() OVER in_order AS step
    FROM history WINDOW in_order AS (PARTITION BY {sql.KEY} ORDER BY load_id NULLS FIRST)),
latest AS (
    SELECT {sql.KEY}, arg_max(label, step) AS label, arg_max(body, step) AS body,
           count(*) FILTER (is_scored) AS times_scored,
           max(load_id) FILTER (is_scored) AS scored_load
    FROM steps GROUP BY ALL),
{sql.predicted("latest")}
SELECT {sql.KEY}, label, prediction, p_negative, p_positive, p_neutral, times_scored, scored_load
FROM predicted"""

ROUTE_UNCERTAIN_TEXTS = f"""
WITH both_kinds AS (
    SELECT NULL::BIGINT AS text_id, label, body FROM stored_reviews
    UNION ALL
    SELECT text_id, NULL, body FROM {sql.DISTINCT_TEXTS}),
{sql.predicted("both_kinds")},
confident AS (SELECT *, greatest(p_negative, p_positive, p_neutral) AS confidence FROM predicted),
thresholds AS (
    SELECT prediction, min(step) AS threshold
    FROM (SELECT prediction, step
          FROM confident JOIN (SELECT range / 100 AS step FROM range(100)) ON confidence >= step
          WHERE text_id IS NULL
          GROUP BY ALL HAVING 10 * count(*) FILTER (label = prediction) > 9 * count(*))
    GROUP BY ALL)
SELECT text_id, prediction, confidence, threshold,
       coalesce(confidence >= threshold, false) AS accepted
FROM confident LEFT JOIN thresholds USING (prediction)
WHERE text_id IS NOT NULL"""

EXPLAIN_TERM_SCORES = f"""
SELECT text_id,
       row_number() OVER (PARTITION BY text_id ORDER BY abs(contribution) DESC, term)::INTEGER
           AS term_rank,
       term, contribution
FROM (SELECT text_id, term, count(*) * max(idf) * max(w_positive - w_negative) AS contribution
      FROM (SELECT text_id, unnest({sql.NON_EMPTY_TOKENS}) AS term FROM {sql.DISTINCT_TEXTS})
      JOIN saved_model ON kind = 'term' AND name = term
      GROUP BY ALL)
QUALIFY term_rank <= 3"""

VOCABULARY_DRIFT = f"""
WITH dated AS (
    SELECT date_trunc('week', timezone('UTC', sent_at))::DATE AS week_start, body
    FROM {sql.DISTINCT_TEXTS} WHERE sent_at IS NOT NULL),
pieces AS (
    SELECT *, term NOT IN (SELECT name FROM saved_model WHERE kind = 'term') AS is_unknown
    FROM (SELECT week_start, unnest({sql.NON_EMPTY_TOKENS}) AS term FROM dated)
    WHERE term NOT IN (SELECT word FROM stop_words))
SELECT week_start, texts, count(term) AS terms, count(*) FILTER (is_unknown) AS unknown_terms,
       count(DISTINCT term) FILTER (is_unknown) AS distinct_unknown,
       unknown_terms / nullif(terms, 0) AS unknown_share
FROM (SELECT week_start, count(*) AS texts FROM dated GROUP BY ALL)
LEFT JOIN pieces USING (week_start)
GROUP BY week_start, texts"""
