"""DuckDB reference queries for the corpus profiling jobs."""

from tonemill.plans import shared_sql as sql

CORPUS_STATISTICS = (
    "SELECT label, count(*) AS reviews FROM stored_reviews GROUP BY label"
)

REVIEW_VERSION_ORDER = f"""
SELECT {sql.KEY}, label, stars,
       row_number() OVER (PARTITION BY review_id ORDER BY date DESC, business_id) AS version_no,
       count(*) OVER (PARTITION BY review_id) AS versions
FROM stored_reviews"""

REVIEW_EDIT_TRANSITIONS = """
SELECT from_label, label AS to_label, count(*) AS edits, avg(star_change) AS mean_star_change,
       avg(microseconds) / 86400e6 AS mean_days
FROM (SELECT label, lag(label) OVER versions AS from_label,
             stars - lag(stars) OVER versions AS star_change,
             epoch_us(date) - epoch_us(lag(date) OVER versions) AS microseconds
      FROM stored_reviews
      WINDOW versions AS (PARTITION BY review_id, business_id ORDER BY date))
WHERE from_label IS NOT NULL
GROUP BY ALL"""

BUSINESS_SENTIMENT = f"""
WITH newest AS (
    SELECT * FROM stored_reviews
    QUALIFY row_number() OVER (PARTITION BY review_id, business_id ORDER BY date DESC) = 1),
{sql.sentiments()}, {sql.counted("newest")}
SELECT business_id, count(*) AS reviews, {sql.CLASS_COUNTS}, avg(stars) AS mean_stars,
       {sql.WORD_TOTALS}, max(date) AS last_date
FROM counted
GROUP BY business_id"""

BUSINESS_MONTHLY_TREND = """
SELECT business_id, month_start, reviews, negative / reviews AS negative_share,
       coalesce(sum(reviews) OVER earlier, 0)::BIGINT AS prior_reviews,
       sum(negative) OVER earlier / sum(reviews) OVER earlier AS prior_negative_share
FROM (SELECT business_id, date_trunc('month', timezone('UTC', date))::DATE AS month_start,
             count(*) AS reviews, count(*) FILTER (label = 0) AS negative
      FROM stored_reviews GROUP BY ALL)
WINDOW earlier AS (PARTITION BY business_id ORDER BY month_start
                   RANGE BETWEEN INTERVAL 3 MONTH PRECEDING AND INTERVAL 1 MONTH PRECEDING)"""

BUSINESS_KEYWORDS = f"""
WITH {sql.terms()}, {sql.vocabulary()}
SELECT business_id, label,
       row_number() OVER (PARTITION BY business_id, label ORDER BY score DESC, term)::INTEGER
           AS term_rank,
       term, occurrences, score
FROM (SELECT business_id, label, term, count(*) AS occurrences, count(*) * max(idf) AS score
      FROM terms JOIN vocabulary USING (term) WHERE term <> '' GROUP BY ALL)
QUALIFY term_rank <= 5"""

# Exact values for validating the three sketch-based estimates.
EXACT_CARDINALITIES = f"""
SELECT coalesce(['negative', 'positive', 'neutral'][label::INTEGER + 1], 'all') AS scope,
       count(*) AS reviews, count(DISTINCT user_id) AS users,
       count(DISTINCT business_id) AS businesses, list_unique(flatten(list({sql.WORDS}))) AS words
FROM stored_reviews
GROUP BY ROLLUP (label)"""

EXACT_TERM_OCCURRENCES = (
    f"WITH {sql.terms()} SELECT term, count(*) AS occurrences FROM terms GROUP BY term"
)

REVIEW_LENGTHS = f"SELECT label, len({sql.WORDS}) AS word_count FROM stored_reviews"
