"""DuckDB SQL for the final result of each streaming job after all input is processed."""

from tonemill.plans import shared_sql as sql

STREAM_INGEST_REVIEWS = f"""
WITH {sql.labelled()}, {sql.winners()}, {sql.sentiments()}, {sql.counted("winners")}
SELECT * FROM counted"""

STREAM_DAILY_CLASSES = f"""
SELECT review_day, count(*) AS reviews, {sql.CLASS_COUNTS},
       count(*) FILTER (label IS NULL) AS unlabelled
FROM (SELECT timezone('UTC', {sql.PARSED_DATE})::DATE AS review_day, {sql.STAR_LABEL} AS label
      FROM raw_reviews)
WHERE review_day IS NOT NULL
GROUP BY review_day"""

STREAM_BUSINESS_SENTIMENT = f"""
WITH {sql.labelled()}, {sql.winners()}
SELECT business_id, count(*) AS reviews, {sql.CLASS_COUNTS}, avg(stars) AS mean_stars
FROM winners
GROUP BY business_id"""

STREAM_TERM_STATISTICS = f"""
WITH {sql.labelled()}, {sql.winners()}, {sql.terms("winners")}
SELECT term, count(*) AS occurrences, count(DISTINCT ({sql.KEY})) AS doc_freq
FROM terms
GROUP BY term"""

STREAM_SCORE_TEXTS = f"""
WITH {sql.predicted(sql.DISTINCT_TEXTS)}
SELECT text_id, prediction, p_negative, p_positive, p_neutral FROM predicted"""

STREAM_MODEL_ACCURACY = f"""
WITH {sql.predicted(sql.DISTINCT_TEXTS)}
SELECT timezone('UTC', sent_at)::DATE AS sent_day, count(*) AS texts,
       count(*) FILTER (prediction = {sql.NAME_LABEL}) AS correct, correct / texts AS accuracy
FROM predicted
WHERE sent_at IS NOT NULL AND {sql.NAME_LABEL} IS NOT NULL
GROUP BY 1"""

STREAM_WORD_COUNT_WINDOWS = f"""
WITH {sql.sentiments()}, {sql.counted(sql.DISTINCT_TEXTS)}
SELECT to_timestamp(slot * 21600) AS window_start, to_timestamp((slot + 4) * 21600) AS window_end,
       count(*) AS texts, {sql.WORD_TOTALS}
FROM (SELECT *, floor(epoch(sent_at) / 21600) - unnest([0, 1, 2, 3]) AS slot
      FROM counted WHERE sent_at IS NOT NULL)
GROUP BY slot"""
