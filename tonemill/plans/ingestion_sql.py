"""DuckDB reference queries for the ingestion jobs."""

from tonemill.plans import shared_sql as sql

_DUMP = r"""dump AS (
    SELECT file_name, record IS NULL AS malformed,
           record ->> 'review_id' AS review_id, record ->> 'user_id' AS user_id,
           record ->> 'business_id' AS business_id, (record ->> 'stars')::DOUBLE AS stars,
           record ->> 'text' AS text, record ->> 'date' AS date
    FROM (SELECT file_name,
                 CASE WHEN json_type(parsed) = 'OBJECT'
                       AND coalesce(json_type(parsed, '$.stars'), 'NULL')
                           IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
                      THEN parsed END AS record
          FROM (SELECT file_name, CASE WHEN json_valid(line) THEN line END::JSON AS parsed
                FROM review_lines WHERE regexp_matches(line, '[^ \t-\r]'))))"""

SCAN_REVIEW_JSON = f"WITH {_DUMP} SELECT * FROM dump"

SCAN_LEXICON_TSV = f"""
SELECT row_number() OVER (ORDER BY line_no) AS entry_no, word, polarity, std_dev, scores_raw
FROM {sql.WORD_LIST_ENTRIES}
WHERE word IS NOT NULL"""

DUMP_FILE_QUALITY = f"""
WITH {_DUMP}
SELECT file_name,
       CASE WHEN malformed THEN 'malformed' ELSE coalesce({sql.REJECTION_REASON}, 'valid') END
           AS outcome,
       count(*) AS lines, count(*) / sum(count(*)) OVER (PARTITION BY file_name) AS share
FROM dump
GROUP BY 1, 2"""

LABEL_RAW_REVIEWS = f"WITH {sql.labelled()} SELECT {sql.REVIEW_COLUMNS} FROM labelled"

QUARANTINE_REVIEWS = f"""
SELECT *, {sql.REJECTION_REASON} AS reason FROM raw_reviews WHERE reason IS NOT NULL"""

INGEST_REVIEW_DUMP = f"""
WITH {_DUMP}, {sql.labelled("dump")}, {sql.winners(sql.CONTENT_ORDER)},
{sql.sentiments(sql.WORD_LIST_ENTRIES)}, {sql.counted("winners")}
SELECT * FROM counted"""

UPSERT_REVIEW_LOADS = f"""
WITH {sql.labelled()}, {sql.winners()}
SELECT * FROM winners
UNION ALL
SELECT {sql.REVIEW_COLUMNS} FROM stored_reviews ANTI JOIN winners USING ({sql.KEY})"""

LOOKUP_REVIEW_VERSIONS = f"""
SELECT review_id,
       count(date) OVER (PARTITION BY review_id ORDER BY date DESC, business_id) AS version_no,
       body, label, user_id, stars, date, business_id
FROM (SELECT DISTINCT review_id FROM raw_reviews WHERE review_id IS NOT NULL)
LEFT JOIN ({UPSERT_REVIEW_LOADS}) USING (review_id)"""

RESUME_REVIEW_LOADS = f"""
WITH {sql.labelled()},
delivered AS (
    SELECT DISTINCT load_id, {sql.KEY} FROM labelled
    WHERE review_id IS NOT NULL AND date IS NOT NULL AND business_id IS NOT NULL),
effects AS (
    SELECT load_id, stored.label IS NULL AND load_id = min(load_id) OVER same_key AS is_new
    FROM delivered LEFT JOIN stored_reviews AS stored USING ({sql.KEY})
    WINDOW same_key AS (PARTITION BY {sql.KEY})),
loads AS (
    SELECT load_id, count(*) AS rows_read, count({sql.REJECTION_REASON}) AS rejected
    FROM raw_reviews GROUP BY load_id),
accounts AS (
    SELECT load_id, rows_read, rejected,
           count(*) FILTER (is_new) AS inserted, count(*) FILTER (NOT is_new) AS replaced
    FROM loads LEFT JOIN effects USING (load_id)
    GROUP BY ALL)
SELECT *, ((SELECT count(*) FROM stored_reviews) + sum(inserted) OVER (ORDER BY load_id))::BIGINT
          AS table_rows
FROM accounts"""

RECOUNT_WITH_NEW_LEXICON = f"""
WITH {sql.sentiments()}, {sql.sentiments(sql.WORD_LIST_ENTRIES, "new_edition")},
{sql.counted("stored_reviews", name="was")}, {sql.counted("stored_reviews", "new_edition", "now")}
SELECT {sql.KEY},
       was.neutral_word_counts AS old_neutral, was.positive_word_counts AS old_positive,
       was.negative_word_counts AS old_negative, now.neutral_word_counts AS new_neutral,
       now.positive_word_counts AS new_positive, now.negative_word_counts AS new_negative
FROM was JOIN now USING ({sql.KEY})
WHERE (old_neutral, old_positive, old_negative) <> (new_neutral, new_positive, new_negative)"""

EXPORT_REVIEWS_BY_CLASS = f"SELECT {sql.REVIEW_COLUMNS} FROM stored_reviews"

# Expected output of prepare_new_texts, excluding row_id because its values are arbitrary.
COUNTED_LABELLED_TEXTS = f"""
WITH {sql.sentiments()}, {sql.counted("new_texts")}
SELECT text_id, body, {sql.NAME_LABEL} AS label, {sql.WORD_COUNTS}
FROM counted
WHERE label IS NOT NULL"""
