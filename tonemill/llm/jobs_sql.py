"""DuckDB SQL reference implementations of three corpus jobs.

The queries use no sketches, prefix filters or suffix arrays, so they only suit small tables. They
assume ``doc_id`` is non-null and unique.
"""

from string import ascii_lowercase, ascii_uppercase

_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _word_ngrams_sql(table: str, key: str, word_pattern: str, n: int) -> str:
    """Build SQL for each word's 1-based ``place`` and the ``run`` of up to ``n`` words it starts."""
    lowercase_expr = f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')"
    return f"""
    SELECT {key}, place, n_words, list(word) OVER (
        PARTITION BY {key} ORDER BY place ROWS BETWEEN CURRENT ROW AND {n - 1} FOLLOWING) AS run
    FROM (
        SELECT {key}, len(words) AS n_words, unnest(words) AS word,
               unnest(generate_series(1, len(words))) AS place
        FROM (SELECT {key}, regexp_extract_all({lowercase_expr}, '{word_pattern}') AS words FROM {table}))"""


NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(run, ' ') AS shingle
    FROM ({_word_ngrams_sql("documents", "doc_id", _NON_WHITESPACE_PATTERN, 2)})
    WHERE len(run) = least(n_words, 2)),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT one.doc_id AS source, other.doc_id AS target
    FROM sized AS one JOIN sized AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))),
reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, target FROM reachable JOIN links ON source = reached)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, doc_id = component_id AS kept
FROM (SELECT doc_id, min(reached) AS component_id FROM reachable GROUP BY doc_id)
LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)"""

BENCHMARK_CONTAMINATION = f"""
WITH
items AS MATERIALIZED (SELECT row_number() OVER () AS item, item_id, text FROM benchmark),
item_windows AS (
    SELECT DISTINCT item_id, len(run) AS size, array_to_string(run, ' ') AS phrase
    FROM ({_word_ngrams_sql("items", "item", _WORD_PATTERN, 10)}) JOIN items USING (item)
    WHERE len(run) = least(n_words, 10)),
runs AS ({_word_ngrams_sql("documents", "doc_id", _WORD_PATTERN, 10)}),
phrases AS (
    SELECT doc_id, place, array_to_string(run[:size], ' ') AS phrase
    FROM runs JOIN (SELECT DISTINCT size FROM item_windows) ON size <= len(run)),
hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS hit
    FROM phrases JOIN item_windows USING (phrase)),
hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
           coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '') AS listed
    FROM documents LEFT JOIN hit_words USING (doc_id)
    GROUP BY doc_id)
SELECT doc_id, coalesce(n_words, 0) AS n_words, n_hit, n_items, sha256(listed) AS items_sha256,
       n_hit > 0 AS contaminated
FROM hits LEFT JOIN (SELECT DISTINCT doc_id, n_words FROM runs) USING (doc_id)"""

REPEATED_LINE_RUNS = f"""
WITH
all_lines AS (
    SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text != '')),
judged AS (
    SELECT doc_id, number,
           row_number() OVER (PARTITION BY line ORDER BY doc_id, number) > 1 AS is_copy
    FROM all_lines WHERE regexp_matches(line, '{_NON_WHITESPACE_PATTERN}')),
marked AS (
    SELECT doc_id, number, line, coalesce(
        is_copy,
        lag(is_copy IGNORE NULLS) OVER in_order AND lead(is_copy IGNORE NULLS) OVER in_order,
        false) AS goes
    FROM all_lines LEFT JOIN judged USING (doc_id, number)
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY number)),
deleted_runs AS (
    SELECT doc_id, {{'start': min(number)::INT, 'end': max(number)::INT + 1}} AS span
    FROM (
        SELECT *, number - row_number() OVER (PARTITION BY doc_id ORDER BY number) AS run
        FROM marked WHERE goes)
    GROUP BY doc_id, run),
remaining AS (
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_removed,
           coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT goes), '') AS rest
    FROM marked GROUP BY doc_id)
SELECT doc_id, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed,
       coalesce(spans, []) AS spans, coalesce(rest, text) AS text
FROM documents
LEFT JOIN remaining USING (doc_id)
LEFT JOIN (SELECT doc_id, list(span ORDER BY span) AS spans FROM deleted_runs GROUP BY doc_id)
    USING (doc_id)"""
