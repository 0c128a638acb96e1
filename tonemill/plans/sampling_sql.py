"""DuckDB reference queries for the sampling jobs that involve no randomness."""

from tonemill.plans import shared_sql as sql

CAP_TRAINING_ROWS = f"""
SELECT {sql.REVIEW_COLUMNS} FROM stored_reviews ORDER BY {sql.KEY_ORDER} LIMIT 30000"""

CLASS_WEIGHTS = f"""
SELECT {sql.KEY}, label,
       count(*) OVER () / (count(*) OVER (PARTITION BY label) + 1e-6) AS class_weight
FROM stored_reviews"""

BALANCE_TARGETS = """
SELECT label, count(*) AS reviews, 4 * max(count(*)) OVER () // 5 AS target,
       greatest(target / reviews, 1) AS fraction
FROM stored_reviews
GROUP BY label"""
