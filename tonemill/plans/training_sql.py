"""DuckDB SQL equivalents of the naive Bayes jobs, using the model's closed-form solution."""

from tonemill.plans import shared_sql as sql


def _feature_values(key_col: str, terms_table: str, counts_table: str) -> str:
    return f"""(
    SELECT {key_col}, 'term' AS kind, term AS name, idf AS value
    FROM {terms_table} JOIN vocabulary USING (term)
    UNION ALL
    SELECT {key_col}, 'count', unnest(['neutral', 'positive', 'negative']),
           unnest([{sql.WORD_COUNTS}])
    FROM {counts_table})"""


_PARAMETERS = f"""{sql.terms()}, {sql.vocabulary()},
{sql.sentiments()}, {sql.counted("stored_reviews")},
sums AS (
    SELECT label, kind, name, sum(value) AS total
    FROM {_feature_values("label", "terms", "counted")} GROUP BY ALL),
priors AS (
    SELECT label, ln((count(*) + 1) / (sum(count(*)) OVER () + count(*) OVER ())) AS log_prior
    FROM stored_reviews GROUP BY label),
parameters AS (
    SELECT label, kind, name,
           ln((coalesce(total, 0) + 1) / sum(coalesce(total, 0) + 1) OVER (PARTITION BY label))
               AS log_likelihood,
           log_prior
    FROM priors JOIN (SELECT DISTINCT kind, name FROM sums) ON true
    LEFT JOIN sums USING (label, kind, name))"""

NAIVE_BAYES_PARAMETERS = f"WITH {_PARAMETERS} SELECT * FROM parameters"

NAIVE_BAYES_NEW_TEXTS = f"""
WITH {_PARAMETERS},
{sql.terms(sql.DISTINCT_TEXTS, "new_terms")}, {sql.counted(sql.DISTINCT_TEXTS, name="new_counted")}
SELECT text_id, label AS prediction, max(log_prior) + sum(value * log_likelihood) AS score
FROM {_feature_values("text_id", "new_terms", "new_counted")} JOIN parameters USING (kind, name)
GROUP BY text_id, label
QUALIFY row_number() OVER (PARTITION BY text_id ORDER BY score DESC, label) = 1"""
