"""Shared DuckDB SQL fragments: expressions and common table expressions (CTEs)."""

KEY = "review_id, date, business_id"
KEY_ORDER = "review_id, date DESC, business_id"
REVIEW_COLUMNS = "review_id, body, label, user_id, stars, date, business_id"
WORD_COUNTS = "neutral_word_counts, positive_word_counts, negative_word_counts"
CONTENT_ORDER = "rating DESC, body DESC NULLS LAST, user_id DESC NULLS LAST"
CLASS_CODES = "(SELECT unnest([0, 1, 2])::DOUBLE AS code)"

WORDS = r"""regexp_extract_all(
    regexp_replace(lower(coalesce(body, '')), '[^a-z \t-\r]', '', 'g'), '[a-z]+')"""

NON_EMPTY_TOKENS = r"regexp_extract_all(lower(coalesce(body, '')), '[^ \t-\r]+')"

TOKENS = r"""CASE
    WHEN coalesce(body, '') = '' THEN ['']
    WHEN regexp_full_match(body, '[ \t-\r]+') THEN []
    ELSE string_split(
        rtrim(regexp_replace(lower(body), '[\t-\r]', ' ', 'g'), ' '), ' ')
    END"""

STAR_LABEL = "(CASE WHEN stars >= 4 THEN 1 WHEN stars <= 2 THEN 0 WHEN stars = 3 THEN 2 END)::DOUBLE"

NAME_LABEL = (
    "(list_position(['negative', 'positive', 'neutral'], label_str) - 1)::DOUBLE"
)

PARSED_DATE = r"""CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
    THEN timezone('UTC', try_strptime(date, '%Y-%m-%d %H:%M:%S')) END"""

REJECTION_REASON = f"""CASE
    WHEN stars IS NULL THEN 'no_stars'
    WHEN {STAR_LABEL} IS NULL THEN 'no_label'
    WHEN review_id IS NULL THEN 'no_review_id'
    WHEN {PARSED_DATE} IS NULL THEN 'bad_date'
    WHEN business_id IS NULL THEN 'no_business_id'
    END"""

CLASS_COUNTS = """count(*) FILTER (label = 0) AS negative_reviews,
    count(*) FILTER (label = 1) AS positive_reviews,
    count(*) FILTER (label = 2) AS neutral_reviews"""

WORD_TOTALS = """sum(neutral_word_counts)::BIGINT AS neutral_words,
    sum(positive_word_counts)::BIGINT AS positive_words,
    sum(negative_word_counts)::BIGINT AS negative_words"""

WORD_LIST_ENTRIES = """(
    SELECT line_no, nullif(fields[1], '') AS word, nullif(fields[2], '') AS polarity,
           nullif(fields[3], '') AS std_dev, nullif(fields[4], '') AS scores_raw
    FROM (SELECT line_no, string_split(line, chr(9)) AS fields FROM lexicon_lines))"""

DISTINCT_TEXTS = "(SELECT DISTINCT * FROM new_texts)"


def sentiments(entries: str = "lexicon", name: str = "sentiments") -> str:
    """Build a CTE that maps each word in a word list to its sentiment class."""
    return rf"""{name} AS (
    SELECT lower(regexp_replace(word, '^[ \t-\r]+|[ \t-\r]+$', '', 'g')) AS word,
           arg_max(CASE WHEN score > 0.1 THEN 1 WHEN score < -0.1 THEN 0 ELSE 2 END,
                   line_no)::DOUBLE AS sentiment
    FROM (SELECT *, try_cast(polarity AS DOUBLE) AS score FROM {entries})
    WHERE word IS NOT NULL AND isfinite(score)
    GROUP BY 1)"""


def counted(texts: str, lexicon: str = "sentiments", name: str = "counted") -> str:
    """Build a CTE that adds neutral, positive and negative word counts to ``texts``."""
    return f"""{name} AS (
    SELECT texts.*,
           coalesce(hits.neutral, 0) AS neutral_word_counts,
           coalesce(hits.positive, 0) AS positive_word_counts,
           coalesce(hits.negative, 0) AS negative_word_counts
    FROM {texts} AS texts
    LEFT JOIN (
        SELECT body,
               count(*) FILTER (sentiment = 2) AS neutral,
               count(*) FILTER (sentiment = 1) AS positive,
               count(*) FILTER (sentiment = 0) AS negative
        FROM (SELECT body, unnest({WORDS}) AS word FROM (SELECT DISTINCT body FROM {texts}))
        JOIN {lexicon} USING (word)
        GROUP BY body) AS hits USING (body))"""


def labelled(raw_table: str = "raw_reviews") -> str:
    """Build a CTE that casts and labels raw reviews, dropping those that cannot be labelled."""
    return f"""labelled AS (
    SELECT * REPLACE (trunc(stars)::BIGINT AS stars, {PARSED_DATE} AS date),
           text AS body, stars AS rating, {STAR_LABEL} AS label
    FROM {raw_table}
    WHERE {STAR_LABEL} IS NOT NULL)"""


def winners(order_by: str = f"load_id DESC, {CONTENT_ORDER}") -> str:
    """Build a CTE that deduplicates ``labelled`` by key, dropping rows with a null key column."""
    return f"""winners AS (
    SELECT {REVIEW_COLUMNS} FROM labelled
    WHERE review_id IS NOT NULL AND date IS NOT NULL AND business_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY {order_by}) = 1)"""


def terms(texts: str = "stored_reviews", name: str = "terms") -> str:
    """Build a CTE with one row per token and its position (``place``), excluding stop words."""
    return f"""{name} AS (
    SELECT * FROM (
        SELECT * EXCLUDE (body, tokens), unnest(tokens) AS term,
               generate_subscripts(tokens, 1) AS place
        FROM (SELECT *, {TOKENS} AS tokens FROM {texts}))
    WHERE term NOT IN (SELECT word FROM stop_words))"""


def vocabulary(occurrences: str = "terms") -> str:
    """Build a CTE with the vocabulary of the stored reviews and its IDF weights."""
    return f"""vocabulary AS (
    SELECT term, (row_number() OVER (ORDER BY occurrences DESC, term) - 1)::INTEGER AS term_index,
           occurrences, doc_freq, ln((documents + 1) / (doc_freq + 1)) AS idf
    FROM (SELECT term, count(*) AS occurrences, count(DISTINCT ({KEY})) AS doc_freq,
                 (SELECT count(*) FROM stored_reviews) AS documents
          FROM {occurrences} GROUP BY term)
    WHERE 10 * doc_freq <= 9 * documents
    QUALIFY term_index < 20000)"""


def predicted(texts: str) -> str:
    """Build the CTEs that add word counts and the saved model's predictions to ``texts``."""
    return f"""{sentiments()}, {counted(texts)},
bodies AS (SELECT DISTINCT coalesce(body, '') AS body, {WORD_COUNTS} FROM counted),
feature_values AS (
    SELECT body, 'term' AS kind, unnest({NON_EMPTY_TOKENS}) AS name, 1 AS value FROM bodies
    UNION ALL
    SELECT body, 'count', unnest(['neutral', 'positive', 'negative']), unnest([{WORD_COUNTS}])
    FROM bodies
    UNION ALL
    SELECT body, kind, name, 1 FROM bodies, saved_model WHERE kind = 'intercept'),
scores AS (
    SELECT body, [sum(value * idf * w_negative), sum(value * idf * w_positive),
                  sum(value * idf * w_neutral)] AS scores
    FROM feature_values JOIN saved_model USING (kind, name)
    GROUP BY body),
odds AS (SELECT *, list_transform(scores, lambda s: exp(s - list_max(scores))) AS odds FROM scores),
predicted AS (
    SELECT counted.*, (list_position(scores, list_max(scores)) - 1)::DOUBLE AS prediction,
           odds[1] / list_sum(odds) AS p_negative, odds[2] / list_sum(odds) AS p_positive,
           odds[3] / list_sum(odds) AS p_neutral
    FROM counted JOIN odds ON odds.body = coalesce(counted.body, ''))"""
