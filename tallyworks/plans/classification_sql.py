"""DuckDB SQL reference queries for the plans in :mod:`tallyworks.plans.classification` with exact results."""

from tallyworks.plans.lexicon_sql import (
    WORD_LISTS_CTE,
    WHITESPACE_PATTERN,
    text_polarity_sql,
    strip_punctuation_sql,
)

_VALID_POSTS_CTE = """
usable AS (
    SELECT *, airline_sentiment AS label FROM airline_posts
    WHERE text <> '' AND airline_sentiment IN ('negative', 'neutral', 'positive')
)"""

POST_TOKENS = f"""
WITH {WORD_LISTS_CTE},
cleaned AS (
    SELECT label_id, {strip_punctuation_sql("text")} AS clean_text,
           regexp_replace(lower(clean_text), '{WHITESPACE_PATTERN}+$', '') AS trimmed
    FROM airline_posts WHERE text <> ''
)
SELECT label_id, clean_text,
       list_filter(
           CASE WHEN trimmed = '' AND clean_text <> '' THEN []
                ELSE string_split(regexp_replace(trimmed, '{WHITESPACE_PATTERN}', ' ', 'g'), ' ') END,
           lambda token: NOT list_contains(caseless_stop, token)
       ) AS tokens
FROM cleaned, lists
"""

POST_TF_IDF = f"""
WITH documents AS MATERIALIZED ({POST_TOKENS})
SELECT *, tf * ln(((SELECT count(*) FROM documents) + 1) / (df + 1)) AS tf_idf
FROM (
    SELECT label_id, term, count(*)::INT AS tf, count(*) OVER (PARTITION BY term) AS df
    FROM (SELECT label_id, unnest(tokens) AS term FROM documents) GROUP BY label_id, term
)
"""

VALID_POSTS_PREVIEW = f"""
WITH {_VALID_POSTS_CTE}
SELECT (row_number() OVER (ORDER BY label_id))::INT AS row_no, label_id, label, text FROM usable
QUALIFY row_no <= 200
"""

LABEL_INDEX = """
SELECT airline_sentiment AS label,
       (row_number() OVER (ORDER BY count(*) DESC, airline_sentiment) - 1)::INT AS label_index,
       count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM airline_posts WHERE text <> '' AND airline_sentiment <> '' GROUP BY airline_sentiment
"""

_LEXICON_PREDICTION_CTES = f"""{_VALID_POSTS_CTE},
predictions AS MATERIALIZED (
    SELECT airline, label, ['negative', 'neutral', 'positive'][2 + sign({text_polarity_sql("text")})] AS prediction
    FROM usable
)"""

LEXICON_METRICS = f"""
WITH {_LEXICON_PREDICTION_CTES},
per_label AS (
    SELECT label, count(*) AS actual, count(*) FILTER (label = prediction) AS hits,
           (SELECT count(*) FROM predictions other WHERE other.prediction = predictions.label) AS predicted
    FROM predictions GROUP BY label
),
rates AS (
    SELECT actual, hits, hits / actual AS recall, coalesce(hits / nullif(predicted, 0), 0) AS precision,
           coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1
    FROM per_label
),
overall AS (
    SELECT sum(actual)::BIGINT AS n, sum(hits) / n AS accuracy, sum(actual * f1) / n AS weighted_f1,
           sum(actual * precision) / n AS weighted_precision, sum(actual * recall) / n AS weighted_recall
    FROM rates
)
SELECT metric, value, n FROM overall
UNPIVOT (value FOR metric IN (accuracy, weighted_f1, weighted_precision, weighted_recall))
"""

LEXICON_CONFUSION = f"""
WITH {_LEXICON_PREDICTION_CTES}
SELECT airline, label, prediction, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY airline, label) AS share
FROM predictions WHERE airline <> '' GROUP BY airline, label, prediction
"""
