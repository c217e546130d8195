"""DuckDB SQL reference queries for the plans in :mod:`tallyworks.plans.airlines` with exact results."""

from tallyworks.plans.lexicon_sql import WHITESPACE_PATTERN

_BASE_CTES = rf"""
WITH posts AS (
    SELECT *, CASE airline_sentiment WHEN 'negative' THEN 1 WHEN 'neutral' THEN 2.5 WHEN 'positive' THEN 5
              END::DOUBLE AS score
    FROM airline_posts WHERE text <> '' AND airline <> ''
),
means AS (
    SELECT airline, count(*) AS n_posts, count(score) AS n_scored, avg(score) AS mean_score
    FROM posts GROUP BY airline
),
sides AS (
    (SELECT 'best' AS side, * FROM means WHERE n_scored > 0 ORDER BY mean_score DESC, airline LIMIT 1)
    UNION ALL
    (SELECT 'worst', * FROM means WHERE n_scored > 0 ORDER BY mean_score, airline LIMIT 1)
),
pieces AS (
    SELECT side, label_id, (generate_subscripts(string_split(text, ','), 1) - 1)::INT AS clause_no, airline,
           list_filter(
               regexp_split_to_array(lower(unnest(string_split(text, ','))), '{WHITESPACE_PATTERN}'),
               lambda token: length(token) >= 4 AND regexp_full_match(token, '\pL+')
           ) AS terms
    FROM posts JOIN sides USING (airline)
),
occurrences AS (SELECT side, label_id, clause_no, unnest(terms) AS term FROM pieces),
vocabulary AS (
    SELECT side, term, row_number() OVER (PARTITION BY side ORDER BY count(*) DESC, term) - 21 AS term_index,
           count(*) AS n
    FROM occurrences GROUP BY side, term
    QUALIFY term_index >= 0
)"""

SENTIMENT_MEANS = f"{_BASE_CTES} SELECT * FROM means"

BEST_AND_WORST = f"{_BASE_CTES} SELECT side, airline, mean_score, n_scored FROM sides"

BEST_WORST_CLAUSES = f"{_BASE_CTES} SELECT * FROM pieces WHERE len(terms) > 0"

BEST_WORST_VOCABULARIES = f"{_BASE_CTES} SELECT * FROM vocabulary"

CLAUSE_TERM_COUNTS = f"""
{_BASE_CTES}
SELECT side, label_id, clause_no, term_index, term, count(*)::INT AS n
FROM occurrences JOIN vocabulary USING (side, term) GROUP BY side, label_id, clause_no, term_index, term
"""

DAILY_STANDINGS = f"""
{_BASE_CTES}
SELECT *, row_number() OVER (PARTITION BY day ORDER BY mean_score DESC, airline) = 1 AS is_best,
       row_number() OVER (PARTITION BY day ORDER BY mean_score, airline) = 1 AS is_worst
FROM (
    SELECT make_timestamp(epoch_us(created_at))::DATE AS day, airline, count(*) AS n, avg(score) AS mean_score
    FROM posts WHERE score IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL
)
"""
