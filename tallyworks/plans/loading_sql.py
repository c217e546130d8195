"""DuckDB SQL equivalents of the exact plans in :mod:`tallyworks.plans.loading`."""

FLAGGED_POSTS = """
SELECT *, CASE WHEN text IS NULL THEN 'no_text'
               WHEN airline IS NULL THEN 'no_airline'
               WHEN coalesce(airline_sentiment, '') NOT IN ('negative', 'neutral', 'positive') THEN 'bad_label'
          END AS problem
FROM (
    SELECT label_id, post_id, nullif(airline, '') AS airline,
           nullif(airline_sentiment, '') AS airline_sentiment, nullif(text, '') AS text, created_at
    FROM airline_posts
)
"""

_UNPIVOTED_CELLS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, column_name, nullif(cell, '') AS cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {table}) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    """ for table in ("order_products", "products", "airline_posts"))

COLUMN_KINDS = f"""
SELECT table_name, column_name,
       CASE WHEN count(cell) = 0 THEN 'text'
            WHEN count(cell) = count(TRY_CAST(cell AS BIGINT)) FILTER (regexp_full_match(cell, '[+-]?[0-9]+'))
                THEN 'integer'
            WHEN count(cell) = count(TRY_CAST(cell AS DOUBLE)) FILTER (regexp_full_match(cell, '[-+.0-9eE]+'))
                THEN 'number'
            WHEN count(cell) = count(TRY_CAST(cell AS TIMESTAMP)) THEN 'timestamp'
            ELSE 'text' END AS kind,
       count(*) AS n_rows, count(*) - count(cell) AS n_null
FROM ({_UNPIVOTED_CELLS}) GROUP BY table_name, column_name
"""

WORD_POLARITIES = """
SELECT list_name, word, count(*) AS n_lines,
       CASE WHEN word IN (SELECT word FROM word_lists WHERE list_name = 'positive') THEN 1
            WHEN word IN (SELECT word FROM word_lists WHERE list_name = 'negative') THEN -1
            ELSE 0 END AS polarity,
       regexp_full_match(word, '[a-z]+') AS scorable
FROM word_lists GROUP BY list_name, word
"""
