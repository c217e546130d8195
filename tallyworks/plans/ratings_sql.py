"""DuckDB SQL equivalents of the exact plans in :mod:`tallyworks.plans.ratings`."""

_RECORD_CTES = r"""
split_lines AS (
    SELECT file_name, line_no, regexp_extract_all(line, '[^ \t\r\n\f]+') AS records FROM rating_lines
),
numbered AS (
    SELECT file_name, line_no, generate_subscripts(records, 1)::INT AS record_no, unnest(records) AS record
    FROM split_lines
),
records AS (
    SELECT *, string_split(record, ',') AS fields,
           CASE WHEN fields[1] = 'userId' THEN 'header'
                WHEN len(fields) < 3 THEN 'short'
                WHEN fields[2] = '' THEN 'no_movie'
                WHEN NOT regexp_full_match(fields[3], '-?[0-9]+(\.[0-9]+)?') THEN 'bad_rating'
                ELSE 'ok' END AS status
    FROM numbered
),
votes AS (
    SELECT file_name, line_no, record_no, fields[1] AS user_id, fields[2] AS movie_id,
           TRY_CAST(fields[3] AS DOUBLE) AS rating,
           CASE WHEN regexp_full_match(fields[4], '[0-9]{1,10}') THEN fields[4]::BIGINT END AS rated_at
    FROM records WHERE status = 'ok'
)"""

RATING_RECORDS = f"""
WITH {_RECORD_CTES}
SELECT file_name, line_no, record_no, record, status, user_id, movie_id, rating
FROM records LEFT JOIN votes USING (file_name, line_no, record_no)
"""

RATING_TOTALS = f"""
WITH {_RECORD_CTES}
SELECT movie_id, count(*) AS n, sum(rating) AS rating_sum, avg(rating) AS avg_rating
FROM votes GROUP BY movie_id
"""

RATING_MEANS = f"SELECT movie_id, n, avg_rating FROM ({RATING_TOTALS})"

_ORDER_BY_RATING_DESC = "ORDER BY round(avg_rating, 13) DESC, movie_id"

TOP_RATED = f"""
SELECT (row_number() OVER ({_ORDER_BY_RATING_DESC}))::INT AS rank, movie_id, avg_rating, n
FROM ({RATING_TOTALS})
QUALIFY rank <= 20
"""

TOP_RATED_WITH_MIN_COUNT = f"""
SELECT (row_number() OVER ({_ORDER_BY_RATING_DESC}))::INT AS rank, movie_id, avg_rating, n
FROM ({RATING_TOTALS}) WHERE n >= 10
QUALIFY rank <= 20
"""

CURRENT_RATINGS = f"""
WITH {_RECORD_CTES}
SELECT user_id, movie_id, rating, rated_at FROM votes WHERE user_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id
    ORDER BY rated_at DESC NULLS LAST, file_name DESC, line_no DESC, record_no DESC
) = 1
"""

MONTHLY_TOP_RATED = f"""
WITH {_RECORD_CTES},
monthly AS (
    SELECT strftime(make_timestamp(rated_at * 1000000), '%Y-%m') AS month, movie_id,
           avg(rating) AS avg_rating, count(*) AS n
    FROM votes WHERE rated_at IS NOT NULL GROUP BY ALL
)
SELECT month, (row_number() OVER (PARTITION BY month {_ORDER_BY_RATING_DESC}))::INT AS rank, movie_id, avg_rating, n
FROM monthly
QUALIFY rank <= 20
"""
