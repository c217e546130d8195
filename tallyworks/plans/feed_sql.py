"""DuckDB SQL equivalents of the exact plans in :mod:`tallyworks.plans.feed`."""

from tallyworks.plans.lexicon_sql import (
    WORD_LISTS_CTE,
    WHITESPACE_PATTERN,
    plain_words_sql,
    text_polarity_sql,
)

_BASE_CTES = rf"""
WITH {WORD_LISTS_CTE},
deliveries AS (
    SELECT live_posts.*,
           list_sort(list_intersect(regexp_extract_all(lower(text), '[\pL\p{{Nd}}]+'), tracked)) AS keywords
    FROM live_posts, lists
),
english AS (
    SELECT DISTINCT post_id, created_at, text, keywords FROM deliveries WHERE lang = 'en' AND text IS NOT NULL
),
worded AS (
    SELECT post_id, created_at, {plain_words_sql("text")} AS words,
           list_filter({plain_words_sql("text")}, lambda w: NOT list_contains(stop, w)) AS meaningful
    FROM english, lists
),
split_posts AS (
    SELECT post_id, list_filter(
        list_transform(
            regexp_extract_all(text, '[^.!?]+[.!?]*'),
            lambda s: regexp_replace(s, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')
        ),
        lambda s: s <> ''
    ) AS parts
    FROM english
),
sentences AS (
    SELECT *, least(greatest(2 + polarity, 0), 4)::INT AS sentiment_class, [0, 3, 5][2 + sign(polarity)] AS bucket
    FROM (
        SELECT *, {text_polarity_sql("sentence")} AS polarity
        FROM (
            SELECT post_id, (generate_subscripts(parts, 1) - 1)::INT AS sentence_no, unnest(parts) AS sentence
            FROM split_posts
        )
    )
)"""

FILTERED_WORDS = f"{_BASE_CTES} SELECT post_id, words, meaningful FROM worded"

POST_SCORES = f"""
{_BASE_CTES}
SELECT post_id, len(meaningful)::INT AS n_words,
       len(list_filter(meaningful, lambda w: w IN positive))::INT AS n_positive,
       len(list_filter(meaningful, lambda w: w IN negative AND w NOT IN positive))::INT AS n_negative,
       n_positive - n_negative AS score
FROM worded, lists
"""

SENTENCE_CLASSES = f"{_BASE_CTES} SELECT post_id, sentence_no, sentence, sentiment_class, bucket FROM sentences"

SENTIMENT_MESSAGES = f"""
{_BASE_CTES}
SELECT post_id, NULL::VARCHAR AS key, 'List(' || coalesce(buckets, '') || ')' AS value
FROM deliveries
LEFT JOIN (
    SELECT post_id, string_agg(bucket, ', ' ORDER BY sentence_no) AS buckets FROM sentences GROUP BY post_id
) USING (post_id)
WHERE lang = 'en' AND len(keywords) > 0
"""

KEYWORD_POSTS = f"{_BASE_CTES} SELECT post_id, lang, text, keywords FROM deliveries WHERE len(keywords) > 0"

ENGLISH_WORDS = """
SELECT post_id, text,
       CASE WHEN text <> '' AND rtrim(text, ' ') = '' THEN [] ELSE string_split(rtrim(text, ' '), ' ') END AS words
FROM live_posts WHERE lang = 'en' AND text IS NOT NULL
"""

UNIQUE_POSTS = "SELECT DISTINCT *, make_timestamp(epoch_us(created_at))::DATE AS day FROM live_posts"

HOURLY_KEYWORD_SENTIMENT = f"""
{_BASE_CTES}
SELECT to_timestamp(floor(epoch(created_at) / 3600) * 3600) AS hour_start, keyword,
       count(DISTINCT post_id) AS n_posts, count(*) FILTER (polarity < 0) AS n_negative,
       count(*) FILTER (polarity = 0) AS n_neutral, count(*) FILTER (polarity > 0) AS n_positive
FROM (SELECT post_id, created_at, unnest(keywords) AS keyword FROM english) LEFT JOIN sentences USING (post_id)
GROUP BY ALL
"""

TRENDING_WORDS = f"""
{_BASE_CTES},
windowed AS (
    SELECT to_timestamp((floor(epoch(created_at) / 1800) - unnest([0, 1])) * 1800) AS window_start, meaningful
    FROM worded
)
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, word))::INT AS rank,
       word, count(*) AS n
FROM (SELECT window_start, unnest(meaningful) AS word FROM windowed) GROUP BY window_start, word
QUALIFY rank <= 20
"""
