"""DuckDB SQL equivalents of the exact plans in :mod:`tallyworks.plans.words`."""

_WORDS_CTE = r"""
pieces AS (
    SELECT file_name,
           unnest(regexp_split_to_array(lower(line), '[ \t\r\n\f_|$#<>^=\[\]*/\\,;.\-:()?!"'']')) AS word
    FROM book_lines
),
words AS (
    SELECT * FROM pieces
    WHERE length(word) >= 6
      AND word NOT IN ('across', 'almost', 'because', 'cannot', 'either', 'however', 'likely', 'neither',
                       'rather', 'should')
)"""

WORD_COUNTS = f"""
WITH {_WORDS_CTE}
SELECT word, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, word) AS rank
FROM words GROUP BY word
"""

TOP_WORDS = f"SELECT rank::INT AS rank, word, n FROM ({WORD_COUNTS}) WHERE rank <= 20"

TOP_WORDS_PER_FILE = f"""
WITH {_WORDS_CTE}
SELECT file_name, (row_number() OVER (PARTITION BY file_name ORDER BY count(*) DESC, word))::INT AS rank,
       word, count(*) AS n
FROM words GROUP BY file_name, word
QUALIFY rank <= 20
"""

FILE_KEYWORDS = f"""
WITH {_WORDS_CTE},
frequencies AS (
    SELECT file_name, word, count(*) AS tf, count(*) OVER (PARTITION BY word) AS df
    FROM words GROUP BY file_name, word
),
scored AS (
    SELECT *, tf * ln(((SELECT count(DISTINCT file_name) FROM book_lines) + 1) / (df + 1)) AS tf_idf
    FROM frequencies
)
SELECT file_name,
       (row_number() OVER (PARTITION BY file_name ORDER BY round(tf_idf, 10) DESC, word))::INT AS rank,
       word, tf, df, tf_idf
FROM scored
QUALIFY rank <= 20
"""

WORD_TOTALS = f"""
WITH {_WORDS_CTE}
SELECT word, count(*) AS n, count(DISTINCT file_name) AS n_files FROM words GROUP BY word
"""
