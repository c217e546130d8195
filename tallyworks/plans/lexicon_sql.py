"""DuckDB SQL fragments for tokenization and word lists, shared by the other ``*_sql`` modules."""

WHITESPACE_PATTERN = r"[ \t\n\v\f\r]"


def word_list_sql(list_name: str, word_expr: str = "word") -> str:
    """Build a subquery that returns the distinct words of a list as an array."""
    return f"(SELECT coalesce(list(DISTINCT {word_expr}), []) FROM word_lists WHERE list_name = '{list_name}')"


# A single row with one array column per word list.
WORD_LISTS_CTE = f"""
lists AS MATERIALIZED (
    SELECT {word_list_sql("positive")} AS positive, {word_list_sql("negative")} AS negative,
           {word_list_sql("stop")} AS stop, {word_list_sql("stop", "lower(word)")} AS caseless_stop,
           {word_list_sql("keyword", "lower(word)")} AS tracked
)"""


def strip_punctuation_sql(text_expr: str) -> str:
    return f"regexp_replace({text_expr}, '[[:punct:]]', '', 'g')"


def plain_words_sql(text_expr: str) -> str:
    return f"list_filter(string_split(lower({text_expr}), ' '), lambda w: regexp_full_match(w, '[a-z]+'))"


def words_polarity_sql(words_expr: str) -> str:
    """Build a subquery that sums the polarities of an array of words."""
    return f"""(
    SELECT coalesce(sum(CASE WHEN w IN (SELECT word FROM word_lists WHERE list_name = 'positive') THEN 1
                             WHEN w IN (SELECT word FROM word_lists WHERE list_name = 'negative') THEN -1 END), 0)
    FROM unnest({words_expr}) AS words (w)
)"""


def text_polarity_sql(text_expr: str) -> str:
    return words_polarity_sql(plain_words_sql(strip_punctuation_sql(text_expr)))
