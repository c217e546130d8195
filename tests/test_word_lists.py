import pytest
from pyspark.sql.functions import array, col, lit, repeat

from tallyworks.operators import feed
from tallyworks.operators.lexicon import Lexicon
from tallyworks.operators.word_lists import (
    MAX_INLINE_BYTES,
    MAX_INLINE_WORDS,
    WordList,
    select_list_words,
)
from tallyworks.plans import feed_sql
from tallyworks.sources.dataset import read_table
from tests.support import assert_matches_sql, assert_rows, create_df, get_physical_plan

WORDS_SCHEMA = "id int, words array<string>"


@pytest.mark.parametrize("max_inline_words", [100, 0], ids=["inline", "joined"])
def test_inline_and_join_lookups_return_same_rows(spark, max_inline_words):
    lookup_words = ["", "é", "🙂", 'a"\\', "twice", "twice"]
    word_list = WordList(
        create_df(spark, "word string", [(word,) for word in lookup_words]),
        max_inline_words,
    )
    df = create_df(
        spark,
        WORDS_SCHEMA,
        [
            (1, [*lookup_words, "É", "x", "x"]),
            (2, []),
            (3, None),
            (4, ["x"]),
            (4, ["x"]),
        ],
    )
    df = word_list.remove(
        word_list.keep(df, "kept", col("words")), "rest", col("words")
    )
    expected = [
        (1, lookup_words, ["É", "x", "x"]),
        (2, [], []),
        (3, None, None),
        (4, [], ["x"]),
        (4, [], ["x"]),
    ]
    assert_rows(df.drop("words"), expected)


@pytest.mark.parametrize(
    ("n_words", "shuffles"),
    [(0, False), (MAX_INLINE_WORDS, False), (MAX_INLINE_WORDS + 1, True)],
)
def test_list_is_inlined_only_within_word_limit(spark, n_words, shuffles):
    word_list = WordList(spark.range(n_words).selectExpr("string(id) AS word"))
    filtered_df = word_list.keep(
        spark.range(1), "kept", array(col("id").cast("string"), lit("other"))
    )
    assert ("Exchange" in get_physical_plan(filtered_df)) == shuffles
    assert_rows(filtered_df, [(0, ["0"] if n_words else [])])


@pytest.mark.parametrize(
    ("n_characters", "shuffles"), [(5000, False), (MAX_INLINE_BYTES + 1, True)]
)
def test_list_with_long_entry_is_inlined_only_within_total_byte_limit(
    spark, n_characters, shuffles
):
    word_list = WordList(
        spark.range(1).select(repeat(lit(";"), n_characters).alias("word"))
    )
    filtered_df = word_list.keep(
        spark.range(1), "kept", array(col("id").cast("string"))
    )
    assert ("Exchange" in get_physical_plan(filtered_df)) == shuffles


@pytest.mark.usefixtures("everything_is_hot")
def test_sentiment_messages_match_sql_when_lists_are_not_inlined(spark, odd_dir):
    word_lists = read_table(spark, odd_dir, "word_lists")
    keywords = WordList(
        select_list_words(word_lists, "keyword", lowercase=True), max_inline_words=0
    )
    scorer = Lexicon(word_lists, max_inline_words=0).classify_sentences
    messages = feed.build_sentiment_messages(
        read_table(spark, odd_dir, "live_posts"), keywords, scorer
    )
    assert_matches_sql(messages, odd_dir, feed_sql.SENTIMENT_MESSAGES)


def test_builds_sentiment_messages_for_synthetic_posts(spark):
    word_lists = create_df(
        spark,
        "word_lists",
        [("keyword", "Flight"), ("positive", "good"), ("negative", "bad")],
    )
    posts = [
        (1, "en", "Good good flight. Bad food! It landed."),
        (2, "fr", "good flight"),
        (3, "en", "good flights"),
        (4, "en", "#Flight was bad bad bad"),
    ]
    messages = feed.build_sentiment_messages(
        create_df(spark, "post_id int, lang string, text string", posts),
        feed.get_tracked_keywords(word_lists),
        Lexicon(word_lists).classify_sentences,
    )
    assert_rows(messages, [(1, None, "List(5, 0, 3)"), (4, None, "List(0)")])
