"""Transformations for the unlabelled post feed, which may deliver exact duplicates of a post."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode,
    size,
    sort_array,
    transform,
)

from tallyworks.functions.columns import evaluate_once
from tallyworks.functions.dates import utc_day, utc_hour
from tallyworks.functions.formats import format_buckets
from tallyworks.functions.sentiment import NEUTRAL_CLASS, bucket_of_class
from tallyworks.functions.text import alphanumeric_runs, plain_words, split_sentences
from tallyworks.operators.word_lists import WordList, select_list_words

# Takes posts with a ``sentences`` array and adds a ``classes`` array with one class (0 to 4) per sentence.
SentenceScorer = Callable[[DataFrame], DataFrame]

AUTHOR_SKETCH_LG_K = 14
SENTIMENT_COUNT_COLUMNS = ("n_posts", "n_negative", "n_neutral", "n_positive")


def filter_english_posts(posts: DataFrame) -> DataFrame:
    """Keep rows with non-null text whose language is exactly ``en``."""
    return posts.filter((col("lang") == "en") & col("text").isNotNull())


def deduplicate_english_posts(posts: DataFrame) -> DataFrame:
    """Return the distinct ``(post_id, text)`` rows of English posts."""
    return filter_english_posts(posts).select("post_id", "text").distinct()


def get_tracked_keywords(word_lists: DataFrame) -> WordList:
    """Return the ``keyword`` word list, lowercased."""
    return WordList(select_list_words(word_lists, "keyword", lowercase=True))


def match_keywords(posts: DataFrame, keywords: WordList) -> DataFrame:
    """Keep posts that contain a keyword as a whole alphanumeric token, and add the sorted matches as ``keywords``."""
    annotated = keywords.keep(posts, "keywords", alphanumeric_runs(col("text")))
    matched_keywords = evaluate_once(sort_array(array_distinct("keywords")))
    return annotated.withColumn("keywords", matched_keywords).filter(
        size("keywords") > 0
    )


def with_filtered_words(posts: DataFrame, stop_words: WordList) -> DataFrame:
    """Add each text's plain lowercase ``words``, and ``meaningful``, the same array without stop words."""
    return stop_words.remove(
        posts.withColumn("words", plain_words(col("text"))), "meaningful", col("words")
    )


def with_sentence_classes(posts: DataFrame, scorer: SentenceScorer) -> DataFrame:
    """Add the ``sentences`` of each text and their sentiment ``classes``."""
    return scorer(posts.withColumn("sentences", split_sentences(col("text"))))


def explode_sentences(posts: DataFrame, scorer: SentenceScorer) -> DataFrame:
    """Return one row per sentence, with its 0-based position in the post, sentiment class and bucket."""
    exploded = posexplode(arrays_zip("sentences", "classes")).alias(
        "sentence_no", "scored"
    )
    return (
        with_sentence_classes(posts, scorer)
        .select("post_id", exploded)
        .select(
            "post_id",
            "sentence_no",
            col("scored.sentences").alias("sentence"),
            col("scored.classes").alias("sentiment_class"),
            bucket_of_class(col("scored.classes")).alias("bucket"),
        )
    )


def build_sentiment_messages(
    posts: DataFrame, keywords: WordList, scorer: SentenceScorer
) -> DataFrame:
    """Build one message per English delivery matching a keyword, with a null key and sentence buckets as the value."""
    scored = with_sentence_classes(
        match_keywords(filter_english_posts(posts), keywords), scorer
    )
    value = format_buckets(transform("classes", bucket_of_class))
    return scored.select(
        "post_id", lit(None).cast("string").alias("key"), value.alias("value")
    )


def aggregate_hourly_keyword_sentiment(
    posts: DataFrame, keywords: WordList, scorer: SentenceScorer
) -> DataFrame:
    """Count posts and their negative, neutral and positive sentences per UTC hour and keyword."""
    counts_per_post = with_sentence_classes(
        match_keywords(posts, keywords), scorer
    ).select(
        utc_hour(col("created_at")).alias("hour_start"),
        "keywords",
        lit(1).alias("n_posts"),
        size(F.filter("classes", lambda value: value < NEUTRAL_CLASS)).alias(
            "n_negative"
        ),
        size(F.filter("classes", lambda value: value == NEUTRAL_CLASS)).alias(
            "n_neutral"
        ),
        size(F.filter("classes", lambda value: value > NEUTRAL_CLASS)).alias(
            "n_positive"
        ),
    )
    return add_hourly_sentiment(
        counts_per_post.withColumn("keyword", explode("keywords"))
    )


def add_hourly_sentiment(tallies: DataFrame) -> DataFrame:
    """Sum :func:`aggregate_hourly_keyword_sentiment` results computed on disjoint sets of posts."""
    return tallies.groupBy("hour_start", "keyword").agg(
        *(F.sum(name).alias(name) for name in SENTIMENT_COUNT_COLUMNS)
    )


def aggregate_daily_keyword_authors(posts: DataFrame, keywords: WordList) -> DataFrame:
    """Compute the exact delivery count, an ``authors`` HyperLogLog sketch and its estimate per UTC day and keyword."""
    mentions = match_keywords(posts, keywords).select(
        utc_day(col("created_at")).alias("day"),
        explode("keywords").alias("keyword"),
        "user_id",
    )
    return _aggregate_by_day_and_keyword(
        mentions, count("*"), hll_sketch_agg("user_id", AUTHOR_SKETCH_LG_K)
    )


def add_keyword_authors(sketches: DataFrame) -> DataFrame:
    """Merge :func:`aggregate_daily_keyword_authors` results, counting each author once across batches."""
    return _aggregate_by_day_and_keyword(
        sketches, F.sum("n_deliveries"), hll_union_agg("authors")
    )


def _aggregate_by_day_and_keyword(
    df: DataFrame, n_deliveries: Column, author_sketch: Column
) -> DataFrame:
    daily_stats = df.groupBy("day", "keyword").agg(
        n_deliveries.alias("n_deliveries"), author_sketch.alias("authors")
    )
    return daily_stats.withColumn("n_authors", hll_sketch_estimate("authors"))
