"""Extract classifier features from post text: tokens, term frequencies and hash buckets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode_outer, lit, pmod, transform

from tallyworks.functions.text import strip_punctuation, whitespace_tokens
from tallyworks.operators.word_lists import WordList, select_list_words

HASH_BUCKETS = 1 << 18


def get_lowercase_stop_words(word_lists: DataFrame) -> WordList:
    """Return the ``stop`` word list, lowercased to match the tokens."""
    return WordList(select_list_words(word_lists, "stop", lowercase=True))


def with_tokens(posts: DataFrame, stop_words: WordList) -> DataFrame:
    """Add ``clean_text`` (ASCII punctuation removed) and its lowercase ``tokens``, excluding stop words.

    Punctuation is stripped first, so ``don't`` is kept as ``dont``. Consecutive whitespace produces empty tokens.
    """
    cleaned = posts.withColumn("clean_text", strip_punctuation(col("text")))
    return stop_words.remove(cleaned, "tokens", whitespace_tokens(col("clean_text")))


def term_bucket(term: Column) -> Column:
    """Return a term's Murmur3 hash bucket, which needs no vocabulary and is stable across runs."""
    return pmod(F.hash(term), lit(HASH_BUCKETS))


def with_hash_buckets(posts: DataFrame, stop_words: WordList) -> DataFrame:
    """Replace ``text`` with the hash ``buckets`` of its tokens, cast to strings for MLlib's vectorizer."""
    buckets = transform("tokens", lambda token: term_bucket(token).cast("string"))
    return (
        with_tokens(posts, stop_words)
        .withColumn("buckets", buckets)
        .drop("text", "clean_text", "tokens")
    )


def term_frequencies(posts: DataFrame, stop_words: WordList) -> DataFrame:
    """Return ``(label_id, term, tf)``. Repartitions by id first, as texts are cheaper to shuffle than tokens."""
    tokenized = with_tokens(
        posts.select("label_id", "text").repartition("label_id"), stop_words
    )
    # explode_outer stops Catalyst from tokenizing a second time just to check for an empty array.
    terms = tokenized.select("label_id", explode_outer("tokens").alias("term")).dropna()
    return terms.groupBy("label_id", "term").agg(count("*").cast("int").alias("tf"))


def hash_frequencies(frequencies: DataFrame) -> DataFrame:
    """Add each term's ``bucket``, and the hashed vector's value at that index, to :func:`term_frequencies` rows."""
    bucketed = frequencies.select(
        "label_id",
        "term",
        col("tf").alias("term_count"),
        term_bucket(col("term")).alias("bucket"),
    )
    bucket_count = F.sum("term_count").over(Window.partitionBy("label_id", "bucket"))
    return bucketed.withColumn("bucket_count", bucket_count.cast("int"))
