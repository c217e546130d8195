"""Batch and streaming plans for the ``live_posts`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyworks.operators import feed
from tallyworks.operators.features import get_lowercase_stop_words
from tallyworks.operators.lexicon import Lexicon
from tallyworks.operators.recursive_network import RecursiveNetwork
from tallyworks.operators.sentiment_model import SentimentModel
from tallyworks.operators.word_lists import WordList, select_list_words
from tallyworks.sources.dataset import read_table, stream_table
from tallyworks.streaming.base import StreamJob
from tallyworks.streaming.feed import (
    EnglishWords,
    HourlyKeywordSentiment,
    KeywordAuthors,
    KeywordPosts,
    PostArchive,
)
from tallyworks.streaming.sentiment import ModelSentiment, SentimentMessages
from tallyworks.streaming.words import TrendingWords
from tallyworks.workspace import new_scratch_path

TOPIC = "sentiment"


def live_sentiment_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the messages published to a directory-backed topic for English posts with tracked keywords."""
    word_lists = _read_word_lists(spark, data_dir)
    output_path = output or new_scratch_path(spark, "messages")
    job = SentimentMessages(
        spark,
        output_path,
        TOPIC,
        feed.get_tracked_keywords(word_lists),
        Lexicon(word_lists).classify_sentences,
    )
    return _run_streaming_job(job, data_dir)


def meaningful_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alphabetic tokens of each English post, with and without stop words."""
    stop_words = WordList(select_list_words(_read_word_lists(spark, data_dir), "stop"))
    return feed.with_filtered_words(
        _read_english_posts(spark, data_dir), stop_words
    ).drop("text")


def lexicon_post_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the positive and negative words in each English post, excluding stop words."""
    lexicon = Lexicon(_read_word_lists(spark, data_dir))
    scores = lexicon.count_polar_words(
        meaningful_words(spark, data_dir), col("meaningful")
    )
    return scores.drop("words", "meaningful")


def sentence_sentiment_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lexicon-based sentiment class and bucket for each sentence in the English posts."""
    lexicon = Lexicon(_read_word_lists(spark, data_dir))
    return feed.explode_sentences(
        _read_english_posts(spark, data_dir), lexicon.classify_sentences
    )


def neural_sentence_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each sentence's sentiment class and bucket for all posts, using the pretrained recursive network."""
    network = RecursiveNetwork.load(
        *(
            read_table(spark, data_dir, name)
            for name in ("word_vectors", "model_weights")
        )
    )
    posts = (
        read_table(spark, data_dir, "live_posts")
        .select("post_id", "text")
        .dropna()
        .distinct()
    )
    return feed.explode_sentences(posts, network.classify_sentences)


def stream_model_sentiment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each English post in the stream with a saved regression model trained on ``airline_posts``."""
    output_path = output or new_scratch_path(spark, "model-sentiment")
    job = ModelSentiment(spark, output_path, lambda: _train(spark, data_dir))
    return _run_streaming_job(job, data_dir)


def stream_keyword_posts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the post events that mention a tracked keyword."""
    keywords = feed.get_tracked_keywords(_read_word_lists(spark, data_dir))
    return _run_streaming_job(
        KeywordPosts(
            spark, output or new_scratch_path(spark, "keyword-posts"), keywords
        ),
        data_dir,
    )


def stream_english_words(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the English post events with their tokenized text."""
    return _run_streaming_job(
        EnglishWords(spark, output or new_scratch_path(spark, "english-words")),
        data_dir,
    )


def stream_unique_posts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the feed and return the deduplicated posts."""
    return _run_streaming_job(
        PostArchive(spark, output or new_scratch_path(spark, "post-archive")), data_dir
    )


def stream_hourly_keyword_sentiment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the negative, neutral and positive sentences in English posts per hour and keyword."""
    word_lists = _read_word_lists(spark, data_dir)
    output_path = output or new_scratch_path(spark, "hourly-sentiment")
    job = HourlyKeywordSentiment(
        spark,
        output_path,
        feed.get_tracked_keywords(word_lists),
        Lexicon(word_lists).classify_sentences,
    )
    return _run_streaming_job(job, data_dir)


def stream_trending_words(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the 20 most frequent words in each one-hour sliding window, excluding stop words."""
    job = TrendingWords(
        spark,
        output or new_scratch_path(spark, "trending-words"),
        _read_word_lists(spark, data_dir),
    )
    return _run_streaming_job(job, data_dir)


def stream_keyword_authors_approx(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the event count and approximate distinct author count per day and keyword."""
    keywords = feed.get_tracked_keywords(_read_word_lists(spark, data_dir))
    return _run_streaming_job(
        KeywordAuthors(spark, output or new_scratch_path(spark, "authors"), keywords),
        data_dir,
    )


def _read_word_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "word_lists")


def _read_english_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.deduplicate_english_posts(read_table(spark, data_dir, "live_posts"))


def _train(spark: SparkSession, data_dir: str) -> SentimentModel:
    stop_words = get_lowercase_stop_words(_read_word_lists(spark, data_dir))
    return SentimentModel.train(
        read_table(spark, data_dir, "airline_posts"), stop_words
    )


def _run_streaming_job(job: StreamJob, data_dir: str) -> DataFrame:
    return job.catch_up(stream_table(job.spark, data_dir, "live_posts")).read()
