"""Sentiment analysis and topic modelling plans for ``airline_posts``."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.jobs.topics import write_best_and_worst_topics
from tallyworks.operators import airlines, clauses
from tallyworks.operators.topics import Corpus, TopicModels, compare_topic_counts
from tallyworks.plans.inputs import stage_as_csv
from tallyworks.sources.dataset import read_table, stream_table
from tallyworks.streaming.airlines import DailyAirlineSentiment
from tallyworks.workspace import new_scratch_path


def best_worst_airline_topics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the top terms of three topics each for the best and worst airlines, and write them as CSV."""
    posts_csv = stage_as_csv(spark, data_dir, "airline_posts")
    return write_best_and_worst_topics(
        spark, posts_csv, output or new_scratch_path(spark, "side-topics")
    )


def airline_sentiment_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airline's mean sentiment score from its labels."""
    return airlines.mean_sentiment_by_airline(_read_posts(spark, data_dir))


def best_worst_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airlines with the highest and lowest mean scores, and print a summary."""
    best_and_worst = airlines.find_best_and_worst_airlines(_read_posts(spark, data_dir))
    print("\n".join(airlines.describe_best_and_worst(best_and_worst)))
    return best_and_worst


def extreme_airline_clauses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the posts about the best and worst airlines into tokenized clauses."""
    posts = _read_posts(spark, data_dir)
    selected_posts = airlines.get_best_and_worst_airline_posts(
        posts, airlines.find_best_and_worst_airlines(posts)
    )
    documents = clauses.split_into_clauses(
        selected_posts, ["side", "label_id", "airline"]
    )
    return documents.select("side", "label_id", "clause_no", "airline", "terms")


def topic_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build indexed vocabularies for the best and worst airlines, excluding the 20 most frequent terms of each."""
    return clauses.build_vocabulary(_load_best_worst_clauses(spark, data_dir), "side")


def clause_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build count vectors for the best and worst airlines, with one row per clause and vocabulary term."""
    documents = _load_best_worst_clauses(spark, data_dir)
    return clauses.build_count_vectors(
        documents, clauses.build_vocabulary(documents, "side"), "side"
    )


def topics_for_every_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three topics per airline and return their top terms."""
    return TopicModels.fit(
        Corpus.of(_load_airline_clauses(spark, data_dir), "airline")
    ).top_terms()


def clause_topic_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic distribution of each clause for the best and worst airlines."""
    return TopicModels.fit(
        Corpus.of(_load_best_worst_clauses(spark, data_dir), "side")
    ).mixtures()


def choose_topic_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare candidate topic counts by held-out perplexity and identify the best for each airline."""
    return compare_topic_counts(_load_airline_clauses(spark, data_dir), "airline")


def stream_daily_airline_sentiment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream all labelled posts and return the daily airline rankings."""
    job = DailyAirlineSentiment(
        spark, output or new_scratch_path(spark, "daily-airlines")
    )
    return job.catch_up(stream_table(spark, data_dir, "airline_posts")).read()


def _read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "airline_posts")


def _load_airline_clauses(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = airlines.score_airline_posts(_read_posts(spark, data_dir))
    return clauses.split_into_clauses(posts, ["airline", "label_id", "post_id"])


def _load_best_worst_clauses(spark: SparkSession, data_dir: str) -> DataFrame:
    return extreme_airline_clauses(spark, data_dir).drop("airline")
