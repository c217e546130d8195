"""Compute mean sentiment per airline and find the best and worst airlines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, min_by, struct

from tallyworks.functions.dates import utc_day
from tallyworks.functions.sentiment import label_score
from tallyworks.functions.text import is_non_empty
from tallyworks.workspace import materialize_locally


def score_airline_posts(posts: DataFrame) -> DataFrame:
    """Filter to posts with a non-empty text and airline, and add a sentiment ``score`` (null for unknown labels)."""
    valid_posts = posts.filter(is_non_empty(col("text")) & is_non_empty(col("airline")))
    return valid_posts.withColumn("score", label_score(col("airline_sentiment")))


def mean_sentiment_by_airline(posts: DataFrame) -> DataFrame:
    """Return each airline's post count (``n_posts``), scored post count (``n_scored``) and ``mean_score``."""
    return (
        score_airline_posts(posts)
        .groupBy("airline")
        .agg(
            count("*").alias("n_posts"),
            count("score").alias("n_scored"),
            avg("score").alias("mean_score"),
        )
    )


def find_best_and_worst_airlines(posts: DataFrame) -> DataFrame:
    """Eagerly compute one row each for the ``best`` and ``worst`` airline. Returns no rows if no post has a score."""
    mean_scores = mean_sentiment_by_airline(posts).filter(col("n_scored") > 0)
    extremes = mean_scores.agg(
        *_best_and_worst_aggs(struct("airline", "mean_score", "n_scored"))
    )
    best_worst_df = extremes.unpivot([], ["best", "worst"], "side", "extreme").dropna()
    return materialize_locally(best_worst_df.select("side", "extreme.*"))


def describe_best_and_worst(best_worst_df: DataFrame) -> list[str]:
    """Format each row from :func:`find_best_and_worst_airlines` as a sentence."""
    return [
        f"The {row.side} airline is {row.airline}, with a mean score of {row.mean_score:.6f}."
        for row in best_worst_df.collect()
    ]


def get_best_and_worst_airline_posts(
    posts: DataFrame, best_worst_df: DataFrame
) -> DataFrame:
    """Return posts, scored or not, for the airlines from :func:`find_best_and_worst_airlines`, tagged with ``side``."""
    return score_airline_posts(posts).join(
        broadcast(best_worst_df.select("airline", "side").limit(2)), "airline"
    )


def aggregate_daily_scores(posts: DataFrame) -> DataFrame:
    """Aggregate scored posts into a count ``n`` and a ``score_sum`` per UTC day and airline."""
    scored_posts = score_airline_posts(posts).dropna(subset=["score", "created_at"])
    return scored_posts.groupBy(utc_day(col("created_at")).alias("day"), "airline").agg(
        count("*").alias("n"), F.sum("score").alias("score_sum")
    )


def daily_standings(totals: DataFrame) -> DataFrame:
    """Merge :func:`aggregate_daily_scores` results for disjoint sets of posts and flag each day's best and worst airline."""
    merged_totals = totals.groupBy("day", "airline").agg(
        F.sum("n").alias("n"), F.sum("score_sum").alias("score_sum")
    )
    mean_scores = merged_totals.withColumn("mean_score", col("score_sum") / col("n"))
    extremes = mean_scores.groupBy("day").agg(*_best_and_worst_aggs(col("airline")))
    flags = (
        (col("airline") == col(side)).alias(f"is_{side}") for side in ("best", "worst")
    )
    return mean_scores.join(extremes, "day").select(*mean_scores.columns, *flags)


def _best_and_worst_aggs(value: Column) -> list[Column]:
    """Build aggregates selecting ``value`` at the highest and lowest mean. Both break ties by ascending airline name."""
    return [
        min_by(value, struct(-col("mean_score"), "airline")).alias("best"),
        min_by(value, struct("mean_score", "airline")).alias("worst"),
    ]
