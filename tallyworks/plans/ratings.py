"""Plans for the ``rating_lines`` table."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.jobs.ratings import (
    CurrentRatingsTable,
    RaterSketchTable,
    RatingTotalsTable,
    validate_and_write_ratings,
    write_top_rated,
)
from tallyworks.operators import ratings
from tallyworks.plans.inputs import split_into_file_batches, stage_as_text
from tallyworks.sources.dataset import read_table, stream_table
from tallyworks.streaming.ratings import MonthlyTopRated
from tallyworks.workspace import new_scratch_path

MIN_RATING_COUNT = 10


def top_rated_movies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the top 20 movies by mean rating and write them as text. No minimum rating count applies."""
    ratings_path = stage_as_text(spark, data_dir, "rating_lines")
    return write_top_rated(
        spark, ratings_path, output or new_scratch_path(spark, "top-rated")
    )


def parse_rating_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return every record with its validation status, and write valid and malformed records separately."""
    lines = read_table(spark, data_dir, "rating_lines")
    return validate_and_write_ratings(
        lines, output or new_scratch_path(spark, "rating-records")
    )


def movie_rating_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean rating for each movie."""
    return ratings.aggregate_ratings(_load_ratings(spark, data_dir)).select(
        "movie_id", "n", "avg_rating"
    )


def top_rated_min_votes(
    spark: SparkSession, data_dir: str, min_votes: int = MIN_RATING_COUNT
) -> DataFrame:
    """Return the 20 top-rated movies, requiring at least ``min_votes`` ratings so the mean is reliable."""
    return ratings.get_top_rated(
        ratings.aggregate_ratings(_load_ratings(spark, data_dir)), min_votes=min_votes
    )


def rating_totals_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge all files in batches and return the stored rating totals per movie."""
    table = RatingTotalsTable(spark, output or new_scratch_path(spark, "rating-totals"))
    for batch_df in split_into_file_batches(spark, data_dir, "rating_lines"):
        table.add(batch_df)
    return table.read().drop("exact_sum")


def latest_ratings_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert all files in batches and return the latest rating per user and movie."""
    table = CurrentRatingsTable(
        spark, output or new_scratch_path(spark, "current-ratings")
    )
    for batch_df in split_into_file_batches(spark, data_dir, "rating_lines"):
        table.add(batch_df)
    return table.read().select("user_id", "movie_id", "rating", "rated_at")


def stream_monthly_top_rated(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream all rating lines and return the 20 top-rated movies per month."""
    job = MonthlyTopRated(spark, output or new_scratch_path(spark, "monthly-top-rated"))
    return job.catch_up(stream_table(spark, data_dir, "rating_lines")).read()


def distinct_raters_approx(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the number of distinct users who rated each movie from sketches stored per file."""
    table = RaterSketchTable(spark, output or new_scratch_path(spark, "rater-sketches"))
    table.add(read_table(spark, data_dir, "rating_lines"))
    return ratings.estimate_raters(table.read())


def rating_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of each movie's ratings."""
    return ratings.estimate_rating_quartiles(_load_ratings(spark, data_dir))


def _load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.parse_valid_ratings(read_table(spark, data_dir, "rating_lines"))
