"""Parse, aggregate and rank movie ratings from raw lines of ``user,movie,rating,epoch seconds`` records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    desc,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    split,
    try_sum,
    when,
)

from tallyworks.functions.columns import evaluate_once
from tallyworks.functions.dates import epoch_seconds_to_date, month_label
from tallyworks.functions.text import WHITESPACE_DELIMITERS, extract_tokens
from tallyworks.operators.ranking import newest_per_key, top_k, top_k_per_group

HEADER_FIELD = "userId"
DECIMAL_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"
EPOCH_SECONDS_PATTERN = r"\A[0-9]{1,10}\z"
TOP_MOVIES = 20
RATER_SKETCH_LG_K = 12
QUARTILE_ACCURACY = 1000
TOTALS_SCHEMA = "movie_id string, n bigint, rating_sum double, avg_rating double, exact_sum decimal(38, 18)"

# Sort columns that determine a user's latest rating of a movie.
RECORD_VERSION_COLUMNS = ("rated_at", "file_name", "line_no", "record_no")


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into one row per record, keeping the input columns.

    ``status`` is ``header``, ``short``, ``no_movie``, ``bad_rating`` or ``ok``. Only ``ok`` records have a
    ``user_id``, ``movie_id`` and ``rating``, plus ``rated_at`` if the timestamp is valid. Ids remain strings.
    """
    records = lines.select(
        "*",
        posexplode(extract_tokens(col("line"), WHITESPACE_DELIMITERS)).alias(
            "position", "record"
        ),
    )
    records = records.withColumn("fields", evaluate_once(split("record", ",", 5)))
    user_id, movie_id, rating, timestamp = (get("fields", i) for i in range(4))
    status = (
        when(user_id == HEADER_FIELD, "header")
        .when(rating.isNull(), "short")
        .when(movie_id == "", "no_movie")
        .when(~rating.rlike(DECIMAL_PATTERN), "bad_rating")
        .otherwise("ok")
    )
    is_valid = col("status") == "ok"
    return records.withColumn("status", evaluate_once(status)).select(
        *lines.columns,
        (col("position") + 1).alias("record_no"),
        "record",
        "status",
        when(is_valid, user_id).alias("user_id"),
        when(is_valid, movie_id).alias("movie_id"),
        when(is_valid, rating.try_cast("double")).alias("rating"),
        when(
            is_valid & timestamp.rlike(EPOCH_SECONDS_PATTERN),
            timestamp.try_cast("bigint"),
        ).alias("rated_at"),
    )


def is_malformed() -> Column:
    """Return a predicate matching parsed records that are neither valid ratings nor headers."""
    return ~col("status").isin("ok", "header")


def parse_valid_ratings(lines: DataFrame) -> DataFrame:
    """Return the valid parsed records. Each counts as a vote, even if it duplicates or updates an earlier one."""
    return parse_records(lines).filter(col("status") == "ok")


def with_month(votes: DataFrame) -> DataFrame:
    """Add the UTC ``month`` of each vote, dropping votes without a timestamp."""
    month = month_label(epoch_seconds_to_date(col("rated_at")))
    return votes.filter(col("rated_at").isNotNull()).withColumn("month", month)


def aggregate_ratings(votes: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compute the vote count ``n``, ``rating_sum`` and ``avg_rating`` for each movie.

    Ratings are summed as decimals in ``exact_sum``, so ties between means are exact and independent of row order.
    If a movie has a rating with more than ten integer digits, ``exact_sum`` is null and the sum falls back to doubles.
    """
    row_totals = {
        "n": lit(1),
        "rating_sum": col("rating"),
        "exact_sum": col("rating").try_cast("decimal(28, 18)"),
    }
    return add_rating_totals(votes.withColumns(row_totals), groups)


def add_rating_totals(totals: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Merge :func:`aggregate_ratings` results computed over disjoint sets of votes."""
    n, double_sum = F.sum("n"), F.sum("rating_sum")
    exact_sum = when(bool_and(col("exact_sum").isNotNull()), try_sum("exact_sum"))
    return totals.groupBy(*groups, "movie_id").agg(
        n.alias("n"),
        coalesce(exact_sum.cast("double"), double_sum).alias("rating_sum"),
        coalesce((exact_sum / n).cast("double"), double_sum / n).alias("avg_rating"),
        exact_sum.alias("exact_sum"),
    )


def get_top_rated(
    totals: DataFrame,
    groups: Sequence[str] = (),
    k: int = TOP_MOVIES,
    min_votes: int = 1,
) -> DataFrame:
    """Return the top ``k`` movies by mean rating, overall or per group. Ties are broken by id, in string order."""
    eligible = totals.filter(col("n") >= min_votes).select(
        *groups, "movie_id", "avg_rating", "n"
    )
    order_by = [desc("avg_rating"), "movie_id"]
    return (
        top_k_per_group(eligible, groups, order_by, k)
        if groups
        else top_k(eligible, order_by, k)
    )


def current_ratings(votes: DataFrame) -> DataFrame:
    """Return the latest vote per non-empty user id and movie, keeping the version columns for later comparisons."""
    user_votes = votes.filter(col("user_id") != "").select(
        "user_id", "movie_id", "rating", *RECORD_VERSION_COLUMNS
    )
    return newest_per_key(user_votes, ["user_id", "movie_id"], RECORD_VERSION_COLUMNS)


def build_rater_sketches(votes: DataFrame) -> DataFrame:
    """Compute the exact vote count and a HyperLogLog sketch of users per file and movie, ignoring empty user ids."""
    return (
        votes.filter(col("user_id") != "")
        .groupBy("file_name", "movie_id")
        .agg(
            count("*").alias("n_votes"),
            hll_sketch_agg("user_id", RATER_SKETCH_LG_K).alias("raters"),
        )
    )


def add_rater_sketches(
    sketches: DataFrame, groups: Sequence[str] = ("file_name",)
) -> DataFrame:
    """Merge :func:`build_rater_sketches` results for disjoint sets of votes. A user in several sets counts once."""
    return sketches.groupBy(*groups, "movie_id").agg(
        F.sum("n_votes").alias("n_votes"), hll_union_agg("raters").alias("raters")
    )


def estimate_raters(sketches: DataFrame) -> DataFrame:
    """Merge :func:`build_rater_sketches` results across files into a vote count and estimated ``n_users`` per movie."""
    merged = add_rater_sketches(sketches, groups=())
    return merged.select(
        "movie_id", "n_votes", hll_sketch_estimate("raters").alias("n_users")
    )


def estimate_rating_quartiles(votes: DataFrame) -> DataFrame:
    """Estimate each movie's rating quartiles from mergeable summaries, with a rank error of at most 0.1%."""
    quartiles = percentile_approx("rating", [0.25, 0.5, 0.75], QUARTILE_ACCURACY)
    summaries = votes.groupBy("movie_id").agg(
        count("*").alias("n"), quartiles.alias("quartiles")
    )
    quartile_cols = (
        get("quartiles", i).alias(name) for i, name in enumerate(("q1", "median", "q3"))
    )
    return summaries.select("movie_id", "n", *quartile_cols)
