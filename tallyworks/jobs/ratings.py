"""Jobs that process directories of raw movie rating files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyworks.operators import ratings
from tallyworks.sources.filesystem import require_path_absent
from tallyworks.sources.stored_table import (
    DEFAULT_NUM_BUCKETS,
    FileSummaryTable,
    partition_by_hash,
)
from tallyworks.sources.text_files import read_lines, write_ranking
from tallyworks.workspace import cached, materialize, materialize_locally


def write_top_rated(
    spark: SparkSession, ratings_path: str, output_path: str, min_votes: int = 1
) -> DataFrame:
    """Write the 20 top-rated movies as ``movie<TAB>mean`` lines and print the malformed record count."""
    require_path_absent(spark, output_path)
    records = ratings.parse_records(read_lines(spark, ratings_path))
    with cached(ratings.aggregate_ratings(records, ["status"])) as totals:
        top_rated = materialize_locally(
            ratings.get_top_rated(
                totals.filter(col("status") == "ok"), min_votes=min_votes
            )
        )
        n_malformed = (
            totals.filter(ratings.is_malformed()).agg(F.sum("n")).first()[0] or 0
        )
    write_ranking(top_rated, "movie_id", "avg_rating", output_path)
    print(f"Malformed records left out: {n_malformed}")
    return top_rated


def validate_and_write_ratings(lines: DataFrame, output_path: str) -> DataFrame:
    """Write valid records to ``ratings`` and malformed records, with their raw line and reason, to ``quarantine``."""
    malformed_line = when(ratings.is_malformed(), col("line"))
    records = materialize(
        ratings.parse_records(lines).withColumn("line", malformed_line), "records"
    )
    lineage_columns = ["file_name", "line_no", "record_no"]
    valid = records.filter(col("status") == "ok").select(
        *lineage_columns, "user_id", "movie_id", "rating", "rated_at"
    )
    valid.write.parquet(f"{output_path}/ratings")
    malformed = records.filter(ratings.is_malformed()).withColumnRenamed(
        "status", "reason"
    )
    malformed.select(*lineage_columns, "line", "record", "reason").write.parquet(
        f"{output_path}/quarantine"
    )
    return records.select(
        *lineage_columns, "record", "status", "user_id", "movie_id", "rating"
    )


class RatingTotalsTable(FileSummaryTable):
    """Running vote counts, sums and means per movie."""

    def __init__(
        self, spark: SparkSession, path: str, n_buckets: int = DEFAULT_NUM_BUCKETS
    ):
        partitioning = partition_by_hash("movie_id", n_buckets=n_buckets)
        super().__init__(
            spark, path, ratings.TOTALS_SCHEMA, ratings.add_rating_totals, partitioning
        )

    def summarise(self, df: DataFrame) -> DataFrame:
        return ratings.aggregate_ratings(ratings.parse_valid_ratings(df))


class CurrentRatingsTable(FileSummaryTable):
    """Latest rating per user and movie. A late-arriving older record never overwrites a newer one."""

    def __init__(
        self, spark: SparkSession, path: str, n_buckets: int = DEFAULT_NUM_BUCKETS
    ):
        schema = (
            "user_id string, movie_id string, rating double, rated_at bigint, file_name string, "
            "line_no bigint, record_no int"
        )
        partitioning = partition_by_hash("user_id", "movie_id", n_buckets=n_buckets)
        super().__init__(spark, path, schema, ratings.current_ratings, partitioning)

    def summarise(self, df: DataFrame) -> DataFrame:
        return ratings.current_ratings(ratings.parse_valid_ratings(df))


class RaterSketchTable(FileSummaryTable):
    """Distinct-user sketches per file and movie, which can be merged across any set of files."""

    def __init__(
        self, spark: SparkSession, path: str, n_buckets: int = DEFAULT_NUM_BUCKETS
    ):
        schema = "file_name string, movie_id string, n_votes bigint, raters binary"
        super().__init__(
            spark,
            path,
            schema,
            ratings.add_rater_sketches,
            partition_by_hash("file_name", n_buckets=n_buckets),
        )

    def summarise(self, df: DataFrame) -> DataFrame:
        return ratings.build_rater_sketches(ratings.parse_valid_ratings(df))
