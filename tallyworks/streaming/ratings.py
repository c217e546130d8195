"""Monthly movie rankings from a stream of raw rating lines."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from tallyworks.operators import ratings
from tallyworks.operators.ranking import newest_per_key
from tallyworks.sources.stored_table import LoadId, KeyedTable
from tallyworks.streaming.base import StreamJob, for_each_batch
from tallyworks.workspace import cached


class MonthlyTopRated(StreamJob):
    """Maintains the top-rated movies for each month.

    A late rating can lower a movie's average and move any other movie into the ranking, so totals are also
    stored for all movies. Only the months affected by a micro-batch are re-ranked.
    """

    def __init__(self, spark: SparkSession, destination: str):
        super().__init__(spark, destination)
        self.totals = KeyedTable(
            spark,
            f"{destination}/totals",
            f"month string, {ratings.TOTALS_SCHEMA}",
            partial(ratings.add_rating_totals, groups=["month"]),
            "month",
        )
        self.rankings = KeyedTable(
            spark,
            f"{destination}/rankings",
            "month string, rank int, movie_id string, avg_rating double, n bigint, batch bigint",
            partial(newest_per_key, keys=["month", "rank"], version=["batch"]),
            "month",
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        ratings_df = ratings.with_month(ratings.parse_valid_ratings(stream_df)).select(
            "month", "movie_id", "rating"
        )
        return for_each_batch(ratings_df, self._update)

    def read(self) -> DataFrame:
        return self.rankings.read().drop("batch")

    def _update(self, ratings_df: DataFrame, load_id: LoadId) -> None:
        with cached(
            ratings.aggregate_ratings(ratings_df, ["month"])
        ) as batch_totals_df:
            self.totals.merge(batch_totals_df, load_id)
            # Safe to collect: ten-digit epoch seconds span fewer than 4,000 months.
            affected_months = self.totals.partitions_of(batch_totals_df)
        ranked_df = ratings.get_top_rated(self.totals.read(affected_months), ["month"])
        self.rankings.merge(
            ranked_df.withColumn("batch", lit(load_id.sequence)), load_id
        )
