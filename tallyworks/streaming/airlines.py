"""Daily airline sentiment rankings from a stream of labelled posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyworks.operators import airlines
from tallyworks.sources.stored_table import LoadId, KeyedTable
from tallyworks.streaming.base import StreamJob, for_each_batch


class DailyAirlineSentiment(StreamJob):
    """Maintains each airline's daily mean score and flags the best and worst airline of each day."""

    def __init__(self, spark: SparkSession, destination: str):
        super().__init__(spark, destination)
        schema = (
            "day date, airline string, n bigint, score_sum double, mean_score double, is_best boolean, "
            "is_worst boolean"
        )
        self.days = KeyedTable(
            spark, f"{destination}/days", schema, airlines.daily_standings, "day"
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return for_each_batch(stream_df, self._update)

    def read(self) -> DataFrame:
        return self.days.read().drop("score_sum")

    def _update(self, posts_df: DataFrame, load_id: LoadId) -> None:
        self.days.merge(
            airlines.daily_standings(airlines.aggregate_daily_scores(posts_df)), load_id
        )
