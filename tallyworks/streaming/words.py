"""Streaming word frequency rankings.

Counts live in Spark's streaming state, and each micro-batch emits only those that changed. Counts never decrease,
so the new top words come from the previous top words and the updated ones, and no full vocabulary scan is needed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, window
from pyspark.sql.streaming import DataStreamWriter

from tallyworks.functions.columns import evaluate_once
from tallyworks.functions.text import plain_words
from tallyworks.operators import feed, words
from tallyworks.operators.word_lists import select_list_words
from tallyworks.sources.stored_table import LoadId, KeyedTable, partition_by_utc_day
from tallyworks.streaming.base import StreamJob, for_each_change
from tallyworks.streaming.deliveries import deduplicate_posts

WINDOW_DURATION = "1 hour"
SLIDE_DURATION = "30 minutes"


class _TopWordsTable(StreamJob):
    """Base class for jobs that maintain a table of the top 20 words, overall or grouped by ``groups``."""

    groups: Sequence[str]
    schema: str
    partitioning: str

    def __init__(self, spark: SparkSession, destination: str):
        super().__init__(spark, destination)
        self.leaders = KeyedTable(
            spark,
            f"{destination}/leaders",
            self.schema,
            self._rank_latest_counts,
            self.partitioning,
        )

    def read(self) -> DataFrame:
        return self.leaders.read()

    def _publish(self, updated_counts: DataFrame, load_id: LoadId) -> None:
        self.leaders.merge(
            words.get_most_frequent(updated_counts, self.groups), load_id
        )

    def _rank_latest_counts(self, rankings: DataFrame) -> DataFrame:
        latest_counts = rankings.groupBy(*self.groups, "word").agg(
            F.max("n").alias("n")
        )
        return words.get_most_frequent(latest_counts, self.groups)


class TopWords(_TopWordsTable):
    """Publishes the 20 most frequent long words in a stream of lines after every micro-batch."""

    groups = ()
    schema = "rank int, word string, n bigint"
    partitioning = "0"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return for_each_change(
            words.count_words(words.extract_long_words(stream)), self._publish
        )


class TrendingWords(_TopWordsTable):
    """Maintains the 20 most frequent words in English posts per sliding one-hour window, excluding stop words."""

    groups = ("window_start",)
    schema = "window_start timestamp, rank int, word string, n bigint"
    partitioning = partition_by_utc_day("window_start")

    def __init__(self, spark: SparkSession, destination: str, word_lists: DataFrame):
        super().__init__(spark, destination)
        self._stop_words = select_list_words(word_lists, "stop")

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        posts = deduplicate_posts(
            feed.filter_english_posts(stream).select("post_id", "created_at", "text")
        )
        posts = posts.withColumn("words", evaluate_once(plain_words(col("text"))))
        window_start = window("created_at", WINDOW_DURATION, SLIDE_DURATION).getField(
            "start"
        )
        windowed_posts = posts.select(window_start.alias("window_start"), "words")
        windowed_words = windowed_posts.select(
            "window_start", explode("words").alias("word")
        )
        return for_each_change(
            words.count_words(windowed_words, self.groups), self._publish
        )

    def _publish(self, updated_counts: DataFrame, load_id: LoadId) -> None:
        # Remove stop words after aggregation, when each is one row per window and no longer a hot key.
        super()._publish(
            updated_counts.join(self._stop_words, "word", "left_anti"), load_id
        )
