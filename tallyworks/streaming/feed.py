"""Streaming jobs that filter, archive and aggregate the live feed of posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from tallyworks.functions.dates import utc_day
from tallyworks.functions.text import words_of
from tallyworks.operators import feed
from tallyworks.operators.word_lists import WordList
from tallyworks.sources.dataset import SCHEMAS
from tallyworks.sources.stored_table import (
    AppendLog,
    LoadId,
    KeyedTable,
    partition_by_utc_day,
)
from tallyworks.streaming.base import StreamJob, for_each_batch, for_each_change
from tallyworks.streaming.deliveries import deduplicate_posts


class KeywordPosts(StreamJob):
    """Appends posts in any language that mention a keyword, with the matched keywords. Redeliveries are kept."""

    def __init__(self, spark: SparkSession, destination: str, keywords: WordList):
        super().__init__(spark, destination)
        self._keywords = keywords
        schema = "post_id bigint, lang string, text string, keywords array<string>"
        self.matches = AppendLog(spark, f"{destination}/posts", schema)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return for_each_batch(stream_df.select("post_id", "lang", "text"), self._append)

    def read(self) -> DataFrame:
        return self.matches.read()

    def _append(self, posts_df: DataFrame, load_id: LoadId) -> None:
        self.matches.append(feed.match_keywords(posts_df, self._keywords), load_id)


class EnglishWords(StreamJob):
    """Appends English posts with their tokenized text. Redeliveries are kept."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        tokenized_df = feed.filter_english_posts(stream_df).select(
            "post_id", "text", words_of(col("text")).alias("words")
        )
        return tokenized_df.writeStream.format("parquet").option(
            "path", f"{self.destination}/posts"
        )

    def read(self) -> DataFrame:
        schema = "post_id bigint, text string, words array<string>"
        return self.spark.read.schema(schema).parquet(f"{self.destination}/posts")


class PostArchive(StreamJob):
    """Archives every post exactly once, in a table partitioned by UTC creation date.

    Each micro-batch writes at most ``files_per_day`` files per day partition, one per task.
    """

    def __init__(self, spark: SparkSession, destination: str, files_per_day: int = 16):
        super().__init__(spark, destination)
        self._files_per_day = files_per_day

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        posts_df = deduplicate_posts(stream_df).withColumn(
            "day", utc_day(col("created_at"))
        )
        repartitioned_df = posts_df.repartition(
            "day", pmod(xxhash64("post_id"), lit(self._files_per_day))
        )
        return (
            repartitioned_df.writeStream.format("parquet")
            .partitionBy("day")
            .option("path", f"{self.destination}/posts")
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(f"{SCHEMAS['live_posts']}, day date").parquet(
            f"{self.destination}/posts"
        )


class HourlyKeywordSentiment(StreamJob):
    """Maintains sentence sentiment counts for English posts by hour and keyword. Late posts update their event hour."""

    def __init__(
        self,
        spark: SparkSession,
        destination: str,
        keywords: WordList,
        scorer: feed.SentenceScorer,
    ):
        super().__init__(spark, destination)
        self._keywords = keywords
        self._scorer = scorer
        counts_schema = ", ".join(
            f"{name} bigint" for name in feed.SENTIMENT_COUNT_COLUMNS
        )
        schema = f"hour_start timestamp, keyword string, {counts_schema}"
        partitioning = partition_by_utc_day("hour_start")
        self.hours = KeyedTable(
            spark,
            f"{destination}/hours",
            schema,
            feed.add_hourly_sentiment,
            partitioning,
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        posts_df = deduplicate_posts(
            feed.filter_english_posts(stream_df).select("post_id", "created_at", "text")
        )
        return for_each_change(posts_df, self._update)

    def read(self) -> DataFrame:
        return self.hours.read()

    def _update(self, posts_df: DataFrame, load_id: LoadId) -> None:
        self.hours.merge(
            feed.aggregate_hourly_keyword_sentiment(
                posts_df, self._keywords, self._scorer
            ),
            load_id,
        )


class KeywordAuthors(StreamJob):
    """Maintains the delivery count and approximate distinct author count per day and keyword."""

    def __init__(self, spark: SparkSession, destination: str, keywords: WordList):
        super().__init__(spark, destination)
        self._keywords = keywords
        schema = "day date, keyword string, n_deliveries bigint, n_authors bigint, authors binary"
        self.days = KeyedTable(
            spark, f"{destination}/days", schema, feed.add_keyword_authors, "day"
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return for_each_batch(
            stream_df.select("user_id", "created_at", "text"), self._update
        )

    def read(self) -> DataFrame:
        return self.days.read().drop("authors")

    def _update(self, posts_df: DataFrame, load_id: LoadId) -> None:
        self.days.merge(
            feed.aggregate_daily_keyword_authors(posts_df, self._keywords), load_id
        )
