"""Streaming sentiment jobs: publish per-post messages to a topic, or score posts with a saved model."""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyworks.operators import feed
from tallyworks.operators.sentiment_model import SentimentModel
from tallyworks.operators.word_lists import WordList
from tallyworks.parallelism import ensure_min_partitions
from tallyworks.sources.stored_table import AppendLog, LoadId
from tallyworks.streaming.base import StreamJob, for_each_batch, for_each_change
from tallyworks.streaming.deliveries import deduplicate_posts

TOPIC_NAME = r"[A-Za-z0-9][A-Za-z0-9._-]*"


class SentimentMessages(StreamJob):
    """Publishes one message of sentence sentiment buckets per delivery of an English post with a tracked keyword.

    If ``brokers`` is set, key and value are written to Kafka at least once; Spark's Kafka connector must be on
    the classpath. Otherwise they are written exactly once to the directory ``topics/<topic>``, with the post ID.
    """

    def __init__(
        self,
        spark: SparkSession,
        destination: str,
        topic: str,
        keywords: WordList,
        scorer: feed.SentenceScorer,
        brokers: str | None = None,
    ):
        if not re.fullmatch(TOPIC_NAME, topic):
            raise ValueError(f"Not a topic name: {topic!r}")
        super().__init__(spark, destination)
        self._topic = topic
        self._keywords = keywords
        self._scorer = scorer
        self._brokers = brokers
        self.folder = AppendLog(
            spark,
            f"{destination}/topics/{topic}",
            "post_id bigint, key string, value string",
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return for_each_batch(
            feed.filter_english_posts(stream).select("post_id", "lang", "text"),
            self._publish,
        )

    def read(self) -> DataFrame:
        return self.folder.read()

    def _publish(self, posts: DataFrame, load_id: LoadId) -> None:
        messages = feed.build_sentiment_messages(
            ensure_min_partitions(posts), self._keywords, self._scorer
        )
        if self._brokers:
            options = {"kafka.bootstrap.servers": self._brokers, "topic": self._topic}
            messages.select("key", "value").write.save(
                format="kafka", mode="append", **options
            )
        else:
            self.folder.append(messages, load_id)


class ModelSentiment(StreamJob):
    """Appends one model prediction for each deduplicated English post.

    ``train_model`` is called only if the destination has no model yet, so a restarted job reuses its model.
    """

    def __init__(
        self,
        spark: SparkSession,
        destination: str,
        train_model: Callable[[], SentimentModel],
    ):
        super().__init__(spark, destination)
        self._train = train_model
        schema = "post_id bigint, prediction string, probability double"
        self.predictions = AppendLog(spark, f"{destination}/predictions", schema)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        model = SentimentModel.load_or_train(
            self.spark, f"{self.destination}/model", self._train
        )
        posts = deduplicate_posts(
            feed.filter_english_posts(stream).select("post_id", "text")
        )
        return for_each_change(
            posts,
            lambda batch_df, load_id: self.predictions.append(
                model.predict(batch_df), load_id
            ),
        )

    def read(self) -> DataFrame:
        return self.predictions.read()
