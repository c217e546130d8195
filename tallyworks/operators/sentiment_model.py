"""A trained classifier bundled with its text preprocessing, so it can be saved and applied to new posts."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    get,
    monotonically_increasing_id,
    posexplode,
    rint,
    sha2,
    sort_array,
    struct,
    to_json,
)

from tallyworks.functions.sentiment import LABELS, NEUTRAL_CLASS
from tallyworks.operators import classifiers
from tallyworks.operators.features import with_hash_buckets
from tallyworks.operators.labelled_posts import filter_valid_posts
from tallyworks.operators.skew import salted_join
from tallyworks.operators.word_lists import WordList
from tallyworks.sources.filesystem import FileSystem
from tallyworks.workspace import materialize


@dataclass(frozen=True)
class SentimentModel:
    """A fitted pipeline and the stop words that it was trained with."""

    pipeline: PipelineModel
    stop_words: WordList

    @classmethod
    def train(
        cls,
        posts: DataFrame,
        stop_words: WordList,
        config: classifiers.ModelConfig = classifiers.DEFAULT_REGRESSION,
    ) -> "SentimentModel":
        """Train a model with the given config on all valid labelled posts."""
        examples = materialize(
            with_hash_buckets(
                filter_valid_posts(posts).select("label", "text"), stop_words
            ),
            "examples",
        )
        return cls(classifiers.fit(examples, config), stop_words)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SentimentModel":
        return cls(
            PipelineModel.load(f"{path}/pipeline"),
            WordList(spark.read.parquet(f"{path}/stop_words")),
        )

    @classmethod
    def load_or_train(
        cls, spark: SparkSession, path: str, train: Callable[[], "SentimentModel"]
    ) -> "SentimentModel":
        """Load the model at ``path``, training and saving it first if it does not exist."""
        if not FileSystem(spark, path).exists(path):
            train().save(path)
        return cls.load(spark, path)

    def save(self, path: str) -> None:
        """Write the model to a staging directory, then publish it as the new directory ``path`` once complete."""
        staging_path = f"{path}.{uuid.uuid4().hex}.draft"
        self.pipeline.save(f"{staging_path}/pipeline")
        self.stop_words.entries.write.parquet(f"{staging_path}/stop_words")
        FileSystem(self.stop_words.entries.sparkSession, path).publish(
            staging_path, path
        )

    def predict(self, posts: DataFrame) -> DataFrame:
        """Replace ``text`` with the output columns of :func:`tallyworks.operators.classifiers.predict`."""
        return classifiers.predict(
            self.pipeline, with_hash_buckets(posts, self.stop_words)
        )

    def classify_sentences(self, posts: DataFrame) -> DataFrame:
        """Add ``classes`` for the ``sentences`` array, as a drop-in replacement for the word-list scorer.

        The margin P(positive) - P(negative), from -1 to 1, is mapped to classes 0 to 4.
        Identical texts are scored once. Each row gets a unique ID so that salting spreads duplicates of a hot text.
        """
        key_columns = {
            "_text": sha2(to_json("sentences"), 256),
            "_delivery": monotonically_increasing_id(),
        }
        keyed_posts = materialize(posts.withColumns(key_columns), "sentences")
        sentences = keyed_posts.select(
            "_text", posexplode("sentences").alias("place", "text")
        ).distinct()
        probabilities = {
            label: get("probabilities", index) for index, label in enumerate(LABELS)
        }
        margin = probabilities["positive"] - probabilities["negative"]
        sentence_class = struct(
            "place", rint(NEUTRAL_CLASS * (1 + margin)).cast("int").alias("class")
        )
        classes = (
            self.predict(sentences)
            .groupBy("_text")
            .agg(
                sort_array(collect_list(sentence_class))
                .getField("class")
                .alias("classes")
            )
        )
        joined = salted_join(keyed_posts, classes, ["_text"], "left")
        return joined.select(
            *posts.columns, coalesce("classes", array()).alias("classes")
        )
