"""Explain a sentiment regression model using the words with the largest coefficients for each label."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    count,
    desc,
    explode,
    format_string,
    get,
    nvl2,
    posexplode,
    transform,
)

from tallyworks.functions.sentiment import index_to_label
from tallyworks.operators import classifiers
from tallyworks.operators.features import HASH_BUCKETS, term_bucket, with_tokens
from tallyworks.operators.labelled_posts import filter_valid_posts
from tallyworks.operators.ranking import top_k_per_group
from tallyworks.operators.word_lists import Lookup, WordList
from tallyworks.workspace import materialize, create_local_df

TOP_WORDS = 20
MIN_ROWS = 10
SCHEMA = "label string, rank int, word string, weight double, n_rows bigint"


def get_top_weighted_words(
    posts: DataFrame, stop_words: WordList, k: int = TOP_WORDS, min_rows: int = MIN_ROWS
) -> DataFrame:
    """Return the top ``k`` words per label by per-occurrence weight, among words in at least ``min_rows`` posts.

    The regression is trained on all words. The 262,144 most frequent get their own coefficients, and the rest
    share hash buckets to bound the model size. The result is empty if there are fewer than two labels.
    """
    spark = posts.sparkSession
    tokenized = with_tokens(filter_valid_posts(posts), stop_words).select(
        "label", array_remove("tokens", "").alias("words")
    )
    tokenized = materialize(tokenized, "words")
    post_words = tokenized.select(explode(array_distinct("words")).alias("word"))
    doc_freqs = materialize(
        post_words.groupBy("word").agg(count("*").alias("n_rows")), "word-rows"
    )
    labels = [row.label for row in tokenized.select("label").distinct().collect()]
    if len(labels) < 2 or doc_freqs.isEmpty():
        return create_local_df(spark, [], SCHEMA)

    vocabulary = WordList(
        materialize(
            doc_freqs.orderBy(desc("n_rows"), "word").limit(HASH_BUCKETS),
            "common-words",
        )
    )
    examples = materialize(
        _with_features(tokenized, vocabulary, col("words")).drop("words"), "examples"
    )
    vectorizer, regression = classifiers.fit(
        examples, classifiers.DEFAULT_REGRESSION
    ).stages
    coefficients = regression.coefficientMatrix.toArray().T.tolist()
    weights = spark.createDataFrame(
        pa.table({"feature": vectorizer.vocabulary, "weights": coefficients})
    )

    candidates = _with_features(
        doc_freqs.filter(col("n_rows") >= min_rows), vocabulary, array("word")
    )
    word_weights = candidates.withColumn("feature", get("buckets", 0)).join(
        weights, "feature"
    )
    label_weights = word_weights.select(
        "word", posexplode("weights").alias("label", "weight"), "n_rows"
    )
    label_weights = label_weights.withColumn(
        "label", index_to_label(col("label"))
    ).filter(col("label").isin(labels))
    return top_k_per_group(label_weights, ["label"], [desc("weight"), "word"], k)


def _with_features(df: DataFrame, vocabulary: WordList, words: Column) -> DataFrame:
    """Add ``buckets``, keeping vocabulary words and replacing all others with their hash bucket.

    Buckets are prefixed with ``#``, which never occurs in a word, so the two cannot collide.
    """

    def build_features(lookup: Lookup) -> Column:
        return transform(
            words,
            lambda word: nvl2(
                lookup(word), word, format_string("#%d", term_bucket(word))
            ),
        )

    return vocabulary.annotate(df, "buckets", words, build_features)
