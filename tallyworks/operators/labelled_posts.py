"""Validate posts with human sentiment labels and split them into training and test sets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, pmod, when, xxhash64

from tallyworks.functions.sentiment import LABELS
from tallyworks.functions.text import is_non_empty
from tallyworks.operators.ranking import with_row_number, top_k

# Seed for the train/test split, fold assignment and model training.
SEED = 104729
N_FOLDS = 3
# One post in this many is held out for testing.
TEST_SPLIT_MODULUS = 5


def has_text() -> Column:
    return is_non_empty(col("text"))


def has_known_label() -> Column:
    return col("airline_sentiment").isNotNull() & col("airline_sentiment").isin(*LABELS)


def filter_valid_posts(posts: DataFrame) -> DataFrame:
    """Keep rows with text and an exact match for a known label, renaming ``airline_sentiment`` to ``label``."""
    return posts.filter(has_text() & has_known_label()).withColumnRenamed(
        "airline_sentiment", "label"
    )


def flag_invalid_posts(posts: DataFrame) -> DataFrame:
    """Add ``problem``, the first failed check that excludes the row from downstream jobs, or null if valid."""
    rejection_reason = (
        when(~has_text(), "no_text")
        .when(~is_non_empty(col("airline")), "no_airline")
        .when(~has_known_label(), "bad_label")
    )
    return posts.withColumn("problem", rejection_reason)


def assign_splits(posts: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``split`` (80% ``train``, 20% ``test``) and, for training rows, a ``fold``.

    Both are derived from a hash of ``post_id``, so multiple annotations of one post cannot leak across the split.
    Assignments are stable under repartitioning, executor loss and the addition of new posts.
    """
    hash_bucket = pmod(
        xxhash64(lit(seed), "post_id"), lit(TEST_SPLIT_MODULUS * N_FOLDS)
    )
    is_training = hash_bucket >= N_FOLDS
    return posts.withColumns(
        {
            "split": when(is_training, "train").otherwise("test"),
            "fold": when(is_training, hash_bucket % N_FOLDS).cast("int"),
        }
    )


def preview_valid_posts(posts: DataFrame, n_rows: int) -> DataFrame:
    """Return a deterministic preview of the valid rows with the smallest ``label_id``, numbered from 1."""
    return top_k(
        filter_valid_posts(posts).select("label_id", "label", "text"),
        ["label_id"],
        n_rows,
        rank="row_no",
    )


def index_labels(posts: DataFrame) -> DataFrame:
    """Index the labels of posts with text from 0 by descending frequency, including unknown labels."""
    labelled = posts.filter(has_text() & is_non_empty(col("airline_sentiment")))
    counts = labelled.groupBy(col("airline_sentiment").alias("label")).agg(
        count("*").alias("n")
    )
    indexed = with_row_number(counts, [desc("n"), "label"], "label_index")
    total = indexed.agg(F.sum("n")).first()[0] or 1
    return indexed.select(
        "label", col("label_index").cast("int"), "n", (col("n") / total).alias("share")
    )
