"""Sentiment scales and conversions between them."""

from pyspark.sql import Column
from pyspark.sql.functions import array_position, get, greatest, least, lit, signum

# Numeric score for each human-annotated label, used when averaging sentiment.
LABEL_SCORES = {"negative": 1.0, "neutral": 2.5, "positive": 5.0}
LABELS = tuple(LABEL_SCORES)

# Output bucket for each sentence class, indexed from 0 (very negative) to 4 (very positive).
CLASS_BUCKETS = (0, 0, 3, 5, 5)
NEUTRAL_CLASS = 2


def label_score(label: Column) -> Column:
    """Return the score for a label, or null if there is no exact match."""
    return get(lit(list(LABEL_SCORES.values())), label_to_index(label))


def label_to_index(label: Column) -> Column:
    """Return the index of a label in ``LABELS``, or -1 if it is unknown."""
    return (array_position(lit(list(LABELS)), label) - 1).cast("int")


def index_to_label(index: Column) -> Column:
    return get(lit(list(LABELS)), index.cast("int"))


def polarity_to_label(polarity: Column) -> Column:
    """Map the sign of the summed word polarities to a negative, neutral or positive label."""
    return index_to_label(signum(polarity) + 1)


def polarity_to_class(polarity: Column) -> Column:
    """Offset the neutral class by ``polarity`` and clamp the result to the valid class range."""
    return least(
        greatest(polarity + NEUTRAL_CLASS, lit(0)), lit(len(CLASS_BUCKETS) - 1)
    )


def bucket_of_class(sentiment_class: Column) -> Column:
    """Return the bucket for a sentiment class, or null if the class is outside 0 to 4."""
    return get(lit(list(CLASS_BUCKETS)), sentiment_class)
