"""Lexicon-based sentiment scoring: each positive word scores +1 and each negative word -1."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    flatten,
    lit,
    size,
    transform,
)

from tallyworks.functions.sentiment import polarity_to_class, polarity_to_label
from tallyworks.functions.text import plain_words, strip_punctuation
from tallyworks.operators.word_lists import (
    MAX_INLINE_WORDS,
    Lookup,
    WordList,
    list_polarity,
)


class Lexicon:
    """Sentiment lexicon built from the ``positive`` and ``negative`` word lists. A word in both counts as positive."""

    def __init__(self, word_lists: DataFrame, max_inline_words: int = MAX_INLINE_WORDS):
        entries = word_lists.select("word", list_polarity().alias("value")).dropna()
        self._polarities = WordList(entries, max_inline_words)

    def count_polar_words(self, df: DataFrame, words: Column) -> DataFrame:
        """Add ``n_words``, ``n_positive``, ``n_negative`` and ``score`` (positive minus negative)."""
        annotated = self._polarities.annotate(
            df, "_signs", words, lambda lookup: transform(words, lookup)
        )
        word_counts = annotated.select(
            *df.columns,
            size("_signs").alias("n_words"),
            size(F.filter("_signs", lambda polarity: polarity > 0)).alias("n_positive"),
            size(F.filter("_signs", lambda polarity: polarity < 0)).alias("n_negative"),
        )
        return word_counts.withColumn("score", col("n_positive") - col("n_negative"))

    def predict(self, posts: DataFrame) -> DataFrame:
        """Add a ``prediction`` label based on the sign of the total polarity of ``text``."""
        words = _tokenize_for_scoring(col("text"))
        return self._polarities.annotate(
            posts,
            "prediction",
            words,
            lambda lookup: polarity_to_label(_sum_polarity(words, lookup)),
        )

    def classify_sentences(self, posts: DataFrame) -> DataFrame:
        """Add a ``classes`` array with a sentiment class (0 to 4) for each element of ``sentences``."""

        def build_classes(lookup: Lookup) -> Column:
            return transform(
                "sentences",
                lambda text: polarity_to_class(
                    _sum_polarity(_tokenize_for_scoring(text), lookup)
                ),
            )

        all_words = flatten(transform("sentences", _tokenize_for_scoring))
        return self._polarities.annotate(posts, "classes", all_words, build_classes)


def _tokenize_for_scoring(text: Column) -> Column:
    return plain_words(strip_punctuation(text))


def _sum_polarity(words: Column, lookup: Lookup) -> Column:
    return aggregate(
        words, lit(0), lambda acc, word: acc + coalesce(lookup(word), lit(0))
    )
