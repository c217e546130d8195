"""Stop word, keyword and sentiment lists, supplied as ``(list_name, word)`` rows and used without normalization."""

import json
import zlib
from collections.abc import Callable

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    crc32,
    explode,
    from_json,
    get,
    lit,
    lower,
    map_from_entries,
    octet_length,
    sha2,
    struct,
    to_json,
    try_element_at,
    when,
)

from tallyworks.functions.text import is_actual_word
from tallyworks.operators.skew import salted_join
from tallyworks.workspace import create_local_df

Lookup = Callable[[Column], Column]

MAX_INLINE_WORDS = 50_000
MAX_INLINE_BYTES = 4 << 20


class WordList:
    """A lookup table from words to numeric values, for use on array columns.

    A small list is inlined in the query plan as a literal hash table to avoid a shuffle. A list that
    exceeds ``max_inline_words`` or ``MAX_INLINE_BYTES`` stays distributed and is joined to the exploded words.
    """

    def __init__(self, entries: DataFrame, max_inline_words: int = MAX_INLINE_WORDS):
        """Build the lookup from ``word`` and an optional ``value`` column, keeping the maximum value per word."""
        value = col("value") if "value" in entries.columns else lit(1)
        self.entries = (
            entries.dropna(subset="word")
            .groupBy("word")
            .agg(F.max(value).alias("value"))
        )
        self._inline = self._inline_lookup(max_inline_words)

    def annotate(
        self,
        df: DataFrame,
        output_col: str,
        words: Column,
        builder: Callable[[Lookup], Column],
    ) -> DataFrame:
        """Add ``builder(lookup)`` as ``output_col``. ``lookup`` maps each of ``words`` to its value, or null."""
        if self._inline:
            return df.withColumn(output_col, builder(self._inline))
        keyed = df.withColumn("_words", sha2(to_json(words), 256))
        occurrences = keyed.select("_words", explode(words).alias("word")).distinct()
        matches = (
            salted_join(occurrences, self.entries, ["word"])
            .groupBy("_words")
            .agg(
                map_from_entries(collect_list(struct("word", "value"))).alias("_listed")
            )
        )
        annotation = builder(lambda word: try_element_at("_listed", word))
        joined = salted_join(keyed, matches, ["_words"], "left")
        return joined.withColumn(output_col, annotation).drop("_words", "_listed")

    def keep(self, df: DataFrame, output_col: str, words: Column) -> DataFrame:
        """Add ``output_col`` with the ``words`` that are in this list, preserving order and duplicates."""
        return self.annotate(
            df,
            output_col,
            words,
            lambda lookup: F.filter(words, lambda w: lookup(w).isNotNull()),
        )

    def remove(self, df: DataFrame, output_col: str, words: Column) -> DataFrame:
        """Add ``output_col`` with the ``words`` that are not in this list, preserving order and duplicates."""
        return self.annotate(
            df,
            output_col,
            words,
            lambda lookup: F.filter(words, lambda w: lookup(w).isNull()),
        )

    def _inline_lookup(self, max_words: int) -> Lookup | None:
        """Build a lookup backed by a literal hash table, or return None if the list is too large.

        Spark scans map literals linearly, so the words are bucketed into many small maps by CRC32.
        """
        n_words, n_bytes = self.entries.agg(
            count("*"), F.sum(octet_length("word"))
        ).first()
        if n_words > max_words or (n_bytes or 0) > MAX_INLINE_BYTES:
            return None
        entries = self.entries.collect()
        buckets: list[dict[str, int]] = [{} for _ in range(len(entries) + 1)]
        for word, value in entries:
            buckets[zlib.crc32(word.encode()) % len(buckets)][word] = value
        table = from_json(
            lit(json.dumps(buckets, separators=(",", ":"))), "array<map<string,int>>"
        )
        return lambda word: try_element_at(
            get(table, (crc32(word) % len(buckets)).cast("int")), word
        )


def select_list_words(
    word_lists: DataFrame, list_name: str, lowercase: bool = False
) -> DataFrame:
    """Select the ``word`` column of the named list."""
    word = lower("word") if lowercase else col("word")
    return word_lists.filter(col("list_name") == list_name).select(word.alias("word"))


def create_word_list_df(
    spark: SparkSession, list_name: str, words: list[str]
) -> DataFrame:
    """Create a ``(list_name, word)`` DataFrame from a Python list."""
    rows = [{"list_name": list_name, "word": word} for word in words]
    return create_local_df(spark, rows, "list_name string, word string")


def load_english_stop_words(spark: SparkSession) -> DataFrame:
    """Load MLlib's English stop words as the ``stop`` list, the default for jobs without a custom list."""
    return create_word_list_df(
        spark, "stop", StopWordsRemover.loadDefaultStopWords("english")
    )


def list_polarity() -> Column:
    """Return 1 for rows in the positive list, -1 for rows in the negative list and null otherwise."""
    return when(col("list_name") == "positive", 1).when(
        col("list_name") == "negative", -1
    )


def describe_word_lists(word_lists: DataFrame) -> DataFrame:
    """Return one row per list and word with its entry count, its polarity and whether it can match a token."""
    entries = word_lists.groupBy("list_name", "word").agg(count("*").alias("n_lines"))
    polarity = F.max(list_polarity()).over(Window.partitionBy("word"))
    return entries.withColumns(
        {
            "polarity": coalesce(polarity, lit(0)),
            "scorable": is_actual_word(col("word")),
        }
    )
