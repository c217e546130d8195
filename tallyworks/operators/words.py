"""Count and rank long words in books. Input needs a ``line`` column, plus ``file_name`` for per-file statistics."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
)

from tallyworks.functions.columns import rounded_sort_key
from tallyworks.functions.text import tokenize_prose
from tallyworks.operators.ranking import with_row_number, top_k, top_k_per_group
from tallyworks.operators.tf_idf import with_tf_idf

MIN_WORD_LENGTH = 6
# English stop words that are long enough to pass the length filter.
LONG_STOP_WORDS = (
    "across",
    "almost",
    "because",
    "cannot",
    "either",
    "however",
    "likely",
    "neither",
    "rather",
    "should",
)
TOP_WORDS = 20

SKETCH_MERGE_GROUPS = 256
VOCABULARY_SKETCH_LG_K = 14


def extract_long_words(
    lines: DataFrame,
    keep_cols: Sequence[str] = (),
    min_length: int = MIN_WORD_LENGTH,
    stop_words: Sequence[str] = LONG_STOP_WORDS,
) -> DataFrame:
    """Return one row per ``word`` occurrence, excluding stop words and words shorter than ``min_length``."""
    words = lines.select(
        *keep_cols, explode(tokenize_prose(col("line"), min_length)).alias("word")
    )
    return words.filter(~col("word").isin(*stop_words))


def count_words(words: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Count the occurrences of each word as ``n``, with partial aggregation before the shuffle."""
    return words.groupBy(*groups, "word").agg(count("*").alias("n"))


def get_most_frequent(
    counts: DataFrame, groups: Sequence[str] = (), k: int = TOP_WORDS
) -> DataFrame:
    """Return the ``k`` most frequent words, overall or per group, breaking ties by word in ascending order."""
    order = [desc("n"), "word"]
    return (
        top_k_per_group(counts, groups, order, k) if groups else top_k(counts, order, k)
    )


def rank_by_frequency(counts: DataFrame) -> DataFrame:
    """Add a 1-based ``rank`` by descending word frequency."""
    return with_row_number(counts, [desc("n"), "word"], "rank", start=1)


def aggregate_word_totals(lines: DataFrame) -> DataFrame:
    """Compute each word's total count (``n``) and the number of files containing it (``n_files``)."""
    per_file = count_words(extract_long_words(lines, ["file_name"]), ["file_name"])
    return add_word_totals(per_file.withColumn("n_files", lit(1)))


def add_word_totals(totals: DataFrame) -> DataFrame:
    """Sum :func:`aggregate_word_totals` results from disjoint sets of files."""
    return totals.groupBy("word").agg(
        F.sum("n").alias("n"), F.sum("n_files").alias("n_files")
    )


def get_top_tf_idf_words(lines: DataFrame, k: int = TOP_WORDS) -> DataFrame:
    """Return the top ``k`` words per file by TF-IDF. Files without words still count as documents."""
    n_files = lines.select("file_name").distinct().count()
    frequencies = count_words(
        extract_long_words(lines, ["file_name"]), ["file_name"]
    ).withColumnRenamed("n", "tf")
    order = [rounded_sort_key(col("tf_idf")).desc(), "word"]
    return top_k_per_group(
        with_tf_idf(frequencies, "word", n_files), ["file_name"], order, k
    )


def find_heavy_hitters(words: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find words that make up at least ``min_share`` of all occurrences, without shuffling the vocabulary.

    Each task builds a fixed-size frequent-items sketch, and the sketches are merged in two stages. With ``m``
    counters, the error is at most ``3.5 / m`` of ``total``, which here is under a quarter of ``min_share``.
    A threshold of ``0.75 * min_share`` therefore gives no false negatives and excludes words below ``min_share / 2``.
    """
    n_counters = math.ceil(16 / min_share)
    n_candidates = math.ceil(2 / min_share)
    sketches = (
        words.withColumn("group", spark_partition_id() % SKETCH_MERGE_GROUPS)
        .groupBy("group")
        .agg(
            expr(f"approx_top_k_accumulate(word, {n_counters})").alias("sketch"),
            count("*").alias("n"),
        )
    )
    # Group by a constant so that empty input produces no rows: Spark cannot combine zero sketches.
    merged = sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {n_counters})").alias("sketch"),
        F.sum("n").alias("total"),
    )
    estimates = merged.select(
        inline(expr(f"approx_top_k_estimate(sketch, {n_candidates})")), "total"
    )
    return estimates.toDF("word", "n_estimate", "total").filter(
        expr(f"n_estimate >= {0.75 * min_share} * total")
    )


def estimate_vocabulary_sizes(lines: DataFrame) -> DataFrame:
    """Compute exact word counts and HyperLogLog estimates of distinct words, per file and overall.

    The overall row is merged from the per-file sketches, so the text is read only once.
    """
    per_file = (
        extract_long_words(lines, ["file_name"])
        .groupBy("file_name")
        .agg(
            count("*").alias("n"),
            hll_sketch_agg("word", VOCABULARY_SKETCH_LG_K).alias("sketch"),
        )
    )
    agg_exprs = [
        coalesce(F.sum("n"), lit(0)).alias("n_words"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("n_distinct"),
    ]
    file_stats = (
        per_file.groupBy("file_name")
        .agg(*agg_exprs)
        .select(lit("file").alias("scope"), "*")
    )
    overall_stats = per_file.agg(*agg_exprs).select(
        lit("all").alias("scope"), lit("").alias("file_name"), "*"
    )
    return file_stats.unionByName(overall_stats)
