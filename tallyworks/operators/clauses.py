"""Build topic model inputs: documents (the comma-separated clauses of posts) and their vocabularies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    count,
    desc,
    explode,
    posexplode,
    size,
)

from tallyworks.functions.columns import evaluate_once
from tallyworks.functions.text import letter_terms, split_clauses
from tallyworks.operators.ranking import SortOrder, with_row_number, top_k_per_group
from tallyworks.operators.skew import HotKeys
from tallyworks.workspace import materialize

# Number of most frequent terms per group to treat as stop words.
N_COMMON_TERMS = 20


def split_into_clauses(posts: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return one row per clause with ``terms``. ``clause_no`` is 0-based and also counts dropped clauses."""
    exploded = posts.select(
        *keep_cols, posexplode(split_clauses(col("text"))).alias("clause_no", "clause")
    )
    clauses = exploded.select(
        *keep_cols,
        "clause_no",
        evaluate_once(letter_terms(col("clause"))).alias("terms")
    )
    return clauses.filter(size("terms") > 0)


def build_vocabulary(clauses: DataFrame, group_col: str) -> DataFrame:
    """Return each group's terms, excluding the most frequent, with their count ``n`` and a 0-based ``term_index``."""
    indexed = with_row_number(
        _count_terms(clauses, group_col),
        _term_frequency_order(),
        "term_index",
        [group_col],
        -N_COMMON_TERMS,
    )
    return indexed.filter(col("term_index") >= 0).select(
        group_col, "term", "term_index", "n"
    )


def build_count_vectors(
    clauses: DataFrame, vocabulary: DataFrame, group_col: str
) -> DataFrame:
    """Build sparse count vectors in long format, with one row per clause and vocabulary term it contains."""
    document_cols = [name for name in clauses.columns if name != "terms"]
    occurrences = clauses.select(*document_cols, explode("terms").alias("term"))
    hot_keys = HotKeys.find(vocabulary, [group_col, "term"], col("n"))
    matched = hot_keys.join(occurrences, vocabulary.drop("n"), [group_col, "term"])
    return matched.groupBy(*document_cols, "term_index", "term").agg(
        count("*").cast("int").alias("n")
    )


def drop_common_terms(clauses: DataFrame, group_col: str) -> DataFrame:
    """Filter ``terms`` to the group's vocabulary and drop clauses that become empty.

    Also adds ``n_vocabulary``, the size of that vocabulary, and ``n_group_terms``, the number
    of term occurrences in the group.
    """
    term_counts = _count_terms(clauses, group_col)
    common_terms = top_k_per_group(
        term_counts, [group_col], _term_frequency_order(), N_COMMON_TERMS
    )
    group_sizes = term_counts.groupBy(group_col).agg(
        (count("*") - N_COMMON_TERMS).alias("n_vocabulary"),
        F.sum("n").alias("n_group_terms"),
    )
    group_stats = group_sizes.join(
        common_terms.groupBy(group_col).agg(collect_list("term").alias("common")),
        group_col,
    )
    group_stats = materialize(group_stats, "vocabulary-facts")
    joined = HotKeys.find(group_stats, [group_col], col("n_group_terms")).join(
        clauses, group_stats, [group_col]
    )
    filtered_terms = evaluate_once(
        F.filter("terms", lambda term: ~array_contains("common", term))
    )
    return (
        joined.withColumn("terms", filtered_terms)
        .filter(size("terms") > 0)
        .drop("common")
    )


def _count_terms(clauses: DataFrame, group_col: str) -> DataFrame:
    occurrences = clauses.select(group_col, explode("terms").alias("term"))
    return occurrences.groupBy(group_col, "term").agg(count("*").alias("n"))


def _term_frequency_order() -> SortOrder:
    return [desc("n"), "term"]
