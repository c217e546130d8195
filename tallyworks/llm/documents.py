"""Helpers for reading corpus tables, building document keys, and materializing intermediate results."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tallyworks.parallelism import ensure_min_partitions
from tallyworks.session import apply_missing_settings
from tallyworks.sources.dataset import table_path
from tallyworks.workspace import new_scratch_path, write_table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# For tables of hashes, where Parquet would build a dictionary per column only to fall back to plain encoding.
NO_DICTIONARY_ENCODING = {"parquet.enable.dictionary": "false"}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(
        spark.read.schema(DOCUMENT_SCHEMA).parquet(table_path(data_dir, "documents"))
    )


def read_labels(spark: SparkSession, data_dir: str, label_column: str) -> DataFrame:
    """Return ``(doc_id, label)`` for documents whose ``label_column``, such as ``quality``, is 0 or 1."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return labels.filter(col(label_column).isin(0, 1)).select(
        document_id(), col(label_column).cast("int").alias("label")
    )


def document_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def document_key(*extra_columns: Column) -> Column:
    """Build the ``doc`` key, a struct of the ID and a content hash, for joining results back to documents.

    Unlike ``doc_id`` alone, this join key is null-safe and distinguishes different texts that share an ID.
    """
    return struct(
        document_id(), xxhash64("text", *extra_columns).alias("digest")
    ).alias("doc")


def wrap_in_struct(docs: DataFrame, *columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct and select ``columns`` alongside it, avoiding name collisions."""
    return docs.select(struct("*").alias("row"), *columns)


def bounded_sample(df: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Return a hash-based sample of at most ``max_rows`` distinct rows.

    Rows are prefiltered by a hash threshold. With only a limit, every partition would send ``max_rows`` to one task.
    """
    sample_key = shiftrightunsigned(xxhash64(lit(seed), *df.columns), 11) / 2**53
    n_distinct = df.agg(approx_count_distinct(sample_key)).first()[0]
    return (
        df.filter(sample_key * n_distinct < 2 * max_rows + 100)
        .distinct()
        .orderBy(sample_key)
        .limit(max_rows)
    )


def materialize(
    df: DataFrame, purpose: str, settings: Mapping[str, str] | None = None
) -> DataFrame:
    """Materialize ``df`` as a scratch table in shared storage, so that it survives executor loss."""
    return materialize_at(df, new_scratch_path(df.sparkSession, purpose), settings)


def materialize_at(
    df: DataFrame, path: str, settings: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``df`` to a new table and have Spark clean up its shuffle files without waiting for garbage collection."""
    spark = df.sparkSession
    applied_settings = apply_missing_settings(
        spark, {**SHUFFLE_CLEANUP_SETTINGS, **(settings or {})}
    )
    try:
        return write_table(df, path)
    finally:
        for key in applied_settings:
            spark.conf.unset(key)
