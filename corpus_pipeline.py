"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns, including any extra ones. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallyworks.llm.documents import read_documents, materialize
from tallyworks.llm.jaccard_join import drop_near_duplicates
from tallyworks.llm.line_dedup import dedup_lines
from tallyworks.llm.packing import assign_sequences
from tallyworks.llm.plans import (
    SEQUENCE_TOKENS,
    mix_by_source,
    rules_from_labels,
    token_pieces,
)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Documents marked as good in ``labels`` form the trusted reference set.
    """
    return rules_from_labels(docs, sf_dir).keep(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence.

    Documents that lose all their words are dropped. Rows with null text are kept.
    """
    return dedup_lines(docs, drop_emptied=True).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each cluster of exact and near duplicates.

    Texts without words never match other documents and are kept. Rows with the same ID and text are deduplicated.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target share of words, emitting each row zero to three times.

    Null is treated as a separate source.
    """
    return mix_by_source(docs).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk, with its token ``ids`` and sequence position. Duplicate rows are packed separately."""
    return assign_sequences(token_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
