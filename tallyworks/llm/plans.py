"""Prebuilt pipelines over the ``documents`` and ``labels`` tables in a dataset directory."""

import itertools
import os
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sort_array,
    to_json,
)

from tallyworks.llm.documents import read_documents, read_labels, materialize
from tallyworks.llm.fingerprints import Syncmers
from tallyworks.llm.jaccard_join import similarity_classes
from tallyworks.llm.language_model import LanguageModel
from tallyworks.llm.license_templates import FAMILY_NAMES
from tallyworks.llm.licenses import LicenseIndex
from tallyworks.llm.line_dedup import line_report
from tallyworks.llm.mixing import Mix, Pool
from tallyworks.llm.packing import assemble_sequences, assign_sequences
from tallyworks.llm.quality_classifier import RuleEnsemble, describe_documents
from tallyworks.llm.quality_rules import QualityRules
from tallyworks.llm.tokenizing import tokenize_and_chunk
from tallyworks.llm.toxicity import ToxicityModel
from tallyworks.operators.skew import lookup_join
from tallyworks.workspace import create_local_df

SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 1
SOURCE_WEIGHTS = (1, 2, 3)


def rules_from_labels(docs: DataFrame, data_dir: str) -> QualityRules:
    """Fit quality rules, using the documents in ``docs`` labelled as high quality as the trusted corpus."""
    positive_ids = (
        read_labels(docs.sparkSession, data_dir, "quality")
        .filter("label = 1")
        .select("doc_id")
    )
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    return QualityRules.fit(
        docs, lookup_join(texts, positive_ids, ["doc_id"], "left_semi")
    )


def mix_by_source(docs: DataFrame) -> Mix:
    """Plan a mix the size of ``docs``, weighting the ``source`` values 1, 2, 3, 1, ... in code point order."""
    pool = Pool.measure(docs, array("source"))
    return Mix.plan(
        pool, dict(zip(pool.source_sizes(), itertools.cycle(SOURCE_WEIGHTS)))
    )


def mix_by_source_and_language(docs: DataFrame) -> Mix:
    """Plan a mix the size of ``docs``, splitting half the budget evenly by source and half evenly by language.

    Each document can count towards either of two quotas. Min-cost flow picks one while minimizing repetition.
    """
    dimensions = ("source", "lang")
    pool = Pool.measure(
        docs, array(*(concat_ws("=", lit(dim), dim) for dim in dimensions))
    )
    dimension_by_name = {name: name.partition("=")[0] for name in pool.source_sizes()}
    cardinalities = Counter(dimension_by_name.values())
    return Mix.plan(
        pool, {name: 1 / cardinalities[dim] for name, dim in dimension_by_name.items()}
    )


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into chunks of byte-level BPE ids. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = tokenize_and_chunk(docs, tokenizer_path, SEQUENCE_TOKENS, END_ID)
    return chunks.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base counts, quality filter result and log-likelihood ratio."""
    docs = read_documents(spark, data_dir)
    return rules_from_labels(docs, data_dir).judge(docs)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from each document, and count the removed lines."""
    return line_report(read_documents(spark, data_dir))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the 2048-token sequences and a checksum of its token ids."""
    chunks = token_pieces(read_documents(spark, data_dir), tokenizer_dir)
    return assign_sequences(chunks.drop("ids"), SEQUENCE_TOKENS)


def training_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packed sequences as padded token ids, with chunk lengths for building the attention mask."""
    chunks = token_pieces(read_documents(spark, data_dir), tokenizer_dir)
    return assemble_sequences(
        assign_sequences(chunks, SEQUENCE_TOKENS), SEQUENCE_TOKENS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's size and target, and the words it contributes to the mix."""
    mix = mix_by_source(read_documents(spark, data_dir))
    sources = [
        {
            "pattern": mix.pool.keys[(source,)],
            "source_size": size,
            "target": float(mix.targets[source]),
        }
        for source, size in mix.pool.source_sizes().items()
    ]
    sources = broadcast(
        create_local_df(
            spark, sources, "pattern bigint, source_size bigint, target double"
        )
    )
    allocation = mix.allocation().join(sources, "pattern")
    return allocation.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def balanced_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus towards equal quotas per source and per language, using each document up to three times."""
    docs = read_documents(spark, data_dir)
    return mix_by_source_and_language(docs).apply(docs)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out a third of them from training."""
    features = materialize(
        describe_documents(read_documents(spark, data_dir)), "statistics"
    )
    held_out = _in_fold(n_folds=3, fold=1)
    labels = read_labels(spark, data_dir, "quality").filter(~held_out)
    return _predictions(
        features,
        held_out,
        RuleEnsemble.fit(features.join(labels, "doc_id")).probability(),
    )


def borrowed_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the passages that each document shares with an earlier one, using closed syncmer positions."""
    return Syncmers().borrowed_passages(read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its three nearest examples as JSON, with a 20% holdout."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(n_folds=5, fold=0)
    model = ToxicityModel.fit(
        docs, read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    scored = docs.select("doc_id", model.assess("text").alias("verdict"))
    evidence = to_json(F.slice("verdict.evidence", 1, 3)).alias("evidence")
    return _predictions(scored, held_out, col("verdict.score"), evidence)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the n-gram model and unigram baseline, with a 10% holdout."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(n_folds=10, fold=0)
    model = LanguageModel.fit(docs.filter(~held_out))
    train_tokens = lit(model.baseline.n_tokens).cast("bigint").alias("train_tokens")
    scored = model.score(docs).withColumn("held_out", held_out)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and edge count, using five-word shingles and Jaccard similarity >= 0.8."""
    return similarity_classes(read_documents(spark, data_dir))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document. The ``base`` columns cover name-only matches of four license families."""
    docs = read_documents(spark, data_dir)
    scanned = docs.select(
        "doc_id", LicenseIndex.build(docs).scan("text").alias("scan")
    ).select("doc_id", "scan.*")
    return scanned.withColumn(
        "base", F.filter("matches", lambda match: match.template < len(FAMILY_NAMES))
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        array_join(sort_array(array_distinct("base.label")), ",").alias("base_labels"),
        array_join(sort_array(array_distinct("matches.label")), ",").alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def _in_fold(n_folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _predictions(
    df: DataFrame, held_out: Column, score: Column, *evidence: Column
) -> DataFrame:
    predicted = (score >= 0.5).cast("int").alias("predicted")
    return df.select(
        "doc_id", held_out.alias("held_out"), score.alias("score"), predicted, *evidence
    )
