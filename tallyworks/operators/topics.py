"""Latent Dirichlet allocation (LDA) with one model per group, all fitted in the same Spark jobs.

MLlib fits one model per call and needs the whole vocabulary on one machine. Here the model is a table,
so neither the number of groups nor the vocabulary size is limited. Training uses expectation-maximization
for the MAP estimate (Asuncion et al., "On Smoothing and Inference for Topic Models", 2009):

1. Documents are hash-partitioned into blocks of bounded size, so larger groups have more blocks.
2. Each block is joined to the counts of only the terms it contains and computes its expected counts.
3. The expected counts are summed per term, with map-side partial aggregation, to produce the next model.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    col,
    desc,
    exp,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    rint,
    row_number,
    try_divide,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyworks.operators.clauses import drop_common_terms
from tallyworks.operators.python_rows import register_module_by_value
from tallyworks.operators.ranking import top_k_per_group
from tallyworks.operators.skew import HotKeys
from tallyworks.operators.topic_blocks import (
    ALL_TERMS,
    PACKED_SCHEMA,
    TERM_PRIOR,
    DocumentBlock,
    pack_documents,
    get_topic_columns,
)
from tallyworks.parallelism import get_shuffle_partitions
from tallyworks.workspace import materialize

N_TOPICS = 3
ITERATIONS = 10
ITERATIONS_PER_CHECKPOINT = 10
TERMS_PER_TOPIC = 10
SEED = 104729
# Larger blocks shuffle fewer duplicate terms, so block size grows once there are enough to saturate the cluster.
MIN_BLOCK_TERMS = 100_000
MAX_BLOCK_TERMS = 1_000_000
TOPIC_COUNTS = (2, 3, 5, 8, 12)
HOLDOUT_MODULUS = 5
DOCUMENT_KEY_COLUMNS = ("label_id", "clause_no")
DOCUMENT_KEY_SCHEMA = "label_id bigint, clause_no int"


@dataclass(frozen=True)
class Corpus:
    """The non-empty documents of every group, stored as one packed row per block, and the terms of each block."""

    blocks: DataFrame
    group: str
    block_terms: DataFrame
    common_terms: HotKeys

    @classmethod
    def of(
        cls, clauses: DataFrame, group_col: str, held_out: Column | None = None
    ) -> "Corpus":
        """Build a corpus from ``clauses``, which must have ``group_col``, ``DOCUMENT_KEY_COLUMNS`` and ``terms``.

        Documents matching ``held_out`` are excluded from training.
        """
        n_small, n_large = (
            ceil(col("n_group_terms") / size)
            for size in (MIN_BLOCK_TERMS, MAX_BLOCK_TERMS)
        )
        n_blocks = greatest(
            n_large, least(n_small, lit(get_shuffle_partitions(clauses.sparkSession)))
        )
        documents = drop_common_terms(clauses, group_col).select(
            pmod(xxhash64(*DOCUMENT_KEY_COLUMNS), n_blocks).alias("block"),
            group_col,
            *DOCUMENT_KEY_COLUMNS,
            (lit(False) if held_out is None else held_out).alias("held_out"),
            "terms",
            "n_vocabulary",
        )
        keys = ["block", group_col]
        schema = _build_keyed_schema(
            documents,
            keys,
            f"label_id array<bigint>, clause_no array<int>, {PACKED_SCHEMA}",
        )
        blocks = documents.groupBy(*keys).applyInArrow(
            lambda key, table: _build_keyed_table(
                keys, key, pack_documents(table, DOCUMENT_KEY_COLUMNS)
            ),
            schema,
        )
        blocks = materialize(blocks, "corpus")
        block_terms = blocks.select(*keys, explode("terms").alias("term"))
        common_terms = HotKeys.probe(block_terms, [group_col, "term"])
        block_terms = materialize(
            common_terms.scatter(block_terms, [group_col, "term"]), "block-terms"
        )
        return cls(blocks, group_col, block_terms, common_terms)

    def per_block(
        self,
        func: Callable[..., dict],
        schema: str,
        counts: DataFrame | None = None,
        with_documents: bool = False,
    ) -> DataFrame:
        """Apply ``func(packed[, block_term_counts])`` to each block and prepend the block's key columns."""
        keys = ["block", self.group]
        output_schema = _build_keyed_schema(self.blocks, keys, schema)
        blocks = (
            self.blocks if with_documents else self.blocks.drop(*DOCUMENT_KEY_COLUMNS)
        ).groupBy(*keys)
        if counts is None:
            return blocks.applyInArrow(
                lambda key, left: _build_keyed_table(keys, key, func(left)),
                output_schema,
            )
        block_counts = self.common_terms.join_scattered(
            self.block_terms, counts, [self.group, "term"]
        )
        cogrouped = blocks.cogroup(
            block_counts.select(*keys, *counts.drop(self.group).columns).groupBy(*keys)
        )
        return cogrouped.applyInArrow(
            lambda key, left, right: _build_keyed_table(keys, key, func(left, right)),
            output_schema,
        )


@dataclass(frozen=True)
class TopicModels:
    """The topic models of all groups, stored as topic-term counts with one row per group and term."""

    corpus: Corpus
    counts: DataFrame
    n_topics: int

    @classmethod
    def fit(
        cls,
        corpus: Corpus,
        n_topics: int = N_TOPICS,
        iterations: int = ITERATIONS,
        seed: int = SEED,
    ) -> "TopicModels":
        """Fit one model per group of the corpus."""
        return cls.fit_sizes(corpus, [n_topics], iterations, seed)[0]

    @classmethod
    def fit_sizes(
        cls,
        corpus: Corpus,
        sizes: Sequence[int],
        iterations: int = ITERATIONS,
        seed: int = SEED,
    ) -> list["TopicModels"]:
        """Fit models for each number of topics in ``sizes``, sharing the same passes over the corpus."""
        columns = [name for size in sizes for name in get_topic_columns(size)]
        schema = ", ".join(["term string", *(f"{name} double" for name in columns)])

        def sum_counts(partial_counts: DataFrame) -> DataFrame:
            return partial_counts.groupBy(corpus.group, "term").agg(
                *(F.sum(name).alias(name) for name in columns)
            )

        def initialize_counts(packed: pa.Table) -> dict:
            return reduce(
                or_, (DocumentBlock(packed, size).random_counts(seed) for size in sizes)
            )

        def compute_expected_counts(packed: pa.Table, counts: pa.Table) -> dict:
            return reduce(
                or_,
                (DocumentBlock(packed, size).expected_counts(counts) for size in sizes),
            )

        counts = sum_counts(corpus.per_block(initialize_counts, schema))
        for iteration in range(1, iterations + 1):
            counts = sum_counts(
                corpus.per_block(compute_expected_counts, schema, counts)
            )
            if iteration == iterations or iteration % ITERATIONS_PER_CHECKPOINT == 0:
                counts = materialize(counts, "topic-counts")
        return [
            cls(
                corpus,
                counts.select(corpus.group, "term", *get_topic_columns(size)),
                size,
            )
            for size in sizes
        ]

    def top_terms(self, n_terms: int = TERMS_PER_TOPIC) -> DataFrame:
        """Return each topic's top terms and their probabilities as ``(group, topic, rank, term, weight)``."""
        group_col = self.corpus.group
        columns = get_topic_columns(self.n_topics)
        smoothed = posexplode(
            array(*(col(name) + TERM_PRIOR for name in columns))
        ).alias("topic", "count")
        term_counts = self.counts.filter(col("term") != ALL_TERMS).select(
            group_col, "term", smoothed
        )
        # Round so that floating-point summation order cannot break ties between terms.
        term_counts = term_counts.withColumn("count", rint(col("count") * 1e6))
        totals = term_counts.groupBy(group_col, "topic").agg(
            F.sum("count").alias("total")
        )
        ranked_terms = top_k_per_group(
            term_counts, [group_col, "topic"], [desc("count"), "term"], n_terms
        )
        weight = col("count") / col("total")
        return ranked_terms.join(totals, [group_col, "topic"]).select(
            group_col, "topic", "rank", "term", weight.alias("weight")
        )

    def mixtures(self) -> DataFrame:
        """Return each document's ``n_terms``, topic distribution (``mixture``) and dominant ``topic``."""
        n_topics = self.n_topics

        def infer_mixtures(packed: pa.Table, counts: pa.Table) -> dict:
            block = DocumentBlock(packed, n_topics)
            proportions = block.mixtures(counts).T
            return {
                **{name: packed[name][0].values for name in DOCUMENT_KEY_COLUMNS},
                "n_terms": block.lengths,
                "mixture": pa.ListArray.from_arrays(
                    range(0, proportions.size + 1, n_topics), proportions.ravel()
                ),
                "topic": proportions.argmax(axis=1).astype("int32"),
            }

        schema = f"{DOCUMENT_KEY_SCHEMA}, n_terms int, mixture array<double>, topic int"
        return self.corpus.per_block(
            infer_mixtures, schema, self.counts, with_documents=True
        ).drop("block")

    def perplexity(self) -> DataFrame:
        """Return each group's perplexity on the masked tokens of held-out documents, or null if there are none."""
        n_topics = self.n_topics

        def score_block(packed: pa.Table, counts: pa.Table) -> dict:
            log_likelihood, n_terms = DocumentBlock(packed, n_topics).held_out_fit(
                counts
            )
            return {"log_likelihood": [log_likelihood], "n_terms": [n_terms]}

        block_scores = self.corpus.per_block(
            score_block, "log_likelihood double, n_terms bigint", self.counts
        )
        return block_scores.groupBy(self.corpus.group).agg(
            lit(n_topics).alias("n_topics"),
            F.sum("n_terms").alias("n_held_out_terms"),
            exp(-try_divide(F.sum("log_likelihood"), F.sum("n_terms"))).alias(
                "perplexity"
            ),
        )


def compare_topic_counts(
    clauses: DataFrame, group_col: str, sizes: Sequence[int] = TOPIC_COUNTS
) -> DataFrame:
    """Fit each number of topics on 80% of the posts and flag each group's lowest held-out perplexity as ``chosen``.

    The split is by ``post_id``, so whole posts are held out. Ties go to the model with the fewest topics.
    """
    held_out = pmod(xxhash64(lit(SEED), "post_id"), lit(HOLDOUT_MODULUS)) == 0
    scores = [
        models.perplexity()
        for models in TopicModels.fit_sizes(
            Corpus.of(clauses, group_col, held_out), sizes
        )
    ]
    rank_window = Window.partitionBy(group_col).orderBy(
        asc_nulls_last("perplexity"), "n_topics"
    )
    return reduce(DataFrame.union, scores).withColumn(
        "chosen", row_number().over(rank_window) == 1
    )


def _build_keyed_schema(df: DataFrame, keys: Sequence[str], schema: str) -> StructType:
    return StructType([*(df.schema[key] for key in keys), *StructType.fromDDL(schema)])


def _build_keyed_table(
    names: Sequence[str], key: Sequence[pa.Scalar], columns: dict
) -> pa.Table:
    n_rows = len(next(iter(columns.values())))
    return pa.table(
        {
            **{name: pa.repeat(value, n_rows) for name, value in zip(names, key)},
            **columns,
        }
    )


register_module_by_value(__name__)
