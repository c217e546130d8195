"""Language model scoring using n-gram counts stored in a log-frequency Bloom filter.

Each order is interpolated with the next lower order. With ``c`` as the filter's counts and ``h`` as the context::

    P(w | h) = (WEIGHT * c(h w) + ((1 - WEIGHT) * c(h) + DOUBT) * P(w | shorter h)) / (c(h) + DOUBT)

This is Jelinek-Mercer smoothing with rare contexts down-weighted. Unigrams use the same smoothing as the baseline.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tallyworks.llm.arrays import distinct, from_binary_array, segment_sums
from tallyworks.llm.batches import (
    BYTES_PER_ROW,
    Columns,
    arrow_struct_column,
    map_cogroups,
    map_groups,
)
from tallyworks.llm.count_filter import (
    LOOKUP_SCHEMA,
    CountFilter,
    group_by_shard,
    read_counts,
)
from tallyworks.llm.documents import document_id, materialize
from tallyworks.llm.ngrams import END_HASH, Tokens
from tallyworks.llm.unigram_baseline import PSEUDO_COUNT, UnigramBaseline
from tallyworks.operators.skew import HotKeys

WEIGHT = 0.3
DOUBT = 2.0
BROADCAST_BYTES = 256 << 20
BLOCK_BYTES = 8 << 20


@dataclass(frozen=True)
class Smoothing:
    order: int
    n_texts: int
    unigram_mass: float

    def log10_probabilities(
        self, strings: pa.Array, lookup_counts: Callable[[np.ndarray], np.ndarray]
    ) -> Columns:
        """Compute the log10 probability of each text.

        Each n-gram count is capped at the counts of its prefix and suffix, which corrects most Bloom filter errors.
        """
        tokens = Tokens.of(strings)
        unique_by_order = (
            np.unique(ngrams, return_inverse=True)
            for ngrams in tokens.ngrams(self.order)
        )
        counts, *higher_order_counts = (
            lookup_counts(unique)[inverse] for unique, inverse in unique_by_order
        )
        probability = (counts + PSEUDO_COUNT) / self.unigram_mass
        for estimated_counts in higher_order_counts:
            context = tokens.preceding(counts, self.n_texts)
            counts = np.minimum(estimated_counts, np.minimum(context, counts))
            probability = (
                WEIGHT * counts + ((1 - WEIGHT) * context + DOUBT) * probability
            ) / (context + DOUBT)
        return {
            "score": segment_sums(np.log10(np.minimum(probability, 1)), tokens.offsets)
        }


@dataclass(frozen=True)
class LanguageModel:
    counts: CountFilter
    smoothing: Smoothing
    baseline: UnigramBaseline

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 2,
        base: float = 2.0,
        bits_per_entry: int = 10,
    ) -> "LanguageModel":
        """Fit the model by counting all n-grams in ``text``, without pruning or deduplicating rows.

        ``base`` is the ratio between count levels. Ten bits per entry give a false positive rate of about 1%.
        """
        baseline = UnigramBaseline.fit(docs)
        n_texts = (
            baseline.counts.filter(col("token") == int(END_HASH))
            .selectExpr("coalesce(sum(n), 0)")
            .first()[0]
        )
        counts = CountFilter.build(docs, order, baseline.n_tokens, base, bits_per_entry)
        return cls(counts, Smoothing(order, n_texts, baseline.mass), baseline)

    def score(
        self, docs: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
    ) -> DataFrame:
        """Return ``(doc_id, score, n_tokens, n_known, base_score)`` for every row.

        Scores are log10 probabilities of the whole text. A null or empty text consists of just the end token.
        A model fitted on an empty corpus has only the unknown token and scores every text as 0. Filters of up to
        ``broadcast_bytes`` are broadcast to the executors. Larger filters stay sharded and are queried per block of
        texts, with identical results. Duplicate rows are scored separately, other columns are ignored, and empty
        input gives empty output.
        """
        texts = docs.select(document_id(), "text")
        can_broadcast = self.counts.n_bytes <= broadcast_bytes
        return self.baseline.score(
            self._score_in_place(texts)
            if can_broadcast
            else self._score_in_blocks(texts)
        )

    def _score_in_place(self, docs: DataFrame) -> DataFrame:
        smoothing = self.smoothing
        scale = self.counts.scale
        filter_bc = docs.sparkSession.sparkContext.broadcast(self.counts.load())

        def score_batch(strings: pa.Array) -> Columns:
            return smoothing.log10_probabilities(
                strings, lambda ngrams: read_counts(filter_bc.value, scale, ngrams)
            )

        return docs.withColumn(
            "score", arrow_struct_column(score_batch, "score double", "text")["score"]
        )

    def _score_in_blocks(self, docs: DataFrame) -> DataFrame:
        """Score blocks of documents against the sharded filter.

        Each block requests its distinct n-grams in ascending order, so responses only need to contain count levels.
        """
        smoothing = self.smoothing
        scale = self.counts.scale
        n_shards = self.counts.n_shards

        def get_distinct_ngrams(block: pa.Table) -> np.ndarray:
            return distinct(
                np.concatenate(
                    Tokens.of(block["text"].combine_chunks()).ngrams(smoothing.order)
                )
            )

        def build_requests(block: pa.Table) -> Columns:
            requests = group_by_shard(n_shards, get_distinct_ngrams(block))
            return {
                "block": pa.repeat(block["block"][0], len(requests["shard"])),
                **requests,
            }

        def score_block(block: pa.Table, responses: pa.Table) -> Columns:
            requested = get_distinct_ngrams(block)
            counts = scale.counts(
                from_binary_array(
                    responses.sort_by("shard")["levels"], scale.level_type
                )
            )
            strings = block["text"].combine_chunks()
            scores = smoothing.log10_probabilities(
                strings, lambda ngrams: counts[np.searchsorted(requested, ngrams)]
            )
            return {"doc_id": block["doc_id"], "text": strings, **scores}

        n_bytes = docs.selectExpr(
            f"coalesce(sum(octet_length(text)), 0) + {BYTES_PER_ROW} * count(*)"
        ).first()[0]
        blocks = _assign_blocks(docs, max(math.ceil(n_bytes / BLOCK_BYTES), 1))
        responses = self.counts.answer(
            map_groups(blocks, ["block"], build_requests, LOOKUP_SCHEMA),
            smoothing.order * n_bytes // 2,
        )
        return map_cogroups(
            blocks,
            responses,
            ["block"],
            score_block,
            "doc_id bigint, text string, score double",
        )


def _assign_blocks(docs: DataFrame, n_blocks: int) -> DataFrame:
    """Assign each row a ``block`` by hash. If hot keys need salting, materialize to keep the assignment stable."""
    hot_keys = HotKeys.probe(docs, ["doc_id"])
    salted = hot_keys.scatter(docs, ["doc_id"])
    assigned = salted.select(
        *docs.columns, pmod(xxhash64(*salted.columns), lit(n_blocks)).alias("block")
    )
    return materialize(assigned, "blocks") if hot_keys else assigned
