"""Exact unigram language model, used as the baseline for the randomised model."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, log10, struct, xxhash64

from tallyworks.llm.arrays import to_list_array, lookup_sorted, segment_sums
from tallyworks.llm.batches import Columns, arrow_struct_column, map_slices
from tallyworks.llm.documents import materialize
from tallyworks.llm.ngrams import Tokens, partial_counts
from tallyworks.operators.skew import salted_join

PSEUDO_COUNT = 0.1
BROADCAST_TOKENS = 1 << 22


@dataclass(frozen=True)
class UnigramBaseline:
    """Training token counts as a ``(token, n)`` table, with the total token count and vocabulary size."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int

    @classmethod
    def fit(cls, docs: DataFrame) -> "UnigramBaseline":
        def count_partition(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            return (
                {"token": tokens, "n": n}
                for tokens, n in partial_counts(slices, max_order=1)
            )

        partial_df = map_slices(
            docs.select("text"), count_partition, "token bigint, n bigint"
        )
        counts = materialize(
            partial_df.groupBy("token").agg(F.sum("n").alias("n")), "token-counts"
        )
        return cls(
            counts, *counts.selectExpr("coalesce(sum(n), 0)", "count(*)").first()
        )

    @property
    def mass(self) -> float:
        """The sum of the smoothed counts, including one extra entry for all out-of-vocabulary tokens."""
        return self.n_tokens + PSEUDO_COUNT * (self.n_distinct + 1)

    def score(self, df: DataFrame) -> DataFrame:
        """Replace ``text`` with ``n_tokens``, ``n_known`` and ``base_score`` (its log10 probability).

        Counts are broadcast for tokens with a relative frequency of at least ``1 / BROADCAST_TOKENS``, which caps
        the broadcast at ``BROADCAST_TOKENS`` entries. The rest are joined; none is a hot key in the training data.
        """
        passthrough_cols = [name for name in df.columns if name != "text"]
        common_counts = (
            self.counts.filter(col("n") >= self.n_tokens / BROADCAST_TOKENS)
            .toArrow()
            .sort_by("token")
        )
        broadcast_counts = df.sparkSession.sparkContext.broadcast(
            (common_counts["token"].to_numpy(), common_counts["n"].to_numpy())
        )

        def score_common(strings: pa.Array) -> Columns:
            common_hashes, counts = broadcast_counts.value
            tokens = Tokens.of(strings)
            unique_hashes, inverse = np.unique(
                tokens.hashes.view(np.int64), return_inverse=True
            )
            found, positions = lookup_sorted(common_hashes, unique_hashes)
            gains = np.zeros(len(unique_hashes))
            gains[found] = np.log10(1 + counts[positions] / PSEUDO_COUNT)
            rare_idx = np.flatnonzero(gains[inverse] == 0)
            return {
                "n_tokens": np.diff(tokens.offsets),
                "gain": segment_sums(gains[inverse], tokens.offsets),
                "rare": to_list_array(
                    unique_hashes[inverse[rare_idx]],
                    np.searchsorted(rare_idx, tokens.offsets),
                ),
            }

        partial_score = arrow_struct_column(
            score_common, "n_tokens bigint, gain double, rare array<bigint>", "text"
        ).alias("partial")
        partial_df = df.select(
            struct(*passthrough_cols).alias("row"),
            xxhash64("text").alias("digest"),
            partial_score,
        )
        partial_df = materialize(
            partial_df.select("row", "digest", "partial.*"), "common-token-scores"
        )
        joined_df = salted_join(
            partial_df, self._score_rare(partial_df), ["digest"], "left"
        ).fillna(0)
        oov_log_prob = float(np.log10(PSEUDO_COUNT / self.mass))
        return joined_df.selectExpr(
            "row.*",
            "n_tokens",
            "n_tokens - size(rare) + n_rare_known AS n_known",
            f"n_tokens * {oov_log_prob!r}D + gain + rare_gain AS base_score",
        )

    def _score_rare(self, partial_df: DataFrame) -> DataFrame:
        """Count known rare tokens and sum their gain per distinct text. Decimals make the sum order-independent."""
        rare_tokens = partial_df.dropDuplicates(["digest"]).select(
            "digest", explode("rare").alias("token")
        )
        gain = log10(1 + col("n") / PSEUDO_COUNT).cast("decimal(14, 12)")
        known_by_digest = rare_tokens.join(self.counts, "token").groupBy("digest")
        return known_by_digest.agg(
            count("*").alias("n_rare_known"),
            F.sum(gain).cast("double").alias("rare_gain"),
        )
