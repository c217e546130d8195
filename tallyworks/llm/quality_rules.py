"""Quality rules that filter documents by how closely they resemble trusted text relative to the raw corpus.

Both corpora are modelled as multinomials over hashed unigrams and bigrams, as in Xie et al., "Data Selection for
Language Models via Importance Resampling" (2023). A document's score is its log-likelihood ratio per n-gram, which
is compared with a fixed threshold. Only bucket counts are shuffled.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallyworks.llm.arrays import segment_sums
from tallyworks.llm.batches import Columns, arrow_struct_column
from tallyworks.llm.documents import document_id
from tallyworks.llm.tallies import count_occurrences
from tallyworks.llm.text_statistics import text_statistics
from tallyworks.llm.texts import Texts, byte_classes

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# Minimum weight of the raw distribution when smoothing the trusted one. Caps the penalty from any single n-gram.
MIN_RAW_WEIGHT = 0.02
# Punctuation runs are separate tokens and case is preserved, since both help distinguish junk from prose.
TOKEN_BYTE_CLASSES = byte_classes(rb"[0-9A-Za-z\x80-\xFF]", rb"[^\x20\x09-\x0D]")


@dataclass(frozen=True)
class QualityRules:
    """Quality filter holding ``ln(p_trusted / p_raw)`` per bucket and the minimum mean log ratio needed to pass."""

    log_ratios: np.ndarray
    threshold: float

    @classmethod
    def fit(
        cls,
        raw: DataFrame,
        trusted: DataFrame,
        bucket_bits: int = 14,
        threshold: float = -0.3,
    ) -> "QualityRules":
        """Estimate log ratios from the n-gram counts of both ``text`` columns. Duplicate rows count each time.

        The trusted distribution is smoothed towards the raw one, more strongly when trusted text is scarce.
        With no trusted text, all log ratios are 0 and only the base rules reject documents.
        """
        raw_counts, trusted_counts = (
            _bucket_counts(docs, bucket_bits) for docs in (raw, trusted)
        )
        n_buckets = len(raw_counts)
        n_trusted = trusted_counts.sum()
        raw_probs = (raw_counts + 1) / (raw_counts.sum() + n_buckets)
        raw_weight = max(MIN_RAW_WEIGHT, n_buckets / (n_buckets + n_trusted))
        trusted_probs = (1 - raw_weight) * trusted_counts / max(
            n_trusted, 1
        ) + raw_weight * raw_probs
        return cls(np.log(trusted_probs / raw_probs), threshold)

    def log_ratio(self, text: Column | str) -> Column:
        """Return the mean log-likelihood ratio of a text's n-grams, or 0 if it has none."""
        log_ratios = self.log_ratios
        bucket_bits = len(log_ratios).bit_length() - 1

        def score_batch(strings: pa.Array) -> Columns:
            unigrams, bigrams, offsets = _hash_ngram_buckets(strings, bucket_bits)
            total = segment_sums(log_ratios[unigrams] + log_ratios[bigrams], offsets)
            return {"log_ratio": total / np.maximum(2 * np.diff(offsets), 1)}

        return arrow_struct_column(score_batch, "log_ratio double", text)["log_ratio"]

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the base counts, ``base_failed``, ``kept`` and ``log_ratio`` for each row of ``docs``.

        The base rules reject texts with fewer than ten words (including null or empty texts) or with more than 20%
        of their words in repeated windows. The score threshold is inclusive, and texts are never truncated.
        Duplicate rows are preserved, other columns are ignored, and empty input produces empty output.
        """
        counts = text_statistics("text").alias("counts")
        log_ratio = self.log_ratio("text").alias("log_ratio")
        return docs.select(document_id(), counts, log_ratio).select(
            "doc_id",
            "counts.*",
            _fails_base_rules(col("counts")).alias("base_failed"),
            self._keeps(col("counts"), col("log_ratio")).alias("kept"),
            "log_ratio",
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter to the rows that :meth:`judge` marks as ``kept``. Preserves all columns and does not shuffle."""
        return docs.filter(self._keeps(text_statistics("text"), self.log_ratio("text")))

    def _keeps(self, counts: Column, log_ratio: Column) -> Column:
        return ~_fails_base_rules(counts) & (log_ratio >= self.threshold)


def _fails_base_rules(counts: Column) -> Column:
    n_words = counts["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def _hash_ngram_buckets(
    strings: pa.Array, bucket_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash buckets of each token and of the bigram starting at it, plus the per-text offsets."""
    tokens = Texts.of(strings).words(TOKEN_BYTE_CLASSES)
    bigrams, _ = tokens.windows(2)
    shift = 64 - bucket_bits
    return (
        (tokens.hashes >> shift).view(np.int64),
        (bigrams >> shift).view(np.int64),
        tokens.offsets,
    )


def _bucket_counts(docs: DataFrame, bucket_bits: int) -> np.ndarray:
    return count_occurrences(
        docs,
        1 << bucket_bits,
        lambda strings: np.concatenate(_hash_ngram_buckets(strings, bucket_bits)[:2]),
    )
