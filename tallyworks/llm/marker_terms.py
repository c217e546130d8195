"""TF-IDF vectors over marker terms: terms strongly associated with one class of labelled examples.

With the full vocabulary, nearest neighbours are dominated by language and topic rather than the few words that make a
document toxic. Feature selection is therefore applied first, as is usual for nearest-neighbour text classifiers.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log

from tallyworks.llm.arrays import (
    combine_hashes,
    lookup_with_prefilter,
    distinct_mask,
    segment_ids,
    hash64,
    segment_sums,
    sum_by_key,
)
from tallyworks.llm.batches import Columns, buffer_slices, map_slices
from tallyworks.llm.block_max import SparseVectors
from tallyworks.llm.tallies import inverse_document_frequencies
from tallyworks.llm.texts import ALPHANUMERIC, LEADING_BYTE_MASKS, Texts

# Word prefixes also count as terms, which acts as a language-independent stemmer.
STEM_BYTES = (4, 5, 6, 7)
MIN_ODDS_RATIO = 8
COUNT_BUFFER_BYTES = 4 << 20


@dataclass(frozen=True)
class MarkerTerms:
    """Term hashes in ascending order, with their inverse document frequencies."""

    hashes: np.ndarray
    idf: np.ndarray

    def vectors(self, strings: pa.Array) -> SparseVectors:
        """Return each text's marker term weights, ``(1 + ln tf) * idf``, divided by the L2 norm of its full vector.

        Every non-marker term contributes a weight of 1 to the norm and matches nothing, so an isolated marker in a
        long text does not make it similar to other texts. A text without markers gets an empty vector.
        """
        (terms, frequencies, offsets), n_terms = _term_frequencies(strings, self.hashes)
        weights = (1 + np.log(frequencies)) * self.idf[terms]
        norms = np.sqrt(
            segment_sums(weights**2, offsets)
            + n_terms
            - segment_sums(frequencies, offsets)
        )
        return SparseVectors(terms, weights / norms[segment_ids(offsets)], offsets)


def compute_term_weights(corpus: DataFrame, vocabulary: DataFrame) -> MarkerTerms:
    """Compute the IDF of each ``term`` over the whole ``corpus``.

    ``vocabulary`` is collected to the driver, so the caller must bound its size.
    """
    hashes = np.sort(
        vocabulary.select("term").toArrow()["term"].to_numpy().view(np.uint64)
    )

    def match_terms(strings: pa.Array) -> np.ndarray:
        return _term_frequencies(strings, hashes)[0].terms

    return MarkerTerms(
        hashes, inverse_document_frequencies(corpus, len(hashes), match_terms)
    )


def _extract_terms(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all lowercased words and their stems, with the index of the text each came from."""
    texts = Texts.of(pc.utf8_lower(strings))
    words = texts.words(ALPHANUMERIC)
    lengths = words.ends - words.starts
    doc_idx = segment_ids(words.offsets)
    prefixes = texts.leading_bytes(words.starts, lengths)
    stemmable = [np.flatnonzero(lengths > size) for size in STEM_BYTES]
    stems = [
        hash64(prefixes[word_idx] & LEADING_BYTE_MASKS[size])
        for word_idx, size in zip(stemmable, STEM_BYTES)
    ]
    return np.concatenate([words.hashes, *stems]), np.concatenate(
        [doc_idx, *(doc_idx[word_idx] for word_idx in stemmable)]
    )


def _term_frequencies(
    strings: pa.Array, vocabulary: np.ndarray
) -> tuple[SparseVectors, np.ndarray]:
    """Return each text's vocabulary term frequencies and its total term count, including out-of-vocabulary terms."""
    hashes, doc_idx = _extract_terms(strings)
    matched, terms = lookup_with_prefilter(vocabulary, hashes)
    doc_term_keys, counts = np.unique(
        doc_idx[matched] << 32 | terms, return_counts=True
    )
    offsets = np.searchsorted(doc_term_keys >> 32, np.arange(len(strings) + 1))
    return SparseVectors(doc_term_keys & 0xFFFFFFFF, counts, offsets), np.bincount(
        doc_idx, minlength=len(strings)
    )


def select_terms(examples: DataFrame, min_llr: float) -> DataFrame:
    """Select each ``term`` that occurs with label 1 far more often than that label's share of the text predicts.

    ``min_llr`` is the minimum log-likelihood ratio against that baseline. Examples flagged as ``reserved`` are
    held out from selection, but still count towards ``n``, the number of examples containing the term.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for buffered in buffer_slices(batches, COUNT_BUFFER_BYTES):
            terms, positive, negative = (
                np.concatenate(column) for column in zip(*map(build_postings, buffered))
            )
            totals = sum_by_key(terms, positive, negative, np.ones(len(terms), bool))
            yield dict(zip(("term", "positive", "negative", "n"), totals))

    def build_postings(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        hashes, doc_idx = _extract_terms(batch["text"])
        is_distinct = distinct_mask(combine_hashes(doc_idx, hashes))
        labels = batch["label"].to_numpy()[doc_idx[is_distinct]]
        return hashes[is_distinct], labels == 1, labels == 0

    masked_examples = examples.selectExpr("text", "if(reserved, -1, label) AS label")
    length_exprs = (
        f"1 + coalesce(sum(octet_length(text)) FILTER (WHERE label = {label}), 0)"
        for label in (1, 0)
    )
    positive_bytes, negative_bytes = masked_examples.selectExpr(*length_exprs).first()
    prior = positive_bytes / (positive_bytes + negative_bytes)

    partial_counts = map_slices(
        masked_examples,
        count_terms,
        "term bigint, positive bigint, negative bigint, n bigint",
    )
    totals = partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("positive", "negative", "n"))
    )
    positive = col("positive")
    negative = col("negative")
    llr = sum(
        observed
        * log(
            greatest(observed, lit(1))
            / (greatest(positive + negative, lit(1)) * expected_rate)
        )
        for observed, expected_rate in ((positive, prior), (negative, 1 - prior))
    )
    markers = totals.filter(
        (positive * (1 - prior) > MIN_ODDS_RATIO * negative * prior) & (llr >= min_llr)
    )
    return markers.select("term", "n")
