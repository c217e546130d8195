"""NumPy kernels that :mod:`tallyworks.operators.topics` applies to each block of documents.

Matrices have one row per topic. A counts table has a ``term`` column and one column per topic.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tallyworks.operators.python_rows import register_module_by_value

# Pseudo-counts of the Dirichlet priors. A clause has only a few terms, so the conventional 50 / n_topics
# would dominate the observed counts and make all topics alike.
TERM_PRIOR = 0.1
TOPIC_PRIOR = 1.0
MIXTURE_STEPS = 4
# Sentinel term for the totals row of a counts table. Real terms are never empty.
ALL_TERMS = ""
PACKED_SCHEMA = (
    "held_out array<boolean>, lengths array<int>, occurrences array<int>, terms array<string>, "
    "n_vocabulary bigint"
)


def get_topic_columns(n_topics: int) -> list[str]:
    return [f"topic_{topic}_of_{n_topics}" for topic in range(n_topics)]


def pack_documents(
    documents: pa.Table, key_columns: Sequence[str]
) -> dict[str, pa.Array]:
    """Pack a block's documents into a single row of flat arrays, with terms dictionary-encoded per block."""
    documents = documents.sort_by([(name, "ascending") for name in key_columns])
    term_lists = documents["terms"].combine_chunks()
    encoded = term_lists.flatten().dictionary_encode()
    arrays = {
        **{
            name: documents[name].combine_chunks()
            for name in (*key_columns, "held_out")
        },
        "lengths": term_lists.value_lengths(),
        "occurrences": encoded.indices,
        "terms": pa.concat_arrays(
            [encoded.dictionary, pa.array([ALL_TERMS], encoded.dictionary.type)]
        ),
    }
    packed = {
        name: pa.ListArray.from_arrays([0, len(array)], array)
        for name, array in arrays.items()
    }
    return {**packed, "n_vocabulary": documents["n_vocabulary"].slice(0, 1)}


class DocumentBlock:
    """The tokens (term occurrences) in a row produced by :func:`pack_documents`."""

    def __init__(self, packed: pa.Table, n_topics: int):
        self.columns = get_topic_columns(n_topics)
        self.n_vocabulary = packed["n_vocabulary"][0].as_py()
        self.terms = packed["terms"][0].values
        self.lengths = packed["lengths"][0].values.to_numpy()
        self.n_documents = len(self.lengths)
        self.term = packed["occurrences"][0].values.to_numpy().astype(np.intp)
        self.document = np.repeat(np.arange(self.n_documents), self.lengths)
        self.is_training = ~packed["held_out"][0].values.to_numpy(zero_copy_only=False)[
            self.document
        ]

    def random_counts(self, seed: int) -> dict[str, pa.Array | np.ndarray]:
        """Return initial counts from pseudo-random topic weights that depend only on the term string and seed."""
        term_strings = self.terms.to_numpy(zero_copy_only=False)
        hash_keys = (
            f"{(seed + topic) % 10**16:016d}" for topic in range(len(self.columns))
        )
        hashes = np.stack(
            [
                pd.util.hash_array(term_strings, hash_key=key, categorize=False)
                for key in hash_keys
            ]
        )
        weights = -np.log((hashes + 0.5) / 2.0**64)
        return self._counts(
            (weights / weights.sum(axis=0)).take(self.term, axis=1) * self.is_training
        )

    def expected_counts(self, counts: pa.Table) -> dict[str, pa.Array | np.ndarray]:
        """Compute this block's expected topic-term counts from the global model counts (E-step)."""
        _, responsibilities = self._explain(self._likelihoods(counts), self.is_training)
        return self._counts(responsibilities)

    def mixtures(self, counts: pa.Table) -> np.ndarray:
        """Return the topic distribution of each document."""
        return self._explain(self._likelihoods(counts), np.ones_like(self.is_training))[
            0
        ]

    def held_out_fit(self, counts: pa.Table) -> tuple[float, int]:
        """Score every second token of each held-out document given the rest; return log likelihood and token count."""
        likelihoods = self._likelihoods(counts)
        position = np.arange(len(self.document)) - np.searchsorted(
            self.document, self.document
        )
        is_masked = ~self.is_training & (position % 2 == 1)
        mixtures, _ = self._explain(likelihoods, ~is_masked)
        probabilities = (likelihoods * mixtures.take(self.document, axis=1)).sum(axis=0)
        return float(np.log(probabilities[is_masked]).sum()), int(is_masked.sum())

    def _likelihoods(self, counts: pa.Table) -> np.ndarray:
        """Return P(term | topic) for each token and topic."""
        aligned_counts = counts.take(pc.index_in(self.terms, counts["term"]))
        matrix = np.stack([aligned_counts[name].to_numpy() for name in self.columns])
        probabilities = (matrix + TERM_PRIOR) / (
            matrix[:, -1:] + self.n_vocabulary * TERM_PRIOR
        )
        return probabilities.take(self.term, axis=1)

    def _explain(
        self, likelihoods: np.ndarray, is_observed: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Infer document mixtures and the topic responsibilities of observed tokens by alternating updates."""
        mixtures = np.ones((len(self.columns), self.n_documents))
        for _ in range(MIXTURE_STEPS):
            responsibilities = likelihoods * mixtures.take(self.document, axis=1)
            responsibilities *= is_observed / responsibilities.sum(axis=0)
            mixtures = TOPIC_PRIOR + _sum_by_index(
                responsibilities, self.document, self.n_documents
            )
        return mixtures / mixtures.sum(axis=0), responsibilities

    def _counts(self, responsibilities: np.ndarray) -> dict[str, pa.Array | np.ndarray]:
        counts = _sum_by_index(responsibilities, self.term, len(self.terms))
        counts[:, -1] = responsibilities.sum(axis=1)
        return {"term": self.terms, **dict(zip(self.columns, counts))}


def _sum_by_index(matrix: np.ndarray, indices: np.ndarray, n_bins: int) -> np.ndarray:
    return np.stack([np.bincount(indices, row, n_bins) for row in matrix])


register_module_by_value(__name__)
