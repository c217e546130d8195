"""Batched exact top-k dot product search over a block-max inverted index (Ding and Suel, 2011)."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tallyworks.llm.arrays import segment_ids, concat_ranges, run_offsets

BLOCK_SIZE = 64
# Scores are compared at this precision so that floating-point error cannot break a tie or prune a block.
DECIMALS = 12


class SparseVectors(NamedTuple):
    """Sparse vectors in CSR format.

    Vector ``i`` stores its ascending ``terms`` and positive ``weights`` at ``offsets[i]:offsets[i + 1]``.
    """

    terms: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class BlockMaxIndex:
    """Postings sorted by term, then by vector. An *entry* holds one term's postings within one block of vectors."""

    vectors: np.ndarray
    weights: np.ndarray
    entry_offsets: np.ndarray
    entry_terms: np.ndarray
    entry_blocks: np.ndarray
    entry_maxima: np.ndarray
    n_blocks: int

    @classmethod
    def build(cls, vectors: SparseVectors) -> "BlockMaxIndex":
        """Index the vectors in the given order. Upper bounds are tightest when similar vectors are adjacent."""
        order = np.argsort(vectors.terms, kind="stable")
        terms = vectors.terms[order]
        vector_ids = segment_ids(vectors.offsets)[order]
        weights = vectors.weights[order]
        block_ids = vector_ids // BLOCK_SIZE
        n_blocks = int(block_ids.max(initial=0)) + 1
        offsets = run_offsets(terms * n_blocks + block_ids)
        starts = offsets[:-1]
        maxima = np.maximum.reduceat(weights, starts)
        return cls(
            vector_ids,
            weights,
            offsets,
            terms[starts],
            block_ids[starts],
            maxima,
            n_blocks,
        )

    def nearest(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` vector IDs and scores per query. Ties go to the lower ID; unused slots score 0.

        Each query scans blocks in descending order of their score upper bound, and terminates early once that
        bound falls below its k-th best score.
        """
        n_queries = len(queries.offsets) - 1
        starts, ends = (
            np.searchsorted(self.entry_terms, queries.terms, side)
            for side in ("left", "right")
        )
        entry_ids = concat_ranges(starts, ends - starts)
        query_ids = np.repeat(segment_ids(queries.offsets), ends - starts)
        weights = np.repeat(queries.weights, ends - starts)
        block_ids = self.entry_blocks[entry_ids]
        upper_bounds = _scatter_add(
            n_queries,
            self.n_blocks,
            query_ids,
            block_ids,
            weights * self.entry_maxima[entry_ids],
        )
        block_order = np.argsort(-upper_bounds, axis=1, kind="stable")
        entry_ranks = np.argsort(block_order, axis=1)[query_ids, block_ids]

        top_ids = np.zeros((n_queries, k), np.int64)
        top_scores = np.zeros((n_queries, k))
        for rank, current_blocks in enumerate(block_order.T):
            current_bounds = upper_bounds[np.arange(n_queries), current_blocks]
            is_active = (current_bounds > 0) & (current_bounds >= top_scores[:, -1])
            if not is_active.any():
                break
            selected = np.flatnonzero((entry_ranks == rank) & is_active[query_ids])
            block_scores = self._score_blocks(
                n_queries, query_ids[selected], entry_ids[selected], weights[selected]
            )[is_active]
            candidate_ids = np.hstack(
                [
                    top_ids[is_active],
                    BLOCK_SIZE * current_blocks[is_active, None]
                    + np.arange(BLOCK_SIZE),
                ]
            )
            candidate_scores = np.hstack([top_scores[is_active], block_scores])
            top_positions = np.lexsort((candidate_ids, -candidate_scores))[:, :k]
            top_ids[is_active] = np.take_along_axis(
                candidate_ids, top_positions, axis=1
            )
            top_scores[is_active] = np.take_along_axis(
                candidate_scores, top_positions, axis=1
            )
        return top_ids, top_scores

    def _score_blocks(
        self,
        n_queries: int,
        query_ids: np.ndarray,
        entry_ids: np.ndarray,
        query_weights: np.ndarray,
    ) -> np.ndarray:
        sizes = self.entry_offsets[entry_ids + 1] - self.entry_offsets[entry_ids]
        posting_ids = concat_ranges(self.entry_offsets[entry_ids], sizes)
        products = np.repeat(query_weights, sizes) * self.weights[posting_ids]
        return _scatter_add(
            n_queries,
            BLOCK_SIZE,
            np.repeat(query_ids, sizes),
            self.vectors[posting_ids] % BLOCK_SIZE,
            products,
        )


def _scatter_add(
    n_rows: int,
    n_columns: int,
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
) -> np.ndarray:
    totals = np.bincount(rows * n_columns + columns, values, n_rows * n_columns)
    return totals.round(DECIMALS).reshape(n_rows, n_columns)
