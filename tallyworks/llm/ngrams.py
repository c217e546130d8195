"""Tokens and n-grams for the language models, represented as 64-bit hashes."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyworks.llm.arrays import combine_hashes, run_offsets
from tallyworks.llm.batches import buffer_slices
from tallyworks.llm.texts import Texts

# No word hashes to 0. The values 1, 2, ... are start-of-text markers, one per n-gram order.
END_HASH = np.uint64(0)
COUNT_BUFFER_BYTES = 16 << 20


@dataclass(frozen=True)
class Tokens:
    """Each text's word hashes, followed by an end token. Words are split on ASCII whitespace, with A-Z lowercased."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> "Tokens":
        words = Texts.of(strings).lower().words()
        return cls(
            np.insert(words.hashes, words.offsets[1:], END_HASH),
            words.offsets + np.arange(len(words.offsets)),
        )

    def preceding(self, values: np.ndarray, fill_value: float) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` for the first token of each text."""
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1]] = fill_value
        return shifted

    def ngrams(self, max_order: int) -> list[np.ndarray]:
        """Return the n-gram ending at each token for orders 1 to ``max_order``, without crossing text boundaries."""
        by_order = [self.hashes]
        while len(by_order) < max_order:
            by_order.append(
                combine_hashes(self.preceding(by_order[-1], len(by_order)), self.hashes)
            )
        return by_order


def partial_counts(
    batches: Iterable[pa.RecordBatch], max_order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield sorted distinct n-gram hashes and their counts, once per order for each bounded buffer of ``text``."""
    for buffered in buffer_slices(batches, COUNT_BUFFER_BYTES):
        for order_chunks in zip(
            *(Tokens.of(batch["text"]).ngrams(max_order) for batch in buffered)
        ):
            ngrams = np.concatenate(order_chunks)
            ngrams.sort()
            offsets = run_offsets(ngrams)
            yield ngrams[offsets[:-1]], np.diff(offsets)
