"""Word shingle sets and their MinHash signatures."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tallyworks.llm.arrays import (
    to_binary_array,
    combine_hashes,
    distinct_mask,
    segment_ids,
    random_hashes,
    segment_sums,
)
from tallyworks.llm.batches import Columns, arrow_struct_column
from tallyworks.llm.texts import Texts

SIGNATURE_TOKENS = 128
TOKEN_DTYPE = np.dtype("<u4")


def shingle_sets(strings: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 64-bit hashes of each text's ``width``-word shingles, plus the per-text offsets.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text shorter than ``width`` is a single shingle.
    """
    words = Texts.of(strings).lower().words()
    hashes, is_shingle_start = words.windows(width)
    is_shingle_start[words.offsets[:-1][np.diff(words.offsets) > 0]] = True
    starts = np.flatnonzero(is_shingle_start)
    starts = starts[
        distinct_mask(combine_hashes(segment_ids(words.offsets), hashes)[starts])
    ]
    return hashes[starts], np.searchsorted(starts, words.offsets)


def minhash_sketch(text: Column | str, width: int, seed: int) -> Column:
    """Return a struct of ``set_id`` (a hash of the whole shingle set), ``n_shingles`` and ``signature``.

    Each signature token represents a randomly sampled shingle. Two sets sample the same shingle with
    probability equal to their Jaccard similarity.
    """
    multipliers = random_hashes(SIGNATURE_TOKENS, seed) | 1

    def sketch_batch(strings: pa.Array) -> Columns:
        shingles, offsets = shingle_sets(strings, width)
        sizes = np.diff(offsets)
        starts = offsets[:-1][sizes > 0]
        signatures = np.zeros((len(sizes), SIGNATURE_TOKENS), TOKEN_DTYPE)
        min_hashes = [
            np.minimum.reduceat(shingles * multiplier, starts)
            for multiplier in multipliers
        ]
        signatures[sizes > 0] = np.transpose(min_hashes).astype(TOKEN_DTYPE)
        return {
            "set_id": segment_sums(shingles, offsets),
            "n_shingles": sizes,
            "signature": to_binary_array(
                signatures, SIGNATURE_TOKENS * np.arange(len(sizes) + 1)
            ),
        }

    return arrow_struct_column(
        sketch_batch, "set_id bigint, n_shingles bigint, signature binary", text
    )
