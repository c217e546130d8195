"""NumPy utilities for hashing and for ragged arrays, which are stored as a flat array plus segment ``offsets``."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def hash64(values: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each integer. The hash is deterministic across machines and collision-free."""
    hashes = values.astype(np.uint64)
    hashes ^= hashes >> 30
    hashes *= HASH_MULTIPLIERS[0]
    hashes ^= hashes >> 27
    hashes *= HASH_MULTIPLIERS[1]
    hashes ^= hashes >> 31
    return hashes


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash each ordered pair of 64-bit integers. At least one of the two must already be a hash."""
    return hash64(first.view(np.uint64) * GOLDEN_GAMMA + second.view(np.uint64))


def random_hashes(count: int, seed: int) -> np.ndarray:
    return combine_hashes(
        np.full(count, seed, np.int64), hash64(np.arange(1, count + 1))
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment, returning 0 for empty segments. For boolean input, count the true values."""
    totals = np.zeros(
        len(offsets) - 1, np.int64 if values.dtype == bool else values.dtype
    )
    non_empty = offsets[1:] > offsets[:-1]
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return segment offsets for the runs of equal values."""
    return np.append(np.flatnonzero(is_run_start(values)), len(values))


def distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[is_run_start(sorted_values)]


def distinct_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask that selects one occurrence of each distinct value."""
    order = np.argsort(values)
    mask = np.empty(len(values), bool)
    mask[order] = is_run_start(values[order])
    return mask


def sum_by_key(keys: np.ndarray, *value_arrays: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the distinct keys in ascending order, followed by the per-key sums of each of ``value_arrays``."""
    order = np.argsort(keys)
    keys = keys[order]
    offsets = run_offsets(keys)
    return keys[offsets[:-1]], *(
        segment_sums(values[order], offsets) for values in value_arrays
    )


def lookup_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``values`` found in ``sorted_keys``, and their positions in ``sorted_keys``."""
    positions = np.searchsorted(sorted_keys, values)
    found = np.flatnonzero(positions < len(sorted_keys))
    found = found[sorted_keys[positions[found]] == values[found]]
    return found, positions[found]


def lookup_with_prefilter(
    sorted_hashes: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`lookup_sorted`, for mostly absent hashes. A hash prefix table filters misses before the search."""
    prefix_bits = 18
    prefix_table = np.zeros(1 << prefix_bits, bool)
    prefix_table[sorted_hashes >> (64 - prefix_bits)] = True
    candidates = np.flatnonzero(
        prefix_table[(hashes >> (64 - prefix_bits)).view(np.int64)]
    )
    found, positions = lookup_sorted(sorted_hashes, hashes[candidates])
    return candidates[found], positions


def label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node ID in its connected component.

    Node IDs are ``range(n_nodes)``, and each ``(src[i], dst[i])`` is an undirected edge.
    """
    labels = np.arange(n_nodes)
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(labels, parent_labels := labels[labels]):
            labels = parent_labels
    return labels


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert the segments to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the raw bytes of each segment into an Arrow binary array."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, offsets_buffer, pa.py_buffer(values.tobytes())],
    )


def from_binary_array(
    binary_array: pa.Array | pa.ChunkedArray, dtype: np.dtype | type
) -> np.ndarray:
    """Unpack the output of :func:`to_binary_array`, concatenating all rows into one flat array."""
    return np.frombuffer(b"".join(binary_array.to_pylist()), dtype)
