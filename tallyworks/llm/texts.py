"""Batches of texts stored in one contiguous buffer for vectorised word splitting and hashing."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyworks.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    hash64,
    segment_sums,
)

LEADING_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_classes(*patterns: bytes) -> bytes:
    """Build a lookup table mapping each byte to the 1-based index of its first matching pattern, or 0 if none match."""
    matches = (
        [bool(re.match(pattern, bytes([code]))) for pattern in patterns]
        for code in range(256)
    )
    return bytes(matched.index(True) + 1 if any(matched) else 0 for matched in matches)


NOT_SPACE = byte_classes(rb"[^\x20\x09-\x0D]")
# All non-ASCII characters are treated as letters.
ALPHANUMERIC = byte_classes(rb"[0-9A-Za-z\x80-\xFF]")
STARTS_CHARACTER = byte_classes(rb"[^\x80-\xBF]")


@dataclass(frozen=True)
class Words:
    """Byte spans and 64-bit hashes of words. The words of text ``i`` are at ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash the window of up to ``width`` words starting at each word, and flag windows that fit fully in their text."""
        n_remaining = np.repeat(self.offsets[1:], np.diff(self.offsets)) - np.arange(
            len(self.hashes)
        )
        combined = self.hashes.copy()
        for step in range(1, width):
            combined *= GOLDEN_GAMMA
            combined[:-step] += self.hashes[step:] * (n_remaining[:-step] > step)
        return hash64(combined), n_remaining >= width


@dataclass(frozen=True)
class Texts:
    """Concatenated UTF-8 texts. Each is terminated by one whitespace byte so that words never span two texts."""

    raw: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> "Texts":
        """Build from an Arrow string array, appending a newline to each value and treating nulls as empty."""
        empty, newline = (pa.scalar(value, pa.large_binary()) for value in (b"", b"\n"))
        terminated = pc.binary_join_element_wise(
            strings.cast(pa.large_binary()).fill_null(b""), empty, newline
        )
        offsets = sizes_to_offsets(pc.binary_length(terminated).to_numpy())
        return cls(
            (
                terminated.buffers()[2][: offsets[-1]].to_pybytes()
                if len(terminated)
                else b""
            ),
            offsets,
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def codes(self) -> np.ndarray:
        return np.frombuffer(self.raw, np.uint8)

    def lower(self) -> "Texts":
        """Return a copy with only ASCII letters lowercased."""
        return Texts(self.raw.lower(), self.offsets)

    def flags(self, byte_class: bytes) -> np.ndarray:
        return np.frombuffer(self.raw.translate(byte_class), bool)

    def count(self, flags: np.ndarray) -> np.ndarray:
        """Count the flagged bytes in each text."""
        return segment_sums(flags, self.offsets)

    def words(self, classes: bytes = NOT_SPACE) -> Words:
        """Split into words, defined as maximal runs of bytes with the same non-zero class."""
        class_ids = np.frombuffer(b"\0" + self.raw.translate(classes), np.uint8)
        bounds = np.flatnonzero(class_ids[1:] != class_ids[:-1])
        start_idx = np.flatnonzero(class_ids[1:][bounds] != 0)
        starts = bounds[start_idx]
        ends = bounds[start_idx + 1]
        return Words(
            starts,
            ends,
            self.hash_spans(starts, ends),
            np.searchsorted(starts, self.offsets),
        )

    def leading_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to the first eight bytes of each span as a little-endian uint64."""
        uint64_view = np.ndarray(
            len(self.raw) + 1, "<u8", self.raw + bytes(8), strides=(1,)
        )
        return uint64_view[starts] & LEADING_BYTE_MASKS[np.minimum(lengths, 8)]

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash each span by summing over its 8-byte chunks, each hashed with its distance from the end of the span."""

        def hash_chunks(positions: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
            return hash64(
                self.leading_bytes(positions, n_remaining)
                + n_remaining.view(np.uint64) * GOLDEN_GAMMA
            )

        lengths = ends - starts
        hashes = hash_chunks(starts, lengths)
        long_idx = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_idx] - 1) >> 3
        offsets = sizes_to_offsets(n_extra_chunks)
        span_idx = long_idx[segment_ids(offsets)]
        byte_offsets = 8 * concat_ranges(np.ones_like(long_idx), n_extra_chunks)
        hashes[long_idx] += segment_sums(
            hash_chunks(
                starts[span_idx] + byte_offsets, lengths[span_idx] - byte_offsets
            ),
            offsets,
        )
        return hashes
