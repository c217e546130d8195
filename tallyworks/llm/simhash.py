"""Line normalisation and block-wise SimHash (Charikar, 2002).

Each word hashes to one of a few hundred axes, and each SimHash bit records which side of a random hyperplane the
line's summed word vector falls on. The block hyperplanes are sparse: a word contributes to fewer than half of the
blocks. Replacing one word therefore leaves at least one block unchanged, however short the line is.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyworks.llm.arrays import (
    combine_hashes,
    segment_ids,
    random_hashes,
    run_offsets,
    segment_sums,
)
from tallyworks.llm.texts import ALPHANUMERIC, Texts, Words

AXIS_BITS = 8
CHECK_BITS = 64
# A word's weight is sqrt(byte length), with the length capped to this many bits. Units of 0.5 keep all sums exact.
LENGTH_BITS = 4
WEIGHTS = np.round(2 * np.sqrt(np.arange(1 << LENGTH_BITS)))
# Lowest UTF-8 lead byte for U+0800 and above. Scripts without spaces are in this range, so each character starts a word.
WIDE_CHARACTER = 0xE0
SEPARATORS_TO_SPACES = bytes(
    code if ALPHANUMERIC[code] else ord(" ") for code in range(256)
)


class Signatures(NamedTuple):
    """Per-line signatures: the hash of the normalised line, one hash per block, and the check bits."""

    line: np.ndarray
    blocks: np.ndarray
    check: np.ndarray


@dataclass(frozen=True)
class SimHash:
    """Random projections. Block ``i`` applies ``planes[i]`` to the axes in mask ``has_say[i]``; check bits use all axes."""

    has_say: np.ndarray
    planes: list[np.ndarray]
    check_planes: np.ndarray

    @classmethod
    def draw(cls, n_blocks: int, block_bits: int, seed: int) -> "SimHash":
        n_rows = n_blocks + n_blocks * block_bits + CHECK_BITS
        sort_keys, signs = np.split(
            random_hashes(n_rows << AXIS_BITS, seed).reshape(n_rows, -1), [n_blocks]
        )
        axis_masks = sort_keys.argsort(axis=0) < max((n_blocks - 1) // 2, 1)
        *dense_planes, check_planes = np.split(
            1 - 2 * (signs >> 63).astype(np.float32),
            block_bits * np.arange(1, n_blocks + 1),
        )
        return cls(
            axis_masks,
            [planes[:, mask] for planes, mask in zip(dense_planes, axis_masks)],
            check_planes,
        )

    def sign(self, normalised_lines: Texts) -> Signatures:
        """Compute signatures for lines returned by :func:`normalise`."""
        words = _split_words(normalised_lines)
        line_ids = segment_ids(words.offsets)
        vectors = _line_vectors(words, line_ids)
        bits = np.array(
            [
                planes @ vectors[mask] > 0
                for planes, mask in zip(self.planes, self.has_say)
            ]
        )
        return Signatures(
            line=segment_sums(
                combine_hashes(
                    np.arange(len(line_ids)) - words.offsets[line_ids], words.hashes
                ),
                words.offsets,
            ),
            blocks=_pack_bits(bits).T ^ random_hashes(len(bits), 0),
            check=_pack_bits(self.check_planes[None] @ vectors > 0)[0],
        )


def normalise(lines: pa.Array) -> Texts:
    """Convert each line to lowercase words, each followed by one space. ASCII punctuation separates words."""
    texts = Texts.of(pc.utf8_lower(lines))
    codes = np.frombuffer(texts.raw.translate(SEPARATORS_TO_SPACES), np.uint8)
    is_extra_space = codes == ord(" ")
    is_extra_space[1:] &= is_extra_space[:-1]
    return Texts(
        codes[~is_extra_space].tobytes(),
        texts.offsets - np.searchsorted(np.flatnonzero(is_extra_space), texts.offsets),
    )


def _split_words(normalised_lines: Texts) -> Words:
    codes = normalised_lines.codes
    is_boundary = np.ones(len(codes) + 1, bool)
    is_boundary[1:-1] = (codes[:-1] == ord(" ")) | (codes[1:] >= WIDE_CHARACTER)
    bounds = np.flatnonzero(is_boundary)
    starts, ends = bounds[:-1], bounds[1:]
    return Words(
        starts,
        ends,
        normalised_lines.hash_spans(starts, ends),
        np.searchsorted(bounds, normalised_lines.offsets),
    )


def _line_vectors(words: Words, line_ids: np.ndarray) -> np.ndarray:
    """Build one feature-hashed column vector per line by summing the signed weights of its distinct words.

    A word's sign flips with each repeat. Otherwise common words would make all long lines look similar.
    """
    lengths = np.minimum(words.ends - words.starts, len(WEIGHTS) - 1)
    keys = np.sort(
        (line_ids << 32 | (words.hashes >> 32).view(np.int64)) << LENGTH_BITS | lengths
    )
    runs = run_offsets(keys)
    keys = keys[runs[:-1]]
    word_keys = keys >> LENGTH_BITS
    line_idx = keys >> LENGTH_BITS + 32
    signs = 1 - 2 * ((word_keys >> AXIS_BITS) + np.diff(runs) & 1)
    n_axes = 1 << AXIS_BITS
    n_lines = len(words.offsets) - 1
    flat_idx = (word_keys & n_axes - 1) * n_lines + line_idx
    totals = np.bincount(
        flat_idx, signs * WEIGHTS[keys & len(WEIGHTS) - 1], n_axes * n_lines
    )
    return totals.astype(np.float32).reshape(n_axes, n_lines)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack up to 64 bits along the middle axis into one integer per block and line."""
    n_blocks, n_bits, n_lines = bits.shape
    packed = np.zeros((n_blocks, 8, n_lines), np.uint8)
    for shift in range(min(n_bits, 8)):
        bit_values = bits[:, shift::8].view(np.uint8)
        packed[:, : bit_values.shape[1]] += bit_values * (1 << shift)
    return packed.transpose(0, 2, 1).copy().view("<u8")[:, :, 0]
