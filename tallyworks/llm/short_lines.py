"""Exact similarity join for short lines, which have too few words for a reliable SimHash.

Implements Pass-Join (Li, Deng, Wang and Feng, 2011) with two-segment join keys. With ``k`` edits allowed, a line is
split into ``k + 2`` segments, so any similar line contains two of them unchanged at nearly the same positions. Lines
are partitioned by length into tiles of bounded size. Key lookups take linear time within a tile. Only dissimilar lines
that share two segments incur quadratic cost, and a bigram filter prunes nearly all of those before any edit distance
is computed.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import combinations, pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, broadcast, collect_list, pmod, struct

from tallyworks.llm.arrays import (
    to_binary_array,
    distinct,
    label_components,
    lookup_sorted,
    concat_ranges,
    run_offsets,
)
from tallyworks.llm.batches import Columns, map_cogroups
from tallyworks.llm.edit_distance import WORD_BITS, allowed_edits, short_levenshtein
from tallyworks.llm.texts import Texts
from tallyworks.parallelism import get_shuffle_partitions

SHORT_LENGTH = WORD_BITS
# Approximate number of equal-length lines packed into one row (a band). Each side of a tile has several bands.
LINES_PER_SIDE = 1 << 14
BANDS_PER_SIDE = 16
LINES_PER_PASS = 1 << 16
PROBES_PER_STEP = 1 << 15
PAIRS_PER_STEP = 1 << 11
CROWDED_SIZE = 16
# Comparing the bigrams of a pair costs about as much as looking up this many keys.
PROBES_PER_PAIR = 4
ROW_BITS = 31
# Odd 32-bit multipliers: the golden ratio constant hashes characters, and a MurmurHash3 constant combines two hashes.
HASH_MULTIPLIERS = np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B)
BIGRAM_HASH_MULTIPLIERS = np.uint16(0x9E37), np.uint16(0x6A09)

Band = tuple[int, int, int]
Pairs = tuple[np.ndarray, np.ndarray]
Probes = Iterable[tuple[int, np.ndarray]]


def select_candidate_forms(
    forms: Texts, min_similarity: float
) -> tuple[np.ndarray, pa.Array]:
    """Return a mask of the short normalized forms, and the forms as strings (null if too long to match a short one)."""
    strings = pc.ascii_rtrim(
        to_binary_array(forms.codes, forms.offsets).view(pa.string()), " "
    )
    lengths = pc.utf8_length(strings).to_numpy()
    is_candidate = lengths - allowed_edits(lengths, min_similarity) <= SHORT_LENGTH
    return lengths <= SHORT_LENGTH, pc.if_else(is_candidate, strings, None)


def link_short_lines(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Return ``(one, other)`` edges that transitively connect each short line to all similar lines, short or not.

    ``lines`` is a materialized table with ``line`` and the ``form`` from :func:`select_candidate_forms`.
    """
    spark = lines.sparkSession
    forms = lines.filter("form IS NOT NULL").select(
        "line", "form", F.length("form").alias("length")
    )
    n_bands = {
        length: math.ceil(count / LINES_PER_SIDE)
        for length, count in forms.groupBy("length").count().collect()
    }
    tiles = _tiles(n_bands, min_similarity)

    def create_int_df(rows: list[tuple], *names: str) -> DataFrame:
        return spark.createDataFrame(
            pa.table(
                list(np.array(rows, np.int64).reshape(-1, len(names)).T), names=names
            )
        )

    def build_side(bands: list[tuple[int, int, int]]) -> DataFrame:
        assignments = create_int_df(bands, "tile", "length", "band")
        with_n_bands = forms.join(
            broadcast(create_int_df(list(n_bands.items()), "length", "n_bands")),
            "length",
        )
        banded = with_n_bands.select(
            "line", "form", "length", pmod("line", "n_bands").alias("band")
        )
        packed = banded.groupBy("length", "band").agg(
            collect_list(struct("line", "form")).alias("members")
        )
        packed = packed.select(
            "length",
            "band",
            "members.line",
            array_join("members.form", "").alias("forms"),
        )
        tiled = (
            broadcast(assignments)
            .join(packed, ["length", "band"])
            .select("tile", "length", "line", "forms")
        )
        return tiled.repartition(get_shuffle_partitions(spark), "tile")

    def join_tile(shorter: pa.Table, longer: pa.Table) -> Columns:
        if not len(shorter) or not len(longer):
            return {"one": [], "other": []}
        shorter = shorter.sort_by("length")
        chunks = _chunk_by_size(
            pc.list_value_length(shorter["line"]).to_numpy(), LINES_PER_PASS
        )
        one, other = np.concatenate(
            [_Tile(shorter[chunk], longer, min_similarity).links() for chunk in chunks],
            axis=1,
        )
        return {"one": one, "other": other}

    sides = (
        build_side(
            [(i, *band) for i, tile in enumerate(tiles) for band in tile[side_idx]]
        )
        for side_idx in (0, 1)
    )
    return map_cogroups(*sides, ["tile"], join_tile, "one bigint, other bigint")


def _tiles(
    n_bands: dict[int, int], min_similarity: float
) -> list[tuple[list[Band], list[Band]]]:
    """Return each tile's shorter and longer ``(length, band)`` lists to compare, given the band count per length."""

    def split_into_sides(lengths: Iterable[int]) -> list[list[Band]]:
        bands = [
            (length, band)
            for length in lengths
            for band in range(n_bands.get(length, 0))
        ]
        n_sides = math.ceil(len(bands) / BANDS_PER_SIDE)
        return [
            bands[len(bands) * side // n_sides : len(bands) * (side + 1) // n_sides]
            for side in range(n_sides)
        ]

    max_edits = {
        length: int(allowed_edits(length, min_similarity)) for length in sorted(n_bands)
    }
    return [
        tile
        for length, n_edits in max_edits.items()
        if n_edits > 0
        for tile in product(
            split_into_sides(range(length - n_edits, min(length, SHORT_LENGTH) + 1)),
            split_into_sides([length]),
        )
    ]


class _Tile:
    """Similarity join within one tile, tracking the connected components found so far in ``groups``.

    The left side (``ours``) holds short lines in ascending length order. The right side (``theirs``) holds lines
    of a single length, at least as long as any on the left.
    """

    def __init__(
        self, shorter: pa.Table, longer: pa.Table, min_similarity: float
    ) -> None:
        (left_ids, left), (right_ids, right) = _unpack(shorter), _unpack(longer)
        self.ids, nodes = np.unique(
            np.concatenate([left_ids, right_ids]), return_inverse=True
        )
        self.our_nodes, self.their_nodes = np.split(nodes, [len(left_ids)])
        self.groups = np.arange(len(self.ids))
        self.length = right[0].shape[1]
        self.allowed = int(allowed_edits(self.length, min_similarity))
        self.our_lengths = np.concatenate([np.full(*band.shape) for band in left])
        self.ours = np.concatenate(
            [np.pad(band, [(0, 0), (0, SHORT_LENGTH - band.shape[1])]) for band in left]
        )
        self.theirs = np.concatenate(right)
        # A line ``extra`` characters shorter can shift ``(allowed - extra) // 2`` positions from the direct alignments.
        # Offsetting it by the rest of the margin puts its unchanged bigrams 0 to ``allowed`` columns before the
        # matching bigrams of the longer line.
        margin = self.allowed // 2
        offsets = (
            margin - (self.allowed - self.length + band.shape[1]) // 2 for band in left
        )
        self.our_bigrams = _bigram_rows(
            zip(left, offsets), margin + self.length, padding=0
        )
        self.their_bigrams = _bigram_rows(
            ((band, margin) for band in right), margin + self.length, padding=1
        )

    def links(self) -> Pairs:
        """Return (component root, line) edges: at most one per line, regardless of how many pairs are similar."""
        pending, n_pending = [], 0
        for pairs in self._candidates():
            pending.append(self._plausible(*pairs))
            n_pending += len(pending[-1])
            if n_pending >= PAIRS_PER_STEP:
                self._unite_similar(np.concatenate(pending))
                pending, n_pending = [], 0
        if n_pending:
            self._unite_similar(np.concatenate(pending))
        roots = self.ids[self.groups]
        return roots[roots != self.ids], self.ids[roots != self.ids]

    def _candidates(self) -> Iterator[Pairs]:
        """Yield candidate pairs that share two segments.

        A similar pair has two unchanged segments such that the regions before, between and after them each have no
        more edits than segments. Each left line makes about ``n_segments ** 4 / 32`` probes. If the right side is
        too small to justify that cost, fall back to a cross join on a constant key.
        """
        n_segments = self.allowed + 2
        if n_segments > self.length or n_segments**4 / 32 > PROBES_PER_PAIR * len(
            self.theirs
        ):
            yield from self._sharing(
                np.zeros(len(self.theirs), "u4"),
                [(0, np.zeros((1, len(self.ours)), "u4"))],
            )
            return
        spans = list(
            pairwise(self.length * i // n_segments for i in range(n_segments + 1))
        )
        left = self.ours.T.copy()
        right = self.theirs.T.copy()
        segments = [
            _window_hashes(right[start:end], end - start)[0] for start, end in spans
        ]
        windows = {
            width: _window_hashes(left, width)
            for width in {end - start for start, end in spans}
        }
        segment_windows = [(start, windows[end - start]) for start, end in spans]
        for first, second in combinations(range(n_segments), 2):
            probes = self._probes(
                segment_windows[first],
                segment_windows[second],
                first,
                second - first - 1,
            )
            yield from self._sharing(
                segments[first] + segments[second] * HASH_MULTIPLIERS[1], probes
            )

    def _probes(
        self,
        one: tuple[int, np.ndarray],
        other: tuple[int, np.ndarray],
        before: int,
        between: int,
    ) -> Probes:
        """Yield left-side probe keys for every feasible shift of two segments.

        Each batch is the index of its first line and a key matrix with one column per line.
        """
        (start, windows), (other_start, other_windows) = one, other
        after = self.allowed - before - between
        for shift in range(-before - between, min(before + between, after) + 1):
            positions = slice(
                start + max(-before, shift - between),
                start + min(before, shift + between) + 1,
            )
            low, high = self.our_lengths.searchsorted(
                [self.length + shift - after, self.length + shift + after + 1]
            )
            n_lines = PROBES_PER_STEP // (positions.stop - positions.start)
            for row in range(low, high, n_lines):
                rows = slice(row, min(row + n_lines, high))
                yield row, windows[positions, rows] + other_windows[
                    other_start + shift, rows
                ] * HASH_MULTIPLIERS[1]

    def _sharing(self, keys: np.ndarray, probes: Probes) -> Iterator[Pairs]:
        """Yield pairs with matching keys, skipping pairs in hot buckets that are already in the same component.

        In a hot bucket, each line is first compared with one representative, which merges a cluster of near
        duplicates in linear time.
        """
        keys, members = _sorted_distinct_pairs([(keys, np.arange(len(keys)))])
        offsets = run_offsets(keys)
        rows, row_buckets = _probe_keys(keys[offsets[:-1]], probes)
        sizes = np.diff(offsets)
        is_hot = sizes > CROWDED_SIZE
        n_pairs = np.where(is_hot, 1, sizes)[row_buckets]
        for chunk in _chunk_by_size(n_pairs, PAIRS_PER_STEP):
            yield np.repeat(rows[chunk], n_pairs[chunk]), members[
                concat_ranges(offsets[row_buckets[chunk]], n_pairs[chunk])
            ]

        rows = rows[is_hot[row_buckets]]
        row_buckets = row_buckets[is_hot[row_buckets]]
        hot = np.flatnonzero(is_hot)
        members = members[concat_ranges(offsets[hot], sizes[hot])]
        member_buckets = np.repeat(hot, sizes[hot])
        groups = None
        for chunk in _chunk_by_size(sizes[row_buckets], PAIRS_PER_STEP):
            if groups is not self.groups:
                groups = self.groups
                sort_keys = (
                    member_buckets * len(groups) + groups[self.their_nodes[members]]
                )
                order = np.argsort(sort_keys)
                sort_keys = sort_keys[order]
                sorted_members = members[order]
            row_keys = (
                row_buckets[chunk] * len(groups) + groups[self.our_nodes[rows[chunk]]]
            )
            bucket_starts = np.searchsorted(member_buckets, row_buckets[chunk])
            starts = np.concatenate(
                [bucket_starts, np.searchsorted(sort_keys, row_keys, "right")]
            )
            n_pairs = (
                np.concatenate(
                    [
                        np.searchsorted(sort_keys, row_keys),
                        bucket_starts + sizes[row_buckets[chunk]],
                    ]
                )
                - starts
            )
            yield np.repeat(np.tile(rows[chunk], 2), n_pairs), sorted_members[
                concat_ranges(starts, n_pairs)
            ]

    def _plausible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Filter to pairs in different components that share enough bigrams at nearly the same positions.

        Each edit changes at most two bigrams of the right line. Each returned pair is encoded as a single integer.
        """
        unconnected = (
            self.groups[self.our_nodes[left]] != self.groups[self.their_nodes[right]]
        )
        left = left[unconnected]
        right = right[unconnected]
        one = self.our_bigrams.take(left, axis=0).ravel()
        other = self.their_bigrams.take(right, axis=0).ravel()
        min_shared = self.length - 1 - 2 * self.allowed
        shared = one == other
        for shift in range(1, self.allowed + 1 if min_shared > 0 else 0):
            shared[:-shift] |= one[:-shift] == other[shift:]
        n_shared = np.einsum(
            "ij->i", shared.view(np.uint8).reshape(-1, self.our_bigrams.shape[1])
        )
        return (left * len(self.theirs) + right)[n_shared >= min_shared]

    def _unite_similar(self, pairs: np.ndarray) -> None:
        left, right = np.divmod(distinct(pairs), len(self.theirs))
        similar = (
            short_levenshtein(
                self.ours[left], self.our_lengths[left], self.theirs[right]
            )
            <= self.allowed
        )
        if similar.any():
            one = self.groups[self.our_nodes[left[similar]]]
            other = self.groups[self.their_nodes[right[similar]]]
            self.groups = label_components(len(self.groups), one, other)[self.groups]


def _unpack(bands: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return all line ids and a code point matrix per band, with one row per line and the smallest dtype that fits."""
    texts = (
        np.frombuffer(forms.as_py().encode("utf-32-le"), "<u4")
        for forms in bands["forms"]
    )
    downcast = (codes.astype(np.min_scalar_type(codes.max())) for codes in texts)
    matrices = [
        codes.reshape(-1, length)
        for codes, length in zip(downcast, bands["length"].to_pylist())
    ]
    return pc.list_flatten(bands["line"]).to_numpy(), matrices


def _chunk_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return slices of consecutive elements whose sizes sum to about ``target_size``."""
    bounds = run_offsets(np.cumsum(sizes) // target_size).tolist()
    return map(slice, bounds, bounds[1:])


def _sorted_distinct_pairs(batches: Iterable[Pairs]) -> Pairs:
    """Deduplicate (32-bit key, row) pairs and return them in ascending order."""
    packed = (keys.astype(np.int64) << ROW_BITS | rows for keys, rows in batches)
    entries = distinct(np.concatenate([np.zeros(0, np.int64), *packed]))
    return entries >> ROW_BITS, entries & (1 << ROW_BITS) - 1


def _probe_keys(sorted_keys: np.ndarray, probes: Probes) -> Pairs:
    """Return the row and key index of each matching probe. A bitmap of key prefixes rejects most probes early."""
    shift = max(26 - len(sorted_keys).bit_length(), 0)
    prefix_bitmap = np.zeros(1 << 32 - shift, bool)
    prefix_bitmap[sorted_keys >> shift] = True

    def prefilter(start_row: int, values: np.ndarray) -> Pairs:
        hits = prefix_bitmap.take(values.ravel() >> shift, mode="wrap").nonzero()[0]
        return (
            values.take(hits),
            start_row + hits - hits // values.shape[1] * values.shape[1],
        )

    values, rows = _sorted_distinct_pairs(prefilter(*batch) for batch in probes)
    hits, key_indices = lookup_sorted(sorted_keys, values)
    return rows[hits], key_indices


def _window_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """Hash sliding windows of ``width`` characters, given one column of code points per line.

    Row ``i`` of the result holds the hashes of the windows starting at position ``i``.
    """
    hashes = np.zeros((len(codes) - width + 1, codes.shape[1]), np.uint32)
    for start, row in enumerate(hashes):
        for characters in codes[start : start + width]:
            row += characters
            row *= HASH_MULTIPLIERS[0]
    return hashes


def _bigram_rows(
    bands_with_offsets: Iterable[tuple[np.ndarray, int]], width: int, padding: int
) -> np.ndarray:
    """Return one padded row of bigram hash buckets (2 to 255) per line, starting at its band's offset."""
    rows = []
    for codes, offset in bands_with_offsets:
        codes_u16 = codes.astype(np.uint16)
        buckets = (
            codes_u16[:, :-1] * BIGRAM_HASH_MULTIPLIERS[0]
            + codes_u16[:, 1:] * BIGRAM_HASH_MULTIPLIERS[1]
            >> 8
        ).clip(2)
        rows.append(np.full((len(codes), width), padding, np.uint8))
        rows[-1][:, offset : offset + buckets.shape[1]] = buckets
    return np.concatenate(rows)
