"""Document fingerprints from closed syncmers (Edgar, "Syncmers are more sensitive than minimizers", 2021).

A k-mer (substring of ``k`` characters) is an *anchor* if its first or last s-mer has the minimum hash. Selection
depends only on the k-mer, so a passage has the same anchors in every document that contains it, and any ``k - s``
consecutive k-mers include an anchor. Anchors store their position so that matches can be chained into passages.
Short texts have too few anchors for chaining, so their fingerprints also include anchors for smaller ``k``.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, inline, struct

from tallyworks.llm.arrays import (
    to_binary_array,
    to_list_array,
    combine_hashes,
    lookup_sorted,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    hash64,
)
from tallyworks.llm.batches import Columns, arrow_struct_column
from tallyworks.llm.documents import document_id, materialize
from tallyworks.llm.texts import STARTS_CHARACTER, Texts
from tallyworks.operators.skew import salted_join

ANCHOR_DTYPE = np.dtype([("position", "<i4"), ("hash", "<i8")])
PASSAGE_FIELDS = ("start", "other_start", "length")
# The 32-bit FNV prime, used as the base of the polynomial hash that orders s-mers.
HASH_BASE = np.uint32(16777619)
# ``(k, s)`` pairs for progressively shorter texts. At the last scale, every character is an anchor.
FINER_SCALES = ((12, 8), (4, 3), (1, 0))

Scales = list[tuple[int, int]]


@dataclass(frozen=True)
class Syncmers:
    """Selects about ``2 / (k - s + 1)`` of all positions as anchors. Lengths and positions are in code points."""

    k: int = 40
    s: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k:
            raise ValueError("The inner length s must lie between 0 and k.")

    @property
    def scales(self) -> Scales:
        return [
            (self.k, self.s),
            *(scale for scale in FINER_SCALES if scale[0] < self.k),
        ]

    def fingerprint(self, text: Column | str) -> Column:
        """Return a binary column of each text's anchors, packed in order as ``ANCHOR_DTYPE`` records.

        A text too short to have anchors gets one fallback anchor for its whole content. Null is treated as empty.
        At ``6k - 4s`` characters or more (208 by default), half of a text is guaranteed to contain two anchors.
        Shorter texts also get anchors from the next entry in ``scales``, and so on. The positions of these
        finer-scale anchors are encoded as negative numbers.
        """
        scales = self.scales

        def pack_anchors(strings: pa.Array) -> Columns:
            return {
                "anchors": to_binary_array(*_multiscale_anchor_records(strings, scales))
            }

        return arrow_struct_column(pack_anchors, "anchors binary", text)["anchors"]

    def anchors(self, docs: DataFrame) -> DataFrame:
        """Return one ``(doc_id, position, hash)`` row per anchor, for storing or joining on ``hash``.

        If several s-mers tie for the minimum hash, the k-mer is an anchor when any of them is first or last. Null
        and short texts get the fallback anchor described in :meth:`fingerprint`. Duplicate rows are processed
        separately, other columns are ignored, and empty input gives empty output.
        """
        k, s = self.k, self.s

        def extract_anchors(strings: pa.Array) -> Columns:
            records, offsets = _anchor_records(Texts.of(strings), k, s)
            fields = pa.StructArray.from_arrays(
                [records[name].copy() for name in ANCHOR_DTYPE.names],
                ANCHOR_DTYPE.names,
            )
            return {"anchors": to_list_array(fields, offsets)}

        anchors_col = arrow_struct_column(
            extract_anchors, "anchors array<struct<position int, hash bigint>>", "text"
        )["anchors"]
        return docs.select(document_id(), inline(anchors_col))

    def borrowed_passages(self, docs: DataFrame, min_anchors: int = 3) -> DataFrame:
        """Find passages duplicated from earlier documents.

        Returns ``(doc_id, start, length, source_id, source_start, n_anchors)``. Each anchor is matched only to its
        first occurrence in the corpus, ordered by ``doc_id`` and position, so a passage shared by a million
        documents produces a million rows. Each row aggregates the matches between a document and one source at one
        relative offset. Rows with the same id are treated as one document.
        """
        anchors = materialize(self.anchors(docs), "anchors")
        first = F.min(
            struct(
                col("doc_id").alias("source_id"),
                col("position").alias("source_position"),
            )
        )
        duplicates = (
            anchors.groupBy("hash")
            .agg(first.alias("first"), count("*").alias("n"))
            .filter("n > 1")
        )
        matches = salted_join(
            anchors, duplicates.select("hash", "first.*"), ["hash"]
        ).filter("NOT doc_id <=> source_id")
        diagonals = matches.groupBy(
            "doc_id", "source_id", col("source_position") - col("position")
        ).agg(
            F.min("position").alias("start"),
            (F.max("position") - F.min("position") + self.k).alias("length"),
            F.min("source_position").alias("source_start"),
            count_distinct("position").alias("n_anchors"),
        )
        columns = "doc_id", "start", "length", "source_id", "source_start", "n_anchors"
        return diagonals.filter(col("n_anchors") >= min_anchors).select(*columns)

    def compare(self, left: Column | str, right: Column | str) -> Column:
        """Compare two fingerprints and return a struct of their similarity (``likeness``) and shared ``passages``.

        The n-th occurrence of an anchor on the left matches the n-th on the right, so repetitive texts add no cost.
        A passage ``(start, other_start, length)`` is two or more consecutive matches at the same relative offset,
        or a single match if either fingerprint has only one anchor. ``likeness`` is the fraction of both texts,
        from first to last anchor, covered by passages: 1 for identical texts, 0 for unrelated texts or a null
        fingerprint. Passage length is nominal only when a text is too short for a real anchor. Texts are compared
        at their finest common scale, so unrelated texts of a few words may overlap slightly by chance.
        """
        scales = self.scales

        def compare_batch(left_batch: pa.Array, right_batch: pa.Array) -> Columns:
            results = [
                _match_fingerprints(*pair, scales)
                for pair in zip(left_batch.to_pylist(), right_batch.to_pylist())
            ]
            passages = pa.StructArray.from_arrays(
                list(np.hstack([spans for _, spans in results])), PASSAGE_FIELDS
            )
            offsets = sizes_to_offsets([spans.shape[1] for _, spans in results])
            return {
                "likeness": [similarity for similarity, _ in results],
                "passages": to_list_array(passages, offsets),
            }

        schema = "likeness double, passages array<struct<start int, other_start int, length int>>"
        return arrow_struct_column(compare_batch, schema, left, right)


def _multiscale_anchor_records(
    strings: pa.Array, scales: Scales
) -> tuple[np.ndarray, np.ndarray]:
    records, offsets = _anchor_records(Texts.of(strings), *scales[0])
    lengths = pc.utf8_length(strings).fill_null(0).to_numpy()
    for level, ((k, s), finer_scale) in enumerate(zip(scales, scales[1:]), 1):
        short_rows = np.flatnonzero(lengths < 6 * k - 4 * s)
        if len(short_rows):
            finer_records, finer_offsets = _anchor_records(
                Texts.of(strings.take(short_rows)), *finer_scale
            )
            finer_records["position"] = ~(
                finer_records["position"] * len(scales) + level
            )
            row_indices = short_rows[segment_ids(finer_offsets)]
            records = np.insert(records, offsets[row_indices + 1], finer_records)
            offsets = offsets + np.searchsorted(row_indices, np.arange(len(offsets)))
    return records, offsets


def _group_anchors_by_level(
    fingerprint: bytes | None, n_scales: int
) -> dict[int, np.ndarray]:
    """Group a fingerprint's anchors by scale level and decode their positions."""
    records = np.frombuffer(fingerprint or b"", ANCHOR_DTYPE)
    if not len(records) or records["position"][-1] >= 0:
        return {0: records}
    finer = records[records["position"] < 0]
    finer["position"], levels = np.divmod(~finer["position"], n_scales)
    return {0: records[: -len(finer)]} | {
        level: finer[levels == level] for level in set(levels.tolist())
    }


def _anchor_records(texts: Texts, k: int, s: int) -> tuple[np.ndarray, np.ndarray]:
    char_to_byte = np.append(
        np.flatnonzero(texts.flags(STARTS_CHARACTER)), len(texts.raw)
    )
    bounds = np.searchsorted(char_to_byte, texts.offsets)
    starts = _closed_syncmer_positions(
        np.frombuffer(texts.raw.decode().encode("utf-32-le"), "<u4"), k, s
    )
    starts = starts[
        starts + k < bounds[1:][segment_ids(np.searchsorted(starts, bounds))]
    ]
    offsets = np.searchsorted(starts, bounds)

    rows_without_anchors = np.flatnonzero(np.diff(offsets) == 0)
    ends = np.insert(
        starts + k, offsets[rows_without_anchors], bounds[rows_without_anchors + 1] - 1
    )
    starts = np.insert(
        starts, offsets[rows_without_anchors], bounds[rows_without_anchors]
    )
    offsets = np.searchsorted(starts, bounds)
    records = np.empty(len(starts), ANCHOR_DTYPE)
    records["position"] = starts - bounds[segment_ids(offsets)]
    records["hash"] = texts.hash_spans(char_to_byte[starts], char_to_byte[ends]).view(
        np.int64
    )
    return records, offsets


def _closed_syncmer_positions(code_points: np.ndarray, k: int, s: int) -> np.ndarray:
    """Return the start positions of k-mers whose first or last s-mer has the minimum hash."""
    n_smers = len(code_points) - s + 1
    window = k - s + 1
    if n_smers < window:
        return np.zeros(0, np.int64)
    smer_hashes = np.zeros(n_smers, np.uint32)
    for step in range(s):
        smer_hashes *= HASH_BASE
        smer_hashes += code_points[step : step + n_smers]
    window_min = smer_hashes = hash64(smer_hashes).astype(np.uint32)
    covered = 1
    while step := min(covered, window - covered):
        window_min = np.minimum(window_min[:-step], window_min[step:])
        covered = covered + step
    return np.flatnonzero(
        (smer_hashes[: len(window_min)] == window_min)
        | (smer_hashes[window - 1 :] == window_min)
    )


def _match_fingerprints(
    left: bytes | None, right: bytes | None, scales: Scales
) -> tuple[float, np.ndarray]:
    left_levels = _group_anchors_by_level(left, len(scales))
    right_levels = _group_anchors_by_level(right, len(scales))
    level = max(left_levels.keys() & right_levels.keys())
    left_anchors, right_anchors, (k, s) = (
        left_levels[level],
        right_levels[level],
        scales[level],
    )
    right_keys = _rehash_by_occurrence(right_anchors["hash"])
    order = np.argsort(right_keys)
    found, match_indices = lookup_sorted(
        right_keys[order], _rehash_by_occurrence(left_anchors["hash"])
    )
    left_pos = left_anchors["position"][found]
    right_pos = right_anchors["position"][order[match_indices]]
    runs = run_offsets(right_pos - left_pos)
    if level:
        # Short k-mers can match by chance, so split runs at gaps too wide to occur within a shared passage.
        runs = np.union1d(runs, np.flatnonzero(np.diff(left_pos) > k - s) + 1)
    is_passage = np.diff(runs) >= min(2, len(left_anchors), len(right_anchors))
    first = runs[:-1][is_passage]
    last = runs[1:][is_passage] - 1
    total_span = sum(
        int(np.ptp(anchors["position"])) + 1
        for anchors in (left_anchors, right_anchors)
        if len(anchors)
    )
    similarity = min(
        2 * int((left_pos[last] - left_pos[first] + 1).sum()) / max(total_span, 1), 1.0
    )
    return similarity, np.array(
        [left_pos[first], right_pos[first], left_pos[last] - left_pos[first] + k]
    )


def _rehash_by_occurrence(hashes: np.ndarray) -> np.ndarray:
    """Rehash duplicates with their occurrence index so each gets its own key. First occurrences are unchanged."""
    sorted_hashes = np.sort(hashes)
    if (sorted_hashes[1:] != sorted_hashes[:-1]).all():
        return hashes
    sizes = np.diff(run_offsets(sorted_hashes))
    occurrence = np.empty(len(hashes), np.int64)
    occurrence[np.argsort(hashes, kind="stable")] = concat_ranges(
        np.zeros_like(sizes), sizes
    )
    return np.where(
        occurrence == 0,
        hashes,
        combine_hashes(occurrence, hashes.copy()).view(np.int64),
    )
