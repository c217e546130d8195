"""Fuzzy line deduplication: keep the first occurrence of each group of exact or near-duplicate lines in the corpus.

1. Normalise every line and deduplicate on the normalised form. The text of long lines is not stored.
2. Link each line of up to 64 characters to all similar lines, using an exact join on character segments.
3. Split the SimHash of each longer line into blocks. Lines that match on a block share a *bucket*. By the pigeonhole
   principle, a matching block exists if they differ in one word, or in fewer bits than there are blocks.
4. Link lines in a bucket whose edit similarity meets the threshold. Each line is compared with the bucket's
   leader first, then only with lines that are still in a different group. This gives the same groups as an
   all-pairs comparison, but a cluster of near-duplicates costs one comparison per line and bucket.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    first,
    inline,
    max_by,
    min_by,
    struct,
)

from tallyworks.functions.columns import evaluate_once
from tallyworks.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    segment_ids,
)
from tallyworks.llm.batches import Columns, arrow_struct_column, map_slices
from tallyworks.llm.documents import (
    NO_DICTIONARY_ENCODING,
    wrap_in_struct,
    document_key,
    materialize,
    materialize_at,
)
from tallyworks.llm.edit_distance import is_similar
from tallyworks.llm.graph import connected_components
from tallyworks.llm.line_buckets import find_candidate_members
from tallyworks.llm.short_lines import select_candidate_forms, link_short_lines
from tallyworks.llm.simhash import SimHash, normalise
from tallyworks.llm.texts import ALPHANUMERIC, Texts
from tallyworks.operators.skew import HotKeys, tiled_join, lookup_join, salted_join
from tallyworks.workspace import new_scratch_path, short_lived_scratch

LINES_PER_PRODUCT = 600


@dataclass(frozen=True)
class LineMatching:
    """Settings for near-duplicate line matching.

    If either line has at most 64 characters, only ``min_similarity`` applies. Longer lines must also share a bucket.
    More blocks improve recall. Wider blocks reduce collisions between unrelated lines: use a few bits more than
    log2 of the line count. The SimHash has 64 extra check bits, of which at most ``max_check_distance`` may
    differ; they filter out accidental bucket collisions before any text is fetched.
    """

    min_similarity: float = 0.8
    n_blocks: int = 16
    block_bits: int = 32
    max_check_distance: int = 20
    seed: int = 0

    def __post_init__(self) -> None:
        if self.n_blocks < 1 or not 1 <= self.block_bits <= 64:
            raise ValueError("There must be at least one block, of 1 to 64 bits.")

    def simhash(self) -> SimHash:
        return SimHash.draw(self.n_blocks, self.block_bits, self.seed)


def dedup_lines(
    docs: DataFrame, matching: LineMatching = LineMatching(), drop_emptied: bool = False
) -> DataFrame:
    """Remove duplicate lines from ``text``, preserving all other columns of ``docs``.

    See :func:`line_report` for the rules. With ``drop_emptied``, also drop rows whose words were all removed.
    """
    cleaned = _clean_documents(docs, matching)
    if drop_emptied:
        cleaned = cleaned.filter("kept IS NOT NULL OR cleaned.n_removed = 0")
    return cleaned.select(
        col("row").withField("text", col("cleaned.text")).alias("row")
    ).select("row.*")


def line_report(docs: DataFrame, matching: LineMatching = LineMatching()) -> DataFrame:
    """Return ``(doc_id, text, n_lines, n_removed)`` for every row, where ``text`` is the deduplicated text.

    Lines are split on line feeds. In each connected component, the occurrence with the lowest ``doc_id`` and line
    number is kept verbatim. Lines without a letter or digit are always kept. Null text stays null and has no lines.
    Rows with the same ``doc_id`` and ``text`` count as one document and get the same result. Null ids sort first,
    and texts sharing an id are ordered by digest. Lines are compared in full, regardless of length. Other columns
    are ignored, and empty input returns an empty result.
    """
    return _clean_documents(docs, matching).select("doc.doc_id", "cleaned.*")


def _clean_documents(docs: DataFrame, matching: LineMatching) -> DataFrame:
    with_masks = wrap_in_struct(docs, document_key()).join(
        kept_lines(docs, matching), "doc", "left"
    )
    schema = "text string, n_lines bigint, n_removed bigint"
    cleaned = arrow_struct_column(
        _remove_dropped_lines, schema, "row.text", "kept.start", "kept.bits"
    )
    return with_masks.withColumn("cleaned", evaluate_once(cleaned))


def kept_lines(docs: DataFrame, matching: LineMatching) -> DataFrame:
    """Return ``(doc, kept)``, marking the first occurrence in each group of duplicate lines.

    Each entry of ``kept`` holds a bitmask, ``bits``, for the 64 lines beginning at ``start``.
    """
    path = new_scratch_path(docs.sparkSession, "kept-lines")
    with short_lived_scratch():
        lines = materialize(
            _distinct_lines(docs, matching), "lines", NO_DICTIONARY_ENCODING
        )
        duplicates = materialize(
            _find_duplicate_lines(docs, lines, matching), "later-lines"
        )
        first_lines = lookup_join(
            lines.select("line", "first"), duplicates, ["line"], "left_anti"
        ).select("first.*")
        by_chunk = first_lines.groupBy("doc", expr("line_no - line_no % 64 AS start"))
        masks = by_chunk.agg(
            expr("bit_or(shiftleft(1L, line_no % 64)) AS bits")
        ).groupBy("doc")
        return materialize_at(
            masks.agg(collect_list(struct("start", "bits")).alias("kept")), path
        )


def _distinct_lines(docs: DataFrame, matching: LineMatching) -> DataFrame:
    """Return ``(line, first, copies, buckets, check, form)`` for each distinct normalised line.

    Each row holds the line's hash, first occurrence, count and SimHash. Short lines need no buckets.
    ``form`` is populated for short lines and for any line that could be similar to a short one.
    """
    simhash = matching.simhash()
    min_similarity = matching.min_similarity

    def compute_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            lines, offsets = _split_lines(batch["text"])
            line_to_doc = segment_ids(offsets)
            for start in range(0, len(lines), LINES_PER_PRODUCT):
                forms = normalise(lines[start : start + LINES_PER_PRODUCT])
                non_empty = np.flatnonzero(np.diff(forms.offsets))
                line_hashes, blocks, check_bits = (
                    column[non_empty] for column in simhash.sign(forms)
                )
                is_short, candidate_forms = select_candidate_forms(
                    forms, min_similarity
                )
                doc_idx = line_to_doc[start + non_empty]
                is_long = ~is_short[non_empty]
                yield {
                    "doc": batch["doc"].take(doc_idx),
                    "line_no": start + non_empty - offsets[doc_idx],
                    "line": line_hashes,
                    "buckets": to_binary_array(
                        blocks[is_long].ravel(),
                        sizes_to_offsets(is_long * blocks.shape[1]),
                    ),
                    "check": check_bits,
                    "form": candidate_forms.take(non_empty),
                }

    keyed = docs.select(document_key(), "text")
    schema = f"doc {dict(keyed.dtypes)['doc']}, line_no int, line bigint, buckets binary, check bigint, form string"
    return (
        map_slices(keyed, compute_signatures, schema)
        .groupBy("line")
        .agg(
            F.min(struct("doc", "line_no")).alias("first"),
            count("*").alias("copies"),
            first("buckets").alias("buckets"),
            first("check").alias("check"),
            first("form").alias("form"),
        )
    )


def _find_duplicate_lines(
    docs: DataFrame, lines: DataFrame, matching: LineMatching
) -> DataFrame:
    """Return each ``line`` that shares a connected component with an earlier line."""
    members = materialize(
        find_candidate_members(lines, matching.max_check_distance),
        "line-buckets",
        NO_DICTIONARY_ENCODING,
    )
    candidates = lookup_join(
        lines.select("line", "first"),
        members.select("line").distinct(),
        ["line"],
        "left_semi",
    )
    texts = materialize(
        _line_texts(docs, candidates), "line-texts", NO_DICTIONARY_ENCODING
    )
    is_close = (
        bit_count(col("check").bitwiseXOR(col("other_check")))
        <= matching.max_check_distance
    )

    edges = materialize(
        link_short_lines(lines, matching.min_similarity), "short-line-links"
    )
    groups = connected_components(
        edges.union(
            _verify_pairs(_pairs_with_leader(members).filter(is_close), texts, matching)
        )
    )
    cross_group_edges = _verify_pairs(
        _pairs_across_groups(members, groups).filter(is_close), texts, matching
    )
    if not cross_group_edges.isEmpty():
        groups = connected_components(groups.union(cross_group_edges))
    line_groups = groups.toDF("line", "group")
    occurrences = lookup_join(lines.select("line", "first"), line_groups, ["line"])
    first_lines = occurrences.groupBy("group").agg(
        min_by("line", "first").alias("line")
    )
    return line_groups.select("line").join(first_lines, "line", "left_anti")


def _line_texts(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Return ``(line, text)``, reading each of ``lines`` from the document where it first occurs."""
    by_doc = lines.select("line", "first.*").groupBy("doc")
    positions = materialize(
        by_doc.agg(collect_list(struct("line", "line_no")).alias("wanted")),
        "wanted-lines",
    )
    keyed = docs.select(document_key(), "text")
    source_docs = lookup_join(keyed, positions.select("doc"), ["doc"], "left_semi")

    def extract_lines(texts: pa.Array, line_numbers: pa.Array) -> Columns:
        all_lines, offsets = _split_lines(texts)
        bounds = line_numbers.offsets.to_numpy()
        return {
            "picked": to_list_array(
                all_lines.take(_line_indices(line_numbers, offsets)), bounds - bounds[0]
            )
        }

    extracted = arrow_struct_column(
        extract_lines, "picked array<string>", "text", "wanted.line_no"
    )["picked"]
    zipped = arrays_zip("wanted.line", extracted)
    return (
        source_docs.join(positions, "doc")
        .select(inline(zipped))
        .toDF("line", "text")
        .distinct()
    )


def _pairs_with_leader(members: DataFrame) -> DataFrame:
    """Pair each line with its bucket's leader, the most frequent line.

    That line tends to be the original, and to lead every bucket of a near-duplicate cluster.
    """
    leaders = members.groupBy("bucket").agg(
        F.max(struct("copies", "line", "check")).alias("leader")
    )
    leaders = leaders.selectExpr(
        "bucket", "leader.line AS other_line", "leader.check AS other_check"
    )
    return salted_join(members, leaders, ["bucket"]).filter("line <> other_line")


def _pairs_across_groups(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the cross-group pairs in each bucket. Pairs within a bucket's largest group are never generated."""
    labelled = lookup_join(
        members.drop("copies"), groups.toDF("line", "group"), ["line"], "left"
    )
    grouped = labelled.withColumn("group", coalesce("group", "line"))
    sizes = (
        grouped.groupBy("bucket", "group")
        .count()
        .groupBy("bucket")
        .agg(
            max_by("group", "count").alias("largest"),
            (F.sum("count") - F.max("count")).alias("n_left"),
            F.sum("count").alias("n_right"),
        )
    )
    sizes = materialize(sizes.filter("n_left > 0"), "mixed-buckets")
    mixed = materialize(
        lookup_join(grouped, sizes.select("bucket", "largest"), ["bucket"]),
        "mixed-lines",
    )
    right = mixed.selectExpr(
        "bucket", "line AS other_line", "check AS other_check", "group AS other_group"
    )
    return tiled_join(mixed.filter("group <> largest"), right, "bucket", sizes).filter(
        "group <> other_group"
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, matching: LineMatching
) -> DataFrame:
    """Return the distinct ``(one, other)`` pairs whose normalised forms meet the similarity threshold."""

    def compare_texts(left: pa.Array, right: pa.Array) -> Columns:
        text_pairs = zip(_normalise_lines(left), _normalise_lines(right))
        return {
            "similar": [
                is_similar(*pair, matching.min_similarity) for pair in text_pairs
            ]
        }

    ordered = pairs.selectExpr(
        "least(line, other_line) AS one", "greatest(line, other_line) AS other"
    )
    with_texts = candidates = materialize(ordered.distinct(), "line-pairs")
    for side in ("other", "one"):
        side_texts = texts.select("line", "text").toDF(side, f"{side}_text")
        with_texts = HotKeys.probe(candidates, [side]).join(
            with_texts, side_texts, [side]
        )
    similar: Column = arrow_struct_column(
        compare_texts, "similar boolean", "one_text", "other_text"
    )["similar"]
    return materialize(with_texts.filter(similar).select("one", "other"), "line-links")


def _normalise_lines(lines: pa.Array) -> list[str]:
    forms = normalise(lines)
    return [
        form[:-1].decode()
        for form in to_binary_array(forms.codes, forms.offsets).to_pylist()
    ]


def _split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of lines, returning it with each text's offsets into that array."""
    lines = pc.split_pattern(texts, "\n")
    return lines.flatten(), lines.offsets.to_numpy().astype(np.int64)


def _line_indices(line_numbers: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Convert per-text lists of line numbers to indices into the flat array of lines."""
    return (
        np.repeat(offsets[:-1], line_numbers.value_lengths().fill_null(0).to_numpy())
        + line_numbers.flatten().to_numpy()
    )


def _remove_dropped_lines(texts: pa.Array, starts: pa.Array, bits: pa.Array) -> Columns:
    lines, offsets = _split_lines(texts)
    keep_mask = np.zeros(len(lines), bool)
    chunk_idx, bit_idx = np.nonzero(
        bits.flatten().to_numpy()[:, None] >> np.arange(64) & 1
    )
    keep_mask[_line_indices(starts, offsets)[chunk_idx] + bit_idx] = True
    unmarked_idx = np.flatnonzero(~keep_mask)
    unmarked_lines = Texts.of(lines.take(unmarked_idx))
    keep_mask[unmarked_idx] = (
        unmarked_lines.count(unmarked_lines.flags(ALPHANUMERIC)) == 0
    )
    keep_idx = np.flatnonzero(keep_mask)
    keep_offsets = np.searchsorted(keep_idx, offsets)
    joined = pc.binary_join(to_list_array(lines.take(keep_idx), keep_offsets), "\n")
    return {
        "text": pc.if_else(texts.is_valid(), joined, texts),
        "n_lines": np.diff(offsets),
        "n_removed": np.diff(offsets) - np.diff(keep_offsets),
    }
