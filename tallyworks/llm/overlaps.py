"""Exact Jaccard comparison of the sets that a candidate search grouped into cells, without creating a row per pair.

Overlapping cells form a *family*, which is split into blocks of bounded size. A *tile* is a pair of blocks. Each set
is replicated to the tiles that pair its block with the blocks of sets sharing a cell with it. Every pair therefore
belongs to exactly one tile, where a matrix product compares it and it is counted once.

A very large family of near-duplicates would still need a quadratic number of tiles. However, sets close enough to the
family's centre are guaranteed to match each other. Links within this *core* are counted without being compared.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from tallyworks.llm.arrays import (
    label_components,
    lookup_sorted,
    segment_ids,
    run_offsets,
)
from tallyworks.llm.batches import Columns, arrow_struct_column, map_groups
from tallyworks.llm.documents import materialize
from tallyworks.llm.graph import connected_components
from tallyworks.llm.shingles import shingle_sets
from tallyworks.operators.ranking import top_k_per_group
from tallyworks.operators.skew import lookup_join, salted_join

BLOCK_SETS = 256
BLOCK_SHINGLES = 500_000
CENTRE_SETS = 5
MATRIX_CELLS = 1 << 22
# Prevents floating-point rounding from dropping a pair whose similarity equals the threshold.
TOLERANCE = 1e-12


def exact_links(
    cells: DataFrame, sets: DataFrame, texts: DataFrame, threshold: float, width: int
) -> DataFrame:
    """Return ``(set_id, linked, n_near)``. A set may have several rows, and has none if it has no links.

    The edges to ``linked`` span each connected component. Summing ``n_near`` per set gives the number of documents
    in other sets whose similarity to it is at least ``threshold``.
    ``sets`` has columns ``(set_id, doc, copies, n_shingles)`` and ``texts`` has ``(doc, text)``.
    """
    families = connected_components(cells).toDF("set_id", "family")
    members = materialize(
        lookup_join(sets.drop("signature"), families, ["set_id"]), "members"
    )
    members = materialize(
        lookup_join(texts, members, ["doc"]).drop("doc").dropDuplicates(["set_id"]),
        "member-texts",
    )
    flagged = materialize(_with_core_flag(members, threshold, width), "graded")

    part_stats = materialize(_summarise_family_parts(flagged), "parts")
    block_id = xxhash64("family", "core", pmod("set_id", "n_blocks"))
    set_blocks = lookup_join(flagged, part_stats, ["family", "core"]).withColumn(
        "block", block_id
    )
    core_links = set_blocks.filter("core").selectExpr(
        "set_id", "least AS linked", "n_documents - copies AS n_near"
    )

    candidates = members.select("set_id", "copies", "text").join(
        _find_candidate_blocks(cells, set_blocks), "set_id"
    )
    replicated = candidates.withColumn("other", explode("others"))
    tiles = replicated.withColumns(
        {"low": least("block", "other"), "high": greatest("block", "other")}
    )
    verified_links = map_groups(
        tiles.drop("others", "other"),
        ["low", "high"],
        lambda tile: _compare(tile, threshold, width),
        "set_id bigint, linked bigint, n_near bigint",
    )
    return verified_links.union(core_links)


def _n_blocks() -> Column:
    return ceil(
        greatest(count("*") / BLOCK_SETS, F.sum("n_shingles") / BLOCK_SHINGLES)
    ).alias("n_blocks")


def _summarise_family_parts(flagged: DataFrame) -> DataFrame:
    aggregates = F.min("set_id").alias("least"), F.sum("copies").alias("n_documents")
    return flagged.groupBy("family", "core").agg(_n_blocks(), *aggregates)


def _with_core_flag(members: DataFrame, threshold: float, width: int) -> DataFrame:
    """Add a ``core`` flag to ``members`` and drop their text. Single-block families have no core.

    The centre ``C`` is the set of shingles found in a majority of a small sample of members. If two sets together
    lack ``r`` of its shingles and add ``a`` others, their similarity is at least ``(|C| - r) / (|C| + a)``.
    Each core set may use half of the margin that this bound allows.
    """

    def compute_centres(samples: pa.Array) -> Columns:
        centres = []
        for sample in samples:
            shingles, counts = np.unique(
                shingle_sets(sample.values, width)[0], return_counts=True
            )
            centres.append(shingles[2 * counts > len(sample)].tobytes())
        return {"centre": centres}

    def is_core(strings: pa.Array, centres: pa.Array) -> Columns:
        shingles, offsets = shingle_sets(strings, width)
        flags = []
        for shingle_set, centre in zip(
            np.split(shingles, offsets[1:-1]), centres.to_pylist()
        ):
            centre = np.frombuffer(centre, np.uint64)
            n_shared = len(lookup_sorted(centre, shingle_set)[0])
            deviation = (
                len(centre) - n_shared + threshold * (len(shingle_set) - n_shared)
            )
            flags.append(2 * deviation < (1 - threshold) * len(centre))
        return {"core": flags}

    large_families = materialize(
        members.groupBy("family")
        .agg(_n_blocks())
        .filter("n_blocks > 1")
        .select("family"),
        "large-families",
    )
    core_candidates = lookup_join(members, large_families, ["family"], "left_semi")
    samples = top_k_per_group(
        core_candidates, ["family"], ["set_id"], CENTRE_SETS
    ).groupBy("family")
    centres = samples.agg(collect_list("text").alias("sample"))
    centres = centres.select(
        "family",
        arrow_struct_column(compute_centres, "centre binary", "sample")["centre"].alias(
            "centre"
        ),
    )
    with_centres = salted_join(
        core_candidates, materialize(centres, "centres"), ["family"]
    )
    flagged = with_centres.withColumn(
        "core", arrow_struct_column(is_core, "core boolean", "text", "centre")["core"]
    ).drop("centre")
    small_family_members = lookup_join(
        members, large_families, ["family"], "left_anti"
    ).withColumn("core", lit(False))
    return flagged.unionByName(small_family_members).drop("text")


def _find_candidate_blocks(cells: DataFrame, set_blocks: DataFrame) -> DataFrame:
    """Return ``(set_id, block, others)``, where ``others`` lists the blocks of sets sharing a cell with this set.

    Pairs in which both sets belong to the core are excluded.
    """
    cell_members = materialize(
        cells.join(set_blocks.select("set_id", "block", "core"), "set_id"), "seats"
    )
    cell_blocks = cell_members.selectExpr(
        "leader", "block AS other", "core AS other_core"
    ).distinct()
    candidates = salted_join(cell_members, cell_blocks, ["leader"]).filter(
        "NOT (core AND other_core)"
    )
    return candidates.groupBy("set_id", "block").agg(
        collect_set("other").alias("others")
    )


def _compare(tile: pa.Table, threshold: float, width: int) -> Columns:
    """Find the links between a tile's two blocks, or within the block if it is paired with itself."""
    tile = tile.sort_by("set_id")
    ids, copies, block_ids = (
        tile[name].to_numpy() for name in ("set_id", "copies", "block")
    )
    shingles, offsets = shingle_sets(tile["text"].combine_chunks(), width)
    intersections = _intersection_sizes(shingles, segment_ids(offsets), len(ids))
    sizes = np.diff(offsets)
    adjacency = intersections >= (threshold - TOLERANCE) * (
        sizes[:, None] + sizes - intersections
    )
    side = ids if tile["low"][0] == tile["high"][0] else block_ids
    adjacency &= side[:, None] != side
    roots = label_components(len(ids), *np.nonzero(adjacency))
    has_links = adjacency.any(axis=1)
    return {
        "set_id": ids[has_links],
        "linked": ids[roots[has_links]],
        "n_near": adjacency[has_links] @ copies,
    }


def _intersection_sizes(
    shingles: np.ndarray, set_idx: np.ndarray, n_sets: int
) -> np.ndarray:
    """Count the shingles shared by each pair of sets, multiplying the incidence matrix in column chunks."""
    order = np.argsort(shingles)
    frequencies = np.diff(run_offsets(shingles[order]))
    rows = set_idx[order[np.repeat(frequencies > 1, frequencies)]]
    frequencies = frequencies[frequencies > 1]
    columns = np.repeat(np.arange(len(frequencies)), frequencies)
    intersections = np.zeros((n_sets, n_sets))
    step = MATRIX_CELLS // n_sets
    for start in range(0, len(frequencies), step):
        chunk_slice = slice(*np.searchsorted(columns, [start, start + step]))
        chunk = np.zeros((n_sets, min(step, len(frequencies) - start)), np.float32)
        chunk[rows[chunk_slice], columns[chunk_slice] - start] = 1
        intersections += chunk @ chunk.T
    return intersections
