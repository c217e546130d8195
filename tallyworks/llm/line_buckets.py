"""Candidate generation for line deduplication: find lines that share a bucket with a likely near-duplicate.

Almost all buckets contain a single line, so this is the largest shuffle in line deduplication. Buckets are
hash-partitioned into shards, and each task packs the members for a shard into one binary value.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from tallyworks.llm.arrays import (
    to_binary_array,
    from_binary_array,
    lookup_sorted,
    run_offsets,
    hash64,
)
from tallyworks.llm.batches import Columns, buffer_slices, map_groups, map_slices
from tallyworks.operators import skew
from tallyworks.parallelism import get_shuffle_partitions

MEMBER_SCHEMA = "bucket bigint, line bigint, check bigint, copies tinyint"
MEMBER_DTYPE = np.dtype(
    [("bucket", "<i8"), ("line", "<i8"), ("check", "<i8"), ("copies", "i1")]
)
LINES_PER_SHARD = 1 << 16
SHARDS_PER_TASK = 8
PACKED_BYTES = 8 << 20
# Buckets above this size skip the pairwise check here, and all their members become candidates.
SCREENED_SIZE = 64


def find_candidate_members(lines: DataFrame, max_check_distance: int) -> DataFrame:
    """Return candidate bucket members as ``MEMBER_SCHEMA`` rows.

    The result includes every line whose check bits are within Hamming distance ``max_check_distance`` of another
    line in the same bucket. ``lines`` must be materialized, with columns ``line``, ``check``, ``copies`` and
    ``buckets`` (64-bit ids packed into one binary value). The output ``copies`` is the log2 of the input value.
    Members of hot buckets are spread across all shards.
    """
    n_shards = max(
        math.ceil(lines.count() / LINES_PER_SHARD),
        SHARDS_PER_TASK * get_shuffle_partitions(lines.sparkSession),
    )
    lines = lines.selectExpr(
        "buckets", "line", "check", "tinyint(log2(copies)) AS copies"
    )
    hot_buckets = _find_hot_buckets(lines)

    def pack_by_shard(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in buffer_slices(slices, PACKED_BYTES):
            members = _build_member_records(pa.Table.from_batches(chunk))
            shard_keys = members["bucket"].copy()
            in_hot_bucket = lookup_sorted(hot_buckets, members["bucket"])[0]
            shard_keys[in_hot_bucket] = members["line"][in_hot_bucket]
            shards = hash64(shard_keys) % n_shards
            order = np.argsort(
                shards.astype(np.min_scalar_type(n_shards)), kind="stable"
            )
            offsets = run_offsets(shards[order])
            yield {
                "shard": shards[order[offsets[:-1]]],
                "members": to_binary_array(members.take(order), offsets),
            }

    def filter_shard(shard: pa.Table) -> Columns:
        members = from_binary_array(shard["members"], MEMBER_DTYPE)
        members = members.take(np.argsort(members["bucket"]))
        is_candidate = _has_close_neighbour(
            members["check"], run_offsets(members["bucket"]), max_check_distance
        )
        is_candidate[lookup_sorted(hot_buckets, members["bucket"])[0]] = True
        return {name: members[name][is_candidate] for name in MEMBER_DTYPE.names}

    return map_groups(
        map_slices(lines, pack_by_shard, "shard bigint, members binary"),
        ["shard"],
        filter_shard,
        MEMBER_SCHEMA,
    )


def _build_member_records(lines: pa.Table | pa.RecordBatch) -> np.ndarray:
    n_buckets = (
        pc.binary_length(lines["buckets"]).to_numpy() // MEMBER_DTYPE["bucket"].itemsize
    )
    line_fields = (
        np.repeat(lines[name].to_numpy(), n_buckets) for name in MEMBER_DTYPE.names[1:]
    )
    return np.rec.fromarrays(
        [from_binary_array(lines["buckets"], MEMBER_DTYPE["bucket"]), *line_fields],
        dtype=MEMBER_DTYPE,
    )


def _find_hot_buckets(lines: DataFrame) -> np.ndarray:
    """Return the sorted ids of the largest buckets, estimated from a small sample.

    The estimate only affects load balancing, not which links are found.
    """

    def explode_buckets(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            {"bucket": _build_member_records(batch)["bucket"].copy()}
            for batch in slices
        )

    fraction = min(skew.SAMPLED_ROWS_PER_HOT_KEY / skew.HOT_FROM_ROWS, 1.0)
    sizes = (
        map_slices(lines.sample(fraction, seed=0), explode_buckets, "bucket bigint")
        .groupBy("bucket")
        .count()
    )
    largest = sizes.filter(col("count") >= fraction * skew.HOT_FROM_ROWS).orderBy(
        desc("count")
    )
    return np.sort(largest.limit(skew.MAX_HOT_KEYS).toArrow()["bucket"].to_numpy())


def _has_close_neighbour(
    check_bits: np.ndarray, offsets: np.ndarray, max_distance: int
) -> np.ndarray:
    """Flag members within Hamming distance ``max_distance`` of another member of the same bucket.

    Pairwise comparisons are vectorized across buckets. Members of buckets above ``SCREENED_SIZE`` are always flagged.
    """
    sizes = np.diff(offsets)
    is_candidate = np.repeat(sizes > SCREENED_SIZE, sizes)
    bucket_ends = np.repeat(offsets[1:], sizes)
    rows = np.flatnonzero(~is_candidate)
    for shift in range(1, SCREENED_SIZE):
        rows = rows[rows + shift < bucket_ends[rows]]
        matches = rows[
            np.bitwise_count(
                (check_bits[rows] ^ check_bits[rows + shift]).view(np.uint64)
            )
            <= max_distance
        ]
        is_candidate[matches] = is_candidate[matches + shift] = True
    return is_candidate
