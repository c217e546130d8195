"""Chosen Path search from Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018).

Each run starts with all sets in one bucket. A bucket samples ``1 / threshold`` signature positions on average and
splits on the token at each one. In expectation, a pair at the threshold therefore collides in one child bucket at
every depth, while less similar pairs are separated. Small buckets are searched by brute force. Dense buckets, in
which most sets are similar, do not benefit from splitting and are emitted as they are.

The output is *cells*: groups of sets, keyed by a leader's ID, whose pairs are candidates for exact comparison.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tallyworks.llm.arrays import label_components, sizes_to_offsets
from tallyworks.llm.batches import Columns, map_slices
from tallyworks.llm.documents import materialize
from tallyworks.llm.shingles import SIGNATURE_TOKENS, TOKEN_DTYPE
from tallyworks.operators.skew import lookup_join

EXPECTED_DEPTH = 4


class Level(NamedTuple):
    """One level of the search tree: its input sets, its small-bucket members, and its dense buckets as cells."""

    sets: DataFrame
    small: DataFrame
    dense: DataFrame


@dataclass(frozen=True)
class ChosenPaths:
    """Finds pairs at similarity ``threshold`` with probability ``recall``; recall is higher for more similar pairs."""

    threshold: float = 0.8
    recall: float = 0.999
    small_bucket: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0.2 <= self.threshold <= 1 and 0 < self.recall <= 0.999_999):
            raise ValueError(
                "The threshold must lie between 0.2 and 1, and the recall between 0 and 0.999999."
            )

    def cells(self, sets: DataFrame) -> DataFrame:
        """Return ``(leader, set_id)`` from a materialized table with one ``set_id`` and ``signature`` per distinct set.

        The initial runs ensure that a pair is either found or still shares a bucket beyond ``EXPECTED_DEPTH``. Only
        sets that get that deep need additional runs, which repeat until the recall target is met for the actual depths.
        """
        active_sets, depths, levels = sets.select("set_id", "signature"), [], []
        while n_runs := self.runs_needed(depths):
            new_levels = list(
                self._descend(active_sets, range(len(depths), len(depths) + n_runs))
            )
            if not depths and len(new_levels) > EXPECTED_DEPTH:
                active_sets = materialize(new_levels[EXPECTED_DEPTH].sets, "deep-sets")
            depths += [len(new_levels)] * n_runs
            levels += new_levels
        small_buckets = reduce(DataFrame.union, (level.small for level in levels)).join(
            sets, "set_id"
        )
        return reduce(
            DataFrame.union,
            (level.dense for level in levels),
            self._brute_force(small_buckets),
        ).distinct()

    def runs_needed(self, depths: list[int]) -> int:
        """Return the number of runs still needed, given the depths of the completed runs.

        The false negative budget is split between the initial runs and the additional runs.
        """
        n_runs = 0
        depth = max(depths, default=EXPECTED_DEPTH)
        while self.expected_recall(depths + [depth] * n_runs) < (1 + self.recall) / 2:
            n_runs += 1
        return n_runs

    def expected_recall(self, depths: list[int]) -> float:
        """Return the probability that a pair at the threshold shares a bucket at the full depth of at least one run."""
        match_rates = np.arange(SIGNATURE_TOKENS + 1) / SIGNATURE_TOKENS
        extra_branch_prob, n_branches = math.modf(1 / self.threshold)
        survival_probs = [np.ones_like(match_rates)]
        for _ in range(max(depths, default=0)):
            miss_prob = 1 - match_rates * survival_probs[-1]
            survival_probs.append(
                1
                - miss_prob**n_branches
                * (1 - extra_branch_prob + extra_branch_prob * miss_prob)
            )
        hit_prob = 1 - np.prod([1 - survival_probs[depth] for depth in depths], axis=0)
        return float((self._agreement_odds() * hit_prob)[self._min_agreement() :].sum())

    def _agreement_odds(self) -> np.ndarray:
        """Return the binomial distribution of the number of matching tokens for a pair at the threshold."""
        n, p = SIGNATURE_TOKENS, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )

    def _min_agreement(self) -> int:
        """Return the minimum token matches for a similar pair. Uses a quarter of the false negative budget."""
        return int(
            np.searchsorted(np.cumsum(self._agreement_odds()), (1 - self.recall) / 4)
        )

    def _descend(self, sets: DataFrame, runs: range) -> Iterator[Level]:
        """Yield each level for all ``runs`` at once, until every bucket is either small or dense."""
        root_buckets = transform(
            lit(list(runs)), lambda run: xxhash64(lit(self.seed), run)
        )
        nodes = sets.withColumn("bucket", explode(root_buckets))
        sample_key = xxhash64("set_id", "bucket")
        while True:
            children = self._split(nodes)
            bucket_stats = children.groupBy("bucket").agg(
                count("*").alias("size"),
                F.min("set_id").alias("leader"),
                min_by("set_id", sample_key).alias("one_probe"),
                max_by("set_id", sample_key).alias("other_probe"),
            )
            collisions = materialize(
                lookup_join(
                    children,
                    materialize(bucket_stats.filter("size > 1"), "sizes"),
                    ["bucket"],
                ),
                "buckets",
            )
            is_small = col("size") <= self.small_bucket
            small_buckets = collisions.filter(is_small).select("bucket", "set_id")
            large_buckets = collisions.filter(~is_small)
            if large_buckets.count() == 0:
                yield Level(
                    sets, small_buckets, large_buckets.select("leader", "set_id")
                )
                return
            large_buckets = materialize(
                lookup_join(sets, large_buckets, ["set_id"]), "large-buckets"
            )
            with_density = lookup_join(
                large_buckets,
                materialize(self._density(large_buckets), "density"),
                ["bucket"],
            )
            yield Level(
                sets,
                small_buckets,
                with_density.filter("dense").select("leader", "set_id"),
            )
            nodes = with_density.filter("NOT dense")
            if nodes.count() == 0:
                return
            sets = nodes.select("set_id", "signature").distinct()

    def _split(self, nodes: DataFrame) -> DataFrame:
        """Return ``(set_id, bucket)`` for the next level. Split positions are derived from the parent bucket's hash."""
        n_branches_sql = (
            f"int({1 / self.threshold!r}D + pmod(xxhash64(bucket), 65536) / 65536)"
        )
        position_sql = f"int(pmod(xxhash64(bucket, branch), {SIGNATURE_TOKENS}))"
        branches = nodes.withColumn(
            "branch", expr(f"explode(sequence(1, {n_branches_sql}))")
        )
        return branches.selectExpr(
            "set_id",
            f"xxhash64(bucket, branch, {_signature_token_sql('signature', position_sql)}) AS bucket",
        )

    def _density(self, large_buckets: DataFrame) -> DataFrame:
        """Return ``(bucket, dense)``, estimated by comparing two randomly sampled members of each bucket."""
        probes = large_buckets.filter("set_id IN (one_probe, other_probe)").groupBy(
            "bucket"
        )
        pairs = probes.agg(
            F.min("signature").alias("one"), F.max("signature").alias("other")
        )
        match_sql = f"{_signature_token_sql('one', 'place')} = {_signature_token_sql('other', 'place')}"
        agreement_sql = (
            f"size(filter(sequence(0, {SIGNATURE_TOKENS - 1}), place -> {match_sql}))"
        )
        return pairs.selectExpr(
            "bucket", f"{agreement_sql} >= {self._min_agreement()} AS dense"
        )

    def _brute_force(self, members: DataFrame) -> DataFrame:
        """Compare signatures pairwise in each small bucket. Each connected component of similar sets forms a cell."""
        min_agreement = self._min_agreement()

        def find_cells(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch_slice in slices:
                set_ids, signatures = batch_slice["members"].flatten().flatten()
                tokens = np.frombuffer(
                    b"".join(signatures.to_pylist()), TOKEN_DTYPE
                ).reshape(-1, SIGNATURE_TOKENS)
                offsets = sizes_to_offsets(
                    batch_slice["members"].value_lengths().to_numpy()
                )
                leaders = _cluster_similar_rows(tokens, offsets, min_agreement)
                matched_rows = np.flatnonzero(np.bincount(leaders)[leaders] > 1)
                yield {
                    "leader": set_ids.take(leaders[matched_rows]),
                    "set_id": set_ids.take(matched_rows),
                }

        sorted_members = sort_array(collect_list(struct("set_id", "signature"))).alias(
            "members"
        )
        buckets = members.groupBy("bucket").agg(sorted_members).select("members")
        return map_slices(buckets, find_cells, "leader bigint, set_id bigint")


def _cluster_similar_rows(
    tokens: np.ndarray, offsets: np.ndarray, min_agreement: int
) -> np.ndarray:
    """Return the index of the first row in each row's cell.

    Comparisons are vectorized across buckets: each pass compares row ``i`` with row ``i + shift`` of the same bucket.
    """
    bucket_sizes = np.diff(offsets)
    bucket_ends = np.repeat(offsets[1:], bucket_sizes)
    rows = np.arange(len(tokens))
    leaders = rows
    for shift in range(1, bucket_sizes.max()):
        rows = rows[rows + shift < bucket_ends[rows]]
        unmerged = rows[leaders[rows] != leaders[rows + shift]]
        similar = unmerged[
            np.count_nonzero(tokens[unmerged] == tokens[unmerged + shift], axis=1)
            >= min_agreement
        ]
        if len(similar):
            leaders = label_components(
                len(tokens), leaders[similar], leaders[similar + shift]
            )[leaders]
    return leaders


def _signature_token_sql(signature_column: str, position_sql: str) -> str:
    return f"substring({signature_column}, {TOKEN_DTYPE.itemsize} * {position_sql} + 1, {TOKEN_DTYPE.itemsize})"
