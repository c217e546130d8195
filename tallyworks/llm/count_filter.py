"""A log-frequency Bloom filter (Talbot and Osborne, "Smoothed Bloom Filter Language Models", 2007).

Each count is quantised to a *level* on a logarithmic scale, and an n-gram is inserted once per level up to its own.
A lookup probes successive levels until the first miss. False positives can therefore only overestimate a count, and
overestimating by several levels requires several consecutive false positives.

The filter is partitioned into *shards* by n-gram hash prefix, and each shard is sized for the entries it holds.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, pmod, sequence

from tallyworks.llm.arrays import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    sizes_to_offsets,
    random_hashes,
    run_offsets,
    hash64,
    sum_by_key,
)
from tallyworks.llm.batches import Columns, map_cogroups, map_groups, map_slices
from tallyworks.llm.documents import materialize
from tallyworks.llm.ngrams import partial_counts

GRAMS_PER_SHARD = 1 << 20
GRAMS_PER_VISIT = 1 << 23
LOOKUP_SCHEMA = "block bigint, shard bigint, grams array<bigint>"
# Each entry sets four bits in each of two 64-bit words, so a probe costs at most two memory reads.
MASK_BITS = 12
MASKS = np.bitwise_or.reduce(
    np.uint64(1) << (random_hashes(4 << MASK_BITS, 0) >> 58).reshape(4, -1)
)

LoadedFilter = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Scale:
    """Logarithmic quantisation scale. Level ``j`` (1-based) covers the counts in ``[floors[j - 1], floors[j])``."""

    floors: np.ndarray

    @classmethod
    def with_base(cls, base: float) -> "Scale":
        if base <= 1:
            raise ValueError("The base of the count scale must exceed 1.")
        floors = [1]
        while floors[-1] < 1 << 56:
            floors.append(math.ceil(floors[-1] * base))
        return cls(np.array(floors, np.float64))

    @property
    def level_type(self) -> np.dtype:
        """The smallest integer dtype that can represent every level."""
        return np.min_scalar_type(len(self.floors))

    def levels(self, counts: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.floors, counts, side="right")

    def counts(self, levels: np.ndarray) -> np.ndarray:
        """Return the geometric midpoint of each level's count range, or 0 for level 0."""
        return np.concatenate([[0], np.sqrt(self.floors[:-1] * (self.floors[1:] - 1))])[
            levels
        ]


@dataclass(frozen=True)
class CountFilter:
    """A sharded filter stored as a ``(shard, bits)`` table, with its size in bytes and its quantisation scale."""

    shards: DataFrame
    n_shards: int
    n_bytes: int
    scale: Scale

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        order: int,
        n_tokens: int,
        base: float,
        bits_per_entry: int,
    ) -> "CountFilter":
        """Count all n-grams in ``docs`` up to ``order``, using map-side aggregation and a single shuffle."""
        n_shards = max(math.ceil(order * n_tokens / GRAMS_PER_SHARD), 1)
        scale = Scale.with_base(base)

        def count_partition(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for grams, counts in partial_counts(slices, order):
                yield group_by_shard(n_shards, grams, n=counts)

        def build_shard(partials: pa.Table) -> Columns:
            grams, counts = (
                partials[name].combine_chunks().flatten().to_numpy()
                for name in ("grams", "n")
            )
            grams, counts = sum_by_key(grams.view(np.uint64), counts)
            levels = scale.levels(counts)
            words = np.zeros(math.ceil(levels.sum() * bits_per_entry / 64), np.uint64)
            for level, salts in enumerate(_level_salts(levels.max()), 1):
                grams = grams[levels >= level]
                levels = levels[levels >= level]
                for salt in salts:
                    np.bitwise_or.at(words, *_hash_to_slots(grams, salt, len(words)))
            return {"shard": partials["shard"][:1], "bits": [words.tobytes()]}

        partials_df = map_slices(
            docs.select("text"),
            count_partition,
            "shard bigint, grams array<bigint>, n array<int>",
        )
        shards = materialize(
            map_groups(
                partials_df, ["shard"], build_shard, "shard bigint, bits binary"
            ),
            "count-filter",
        )
        return cls(
            shards,
            n_shards,
            shards.selectExpr("coalesce(sum(length(bits)), 0)").first()[0],
            scale,
        )

    def load(self) -> LoadedFilter:
        """Collect the filter to the driver as a bit array plus each shard's start offset and size.

        Empty shards point to the first word, which is always zero.
        """
        words = np.zeros(1 + self.n_bytes // 8, np.uint64)
        offset = 1
        starts = np.zeros(self.n_shards, np.int64)
        sizes = np.ones(self.n_shards, np.uint64)
        for shard, bits in self.shards.toLocalIterator():
            shard_words = np.frombuffer(bits, np.uint64)
            starts[shard], sizes[shard], words[offset : offset + len(shard_words)] = (
                offset,
                len(shard_words),
                shard_words,
            )
            offset += len(shard_words)
        return words, starts, sizes

    def answer(self, lookups: DataFrame, max_grams: int) -> DataFrame:
        """Return ``(block, shard, levels)`` for ``LOOKUP_SCHEMA`` rows holding at most ``max_grams`` n-grams in total.

        Each shard's lookups are salted by block into as many groups as needed to keep the group size bounded.
        """
        scale = self.scale
        n_groups = max(math.ceil(max_grams / self.n_shards / GRAMS_PER_VISIT), 1)

        def probe_shard(lookup_group: pa.Table, shard: pa.Table) -> Columns:
            grams = lookup_group["grams"].combine_chunks()
            words = (
                from_binary_array(shard["bits"], np.uint64)
                if len(shard)
                else np.zeros(1, np.uint64)
            )
            shard_filter = (
                words,
                np.zeros(1, np.int64),
                np.array([len(words)], np.uint64),
            )
            levels = read_levels(
                shard_filter, scale, grams.flatten().to_numpy().view(np.uint64)
            )
            packed_levels = to_binary_array(
                levels.astype(scale.level_type),
                sizes_to_offsets(grams.value_lengths().to_numpy()),
            )
            return {
                "block": lookup_group["block"],
                "shard": lookup_group["shard"],
                "levels": packed_levels,
            }

        salted_lookups = lookups.withColumn(
            "party", pmod("block", lit(n_groups)).cast("int")
        )
        replicated_shards = self.shards.withColumn(
            "party", explode(sequence(lit(0), lit(n_groups - 1)))
        )
        return map_cogroups(
            salted_lookups,
            replicated_shards,
            ["shard", "party"],
            probe_shard,
            "block bigint, shard bigint, levels binary",
        )


def group_by_shard(
    n_shards: int, grams: np.ndarray, **extra_columns: np.ndarray
) -> Columns:
    """Group n-grams and any ``extra_columns`` into one row of arrays per ``shard``. ``grams`` must be ascending."""
    shard_ids = _scale_to_range(grams, n_shards)
    offsets = run_offsets(shard_ids)
    list_columns = {
        name: to_list_array(values, offsets)
        for name, values in {"grams": grams.view(np.int64), **extra_columns}.items()
    }
    return {"shard": shard_ids[offsets[:-1]], **list_columns}


def read_counts(
    loaded_filter: LoadedFilter, scale: Scale, grams: np.ndarray
) -> np.ndarray:
    """Look up the approximate count of each n-gram in a loaded filter."""
    return scale.counts(read_levels(loaded_filter, scale, grams))


def read_levels(
    loaded_filter: LoadedFilter, scale: Scale, grams: np.ndarray
) -> np.ndarray:
    words, starts, sizes = loaded_filter
    levels = np.zeros(len(grams), np.int64)
    present = np.arange(len(grams))
    shard_ids = _scale_to_range(grams, len(starts))
    shard_start = starts[shard_ids]
    shard_size = sizes[shard_ids]
    for level, salts in enumerate(_level_salts(len(scale.floors) - 1), 1):
        for salt in salts:
            slots, masks = _hash_to_slots(grams[present], salt, shard_size[present])
            present = present[words[shard_start[present] + slots] & masks == masks]
        if not len(present):
            break
        levels[present] = level
    return levels


def _level_salts(n_levels: int) -> np.ndarray:
    return random_hashes(2 * n_levels, 1).reshape(-1, 2)


def _hash_to_slots(
    grams: np.ndarray, salt: np.uint64, n_words: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = hash64(grams + salt)
    return (
        _scale_to_range(hashes, n_words),
        MASKS[(hashes & (1 << MASK_BITS) - 1).view(np.int64)],
    )


def _scale_to_range(hashes: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    """Map each hash to ``[0, size)`` using its leading bits. The mapping preserves sort order."""
    return ((hashes >> 32) * size >> 32).view(np.int64)
