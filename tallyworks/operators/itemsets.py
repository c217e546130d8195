"""Frequent itemset mining over baskets: rows with a sorted, deduplicated ``items`` array."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_append,
    array_intersect,
    array_remove,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from tallyworks.functions.columns import evaluate_once
from tallyworks.operators.baskets import build_baskets
from tallyworks.operators.skew import salted_join
from tallyworks.workspace import materialize

MIN_SUPPORT = 0.01
BROADCAST_BYTES = 32 << 20
# The distinct suffixes over k items have at most 3^k subsets in total, regardless of the number of baskets.
LAST_PASS_SUBSETS = 2_000_000
SAMPLE_SEED = 104729


@dataclass(frozen=True)
class Itemsets:
    """Mining result. ``frequent`` holds each itemset's sorted ``items`` and its count in ``baskets`` as ``freq``."""

    frequent: DataFrame
    baskets: DataFrame
    n_baskets: int

    def with_support(self) -> DataFrame:
        """Return the itemsets with their ``support``, the fraction of baskets that contain them."""
        return self.frequent.withColumn("support", col("freq") / max(self.n_baskets, 1))

    def without_one_item(self) -> DataFrame:
        """Return every split of an itemset into a single-item ``consequent`` and a non-empty ``antecedent``."""
        splits = (
            self.with_support()
            .filter(size("items") > 1)
            .withColumn("consequent", explode("items"))
        )
        return splits.withColumn(
            "antecedent", array_remove("items", col("consequent"))
        ).drop("items")

    def mark_closed_and_maximal(self) -> DataFrame:
        """Add the flags ``closed`` (no superset has the same frequency) and ``maximal`` (no superset is frequent).

        Frequency never increases as an itemset grows, so checking supersets with one more item is sufficient.
        """
        supersets = self.without_one_item().groupBy(col("antecedent").alias("items"))
        joined = self.with_support().join(
            supersets.agg(F.max("freq").alias("above")), "items", "left"
        )
        flags = {
            "closed": ~col("freq").eqNullSafe(col("above")),
            "maximal": col("above").isNull(),
        }
        return joined.withColumns(flags).drop("above")


def mine(baskets: DataFrame, min_support: float = MIN_SUPPORT) -> Itemsets:
    """Find all itemsets, of any size, with a support of at least ``min_support``.

    Uses pattern growth on projected tables instead of prefix trees. Each row represents ``n`` baskets with the
    prefix ``items`` and the suffix ``rest``. Each level counts the suffix items, prunes the infrequent ones, merges
    duplicate rows and materializes only the result. The next level extends the prefix with each suffix item on
    read. Once the number of possible suffix subsets is small enough, a single pass counts all remaining levels.
    """
    if not 0 < min_support <= 1:
        raise ValueError(
            f"min_support must be above 0 and at most 1, not {min_support}."
        )
    baskets = materialize(baskets.select("order_id", "items"), "baskets")
    n_baskets = baskets.count()
    # Use Fraction because 0.01 * 700 exceeds 7 in floating point.
    min_freq = math.ceil(Fraction(str(min_support)) * n_baskets)
    return Itemsets(
        reduce(DataFrame.union, _mine_levels(baskets, n_baskets, min_freq)),
        baskets,
        n_baskets,
    )


def compute_sample_size(
    min_support: float,
    slack: float = 0.25,
    relative_error: float = 0.1,
    failure_prob: float = 1e-10,
) -> int:
    """Return the number of baskets needed to estimate support within ``slack * min_support`` or ``relative_error``.

    By Bernstein's inequality, an itemset's error exceeds both bounds with probability at most ``failure_prob``.
    The worst case is the support at which the absolute and relative bounds are equal.
    """
    absolute_error = slack * min_support
    worst_support = min(absolute_error / relative_error, 0.5)
    return math.ceil(
        (2 * worst_support * (1 - worst_support) + 2 * absolute_error / 3)
        * math.log(2 / failure_prob)
        / absolute_error**2
    )


def mine_sampled_itemsets(
    order_items: DataFrame,
    min_support: float = MIN_SUPPORT,
    slack: float = 0.25,
    relative_error: float = 0.1,
) -> Itemsets:
    """Mine about :func:`compute_sample_size` whole orders, sampled by a hash of their id before any shuffle.

    The error depends only on the sample size. If there are fewer orders than that, the result is exact.
    """
    sample_size = compute_sample_size(min_support, slack, relative_error)
    n_orders = order_items.agg(approx_count_distinct("order_id")).first()[0]
    hash_bucket = pmod(xxhash64(lit(SAMPLE_SEED), "order_id"), lit(max(n_orders, 1)))
    return mine(
        build_baskets(order_items.filter(hash_bucket < sample_size)), min_support
    )


def _mine_levels(
    baskets: DataFrame, n_baskets: int, min_freq: int
) -> Iterator[DataFrame]:
    """Yield materialized ``(items, freq)`` tables that together contain every frequent itemset exactly once."""
    is_frequent = col("freq") >= min_freq
    projected = baskets.selectExpr(
        "slice(items, 1, 0) AS items", "items AS rest", "1L AS n"
    )
    for itemset_size in count(1):
        counts = (
            projected.withColumn("item", explode("rest"))
            .groupBy("items", "item")
            .agg(F.sum("n").alias("freq"))
        )
        frequent = materialize(counts.filter(is_frequent), "itemsets")
        yield frequent.select(array_append("items", col("item")).alias("items"), "freq")

        extensions = frequent.groupBy("items").agg(
            sort_array(collect_list("item")).alias("frequent")
        )
        extensions = extensions.filter(size("frequent") > 1)
        estimated_bytes, max_suffixes, max_subsets = extensions.selectExpr(
            "sum(octet_length(to_json(struct(*))) + 16 * size(frequent))",
            "sum(pow(2, size(frequent)))",
            "sum(pow(3, size(frequent)))",
        ).first()
        if not estimated_bytes:
            return
        pruned = _prune_projections(projected, extensions, estimated_bytes)
        if max_subsets <= LAST_PASS_SUBSETS:
            yield materialize(_count_subsets(pruned).filter(is_frequent), "itemsets")
            return
        # The first level has one row per basket, so merging is only worth a shuffle if duplicates are guaranteed.
        if itemset_size > 1 or n_baskets > max_suffixes:
            pruned = _merge_duplicate_projections(pruned)
        projected = _project_next_level(materialize(pruned, "trimmed-baskets"))


def _prune_projections(
    projected: DataFrame, extensions: DataFrame, estimated_bytes: int
) -> DataFrame:
    """Filter each ``rest`` to the ``frequent`` extensions of its prefix, keeping rows with at least two."""
    if estimated_bytes <= BROADCAST_BYTES:
        joined = projected.join(broadcast(extensions), "items")
    else:
        joined = salted_join(projected, extensions, ["items"])
    suffix = evaluate_once(array_intersect("frequent", "rest"))
    return joined.select("items", suffix.alias("rest"), "n").filter("size(rest) > 1")


def _project_next_level(pruned: DataFrame) -> DataFrame:
    """Build the next level's projections. They repeat each suffix many times, so prune before materializing."""
    exploded = pruned.selectExpr("*", "posexplode(slice(rest, 1, size(rest) - 1))")
    return exploded.selectExpr(
        "array_append(items, col) AS items",
        "slice(rest, pos + 2, size(rest)) AS rest",
        "n",
    )


def _count_subsets(pruned: DataFrame) -> DataFrame:
    """Return ``(items, freq)`` for each prefix plus every suffix subset of two or more items, enumerated by bitmask."""
    subset_masks = _merge_duplicate_projections(pruned).withColumn(
        "choice", expr("explode(sequence(3, shiftleft(1, size(rest)) - 1))")
    )
    extended_items = expr(
        "concat(items, filter(rest, (item, place) -> getbit(choice, place) = 1))"
    )
    return (
        subset_masks.filter("bit_count(choice) > 1")
        .groupBy(extended_items.alias("items"))
        .agg(F.sum("n").alias("freq"))
    )


def _merge_duplicate_projections(projected: DataFrame) -> DataFrame:
    return projected.groupBy("items", "rest").agg(F.sum("n").alias("n"))
