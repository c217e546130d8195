"""Per-city reachability counts, computed without enumerating the paths through hubs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from tallyworks.operators.network import Network
from tallyworks.operators.ranking import top_k
from tallyworks.operators.skew import tiled_join, salted_join
from tallyworks.workspace import materialize, materialize_locally

# Each hub takes one bit of a 64-bit mask.
MAX_MASKED_HUBS = 64
REACH_SKETCH_LG_K = 11


def count_one_stop_reach(network: Network, n_hubs: int = MAX_MASKED_HUBS) -> DataFrame:
    """Return exact ``(city, n_direct, n_one_stop)`` counts for cities with an outgoing link.

    Most two-hop paths run through a few hubs, and cities that link to the same hubs reach the same
    destinations through them, so that count is computed once per hub set. The remaining paths are
    enumerated, and counted only if no hub connects their endpoints.
    """
    cities = _with_hub_masks(network, min(n_hubs, MAX_MASKED_HUBS))
    origins = cities.filter("n_out > 0").select("city", "n_out", "to_hubs")
    origins = salted_join(origins, _count_hub_reach(cities), ["to_hubs"], "left")
    return origins.join(
        _count_non_hub_reach(network, cities), "city", "left"
    ).selectExpr(
        "city",
        "n_out AS n_direct",
        "coalesce(n_through, 0) + coalesce(n_past, 0) - n_out - 1 AS n_one_stop",
    )


def estimate_reach(network: Network, legs: int = 3) -> DataFrame:
    """Return ``(city, n_direct, n_reach)``, estimating the cities within ``legs`` hops, including the city itself.

    Each city keeps a fixed-size HyperLogLog sketch and merges in its neighbours' sketches once per hop
    (Boldi, Rosa and Vigna, "HyperANF", 2011).
    """
    arcs = network.hops().union(network.stays())
    origin = col("src").alias("city")
    sketches = arcs.groupBy(origin).agg(
        hll_sketch_agg(xxhash64("dst"), REACH_SKETCH_LG_K).alias("sketch")
    )
    for _ in range(legs - 1):
        sketches = (
            network.attach(arcs, "dst", sketches)
            .groupBy(origin)
            .agg(hll_union_agg("sketch").alias("sketch"))
        )
    estimates = sketches.select("city", hll_sketch_estimate("sketch").alias("n_reach"))
    return network.cities.selectExpr("city", "n_out AS n_direct").join(
        estimates, "city"
    )


def _with_hub_masks(network: Network, n_hubs: int) -> DataFrame:
    """Return the cities with an ``is_hub`` flag and bitmasks of their adjacent hubs, ``to_hubs`` and ``from_hubs``."""
    n_paths = col("n_in").cast("double") * col("n_out")
    top_cities = top_k(network.cities, [n_paths.desc(), "city"], n_hubs)
    hubs = broadcast(
        materialize_locally(
            top_cities.selectExpr("city AS hub", "shiftleft(1L, rank - 1) AS bit")
        )
    )
    endpoints = network.hops().selectExpr(
        "stack(2, src, dst, true, dst, src, false) AS (city, hub, outgoing)"
    )
    masks = (
        endpoints.join(hubs, "hub")
        .groupBy("city")
        .agg(
            expr("bit_or(IF(outgoing, bit, 0)) AS to_hubs"),
            expr("bit_or(IF(outgoing, 0, bit)) AS from_hubs"),
        )
    )
    cities_with_masks = network.cities.join(masks, "city", "left").join(
        hubs.selectExpr("hub AS city", "true AS is_hub"), "city", "left"
    )
    return materialize(
        cities_with_masks.fillna({"to_hubs": 0, "from_hubs": 0, "is_hub": False}),
        "hub-masks",
    )


def _count_hub_reach(cities: DataFrame) -> DataFrame:
    """For each distinct ``to_hubs`` mask, count the cities directly reachable from any of its hubs."""
    src_masks = (
        cities.select("to_hubs")
        .distinct()
        .withColumn("bit", _explode_set_bits("to_hubs"))
    )
    dst_masks = (
        cities.groupBy("from_hubs")
        .count()
        .withColumn("bit", _explode_set_bits("from_hubs"))
    )
    key_counts = src_masks.groupBy("bit").agg(count("*").alias("n_left"))
    key_counts = key_counts.join(
        dst_masks.groupBy("bit").agg(count("*").alias("n_right")), "bit"
    )
    # Masks match once per shared hub, so keep only the lowest shared bit to avoid double counting.
    matches = tiled_join(src_masks, dst_masks, "bit", key_counts).filter(
        "to_hubs & from_hubs & ~shiftleft(-1L, bit) = 0"
    )
    return matches.groupBy("to_hubs").agg(F.sum("count").alias("n_through"))


def _count_non_hub_reach(network: Network, cities: DataFrame) -> DataFrame:
    """For each city, count the cities within zero to two hops that none of its hubs links to."""
    first_hop = network.attach(
        network.hops().union(network.stays()), "src", cities.select("city", "to_hubs")
    )
    non_hub_links = network.attach(
        network.hops(), "src", cities.filter("is_hub").select("city"), "left_anti"
    )
    second_hop = network.attach(
        non_hub_links.union(network.stays()), "dst", cities.select("city", "from_hubs")
    )
    paths = tiled_join(
        first_hop.selectExpr("src AS city", "to_hubs", "dst AS via"),
        second_hop.selectExpr("src AS via", "dst", "from_hubs"),
        "via",
        cities.selectExpr(
            "city AS via", "n_in AS n_left", "IF(is_hub, 1, n_out) AS n_right"
        ),
    )
    return (
        paths.filter("to_hubs & from_hubs = 0")
        .groupBy("city")
        .agg(count_distinct("dst").alias("n_past"))
    )


def _explode_set_bits(mask_col: str) -> Column:
    return expr(
        f"explode(filter(sequence(0, {MAX_MASKED_HUBS - 1}), place -> getbit({mask_col}, place) = 1))"
    )
