"""Two-hop paths, directed triangles and shortest paths."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    explode,
    expr,
    lit,
    when,
)

from tallyworks.operators.network import Network, MessagePasser
from tallyworks.operators.skew import tiled_join
from tallyworks.parallelism import ensure_min_partitions
from tallyworks.workspace import materialize, new_scratch_path, write_table


def count_two_hop_paths(network: Network) -> DataFrame:
    """Return ``(start_city, via_city, end_city, n_paths)`` for two-hop paths, including self-loops and round trips.

    Parallel edges are counted by multiplying weights rather than enumerated. The output is still quadratic
    in a hub's degree, so a tiled join spreads each hub's paths across many tasks.
    """
    first_hop = network.links.selectExpr(
        "src AS start_city", "dst AS via_city", "weight AS n_first"
    )
    second_hop = network.links.selectExpr(
        "src AS via_city", "dst AS end_city", "weight AS n_second"
    )
    key_counts = network.cities.selectExpr(
        "city AS via_city", "n_in AS n_left", "n_out AS n_right"
    )
    paths = tiled_join(first_hop, second_hop, "via_city", key_counts)
    return paths.selectExpr(
        "start_city", "via_city", "end_city", "n_first * n_second AS n_paths"
    )


def connections(edges: DataFrame, start: str, via: str, end: str) -> DataFrame:
    """Return the airports of each path from ``start`` through ``via`` to ``end``, provided ``end`` has departures."""
    out_edges = materialize(
        edges.filter(col("src").isin(start, via, end)), "connections"
    )
    first_hop = out_edges.filter(
        (col("src") == start) & (col("dst") == via)
    ).selectExpr(
        "dst AS via",
        "origin_airport_id AS start_airport_id",
        "dest_airport_id AS via_arrival_airport_id",
    )
    end_has_departures = not out_edges.filter(col("src") == end).isEmpty()
    second_hop = out_edges.filter(
        (col("src") == via) & (col("dst") == end) & lit(end_has_departures)
    ).selectExpr(
        "src AS via",
        "origin_airport_id AS via_departure_airport_id",
        "dest_airport_id AS end_airport_id",
    )
    side_flags = first_hop.selectExpr("via", "1 AS n_left", "0 AS n_right").union(
        second_hop.selectExpr("via", "0", "1")
    )
    key_counts = side_flags.groupBy("via").sum().toDF(*side_flags.columns)
    return tiled_join(first_hop, second_hop, "via", key_counts).drop("via")


def count_directed_triangles(network: Network) -> DataFrame:
    """Return ``(city, n_round_trips)``, the number of directed triangles containing each city.

    Each triangle is found once, at the link opposite its highest-degree city. Adjacency lists therefore hold
    only higher-degree neighbours: at most ``sqrt(2 * n_links)`` per city, and almost none for a hub.
    """
    degrees = network.cities.selectExpr("city", "n_in + n_out AS degree")
    hops = network.attach(
        network.hops(), "src", degrees.withColumnRenamed("degree", "src_degree")
    )
    hops = network.attach(
        hops, "dst", degrees.withColumnRenamed("degree", "dst_degree")
    )
    dst_ranks_higher = expr(
        "src_degree < dst_degree OR (src_degree = dst_degree AND src < dst)"
    )
    adjacency = hops.groupBy(
        when(dst_ranks_higher, col("src")).otherwise(col("dst")).alias("city")
    ).agg(
        collect_list(when(dst_ranks_higher, col("dst"))).alias("onward"),
        collect_list(when(~dst_ranks_higher, col("src"))).alias("inward"),
    )
    adjacency = materialize(adjacency, "busier-neighbours")

    edges = ensure_min_partitions(network.hops(), "src", "dst")
    edges = network.attach(
        edges, "src", adjacency.select("city", "inward").filter("size(inward) > 0")
    )
    edges = network.attach(edges, "dst", adjacency.select("city", "onward"))
    triangles = edges.select(
        "src", "dst", explode(array_intersect("onward", "inward")).alias("third")
    )
    vertices = triangles.select(
        explode(array("src", "dst", "third")).alias("city"), lit(1).alias("n")
    )
    zero_counts = degrees.filter("degree > 0").select("city", lit(0).alias("n"))
    return (
        vertices.union(zero_counts)
        .groupBy("city")
        .agg(F.sum("n").alias("n_round_trips"))
    )


def find_shortest_paths(network: Network, start: str) -> DataFrame:
    """Return ``(city, legs, previous_city)`` by breadth-first search from ``start``, with nulls if unreachable.

    Ties for the predecessor ``previous_city`` are broken by smallest name. Each iteration joins only the
    current frontier and writes only the newly visited cities.
    """
    spark = network.cities.sparkSession
    message_passer = MessagePasser(network)
    is_start = col("city") == start
    frontier = network.cities.filter(is_start).select("id")
    levels_path = new_scratch_path(spark, "levels")
    for depth in count():
        frontier = write_table(frontier, f"{levels_path}/legs={depth}")
        visited = spark.read.schema("id bigint, legs int").parquet(levels_path)
        if frontier.isEmpty():
            break
        frontier = message_passer.neighbours(frontier).join(visited, "id", "left_anti")

    distances = network.cities.join(visited, "id").select("city", "legs")
    incoming_paths = network.attach(network.hops(), "src", distances).selectExpr(
        "dst AS city", "named_struct('legs', legs + 1, 'previous_city', src) AS way"
    )
    initial_path = when(
        is_start, expr("named_struct('legs', 0, 'previous_city', NULL)")
    )
    candidate_paths = incoming_paths.union(network.cities.select("city", initial_path))
    return (
        candidate_paths.groupBy("city")
        .agg(F.min("way").alias("way"))
        .select("city", "way.*")
    )
