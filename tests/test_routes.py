import random
from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallyworks.jobs.routes import HUB, RouteHistoryTable
from tallyworks.operators import components, paths, reach
from tallyworks.operators.network import Network
from tallyworks.operators.pagerank import pagerank
from tallyworks.plans import routes_sql
from tallyworks.plans import routes as plans
from tests import by_hand
from tests.support import assert_matches_sql, assert_rows, create_df

# Airport and city for origin, then destination. Includes a duplicate row, a parallel edge and an arrival-only city.
SMALL_GRAPH = ["1A2B", "1A2B", "5A2B", "1A3C", "2B3C", "3C1A", "3C4D"]


def build_network(spark, edges) -> Network:
    return Network.of(
        create_df(
            spark,
            "src string, dst string, weight bigint",
            [(*edge, 1) for edge in set(edges)],
        )
    )


def read_city_pairs(data_dir: str) -> list[tuple[str, str]]:
    flights = by_hand.read_table_rows(data_dir, "flights")
    return [
        (src, dst)
        for _, _, src, _, dst in flights
        if src is not None and dst is not None
    ]


def build_adjacency_sets(edges) -> dict[str, set[str]]:
    neighbours = {city: set() for edge in edges for city in edge}
    for src, dst in edges:
        neighbours[src] |= {dst} - {src}
    return neighbours


def find_reachable_cities(
    neighbours: dict[str, set[str]], origin: str, max_hops: int
) -> set[str]:
    reachable = {origin}
    for _ in range(max_hops):
        reachable = reachable.union(*(neighbours[city] for city in reachable))
    return reachable


def test_pagerank_with_and_without_arrival_only_cities(spark):
    network = Network.of_routes(
        create_df(spark, "flights", [(date(2023, 1, 1), *row) for row in SMALL_GRAPH])
    )
    expected_origin_ranks = {"A": 1.107945, "B": 0.769112, "C": 1.122943}
    expected_all_ranks = {"A": 0.906759, "B": 0.854313, "C": 1.332168, "D": 0.906759}
    assert dict(pagerank(network.between_origins()).collect()) == pytest.approx(
        expected_origin_ranks, abs=1e-6
    )
    assert dict(pagerank(network).collect()) == pytest.approx(
        expected_all_ranks, abs=1e-6
    )


@pytest.mark.parametrize("data", ["medium_dir", "odd_dir"])
def test_converged_pagerank_matches_linear_system_solution(spark, request, data):
    data_dir = request.getfixturevalue(data)
    edges = read_city_pairs(data_dir)
    city_index = {city: i for i, city in enumerate(build_adjacency_sets(edges))}
    flight_counts = np.zeros((len(city_index), len(city_index)))
    for src, dst in edges:
        flight_counts[city_index[dst], city_index[src]] += 1
    transition_matrix = flight_counts / np.maximum(flight_counts.sum(axis=0), 1)
    ranks = np.linalg.solve(
        np.eye(len(city_index)) - 0.85 * transition_matrix,
        np.full(len(city_index), 0.15),
    )
    expected = dict(zip(city_index, ranks / ranks.mean()))
    assert dict(
        plans.traffic_pagerank_converged(spark, data_dir).collect()
    ) == pytest.approx(expected, rel=0.001)


@pytest.mark.parametrize("data", ["medium_dir", "odd_dir"])
def test_estimated_reach_approximates_breadth_first_search(spark, request, data):
    data_dir = request.getfixturevalue(data)
    neighbours = build_adjacency_sets(read_city_pairs(data_dir))
    rows = plans.three_leg_reach_approx(spark, data_dir).collect()
    assert sorted(row.city for row in rows) == sorted(neighbours)
    for city, n_direct, n_reach in rows:
        assert n_direct == len(neighbours[city])
        assert n_reach == pytest.approx(
            len(find_reachable_cities(neighbours, city, 3)), rel=0.1, abs=2
        )


@pytest.mark.usefixtures("everything_is_hot")
@pytest.mark.parametrize(
    ("plan", "sql"),
    [
        (plans.route_edges, routes_sql.ROUTE_EDGES),
        (plans.two_hop_paths, routes_sql.TWO_HOP_PATHS),
        (plans.paths_via_city, routes_sql.PATHS_VIA_CITY),
        (plans.three_leg_round_trips, routes_sql.THREE_LEG_ROUND_TRIPS),
        (plans.monthly_pagerank, routes_sql.MONTHLY_PAGERANK),
        (plans.fewest_legs_from_hub, routes_sql.SHORTEST_PATHS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_salting_hub_keys_preserves_results(spark, odd_dir, plan, sql):
    assert_matches_sql(plan(spark, odd_dir), odd_dir, sql)


@pytest.mark.usefixtures("everything_is_hot")
@pytest.mark.parametrize("n_hubs", [0, 3, 64])
def test_one_stop_reach_is_exact_for_any_number_of_hubs(spark, n_hubs):
    rng = random.Random(n_hubs)
    cities = [str(i) for i in range(120)] + ["0", "1"] * 30
    edges = [(rng.choice(cities), rng.choice(cities)) for _ in range(500)]
    neighbours = build_adjacency_sets(edges)
    expected = [
        (
            city,
            len(direct),
            len(find_reachable_cities(neighbours, city, 2) - direct - {city}),
        )
        for city, direct in neighbours.items()
        if direct
    ]
    assert_rows(
        reach.count_one_stop_reach(build_network(spark, edges), n_hubs), expected
    )


def test_counts_billions_of_hub_paths_without_materializing_them(spark):
    n_spokes = 60_000
    spokes_df = spark.range(n_spokes).selectExpr(
        "string(id) AS city", f"string((id + 1) % {n_spokes}) AS next"
    )
    wheel_graph = Network.of(
        spokes_df.selectExpr(
            "stack(3, 'hub', city, city, 'hub', city, next) AS (src, dst)",
            "1 AS weight",
        )
    )
    counts_df = (
        reach.count_one_stop_reach(wheel_graph)
        .groupBy("n_direct", "n_one_stop")
        .count()
    )
    assert_rows(counts_df, [(n_spokes, 0, 1), (2, n_spokes - 2, n_spokes)])
    assert_rows(
        paths.count_directed_triangles(wheel_graph).groupBy("n_round_trips").count(),
        [(n_spokes, 1), (2, n_spokes)],
    )


def test_connected_components_contracts_long_chain_in_few_iterations(
    spark, monkeypatch
):
    contractions = []
    original_fn = components._least_id_nearby
    monkeypatch.setattr(
        components,
        "_least_id_nearby",
        lambda network: contractions.append(1) or original_fn(network),
    )
    chain_edges = [(f"c{i:05d}", f"c{i + 1:05d}") for i in range(2000)]
    components_df = components.connected_components(
        build_network(spark, [*chain_edges, ("y", "x"), ("z", "z")])
    )
    assert_rows(
        components_df.groupBy("component", "n_cities").count(),
        [("c00000", 2001, 2001), ("x", 2, 2), ("z", 1, 1)],
    )
    assert len(contractions) <= 5


def test_shortest_paths_are_null_for_unknown_source(spark):
    assert_rows(
        paths.find_shortest_paths(build_network(spark, [("a", "b")]), HUB),
        [("a", None, None), ("b", None, None)],
    )


def test_paths_via_city_accepts_any_cities_but_requires_destination_with_departures(
    spark, odd_dir
):
    assert (
        plans.paths_via_city(spark, odd_dir, "Chain 9", "Chain 10", "Chain 11").count()
        == 1
    )
    assert (
        plans.paths_via_city(spark, odd_dir, "Chain 10", "Chain 11", "Chain 12").count()
        == 0
    )
    assert plans.paths_via_city(spark, odd_dir, "Loop", "Loop", "Loop").count() == 1


def test_route_edges_writes_graph_and_reports_flights_with_null_city(
    spark, odd_dir, tmp_path, capsys
):
    plans.route_edges(spark, odd_dir, str(tmp_path))
    edges = read_city_pairs(odd_dir)
    assert_rows(
        spark.read.parquet(str(tmp_path / "vertices")), {(src,) for src, _ in edges}
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "edges")), odd_dir, routes_sql.ROUTE_EDGES
    )
    assert (
        f"without a city: {len(by_hand.read_table_rows(odd_dir, 'flights')) - len(edges)}"
        in capsys.readouterr().out
    )


def test_route_history_loads_are_idempotent_and_order_independent(
    spark, odd_dir, tmp_path
):
    flights_by_month = defaultdict(list)
    for flight in by_hand.read_table_rows(odd_dir, "flights"):
        flights_by_month[f"{flight[0]:%Y-%m}"].append(flight)
    table = RouteHistoryTable(spark, str(tmp_path))
    for month in sorted(flights_by_month, reverse=True) * 2:
        table.add(
            create_df(spark, "flights", flights_by_month[month]).withColumn(
                "file_name", lit(month)
            )
        )
    assert_matches_sql(table.read(), odd_dir, routes_sql.ROUTE_HISTORY)
