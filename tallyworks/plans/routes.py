"""Plans for the ``flights`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trunc

from tallyworks.functions.dates import month_label
from tallyworks.jobs.routes import (
    END,
    HUB,
    VIA,
    RouteHistoryTable,
    read_flight_files,
    report_route_graph,
    write_route_graph,
)
from tallyworks.operators import paths, reach, routes
from tallyworks.operators.components import connected_components
from tallyworks.operators.network import Network
from tallyworks.operators.pagerank import pagerank, pagerank_until_convergence
from tallyworks.plans.inputs import stage_as_csv, split_into_batches
from tallyworks.sources.dataset import read_table, stream_table, table_path
from tallyworks.streaming.routes import CityDegrees
from tallyworks.workspace import new_scratch_path


def route_graph_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the graph size, one hub's routes and connections, and the top cities by degree and PageRank."""
    return report_route_graph(spark, stage_as_csv(spark, data_dir, "flights"))


def route_edges(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the route graph's vertices and edges, and return the edges."""
    return write_route_graph(
        _read_flights(spark, data_dir), output or new_scratch_path(spark, "route-graph")
    )


def city_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in-degree and out-degree of each city in the route graph."""
    return routes.degrees(routes.build_edges(_read_flights(spark, data_dir)))


def two_hop_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the two-hop paths for each combination of origin, connecting and destination city."""
    return paths.count_two_hop_paths(
        Network.of_routes(_read_flights(spark, data_dir)).between_origins()
    )


def paths_via_city(
    spark: SparkSession, data_dir: str, start: str = HUB, via: str = VIA, end: str = END
) -> DataFrame:
    """Return the airport combinations for paths from city ``start`` through ``via`` to ``end``."""
    return paths.connections(
        routes.build_edges(_read_flights(spark, data_dir)), start, via, end
    )


def one_stop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each city's direct destinations and the additional destinations reachable with one stop."""
    return reach.count_one_stop_reach(_load_traffic_network(spark, data_dir))


def three_leg_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the three-leg round trips (directed triangles) from each city."""
    return paths.count_directed_triangles(_load_traffic_network(spark, data_dir))


def route_table_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the flights in monthly batches and return each route's first and last flight dates."""
    table = RouteHistoryTable(spark, output or new_scratch_path(spark, "route-history"))
    for batch_df in split_into_batches(
        read_flight_files(spark, table_path(data_dir, "flights")),
        trunc("fl_date", "month"),
    ):
        table.add(batch_df)
    return table.read()


def stream_city_degrees(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream all flights and return the stored degrees of each city."""
    job = CityDegrees(spark, output or new_scratch_path(spark, "streamed-degrees"))
    return job.catch_up(stream_table(spark, data_dir, "flights")).read()


def city_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten PageRank iterations on the route graph, restricted to cities with departures."""
    return pagerank(Network.of_routes(_read_flights(spark, data_dir)).between_origins())


def traffic_pagerank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank for all cities, weighted by flight count, with a convergence tolerance of 0.001."""
    return pagerank_until_convergence(_load_traffic_network(spark, data_dir))


def monthly_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank per calendar month. Each iteration processes all months together."""
    flights = _read_flights(spark, data_dir).withColumn(
        "month", month_label(col("fl_date"))
    )
    return pagerank(Network.of_routes(flights, by=["month"]).between_origins())


def fewest_legs_from_hub(
    spark: SparkSession, data_dir: str, start: str = HUB
) -> DataFrame:
    """Return each city's shortest-path distance in legs from ``start`` and its predecessor on that path."""
    return paths.find_shortest_paths(_load_traffic_network(spark, data_dir), start)


def route_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected component of each city."""
    return connected_components(_load_traffic_network(spark, data_dir))


def three_leg_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of cities reachable from each city within three legs."""
    return reach.estimate_reach(_load_traffic_network(spark, data_dir), legs=3)


def _read_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flights")


def _load_traffic_network(spark: SparkSession, data_dir: str) -> Network:
    return Network.of_flights(_read_flights(spark, data_dir))
