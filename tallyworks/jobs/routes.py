"""Route graph jobs."""

from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, concat_ws, count, lit

from tallyworks.functions.columns import rounded_sort_key
from tallyworks.functions.dates import month_label
from tallyworks.operators import routes
from tallyworks.operators.network import Network
from tallyworks.operators.pagerank import pagerank
from tallyworks.operators.paths import connections
from tallyworks.operators.ranking import top_k
from tallyworks.operators.skew import salted_join
from tallyworks.sources.csv_files import read_csv_as_text
from tallyworks.sources.dataset import SCHEMAS
from tallyworks.sources.stored_table import (
    DEFAULT_NUM_BUCKETS,
    FileSummaryTable,
    partition_by_hash,
)
from tallyworks.workspace import materialize, materialize_locally, write_table

# Default cities for the route report.
HUB = "Dallas/Fort Worth, TX"
VIA = "Las Vegas, NV"
END = "New York, NY"

TOP_CITIES = 10
PATHS_SHOWN = 20
FLIGHT_COLUMNS = (
    "origin_airport_id",
    "origin_city_name",
    "dest_airport_id",
    "dest_city_name",
)
CAPTIONS = {
    "vertices": "Cities with departures",
    "edges": "Distinct routes",
    "routes_from": "Routes that leave {hub}",
    "routes_to": "Routes that enter {hub}",
    "paths_via": "Ways from {hub} through {via} to {end}",
    "max_in_degree": "City that most routes enter",
    "max_out_degree": "City that most routes leave",
    "pagerank": "Cities with the highest PageRank",
}


def report_route_graph(
    spark: SparkSession,
    flights_csv: str,
    hub: str = HUB,
    via: str = VIA,
    end: str = END,
) -> DataFrame:
    """Print and return a report of the graph size, the hub's routes and connections, and the top-ranked cities."""
    flights = read_csv_as_text(
        spark, flights_csv, FLIGHT_COLUMNS, keep_empty=True
    ).select(*FLIGHT_COLUMNS)
    edges = materialize(routes.build_edges(flights), "edges")
    paths = connections(edges, hub, via, end)
    report = materialize_locally(_build_report_rows(edges, paths, hub))

    rows = sorted(report.collect(), key=lambda row: row.rank)
    for section, caption in CAPTIONS.items():
        print(caption.format(hub=hub, via=via, end=end) + ":")
        print(
            "\n".join(
                _format_report_line(row) for row in rows if row.section == section
            )
            or "  none"
        )
    print(f"Airports of up to {PATHS_SHOWN} of the ways through {via}:")
    paths.orderBy(*paths.columns).show(PATHS_SHOWN, truncate=False)
    return report


def write_route_graph(flights: DataFrame, output_path: str) -> DataFrame:
    """Write the ``vertices`` and ``edges`` tables, and print the number of flights dropped due to a missing city."""
    edges = materialize(routes.build_edges(flights), "edges")
    vertices = write_table(
        edges.selectExpr("src AS city").distinct(), f"{output_path}/vertices"
    )
    flagged_edges = salted_join(
        edges, vertices.selectExpr("city AS dst", "true AS is_vertex"), ["dst"], "left"
    )
    flagged_edges = flagged_edges.select(
        *edges.columns, col("is_vertex").isNotNull().alias("dst_is_vertex")
    )
    stored_edges = write_table(flagged_edges, f"{output_path}/edges")
    print(
        f"Flights without a city: {flights.filter(~routes.has_both_cities()).count()}"
    )
    return stored_edges


class RouteHistoryTable(FileSummaryTable):
    """First flight date, last flight date and flight count per route.

    Input flights must have a ``file_name`` column, as added by :func:`read_flight_files`.
    """

    def __init__(
        self, spark: SparkSession, path: str, n_buckets: int = DEFAULT_NUM_BUCKETS
    ):
        schema = (
            f"{routes.EDGE_SCHEMA}, first_date date, last_date date, n_flights bigint"
        )
        super().__init__(
            spark,
            path,
            schema,
            routes.add_route_history,
            partition_by_hash("src", "dst", n_buckets=n_buckets),
        )

    def summarise(self, df: DataFrame) -> DataFrame:
        return routes.build_route_history(df)


def read_flight_files(spark: SparkSession, path: str) -> DataFrame:
    """Read flights from Parquet, adding a ``file_name`` per file and month so months can be merged separately."""
    flights = spark.read.schema(SCHEMAS["flights"]).parquet(path)
    return flights.withColumn(
        "file_name", concat_ws("#", "_metadata.file_name", month_label(col("fl_date")))
    )


def _build_report_rows(edges: DataFrame, paths: DataFrame, hub: str) -> DataFrame:
    degrees = materialize(routes.degrees(edges), "degrees")
    graph_size = routes.compute_graph_size(degrees)
    ranks = pagerank(Network.of(routes.compute_link_weights(edges)).between_origins())
    sections = {
        "vertices": graph_size.selectExpr("vertices AS n"),
        "edges": graph_size.selectExpr("edges AS n"),
        "routes_from": routes.get_city_degree(degrees, hub, "out_degree"),
        "routes_to": routes.get_city_degree(degrees, hub, "in_degree"),
        "paths_via": paths.agg(count("*").alias("n")),
        "max_in_degree": routes.get_max_degree_city(degrees, "in_degree"),
        "max_out_degree": routes.get_max_degree_city(degrees, "out_degree"),
        "pagerank": top_k(
            ranks, [rounded_sort_key(col("pagerank")).desc(), "city"], TOP_CITIES
        ),
    }
    section_dfs = (df.withColumn("section", lit(name)) for name, df in sections.items())
    report = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), section_dfs
    )
    return report.fillna({"rank": 1}).select("section", "rank", "city", "n", "pagerank")


def _format_report_line(row: Row) -> str:
    value = row.n if row.pagerank is None else f"{row.pagerank:.6f}"
    return f"  {value}" if row.city is None else f"  {row.city}: {value}"
