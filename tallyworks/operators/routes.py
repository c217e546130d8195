"""The flight route graph. Vertices are origin cities, and edges are distinct combinations of origin and
destination city and airport, so two cities may be connected by parallel edges."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, expr, lit

from tallyworks.operators.ranking import top_k

EDGE_COLUMNS = ("src", "dst", "origin_airport_id", "dest_airport_id")
EDGE_SCHEMA = ", ".join(f"{name} string" for name in EDGE_COLUMNS)


def has_both_cities() -> Column:
    return col("origin_city_name").isNotNull() & col("dest_city_name").isNotNull()


def get_flight_legs(flights: DataFrame) -> DataFrame:
    """Drop flights with a null city and rename the city columns to ``src`` and ``dst``. Values are not normalized."""
    return flights.filter(has_both_cities()).withColumnsRenamed(
        {"origin_city_name": "src", "dest_city_name": "dst"}
    )


def build_edges(flights: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the edges with their ``n_flights``. If ``by`` is given, build one graph per group."""
    return (
        get_flight_legs(flights)
        .groupBy(*by, *EDGE_COLUMNS)
        .agg(count("*").alias("n_flights"))
    )


def compute_link_weights(legs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the input rows (flights or parallel edges) per city pair as ``weight``."""
    return legs.groupBy(*by, "src", "dst").agg(count("*").alias("weight"))


def degrees(edges: DataFrame) -> DataFrame:
    """Return ``(city, in_degree, out_degree)`` for every endpoint city. A self-loop adds one to both degrees."""
    endpoints = expr("stack(2, src, 0, 1, dst, 1, 0)").alias(
        "city", "in_degree", "out_degree"
    )
    return add_degrees(edges.select(endpoints))


def add_degrees(partial: DataFrame) -> DataFrame:
    """Sum partial :func:`degrees` results computed from disjoint sets of edges."""
    return partial.groupBy("city").agg(
        *(F.sum(name).alias(name) for name in ("in_degree", "out_degree"))
    )


def compute_graph_size(city_degrees: DataFrame) -> DataFrame:
    """Return a single row with the ``vertices`` and ``edges`` counts."""
    return city_degrees.agg(
        count_if(col("out_degree") > 0).alias("vertices"),
        coalesce(F.sum("out_degree"), lit(0)).alias("edges"),
    )


def get_city_degree(city_degrees: DataFrame, city: str, degree_col: str) -> DataFrame:
    """Return one city's ``in_degree`` or ``out_degree`` as ``(city, n)``. The result is empty if the degree is 0."""
    return city_degrees.filter((col("city") == city) & (col(degree_col) > 0)).select(
        "city", col(degree_col).alias("n")
    )


def get_max_degree_city(city_degrees: DataFrame, degree_col: str) -> DataFrame:
    """Return ``(city, n)`` for the highest ``in_degree`` or ``out_degree``, breaking ties by ascending city name."""
    return top_k(
        city_degrees.select("city", col(degree_col).alias("n")), [desc("n"), "city"], 1
    ).drop("rank")


def build_route_history(flights: DataFrame) -> DataFrame:
    """Return the edges with their ``first_date``, ``last_date`` and ``n_flights``."""
    flight_date = col("fl_date")
    legs = get_flight_legs(flights).withColumns(
        {"first_date": flight_date, "last_date": flight_date, "n_flights": lit(1)}
    )
    return add_route_history(legs)


def add_route_history(history: DataFrame) -> DataFrame:
    """Merge partial :func:`build_route_history` results computed from disjoint sets of flights."""
    return history.groupBy(*EDGE_COLUMNS).agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("n_flights").alias("n_flights"),
    )
