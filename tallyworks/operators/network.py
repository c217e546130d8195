"""Weighted city graphs, materialized for iterative graph algorithms."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id, xxhash64

from tallyworks.operators.routes import (
    build_edges,
    get_flight_legs,
    compute_link_weights,
)
from tallyworks.operators.skew import HotKeys
from tallyworks.workspace import materialize

DEGREE_EXPR = "n_in + n_out"


@dataclass(frozen=True)
class Network:
    """A weighted directed graph, or one graph per group of the ``by`` columns.

    ``links`` has one row per ``(src, dst)``, with a ``weight``. ``cities`` has one row per ``city``, with a
    unique ``id`` assigned in hash order, its in-degree ``n_in`` and out-degree ``n_out`` (both excluding
    self-loops), and a ``departs`` flag that is true if it has any outgoing link.
    """

    links: DataFrame
    cities: DataFrame
    hubs: HotKeys
    by: tuple[str, ...]

    @classmethod
    def of(cls, links: DataFrame, by: Sequence[str] = ()) -> "Network":
        """Build a network from ``(src, dst, weight)`` rows, materializing them eagerly."""
        return cls.of_stored(materialize(links, "links"), by)

    @classmethod
    def of_stored(cls, links: DataFrame, by: Sequence[str] = ()) -> "Network":
        """Like :meth:`of`, for links that are already materialized."""
        endpoints = links.selectExpr(
            *by,
            "src <> dst AS leaves",
            "stack(2, src, true, dst, false) AS (city, out)",
        )
        cities = endpoints.groupBy(*by, "city").agg(
            expr("count_if(leaves AND NOT out) AS n_in"),
            expr("count_if(leaves AND out) AS n_out"),
            expr("bool_or(out) AS departs"),
        )
        with_ids = cities.sortWithinPartitions(xxhash64("city")).withColumn(
            "id", monotonically_increasing_id()
        )
        cities = materialize(with_ids, "cities")
        return cls(
            links,
            cities,
            HotKeys.find(cities, [*by, "city"], expr(DEGREE_EXPR)),
            tuple(by),
        )

    @classmethod
    def of_flights(cls, flights: DataFrame) -> "Network":
        """Build a network of all cities, with links weighted by flight count."""
        return cls.of(compute_link_weights(get_flight_legs(flights)))

    @classmethod
    def of_routes(cls, flights: DataFrame, by: Sequence[str] = ()) -> "Network":
        """Build a network of all cities, with links weighted by their number of parallel edges."""
        return cls.of(compute_link_weights(build_edges(flights, by), by), by)

    def between_origins(self) -> "Network":
        """Return the subgraph of cities with departures. In the result, ``n_out`` is only an upper bound."""
        origins = self.cities.filter("departs")
        links = self.attach(
            self.links, "dst", origins.select(*self.by, "city"), "left_semi"
        )
        return replace(self, links=links, cities=origins)

    def hops(self) -> DataFrame:
        """Return ``(src, dst)`` for all links except self-loops."""
        return self.links.filter("src <> dst").select(*self.by, "src", "dst")

    def stays(self) -> DataFrame:
        """Return a ``(src, dst)`` self-loop for every city."""
        return self.cities.selectExpr(*self.by, "city AS src", "city AS dst")

    def attach(
        self, df: DataFrame, join_key: str, city_attrs: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``city_attrs`` (one row per ``city``) to ``df`` on ``join_key``, splitting hub keys to avoid skew."""
        return self.hubs.join(
            df,
            city_attrs.withColumnRenamed("city", join_key),
            [*self.by, join_key],
            how,
        )

    def links_by_id(self) -> DataFrame:
        """Return ``(src, dst, weight)`` with city names replaced by ids, which are unique across all graphs."""
        links = self.links
        for endpoint in ("src", "dst"):
            links = self.attach(
                links,
                endpoint,
                self.cities.selectExpr(*self.by, "city", f"id AS {endpoint}_id"),
            )
        return links.selectExpr("src_id AS src", "dst_id AS dst", "weight")


class MessagePasser:
    """Runs Pregel-style message passing over a network's links.

    Every city gets a self-loop of weight 0, which keeps it in the result and delivers its own previous
    value. Each superstep therefore needs only one join and one aggregation.
    """

    def __init__(self, network: Network, both_ways: bool = False):
        links = network.links_by_id()
        if both_ways:
            links = links.selectExpr(
                "stack(2, src, dst, dst, src) AS (src, dst)", "weight"
            )
        arcs = links.union(network.cities.selectExpr("id", "id", "0")).toDF(
            "id", "receiver", "weight"
        )
        self._hubs = (
            HotKeys.find(network.cities, ["id"], expr(DEGREE_EXPR))
            if network.hubs
            else network.hubs
        )
        self.arcs = materialize(self._hubs.scatter(arcs, ["id"]), "arcs")

    def run(
        self, state: DataFrame, agg_exprs: Sequence[Column], n_steps: int
    ) -> DataFrame:
        """Run ``n_steps`` supersteps from ``state`` (one row per ``id``), then materialize to truncate the lineage.

        ``agg_exprs`` aggregate a city's incoming messages: the senders' columns and the arcs' ``weight``. The arcs
        are broadcast or shuffled only once for all supersteps.
        """
        receiver = col("receiver").alias("id")
        for _ in range(n_steps):
            state = (
                self._hubs.join_scattered(self.arcs, state, ["id"])
                .groupBy(receiver)
                .agg(*agg_exprs)
            )
        return materialize(state, "relayed")

    def neighbours(self, cities: DataFrame) -> DataFrame:
        """Return the distinct ``id`` values of ``cities`` and their out-neighbours."""
        return (
            self._hubs.join_scattered(self.arcs, cities, ["id"], "left_semi")
            .selectExpr("receiver AS id")
            .distinct()
        )
