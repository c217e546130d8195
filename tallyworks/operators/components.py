"""Weakly connected components of the city graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyworks.operators.network import Network, MessagePasser
from tallyworks.operators.routes import compute_link_weights
from tallyworks.operators.skew import salted_join
from tallyworks.workspace import materialize

MERGE_RADIUS = 10


def connected_components(network: Network) -> DataFrame:
    """Return ``(city, component, n_cities)``, identifying each component by its minimum ``city`` value."""
    labels = _component_labels(network)
    join_keys = ["depth", "label"]
    components = labels.groupBy(*join_keys).agg(
        F.min("city").alias("component"), count("*").alias("n_cities")
    )
    return salted_join(labels, components, join_keys).drop(*join_keys)


def _component_labels(network: Network) -> DataFrame:
    """Return ``(city, depth, label)``, where depth and label together identify a component.

    Contracts neighbourhoods into single nodes, then recurses on the smaller graph formed by the edges between
    them. Because ids are in pseudorandom order, even a path graph shrinks by a constant factor at each level.
    Recursion depth is therefore logarithmic in the number of cities and independent of the longest path.
    """
    labels = _least_id_nearby(network)
    labelled_edges = network.attach(
        network.hops(), "src", labels.withColumnRenamed("label", "one")
    )
    labelled_edges = network.attach(
        labelled_edges, "dst", labels.withColumnRenamed("label", "other")
    )
    contracted_edges = labelled_edges.filter("one <> other").selectExpr(
        "least(one, other) AS src", "greatest(one, other) AS dst"
    )
    contracted_edges = materialize(
        compute_link_weights(contracted_edges), "contracted-links"
    )
    if contracted_edges.isEmpty():
        return labels.selectExpr("city", "0 AS depth", "label")
    contracted_labels = _component_labels(Network.of_stored(contracted_edges)).toDF(
        "label", "depth", "merged"
    )
    resolved_labels = salted_join(
        labels, contracted_labels, ["label"], "left"
    ).selectExpr(
        "city", "coalesce(depth + 1, 0) AS depth", "coalesce(merged, label) AS label"
    )
    return materialize(resolved_labels, "component-labels")


def _least_id_nearby(network: Network) -> DataFrame:
    """Return ``(city, label)``, where the label is the minimum id within ``MERGE_RADIUS`` hops."""
    initial_labels = network.cities.selectExpr("id", "id AS label")
    min_labels = MessagePasser(network, both_ways=True).run(
        initial_labels, [F.min("label").alias("label")], MERGE_RADIUS
    )
    return network.cities.join(min_labels, "id").select("city", "label")
