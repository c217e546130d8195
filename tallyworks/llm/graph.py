"""Distributed connected components over 64-bit node ids, for graphs too large for a single task."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, collect_set

from tallyworks.llm.arrays import label_components
from tallyworks.llm.batches import Columns, buffer_slices, map_slices
from tallyworks.llm.documents import materialize
from tallyworks.operators.skew import lookup_join

CONTRACTED_BYTES = 16 << 20
LINK_BYTES = 24


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each node, where ``root`` is the minimum id in its connected component.

    ``links`` is a materialized two-column edge list. Nodes point to smaller ids. Each iteration applies pointer
    jumping and merges the targets of each node. This halves path lengths, so the iteration count is logarithmic in
    the component diameter. A node has at most one pointer per chunk of edges, regardless of its degree. Full chunks
    reduce the number of iterations.
    """
    edges = links.toDF("node", "root").coalesce(
        max(math.ceil(links.count() * LINK_BYTES / CONTRACTED_BYTES), 1)
    )
    adjacency = edges.select("node", array("root").alias("roots"))
    while True:
        forest = materialize(_contract_edges(adjacency), "forest")
        # Add a self-loop for each root. If a node has conflicting roots, pointers to it must be redirected.
        candidates = forest.union(forest.select("root", "root")).groupBy("node")
        root_bounds = materialize(
            candidates.agg(
                F.min("root").alias("least"), F.max("root").alias("greatest")
            ),
            "groups",
        )
        conflicts = root_bounds.filter("least < greatest").selectExpr(
            "node AS root", "least"
        )
        if conflicts.count() == 0:
            return root_bounds.selectExpr("node", "least AS root")
        pointers = lookup_join(forest, conflicts, ["root"], "left").selectExpr(
            "node", "coalesce(least, root) AS root"
        )
        adjacency = pointers.groupBy("node").agg(collect_set("root").alias("roots"))


def _contract_edges(adjacency: DataFrame) -> DataFrame:
    """Replace the edges in each size-bounded chunk with pointers to the minimum node reachable within that chunk."""

    def contract(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in buffer_slices(slices, CONTRACTED_BYTES):
            nodes, roots = (
                column.combine_chunks()
                for column in pa.Table.from_batches(chunk).columns
            )
            src = np.repeat(nodes.to_numpy(), roots.value_lengths().to_numpy())
            ids, endpoints = np.unique(
                np.concatenate([src, roots.flatten().to_numpy()]), return_inverse=True
            )
            yield {
                "node": ids,
                "root": ids[
                    label_components(
                        len(ids), endpoints[: len(src)], endpoints[len(src) :]
                    )
                ],
            }

    return map_slices(adjacency, contract, "node bigint, root bigint")
