"""N-gram Jaccard self-join for clustering near-duplicate documents by their word shingles.

Identical shingle sets are deduplicated first. :mod:`chosen_path` then generates candidates from the set signatures,
and :mod:`overlaps` verifies them against the full sets, so there are no false positives.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tallyworks.llm.chosen_path import ChosenPaths
from tallyworks.llm.documents import (
    wrap_in_struct,
    document_key,
    materialize,
    materialize_at,
)
from tallyworks.llm.graph import connected_components
from tallyworks.llm.overlaps import exact_links
from tallyworks.llm.shingles import minhash_sketch
from tallyworks.operators.skew import lookup_join
from tallyworks.workspace import new_scratch_path, short_lived_scratch

SHINGLE_WORDS = 5


def similarity_classes(
    docs: DataFrame, search: ChosenPaths = ChosenPaths(), width: int = SHINGLE_WORDS
) -> DataFrame:
    """Cluster near-duplicate documents and return ``(doc_id, class_id, n_links, n_copies)`` for every row.

    Two rows are linked if the Jaccard similarity of their ``width``-word shingle sets meets ``search.threshold``.
    Each cluster is a connected component, and ``class_id`` is its minimum ``doc_id``. ``n_links`` counts the rows
    linked to this one, of which ``n_copies`` have an identical shingle set, including duplicate rows. A text with
    fewer than ``width`` words is a single shingle. A null or blank text has no shingles or links and forms a
    singleton cluster. Texts are never truncated. Null ids sort first, other columns are ignored, and empty input
    gives empty output.
    """
    clusters = _cluster_documents(docs, search, width)
    return clusters.selectExpr(
        "doc.doc_id", "first.doc_id AS class_id", "n_links", "n_copies"
    )


def drop_near_duplicates(
    docs: DataFrame, search: ChosenPaths = ChosenPaths(), width: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each cluster, preserving all columns.

    If several rows share that ``doc_id`` and ``text``, only one of them is kept.
    """
    doc_counts = (
        _cluster_documents(docs, search, width)
        .groupBy("doc", expr("doc = first AS stays"))
        .count()
    )
    duplicates = materialize(
        doc_counts.filter("NOT stays OR count > 1").drop("count"), "duplicates"
    )
    flagged = lookup_join(
        wrap_in_struct(docs, document_key()), duplicates, ["doc"], "left"
    )
    deduplicated = flagged.filter("stays IS NULL")
    if duplicates.filter("stays").count():
        deduplicated = deduplicated.unionByName(
            flagged.filter("stays").dropDuplicates(["doc"])
        )
    return deduplicated.select("row.*")


def _cluster_documents(docs: DataFrame, search: ChosenPaths, width: int) -> DataFrame:
    """Return ``(doc, first, n_links, n_copies)`` per row, where ``first`` is the minimum ``doc`` in its cluster."""
    path = new_scratch_path(docs.sparkSession, "classes")
    with short_lived_scratch():
        texts = docs.select(document_key(), "text")
        sketches = texts.select(
            "doc", minhash_sketch("text", width, search.seed).alias("sketch")
        )
        sketches = materialize(sketches.select("doc", "sketch.*"), "sketches")
        grouped_by_set = sketches.filter("n_shingles > 0").groupBy(
            "set_id", "n_shingles", "signature"
        )
        sets = materialize(
            grouped_by_set.agg(F.min("doc").alias("doc"), count("*").alias("copies")),
            "sets",
        )

        cells = materialize(search.cells(sets), "cells")
        links = materialize(
            exact_links(cells, sets, texts, search.threshold, width), "links"
        )
        clustered = lookup_join(
            sketches,
            materialize(_cluster_sets(sets, links), "set-classes"),
            ["set_id"],
            "left",
        )
        assignments = clustered.selectExpr(
            "doc", "coalesce(first, doc) AS first", "n_links", "n_copies"
        )
        return materialize_at(assignments.fillna(0), path)


def _cluster_sets(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``(set_id, first, n_links, n_copies)`` for shingle sets that occur in multiple rows or have a link."""
    degrees = links.groupBy("set_id").agg(F.sum("n_near").alias("n_near"))
    components = (
        connected_components(links.select("set_id", "linked"))
        .toDF("set_id", "root")
        .join(degrees, "set_id")
    )
    clustered = sets.join(components, "set_id", "left").filter(
        "copies > 1 OR root IS NOT NULL"
    )
    clustered = clustered.selectExpr(
        "set_id",
        "doc",
        "coalesce(root, set_id) AS root",
        "copies - 1 + coalesce(n_near, 0) AS n_links",
        "copies - 1 AS n_copies",
    )
    clustered = materialize(clustered, "grouped-sets")
    representatives = materialize(
        clustered.groupBy("root").agg(F.min("doc").alias("first")), "firsts"
    )
    return lookup_join(clustered, representatives, ["root"]).select(
        "set_id", "first", "n_links", "n_copies"
    )
