"""Mix sources to target weights, where a document may belong to several sources.

Documents with the same set of sources (a *pattern*) are interchangeable, so a min-cost flow between patterns and
sources determines each pattern's word quota. The quota is filled with whole epochs plus a seeded sample of
documents. The result is one sampling rule per pattern, which avoids shuffling the document text.
"""

import json
import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    array_sort,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    to_json,
    xxhash64,
)

from tallyworks.llm.batches import Columns, map_groups
from tallyworks.llm.documents import (
    wrap_in_struct,
    document_id,
    document_key,
    materialize,
)
from tallyworks.llm.quotas import (
    Pattern,
    Routes,
    Source,
    capped_targets,
    min_cost_routes,
)
from tallyworks.llm.text_statistics import word_count
from tallyworks.operators.skew import lookup_join
from tallyworks.workspace import create_local_df

MIN_BAND_DOCUMENTS = 256


@dataclass(frozen=True)
class Pool:
    """Corpus size statistics: ``(doc_id, pattern, identity, size)`` per row, plus totals per pattern."""

    membership: Column
    rows: DataFrame
    keys: dict[Pattern, int]
    sizes: dict[Pattern, int]
    n_documents: dict[Pattern, int]

    @classmethod
    def measure(
        cls,
        docs: DataFrame,
        membership: Column,
        size: Column | None = None,
        max_patterns: int = 100_000,
    ) -> "Pool":
        """Sum document ``size`` (word count by default), grouped by ``membership``, an array of sources.

        Null is a valid source. A document with a null or empty array belongs to no source and is never sampled.
        Null or empty text has no words, duplicate rows each count, and empty input gives an empty pool and mix.
        The flow is solved on the driver, so more than ``max_patterns`` patterns raises ``ValueError``.
        """
        size = greatest(
            (word_count("text") if size is None else size).cast("bigint"), lit(0)
        )
        metadata = docs.select(
            document_id(),
            _sources_as_json(membership),
            *_pattern_and_identity(membership),
            size.alias("size"),
        )
        rows = materialize(metadata, "pool")
        totals = rows.groupBy("sources", "pattern").agg(
            F.sum("size").alias("size"), count("*").alias("n")
        )
        by_pattern = {
            tuple(json.loads(row.sources)): row
            for row in totals.orderBy("sources").take(max_patterns + 1)
        }
        if len(by_pattern) > max_patterns:
            raise ValueError(
                f"The sources overlap in more than {max_patterns} patterns; raise max_patterns."
            )
        columns = (
            {pattern: row[name] for pattern, row in by_pattern.items()}
            for name in ("pattern", "size", "n")
        )
        return cls(membership, rows.drop("sources"), *columns)

    def source_sizes(self) -> dict[Source, int]:
        """Return the total size of each source, with sources in code point order and null last."""
        sizes = Counter()
        for pattern, size in self.sizes.items():
            sizes.update(dict.fromkeys(pattern, size))
        return {
            source: sizes[source]
            for source in sorted(sizes, key=lambda source: (source is None, source))
        }


@dataclass(frozen=True)
class Mix:
    """A sampling plan that sets the number of copies of each document in a pool.

    A seeded hash assigns each pattern's documents to bands. Every document is included ``epochs`` times. Documents
    in bands before ``last_band`` get one extra copy, as do the ``top_ups`` selected from that band itself.
    """

    pool: Pool
    targets: dict[Source, Fraction]
    routes: Routes
    seed: int
    rules: DataFrame
    top_ups: DataFrame

    @classmethod
    def plan(
        cls,
        pool: Pool,
        weights: Mapping[Source, float],
        budget: int | None = None,
        max_epochs: int = 3,
        seed: int = 0,
    ) -> "Mix":
        """Allocate ``budget`` (the pool size by default) across sources according to ``weights``.

        No document is included more than ``max_epochs`` times. Each target is capped at that multiple of its source's
        size, and ``routes`` shows any remaining shortfall due to overlapping sources. Documents are never split, and
        a pattern's word count differs from its flow by at most half a document. Rows with the same id, text and
        sources share one sampling decision. The result depends on the seed, not on the partitioning.
        """
        caps = {
            source: max_epochs * size for source, size in pool.source_sizes().items()
        }
        targets = capped_targets(
            weights, caps, sum(pool.sizes.values()) if budget is None else budget
        )
        routes = min_cost_routes(
            pool.sizes, {source: round(n) for source, n in targets.items()}, max_epochs
        )
        rules = materialize(_band_rules(pool, routes, seed), "mix-rules")
        return cls(
            pool,
            targets,
            routes,
            seed,
            rules,
            materialize(_select_top_ups(pool.rows, rules, seed), "mix-top-ups"),
        )

    def allocation(self) -> DataFrame:
        """Return ``(doc_id, pattern, size, copies)`` for each pool row; ``pattern`` is a value from ``pool.keys``."""
        return self._with_copies(self.pool.rows).select(
            "doc_id", "pattern", "size", "copies"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Build the mixed corpus by repeating each row of the measured ``docs`` as planned, preserving all columns."""
        with_copies = self._with_copies(
            wrap_in_struct(docs, *_pattern_and_identity(self.pool.membership))
        )
        return with_copies.withColumn(
            "copy", explode(array_repeat(lit(0), "copies"))
        ).select("row.*")

    def _with_copies(self, df: DataFrame) -> DataFrame:
        with_rules = lookup_join(
            _assign_bands(df, self.rules, self.seed), self.top_ups, ["identity"], "left"
        )
        return with_rules.withColumn(
            "copies", expr("epochs + int(band < last_band OR topped_up IS NOT NULL)")
        )


def _sources_as_json(membership: Column) -> Column:
    sources = coalesce(membership.cast("array<string>"), array().cast("array<string>"))
    return to_json(array_sort(array_distinct(sources))).alias("sources")


def _pattern_and_identity(membership: Column) -> tuple[Column, Column]:
    pattern = xxhash64(_sources_as_json(membership))
    return pattern.alias("pattern"), xxhash64(document_key(pattern)).alias("identity")


def _assign_bands(df: DataFrame, rules: DataFrame, seed: int) -> DataFrame:
    """Join each row to its pattern's rule and assign a band. At most ``max_patterns`` rules are broadcast."""
    hashed = df.join(broadcast(rules), "pattern").withColumn(
        "lot", xxhash64(lit(seed), "identity")
    )
    return hashed.withColumn("band", pmod("lot", "n_bands"))


def _band_rules(pool: Pool, routes: Routes, seed: int) -> DataFrame:
    """Return ``(pattern, epochs, n_bands, last_band, gap)``, where ``gap`` is the word quota for the last band.

    Both band size and band count grow only with the square root of a pattern's document count.
    """
    flows = Counter()
    for source_flows in routes.values():
        flows.update(source_flows)
    rows = []
    for pattern, n_docs in pool.n_documents.items():
        epochs, remainder = divmod(flows[pattern], max(pool.sizes[pattern], 1))
        n_bands = math.ceil(n_docs / max(MIN_BAND_DOCUMENTS, math.sqrt(n_docs)))
        rows.append(
            {
                "pattern": pool.keys[pattern],
                "epochs": epochs,
                "rest": remainder,
                "n_bands": n_bands,
            }
        )
    quotas = create_local_df(
        pool.rows.sparkSession,
        rows,
        "pattern bigint, epochs int, rest bigint, n_bands bigint",
    )
    bands = (
        _assign_bands(pool.rows, quotas, seed)
        .groupBy(*quotas.columns, "band")
        .agg(F.sum("size").alias("size"))
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("pattern").orderBy("band")
    ) - col("size")
    eligible_bands = bands.withColumn("gap", col("rest") - preceding_size).filter(
        "gap >= 0"
    )
    return eligible_bands.groupBy("pattern", "epochs", "n_bands").agg(
        F.max("band").alias("last_band"), F.min("gap").alias("gap")
    )


def _select_top_ups(df: DataFrame, rules: DataFrame, seed: int) -> DataFrame:
    """Greedily fill each pattern's gap with the documents that fit, in seeded order.

    The smallest skipped document is also added if its overshoot is less than the remaining gap.
    """

    def fill_gap(band: pa.Table) -> Columns:
        gap = band["gap"][0].as_py()
        selected = []
        skipped = []
        for row in band.sort_by("lot").to_pylist():
            if 0 < row["size"] <= gap:
                gap -= row["size"]
                selected.append(row["identity"])
            elif row["size"]:
                skipped.append((row["size"], row["identity"]))
        if skipped and min(skipped)[0] < 2 * gap:
            selected.append(min(skipped)[1])
        return {"identity": selected, "topped_up": [True] * len(selected)}

    in_last_band = _assign_bands(df, rules, seed).filter("band = last_band AND gap > 0")
    documents = in_last_band.groupBy("pattern", "gap", "identity", "lot").agg(
        F.sum("size").alias("size")
    )
    return map_groups(
        documents, ["pattern"], fill_gap, "identity bigint, topped_up boolean"
    )
