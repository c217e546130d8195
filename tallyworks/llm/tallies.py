"""Corpus-wide counts over a fixed set of items, such as hash buckets or vocabulary terms."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.batches import Columns, map_slices

ItemExtractor = Callable[[pa.Array], np.ndarray]


def count_occurrences(
    corpus: DataFrame, n_items: int, extractor: ItemExtractor
) -> np.ndarray:
    """Count each item id below ``n_items`` that ``extractor`` emits for ``text``, pre-aggregating per partition."""

    def count_partition(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partition_counts = np.zeros(n_items, np.int64)
        for batch in slices:
            partition_counts += np.bincount(extractor(batch["text"]), minlength=n_items)
        yield {
            "item": np.flatnonzero(partition_counts),
            "n": partition_counts[partition_counts > 0],
        }

    partial_df = map_slices(
        corpus.select("text"), count_partition, "item bigint, n bigint"
    )
    totals = partial_df.groupBy("item").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_items, np.int64)
    counts[totals["item"].to_numpy()] = totals["n"].to_numpy()
    return counts


def inverse_document_frequencies(
    corpus: DataFrame, n_terms: int, extractor: ItemExtractor
) -> np.ndarray:
    """Compute IDF as ``1 + ln((1 + n_docs) / (1 + doc_freq))``. ``extractor`` must deduplicate terms per document."""
    counts = count_occurrences(
        corpus,
        n_terms + 1,
        lambda strings: np.append(extractor(strings), np.full(len(strings), n_terms)),
    )
    return 1 + np.log((1 + counts[n_terms]) / (1 + counts[:n_terms]))
