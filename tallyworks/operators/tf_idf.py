"""Term frequency-inverse document frequency (TF-IDF) for books and posts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, log

from tallyworks.operators.skew import HotKeys
from tallyworks.workspace import materialize


def with_tf_idf(term_freqs: DataFrame, term_col: str, n_documents: int) -> DataFrame:
    """Add ``df`` and ``tf_idf = tf * ln((N + 1) / (df + 1))`` to a table with one row per document and term.

    The most common terms occur in most documents, so they are salted to avoid a skewed join.
    """
    term_freqs = materialize(term_freqs, "term-frequencies")
    doc_freqs = materialize(
        term_freqs.groupBy(term_col).agg(count("*").alias("df")), "document-frequencies"
    )
    hot_terms = HotKeys.find(doc_freqs, [term_col], col("df"))
    idf = log((n_documents + 1) / (col("df") + 1))
    joined = hot_terms.join(term_freqs, doc_freqs, [term_col])
    return joined.select(*term_freqs.columns, "df", (col("tf") * idf).alias("tf_idf"))
