"""Ranking and row numbering without shuffling a whole table or group into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    monotonically_increasing_id,
    spark_partition_id,
)

from tallyworks.workspace import materialize

SortOrder = Sequence[Column | str]


def top_k(
    rows: DataFrame, order_by: SortOrder, k: int, rank: str = "rank"
) -> DataFrame:
    """Return the top ``k`` rows with a 1-based rank. Each task emits only its local top ``k``."""
    top_rows = rows.orderBy(*order_by).limit(k)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(rank), "*"
    )


def top_k_per_group(
    rows: DataFrame,
    groups: Sequence[str],
    order_by: SortOrder,
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based rank.

    Spark applies the limit before the shuffle as well (``WindowGroupLimit``, for ``k`` up to 1000 by
    default), so even a very large group shuffles at most ``k`` rows per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*groups).orderBy(*order_by))
    other_cols = [name for name in rows.columns if name not in groups]
    return rows.select(*groups, row_number.alias(rank), *other_cols).filter(
        col(rank) <= k
    )


def newest_per_key(
    rows: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the latest row by the ``version`` columns. Nulls count as oldest."""
    newest_first = [desc_nulls_last(name) for name in version]
    return top_k_per_group(rows, keys, newest_first, 1, rank="_age").select(
        *rows.columns
    )


def with_row_number(
    rows: DataFrame,
    order_by: SortOrder,
    output_col: str,
    groups: Sequence[str] = (),
    start: int = 0,
) -> DataFrame:
    """Add consecutive row numbers, globally or within each non-null group.

    Rows are range-partitioned by a sort and numbered within each partition. Only the partition row counts
    go through a window, which computes each partition's offset.
    """
    indexed = rows.orderBy(*groups, *order_by).withColumns(
        {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
    )
    indexed = materialize(indexed, "numbering")
    partitions = indexed.groupBy(*groups, "_range").agg(
        count("*").alias("size"), F.min("_place").alias("first")
    )
    rows_before = F.sum("size").over(
        Window.partitionBy(*groups).orderBy("_range")
    ) - col("size")
    offsets = partitions.select(
        *groups, "_range", (rows_before - col("first") + start).alias("_offset")
    )
    row_number = col("_place") + col("_offset")
    return indexed.join(offsets, [*groups, "_range"]).select(
        *rows.columns, row_number.alias(output_col)
    )
