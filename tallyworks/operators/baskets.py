"""Build one basket per order from order lines and a product catalogue.

The catalogue join has no hint: Spark broadcasts the catalogue while its files are small, and otherwise
shuffles both sides and splits the partitions skewed by best-selling products.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    lit,
    posexplode,
    sort_array,
    when,
)

# Reasons an order line is excluded from its basket.
LINE_REJECT_REASONS = ("no_product", "unknown", "unnamed")


def get_order_items(
    order_lines: DataFrame, products: DataFrame, item_col: str = "product_name"
) -> DataFrame:
    """Return ``(order_id, item)`` for each line whose product is in the catalogue with a non-null ``item_col``."""
    catalogue = products.select("product_id", col(item_col).alias("item")).dropna()
    return order_lines.join(catalogue, "product_id").select("order_id", "item")


def build_baskets(order_items: DataFrame) -> DataFrame:
    """Aggregate each order into its sorted distinct ``items`` and its line count, ``n_lines``.

    Map-side aggregation deduplicates items before the shuffle, so shuffle size and memory use are bounded by the
    catalogue size even for a very large order.
    """
    return order_items.groupBy("order_id").agg(
        collect_distinct_items(), count("*").alias("n_lines")
    )


def collect_distinct_items() -> Column:
    """Return an aggregate that collects distinct ``item`` values into a sorted ``items`` array."""
    return sort_array(collect_set("item")).alias("items")


def unite_baskets(baskets: DataFrame) -> DataFrame:
    """Merge :func:`build_baskets` results computed over disjoint sets of order lines."""
    items = baskets.select(
        "order_id", "n_lines", posexplode("items").alias("place", "item")
    )
    n_lines = F.sum(when(col("place") == 0, col("n_lines")))
    return items.groupBy("order_id").agg(
        collect_distinct_items(), n_lines.alias("n_lines")
    )


def validate_order_lines(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``product_name`` to every order line, plus a reject ``reason`` where the name is missing."""
    catalogue = products.select("product_id", "product_name", lit(True).alias("known"))
    reason = (
        when(col("product_id").isNull(), "no_product")
        .when(col("known").isNull(), "unknown")
        .when(col("product_name").isNull(), "unnamed")
    )
    return order_lines.join(catalogue, "product_id", "left").select(
        *order_lines.columns, "product_name", reason.alias("reason")
    )


def audit_orders(validated_lines: DataFrame) -> DataFrame:
    """Summarise :func:`validate_order_lines` output per order: rejects by reason, duplicates and basket size."""
    basket_size = count_distinct("product_name")
    return validated_lines.groupBy("order_id").agg(
        count("*").alias("n_lines"),
        *(
            count_if(col("reason") == reason).alias(f"n_{reason}")
            for reason in LINE_REJECT_REASONS
        ),
        (count("product_name") - basket_size).alias("n_repeats"),
        basket_size.alias("size"),
    )
