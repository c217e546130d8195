"""Co-occurrence counts for product pairs, with a minimum support of two baskets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from tallyworks.operators.baskets import build_baskets, get_order_items
from tallyworks.operators.skew import lookup_join
from tallyworks.parallelism import get_shuffle_partitions
from tallyworks.workspace import materialize

MIN_SHARED_BASKETS = 2
ITEMS_PER_SLICE = 32
GIANT_ITEMS = 1000
# Oversized baskets beyond this limit are exploded into pairs like regular ones.
MAX_OVERSIZED_BASKETS = 16


def count_pairs(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return ``(name_a, name_b, n_both, n_a, n_b, lift)`` for product names that co-occur in at least two baskets.

    Names are mapped to numeric ids, which are far cheaper to shuffle. Oversized baskets are not exploded into
    pairs. Each sets one bit in its items' ``giants`` bitmask, and each bit that two items share adds one to their
    count. A pair absent from regular baskets qualifies only if two oversized baskets contain it, so it is
    generated from their intersection.

    Most pairs occur only once. They are filtered out as they are counted, before the joins that add product names.
    """
    name_ids = (
        products.groupBy("product_name")
        .agg(F.min("product_id").alias("name_id"))
        .dropna()
    )
    catalogue = materialize(
        products.select("product_id", "product_name").join(name_ids, "product_name"),
        "names",
    )
    baskets = materialize(
        build_baskets(get_order_items(lines, catalogue, "name_id")), "baskets"
    )
    n_baskets = baskets.count()

    baskets = baskets.withColumn("bit", _oversized_basket_bit(baskets))
    basket_items = baskets.select(
        "order_id", explode("items").alias("product_id"), "bit"
    )
    agg_exprs = (
        count("*").alias("n"),
        bit_or("bit").alias("giants"),
        F.min("order_id").alias("first_order"),
    )
    item_stats = materialize(
        basket_items.groupBy("product_id").agg(*agg_exprs), "sold-items"
    )
    frequent_items = item_stats.filter(col("n") >= MIN_SHARED_BASKETS).join(
        catalogue.drop("name_id"), "product_id"
    )
    frequent_items = materialize(frequent_items.drop("first_order"), "pair-items")
    itemsets = _build_weighted_itemsets(
        _get_regular_baskets(baskets, item_stats), frequent_items
    )
    pairs = (
        _explode_pairs(itemsets).groupBy("x", "y").agg(F.sum("weight").alias("count"))
    )
    pairs = _add_oversized_basket_counts(pairs, frequent_items).filter(
        col("n_both") >= MIN_SHARED_BASKETS
    )
    for side in "xy":
        lookup = frequent_items.select(
            col("product_id").alias(side),
            struct("product_name", "n").alias(f"of_{side}"),
        )
        pairs = pairs.join(lookup, side)

    ordered_pairs = pairs.select(
        least("of_x", "of_y").alias("a"), greatest("of_x", "of_y").alias("b"), "n_both"
    )
    return ordered_pairs.select(
        col("a.product_name").alias("name_a"),
        col("b.product_name").alias("name_b"),
        "n_both",
        col("a.n").alias("n_a"),
        col("b.n").alias("n_b"),
        (
            col("n_both") * float(n_baskets) / (col("a.n").cast("double") * col("b.n"))
        ).alias("lift"),
    )


def _oversized_basket_bit(baskets: DataFrame) -> Column:
    """Return a column with a unique bit for each of the largest baskets above ``GIANT_ITEMS``, and 0 otherwise."""
    oversized = baskets.filter(size("items") > GIANT_ITEMS).orderBy(
        size("items").desc(), "order_id"
    )
    bit = lit(0).cast("bigint")
    for bit_index, (order_id,) in enumerate(
        oversized.select("order_id").take(MAX_OVERSIZED_BASKETS)
    ):
        bit = when(col("order_id") == order_id, 1 << bit_index).otherwise(bit)
    return bit


def _get_regular_baskets(baskets: DataFrame, item_stats: DataFrame) -> DataFrame:
    """Return each regular basket's ``items``, minus those unique to that basket, if at least two remain.

    Singleton items are joined back to their only basket, which avoids exploding and regrouping the baskets.
    """
    singletons = (
        item_stats.filter("n = 1 AND giants = 0")
        .groupBy("first_order")
        .agg(collect_list("product_id").alias("lone"))
    )
    join_condition = col("order_id").eqNullSafe(col("first_order"))
    joined = baskets.filter("bit = 0").join(
        materialize(singletons, "lone-items"), join_condition, "left"
    )
    return joined.select(
        coalesce(array_except("items", "lone"), "items").alias("items")
    ).filter("size(items) > 1")


def _build_weighted_itemsets(
    regular_baskets: DataFrame, frequent_items: DataFrame
) -> DataFrame:
    """Return distinct ``items`` with a ``weight``: 1 per regular basket, 0 per intersection of two oversized ones."""
    sorted_items = sort_array(collect_list("product_id")).alias("items")
    bits = f"explode(filter(sequence(0, {MAX_OVERSIZED_BASKETS - 1}), place -> bit_get(giants, place) = 1))"
    bit_pairs = (
        frequent_items.selectExpr("*", f"{bits} AS one")
        .selectExpr("*", f"{bits} AS other")
        .filter("one < other")
    )
    intersections = bit_pairs.groupBy("one", "other").agg(sorted_items)
    itemsets = regular_baskets.selectExpr("items", "1 AS weight").union(
        intersections.selectExpr("items", "0")
    )
    return itemsets.groupBy("items").agg(F.sum("weight").alias("weight"))


def _explode_pairs(itemsets: DataFrame) -> DataFrame:
    """Explode itemsets into ``(x, y, weight)`` with ``x < y``. Large ones are sliced to spread work across tasks."""
    slice_starts = sequence(lit(1), size("items"), lit(ITEMS_PER_SLICE))
    slices = (
        itemsets.withColumn("start", explode(slice_starts))
        .select(F.slice("items", col("start"), size("items")).alias("items"), "weight")
        .repartition(get_shuffle_partitions(itemsets.sparkSession), "items")
    )
    x_items = slices.select(
        "*", posexplode(F.slice("items", 1, ITEMS_PER_SLICE)).alias("place", "x")
    )
    return x_items.select(
        "x",
        explode(F.slice("items", col("place") + 2, size("items"))).alias("y"),
        "weight",
    )


def _add_oversized_basket_counts(
    pairs: DataFrame, frequent_items: DataFrame
) -> DataFrame:
    """Return ``(x, y, n_both)``: each pair's ``count`` plus the number of oversized baskets containing both items.

    The lookup table holds only the items of those few baskets, regardless of the number of orders and products.
    """
    item_masks = materialize(
        frequent_items.filter("giants != 0").select("product_id", "giants").distinct(),
        "giant-items",
    )
    for side in "xy":
        pairs = lookup_join(
            pairs, item_masks.toDF(side, f"giants_{side}"), [side], "left"
        )
    return pairs.selectExpr(
        "x", "y", "count + coalesce(bit_count(giants_x & giants_y), 0) AS n_both"
    )
