"""Market basket analysis plans for ``order_products`` and ``products``."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.jobs.baskets import quarantine_lines, write_patterns
from tallyworks.operators import baskets, rules
from tallyworks.operators.item_keys import ItemKeys
from tallyworks.operators.itemsets import mine, mine_sampled_itemsets
from tallyworks.operators.product_pairs import count_pairs
from tallyworks.plans.inputs import stage_as_csv
from tallyworks.sources.dataset import read_table, stream_table
from tallyworks.streaming.baskets import CurrentBaskets
from tallyworks.workspace import new_scratch_path


def mine_baskets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return frequent itemsets and association rules, and write them as CSV."""
    lines_csv, products_csv = (
        stage_as_csv(spark, data_dir, table) for table in ("order_products", "products")
    )
    return write_patterns(
        spark, lines_csv, products_csv, output or new_scratch_path(spark, "patterns")
    )


def order_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct product names in each order."""
    baskets_df = baskets.build_baskets(_load_order_items(spark, data_dir))
    return baskets_df.selectExpr("order_id", "items AS names", "size(items) AS size")


def order_line_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the lines excluded from each order's basket by reason, and quarantine invalid lines."""
    return quarantine_lines(
        *_read_tables(spark, data_dir),
        output or new_scratch_path(spark, "unusable-lines")
    )


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine product itemsets with at least 1% support, flagging closed and maximal itemsets."""
    itemsets = mine(
        baskets.build_baskets(_load_order_items(spark, data_dir))
    ).mark_closed_and_maximal()
    return itemsets.selectExpr(
        "items AS names", "size(items) AS size", "freq", "support", "closed", "maximal"
    )


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between products, with support, confidence and lift."""
    item_keys = ItemKeys.find(read_table(spark, data_dir, "products"), "product_name")
    itemsets = item_keys.decode(
        mine(
            baskets.build_baskets(item_keys.encode(_load_order_items(spark, data_dir)))
        )
    )
    return rules.with_lift(rules.derive_rules(itemsets), itemsets)


def product_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurrence counts for product pairs that appear in at least two baskets."""
    return count_pairs(*_read_tables(spark, data_dir))


def department_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between departments."""
    itemsets = mine(
        baskets.build_baskets(_load_order_items(spark, data_dir, "department_id"))
    )
    return rules.derive_rules(itemsets).drop("support")


def basket_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top three products not already in each basket, based on association rules."""
    item_keys = ItemKeys.find(read_table(spark, data_dir, "products"), "product_name")
    itemsets = item_keys.decode(
        mine(
            baskets.build_baskets(item_keys.encode(_load_order_items(spark, data_dir)))
        )
    )
    recommendations = rules.recommend(
        itemsets.baskets, rules.derive_rules(itemsets), key=item_keys.of
    )
    return recommendations.withColumnRenamed("consequent", "product_name")


def frequent_itemsets_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate frequent product itemsets from a deterministic sample of orders."""
    sampled = mine_sampled_itemsets(_load_order_items(spark, data_dir))
    return sampled.with_support().selectExpr(
        "items AS names", "support AS support_estimate"
    )


def stream_basket_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream all order lines, upsert them into the stored baskets and return the result."""
    products = read_table(spark, data_dir, "products")
    job = CurrentBaskets(
        spark, output or new_scratch_path(spark, "streamed-baskets"), products
    )
    return job.catch_up(stream_table(spark, data_dir, "order_products")).read()


def _read_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "order_products"), read_table(
        spark, data_dir, "products"
    )


def _load_order_items(
    spark: SparkSession, data_dir: str, item: str = "product_name"
) -> DataFrame:
    return baskets.get_order_items(*_read_tables(spark, data_dir), item)
