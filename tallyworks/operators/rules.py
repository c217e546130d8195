"""Association rule mining and rule-based item recommendations."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_except,
    col,
    desc,
    explode,
    get,
    size,
    transform,
)

from tallyworks.operators.baskets import collect_distinct_items
from tallyworks.operators.itemsets import Itemsets
from tallyworks.operators.ranking import top_k_per_group
from tallyworks.parallelism import get_shuffle_partitions
from tallyworks.workspace import materialize

MIN_CONFIDENCE = 0.22
N_RECOMMENDATIONS = 3


def derive_rules(
    itemsets: Itemsets, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return single-consequent rules as ``(antecedent, consequent, freq, support, confidence)``."""
    antecedents = itemsets.frequent.toDF("antecedent", "antecedent_freq")
    confidence = (col("freq") / col("antecedent_freq")).alias("confidence")
    rules = itemsets.without_one_item().join(antecedents, "antecedent")
    rules = rules.select("antecedent", "consequent", "freq", "support", confidence)
    return rules.filter(col("confidence") >= min_confidence)


def with_lift(rules: DataFrame, itemsets: Itemsets) -> DataFrame:
    """Add ``lift``: the rule's confidence divided by the support of its consequent."""
    singletons = itemsets.with_support().filter(size("items") == 1)
    base_rates = singletons.select(
        get("items", 0).alias("consequent"), col("support").alias("base_rate")
    )
    lift = col("confidence") / col("base_rate")
    return rules.join(base_rates, "consequent").select(
        *rules.columns, lift.alias("lift")
    )


def recommend(
    baskets: DataFrame,
    rules: DataFrame,
    k: int = N_RECOMMENDATIONS,
    key: Callable[[Column], Column] = lambda item: item,
) -> DataFrame:
    """Return the top ``k`` items not already in each order, ranked by the highest confidence among matching rules.

    Baskets are pruned to items that appear in a rule, then joined to rules on the first antecedent item.
    If the baskets contain item keys, ``key`` maps a rule item to its key.
    """
    key_columns = transform("antecedent", key).alias("antecedent"), key(
        col("consequent")
    ).alias("consequent_key")
    rules = materialize(rules.select(*key_columns, "consequent", "confidence"), "rules")
    rule_items = rules.select(
        explode(array_append("antecedent", col("consequent_key"))).alias("item")
    )
    order_items = baskets.select("order_id", explode("items").alias("item")).join(
        rule_items, "item", "left_semi"
    )
    # Keys are small relative to their join fan-out, so AQE would coalesce too many orders into one task.
    order_items = order_items.repartition(
        get_shuffle_partitions(baskets.sparkSession), "order_id"
    )
    pruned_baskets = order_items.groupBy("order_id").agg(collect_distinct_items())
    basket_rules = pruned_baskets.withColumn("first", explode("items")).join(
        rules.withColumn("first", get("antecedent", 0)), "first"
    )
    contains_antecedent = size(array_except("antecedent", "items")) == 0
    matching_rules = basket_rules.filter(
        contains_antecedent & ~array_contains("items", col("consequent_key"))
    )
    candidates = matching_rules.groupBy("order_id", "consequent").agg(
        F.max("confidence").alias("confidence")
    )
    return top_k_per_group(
        candidates, ["order_id"], [desc("confidence"), "consequent"], k
    )
