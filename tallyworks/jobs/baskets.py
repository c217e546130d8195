"""Market basket analysis jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, lit, nullif

from tallyworks.functions.formats import format_itemset, format_rule
from tallyworks.operators import baskets
from tallyworks.operators.column_profile import with_inferred_types
from tallyworks.operators.itemsets import MIN_SUPPORT, mine
from tallyworks.operators.rules import MIN_CONFIDENCE, derive_rules
from tallyworks.sources.csv_files import read_csv_as_text, write_csv
from tallyworks.workspace import materialize

# Required columns for each input file. Extra columns and any column order are allowed.
LINE_COLUMNS = ("order_id", "product_id")
PRODUCT_COLUMNS = ("product_id", "product_name")


def load_order_lines_with_products(
    spark: SparkSession, lines_csv: str, products_csv: str
) -> DataFrame:
    """Load order lines with all their columns plus ``product_name``, dropping unknown or unnamed products.

    Column names come from the headers and types are inferred from the values. Product names remain strings, and
    empty names are read as null.
    """
    lines = with_inferred_types(read_csv_as_text(spark, lines_csv, LINE_COLUMNS)).drop(
        "product_name"
    )
    products = read_csv_as_text(spark, products_csv, PRODUCT_COLUMNS).select(
        _parse_id("product_id"), "product_name"
    )
    return lines.join(materialize(products.dropna(), "catalogue"), "product_id")


def write_patterns(
    spark: SparkSession,
    lines_csv: str,
    products_csv: str,
    output_path: str,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Append frequent itemsets to ``itemsets`` and association rules to ``rules``, and return their union.

    Itemsets are written in descending order of frequency, and rules in descending order of confidence.
    """
    lines = read_csv_as_text(spark, lines_csv, LINE_COLUMNS).select(
        *map(_parse_id, LINE_COLUMNS)
    )
    products = read_csv_as_text(spark, products_csv, PRODUCT_COLUMNS, keep_empty=True)
    products = products.select(_parse_id("product_id"), "product_name")
    mining_result = mine(
        baskets.build_baskets(baskets.get_order_items(lines, products)), min_support
    )

    itemsets = mining_result.frequent.select(
        lit("itemset").alias("kind"),
        col("items").alias("names"),
        F.slice("items", 1, 0).alias("consequent"),
        format_itemset(col("items")).alias("pattern"),
        "freq",
    )
    rules = materialize(derive_rules(mining_result, min_confidence), "rules").select(
        lit("rule").alias("kind"),
        col("antecedent").alias("names"),
        array("consequent").alias("consequent"),
        format_rule(col("antecedent"), array("consequent")).alias("pattern"),
        "freq",
        "confidence",
    )
    sorted_itemsets = itemsets.select("pattern", "freq").orderBy(
        desc("freq"), "pattern"
    )
    sorted_rules = rules.select("pattern", "confidence").orderBy(
        desc("confidence"), "pattern"
    )
    write_csv(sorted_itemsets, f"{output_path}/itemsets", append=True)
    write_csv(sorted_rules, f"{output_path}/rules", append=True)
    return itemsets.unionByName(rules, allowMissingColumns=True)


def quarantine_lines(
    lines: DataFrame, products: DataFrame, output_path: str
) -> DataFrame:
    """Quarantine order lines with unknown or unnamed products, recording the reason, and return a per-order audit."""
    validated_lines = baskets.validate_order_lines(lines, products)
    validated_lines.filter(col("reason").isNotNull()).drop(
        "product_name"
    ).write.parquet(output_path)
    return baskets.audit_orders(validated_lines)


def _parse_id(name: str) -> Column:
    return nullif(col(name), lit("")).cast("bigint").alias(name)
