"""String formatting for names and results in output files and messages."""

from pyspark.sql import Column
from pyspark.sql.functions import array_join, concat, lit, substring_index, trim


def last_url_segment(url: Column) -> Column:
    """Return the text after the last slash, or the whole URL if it has none, with spaces trimmed."""
    return trim(substring_index(url, "/", -1))


def format_itemset(items: Column) -> Column:
    """Format an itemset as ``[a,b]``."""
    return _format_array(items, "[", ",", "]")


def format_rule(antecedent: Column, consequent: Column) -> Column:
    """Format an association rule as ``[a,b]=>[c]``."""
    return concat(format_itemset(antecedent), lit("=>"), format_itemset(consequent))


def format_buckets(buckets: Column) -> Column:
    """Format sentiment buckets as ``List(5, 0, 3)``."""
    return _format_array(buckets, "List(", ", ", ")")


def _format_array(values: Column, prefix: str, separator: str, suffix: str) -> Column:
    return concat(
        lit(prefix), array_join(values.cast("array<string>"), separator), lit(suffix)
    )
