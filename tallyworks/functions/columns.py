"""Helper expressions that control how Spark evaluates and compares columns."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, rint


def evaluate_once(expression: Column) -> Column:
    """Wrap ``expression`` so that downstream filters reuse its result instead of recomputing it.

    Catalyst pushes a predicate below a projection by inlining the projected expression once per
    reference. A generator acts as a barrier to this predicate pushdown.
    """
    return explode(array(expression))


def rounded_sort_key(value: Column) -> Column:
    """Return a sort key that ties doubles equal to ten decimal places, regardless of summation order."""
    return rint(value * 1e10)
