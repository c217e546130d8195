"""Classification metrics computed from ``prediction`` and ``label`` columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, try_divide

METRICS = ("accuracy", "weighted_f1", "weighted_precision", "weighted_recall")


def compute_confusion_matrix(
    predictions: DataFrame, groups: Sequence[str] = ()
) -> DataFrame:
    """Return the count ``n`` of each observed (label, prediction) pair and its ``share`` of that label's rows."""
    share = col("n") / F.sum("n").over(Window.partitionBy(*groups, "label"))
    return _count_label_prediction_pairs(predictions, groups).withColumn("share", share)


def compute_metrics(predictions: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compute all ``METRICS`` and the row count ``n`` in one pass. Empty input produces no rows.

    Weighted metrics average over the labels, weighted by true label frequency. Division by zero yields 0.
    """
    unpivoted_counts = expr(
        "stack(2, label, n, 0L, IF(label = prediction, n, 0L), prediction, 0L, n, 0L)"
    )
    count_cols = ("actual", "predicted", "hits")
    per_label = (
        _count_label_prediction_pairs(predictions, groups)
        .select(*groups, unpivoted_counts.alias("label", *count_cols))
        .groupBy(*groups, "label")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .filter(col("actual") > 0)
    )
    actual, predicted, true_positives = map(col, count_cols)

    def weighted_average(metric: Column) -> Column:
        return F.sum(actual * coalesce(metric, lit(0))) / F.sum(actual)

    metrics = per_label.groupBy(*groups).agg(
        (F.sum(true_positives) / F.sum(actual)).alias("accuracy"),
        weighted_average(2 * true_positives / (actual + predicted)).alias(
            "weighted_f1"
        ),
        weighted_average(try_divide(true_positives, predicted)).alias(
            "weighted_precision"
        ),
        # The label weights cancel the per-label denominators, so weighted recall equals accuracy.
        (F.sum(true_positives) / F.sum(actual)).alias("weighted_recall"),
        F.sum(actual).alias("n"),
    )
    return metrics.filter(col("n") > 0)


def _count_label_prediction_pairs(
    predictions: DataFrame, groups: Sequence[str]
) -> DataFrame:
    return predictions.groupBy(*groups, "label", "prediction").agg(
        count("*").alias("n")
    )
