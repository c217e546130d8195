"""Weighted PageRank. Rank is distributed in proportion to link weight; dangling nodes contribute nothing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, greatest, lit

from tallyworks.operators.network import Network, MessagePasser
from tallyworks.workspace import materialize

# Base rank that every city receives per iteration, regardless of its links. The damping factor is 1 minus this.
RESET_PROBABILITY = 0.15
ITERATIONS = 10
TOLERANCE = 0.001
# Materializing ranks at this interval bounds both the plan size and the recomputation after an executor is lost.
ITERATIONS_PER_CHECKPOINT = 10


def pagerank(
    network: Network,
    iterations: int = ITERATIONS,
    reset_prob: float = RESET_PROBABILITY,
) -> DataFrame:
    """Return ``(city, pagerank)`` after a fixed number of iterations. Ranks start at 1 and are normalized to mean 1."""
    message_passer = MessagePasser(network)
    ranks = _init_ranks(message_passer)
    for n_done in range(0, iterations, ITERATIONS_PER_CHECKPOINT):
        ranks = _run_iterations(
            message_passer,
            ranks,
            min(ITERATIONS_PER_CHECKPOINT, iterations - n_done),
            reset_prob,
        )
    return _normalize_ranks(network, ranks)


def pagerank_until_convergence(
    network: Network,
    tolerance: float = TOLERANCE,
    reset_prob: float = RESET_PROBABILITY,
) -> DataFrame:
    """Like :func:`pagerank`, but run until every rank is provably within ``tolerance`` of its limit."""
    if tolerance <= 0 or reset_prob <= 0:
        raise ValueError(
            "Ranks can be shown to settle only for a positive tolerance and reset."
        )
    message_passer = MessagePasser(network)
    ranks = _init_ranks(message_passer)
    while True:
        ranks = _run_iterations(
            message_passer, ranks, ITERATIONS_PER_CHECKPOINT, reset_prob
        )
        if _has_converged(ranks, tolerance, reset_prob):
            return _normalize_ranks(network, ranks)


def _init_ranks(message_passer: MessagePasser) -> DataFrame:
    return message_passer.arcs.groupBy("id").agg(
        lit(1.0).alias("rank"), F.sum("weight").alias("out_weight")
    )


def _run_iterations(
    message_passer: MessagePasser, ranks: DataFrame, iterations: int, reset_prob: float
) -> DataFrame:
    incoming_rank = expr("sum(IF(weight > 0, rank * weight / out_weight, 0))")
    agg_exprs = [
        (reset_prob + (1 - reset_prob) * incoming_rank).alias("rank"),
        expr("max(IF(weight = 0, out_weight, NULL)) AS out_weight"),
        expr("max(IF(weight = 0, rank, NULL)) AS previous"),
    ]
    return message_passer.run(ranks, agg_exprs, iterations)


def _has_converged(ranks: DataFrame, tolerance: float, reset_prob: float) -> bool:
    """Return whether the last iteration's deltas guarantee that all ranks are within ``tolerance``.

    Propagating ``reset_prob`` from every city yields the limit, and propagating the last deltas yields the
    remaining error. The extreme deltas, divided by ``reset_prob``, therefore bound every city's relative error.
    """
    delta = (col("rank") - col("previous")) / reset_prob
    max_increase, max_decrease = ranks.agg(
        greatest(F.max(delta), lit(0)), greatest(F.max(-delta), lit(0))
    ).first()
    return 1 + max_decrease <= (1 + tolerance) * (1 - max_increase)


def _normalize_ranks(network: Network, ranks: DataFrame) -> DataFrame:
    city_ranks = network.cities.join(ranks, "id")
    mean = avg("rank").alias("mean")
    if network.by:
        city_ranks = city_ranks.join(
            materialize(city_ranks.groupBy(*network.by).agg(mean), "mean-ranks"),
            list(network.by),
        )
    else:
        city_ranks = city_ranks.withColumn("mean", lit(ranks.agg(mean).first().mean))
    return city_ranks.selectExpr(*network.by, "city", "rank / mean AS pagerank")
