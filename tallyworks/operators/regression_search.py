"""Cross-validating elastic-net regressions while their gradients stay on the cluster.

MLlib collects a gradient as wide as the vocabulary for every step of every fit. Here one pass over the rows serves all
fits of a search, and their gradients are summed in shards of features and kept in scratch tables. Only the part for
features that overcome the L1 penalty is collected. No feature is left out, and the weights are those of MLlib.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline, lit, unwrap_udt
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks.functions.sentiment import LABELS
from tallyworks.operators import regression_blocks as blocks
from tallyworks.operators.orthant_descent import OwlqnOptimizer
from tallyworks.operators.python_rows import tuples_to_batches
from tallyworks.workspace import new_scratch_path, short_lived_scratch, write_table

N_CLASSES = len(LABELS)
FEATURES_PER_SHARD = 1 << 14

# The L1 penalty, the L2 penalty and the fold that is held out.
Run = tuple[float, float, int]


def compute_validation_f1(
    vectors: DataFrame, n_features: int, runs: Sequence[Run], iterations: int
) -> list[float]:
    """The weighted F1 of each run on its fold, after fitting on the others."""
    models = dict(enumerate(fit_models(vectors, n_features, runs, iterations)))
    count = partial(blocks.confusion_cells, models=models, width=n_features + 1)
    cells = _map_batches(_to_sparse_rows(vectors), count, blocks.CONFUSION_SCHEMA)
    confusions = np.zeros((len(runs), N_CLASSES, N_CLASSES))
    for fit, target, prediction, n in (
        cells.groupBy("fit", "target", "prediction").sum("n").collect()
    ):
        confusions[fit, target, prediction] = n
    actual = confusions.sum(axis=2)
    predicted = confusions.sum(axis=1)
    hits = confusions.diagonal(0, 1, 2)
    return (
        np.sum(actual * 2 * hits / np.maximum(actual + predicted, 1), axis=1)
        / actual.sum(axis=1)
    ).tolist()


def fit_models(
    vectors: DataFrame, n_features: int, runs: Sequence[Run], iterations: int
) -> list[blocks.Model]:
    """Fit every run on the sparse ``features`` and the ``target`` of the rows outside its ``fold``."""
    rows = _to_sparse_rows(vectors)
    label_counts = _count_training_labels(rows, {fold for _, _, fold in runs})
    scalings = _compute_feature_scalings(rows, n_features + 1, label_counts)
    fits = [
        _Fit.start(run, label_counts[run[-1]], scalings[run[-1]], iterations)
        for run in runs
    ]
    shared = rows.sparkSession.sparkContext.broadcast(scalings)
    tables: list[str] = []

    def gradient_parts(running: Mapping[int, _Fit]) -> DataFrame:
        models = {number: fit.model() for number, fit in running.items()}
        work = partial(
            blocks.gradient_parts,
            models=models,
            proposal=len(tables),
            shard_size=FEATURES_PER_SHARD,
        )
        return _map_batches(
            rows,
            lambda batches: work(batches, scalings=shared.value),
            blocks.PARTIAL_GRADIENT_SCHEMA,
        )

    try:
        with short_lived_scratch():
            while running := {
                number: fit for number, fit in enumerate(fits) if not fit.descent.done
            }:
                parts = _with_retained_gradients(
                    gradient_parts(running), tables, running
                )
                tables.append(new_scratch_path(rows.sparkSession, "gradients"))
                summed = write_table(_sum_shards(parts, running), tables[-1])
                shards = sorted(
                    summed.drop("gradient").collect(), key=lambda shard: shard.shard
                )
                for number, fit in running.items():
                    fit.advance([shard for shard in shards if shard.fit == number])
    finally:
        shared.destroy()
    return [fit.model() for fit in fits]


@dataclass
class _Fit:
    """A descent on standardized features, and the ``live`` feature that each of its rows stands for."""

    held_out: int
    scaling: blocks.FeatureScaling
    descent: OwlqnOptimizer
    live: np.ndarray

    @classmethod
    def start(
        cls,
        run: Run,
        label_counts: np.ndarray,
        scaling: blocks.FeatureScaling,
        iterations: int,
    ) -> "_Fit":
        """Begin with the shares of the labels. If there is only one label, nothing is left to learn."""
        l1, l2, fold = run
        priors = np.log1p(label_counts)
        descent = OwlqnOptimizer(
            priors - priors.mean(),
            l1,
            l2,
            iterations if np.count_nonzero(label_counts) > 1 else 0,
        )
        return cls(fold, scaling, descent, np.zeros(1, np.int64))

    def model(self) -> blocks.Model:
        _, mean, scale = self.scaling
        used = 1 + np.flatnonzero(self.descent.weights[1:].any(axis=1))
        features = self.live[used]
        weights = self.descent.weights[used] * scale[features, None]
        intercepts = self.descent.weights[0] - np.sum(
            mean[features, None] * weights, axis=0
        )
        return blocks.Model(self.held_out, features, weights, intercepts)

    def advance(self, shards: Sequence[Row]) -> None:
        def joined(
            column: str, n_rows: int = 1, dtype: type = np.float64
        ) -> np.ndarray:
            return np.hstack(
                [
                    np.frombuffer(shard[column], dtype).reshape(n_rows, -1)
                    for shard in shards
                ]
            )

        n_proposals = len(self.descent.kept) + 1
        gradient = np.empty_like(self.descent.weights)
        by_shard = np.argsort(self.live // FEATURES_PER_SHARD, kind="stable")
        gradient[by_shard] = joined("live_gradient").reshape(-1, N_CLASSES)
        woken = joined("woken_gradients", n_proposals).reshape(
            n_proposals, -1, N_CLASSES
        )
        self.live = np.append(self.live, joined("woken", dtype=np.int64))
        self.descent.widen(woken[:-1])
        self.descent.advance(
            shards[0].loss,
            np.vstack([gradient, woken[-1]]),
            joined("stand_ins", n_proposals),
        )


def _to_sparse_rows(vectors: DataFrame) -> DataFrame:
    cells = [unwrap_udt("features")[name].alias(name) for name in ("indices", "values")]
    return vectors.where(col("fold").isNotNull()).select(
        "fold", col("target").cast("int"), *cells
    )


def _count_training_labels(rows: DataFrame, folds: set[int]) -> dict[int, np.ndarray]:
    """For each of ``folds``, the rows of each class outside it."""
    counts = {fold: np.zeros(N_CLASSES, np.int64) for fold in folds}
    for own_fold, target, n in rows.groupBy("fold", "target").count().collect():
        if target not in range(N_CLASSES):
            raise ValueError(
                f"Every training row needs one of the labels {', '.join(LABELS)}."
            )
        for fold in folds - {own_fold}:
            counts[fold][target] += n
    return counts


def _compute_feature_scalings(
    rows: DataFrame, width: int, label_counts: Mapping[int, np.ndarray]
) -> dict[int, blocks.FeatureScaling]:
    cells = rows.select("fold", inline(arrays_zip("indices", "values")))
    moments = cells.groupBy("fold", "indices").agg(
        F.sum("values"), F.sum(col("values") * col("values"))
    )
    folds, indices, *powers = (
        column.to_numpy() for column in moments.toArrow().columns
    )
    scalings = {}
    for fold, counts in label_counts.items():
        n_rows, outside = counts.sum(), folds != fold
        sums, squares = (
            np.bincount(indices[outside] + 1, power[outside], width) for power in powers
        )
        mean = sums / n_rows
        deviation = np.sqrt(np.maximum(squares - mean * sums, 0) / max(n_rows - 1, 1))
        scale = np.divide(1, deviation, out=np.zeros(width), where=deviation > 0)
        scale[0] = 1
        scalings[fold] = n_rows, mean, scale
    return scalings


def _with_retained_gradients(
    parts: DataFrame, tables: Sequence[str], fits: Mapping[int, _Fit]
) -> DataFrame:
    """Add the gradients of the earlier proposals that the descents still need, without their losses."""
    if not tables:
        return parts
    kept = ", ".join(
        f"({number}, {proposal})"
        for number, fit in fits.items()
        for proposal in fit.descent.kept
    )
    stored = parts.sparkSession.read.schema(blocks.PARTIAL_GRADIENT_SCHEMA).parquet(
        *tables
    )
    return parts.union(
        stored.where(f"(fit, proposal) IN ({kept})").withColumn("loss", lit(0.0))
    )


def _sum_shards(parts: DataFrame, fits: Mapping[int, _Fit]) -> DataFrame:
    wanted = {number: (fit.live, fit.descent.l1) for number, fit in fits.items()}
    schema = StructType.fromDDL(blocks.SHARD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    sum_shard = blocks.sum_shard

    def add_up(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        fit, shard = (value.as_py() for value in key)
        return tuples_to_batches(
            [(fit, shard, *sum_shard(batches, shard, *wanted[fit], N_CLASSES))],
            arrow_schema,
        )

    return parts.groupBy("fit", "shard").applyInArrow(add_up, schema)


def _map_batches(
    rows: DataFrame, work: Callable[..., Iterator[tuple]], schema: str
) -> DataFrame:
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)
    return rows.mapInArrow(
        lambda batches: tuples_to_batches(work(batches), arrow_schema), struct
    )
