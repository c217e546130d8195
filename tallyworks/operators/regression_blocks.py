"""NumPy kernels that :mod:`tallyworks.operators.regression_search` applies to row batches and gradient shards.

Feature 0 is the intercept. Gradients sum to zero across classes, so the last class is omitted in shuffles and storage.
"""

from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyworks.operators.python_rows import register_module_by_value

PARTIAL_GRADIENT_SCHEMA = (
    "fit int, shard int, proposal int, loss double, gradient binary"
)
SHARD_SCHEMA = f"{PARTIAL_GRADIENT_SCHEMA}, live_gradient binary, woken binary, woken_gradients binary, stand_ins binary"
CONFUSION_SCHEMA = "fit int, target int, prediction int, n bigint"

# A fit's training row count, plus the mean and scale that standardize each feature (scale is 0 for constant features).
# A plain tuple, because a broadcast pickles classes by name and executors may not have this package installed.
FeatureScaling = tuple[int, np.ndarray, np.ndarray]


class Model(NamedTuple):
    """A sparse model trained without fold ``held_out``, with original-scale weights for its nonzero ``features``."""

    held_out: int
    features: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray


class _SparseBlock(NamedTuple):
    """Rows from a single fold: their targets and their nonzero feature values in coordinate (COO) format."""

    fold: int
    targets: np.ndarray
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray


def gradient_parts(
    batches: Iterable[pa.RecordBatch],
    models: Mapping[int, Model],
    scalings: Mapping[int, FeatureScaling],
    proposal: int,
    shard_size: int,
) -> Iterator[tuple]:
    """Yield each model's partial mean loss and gradient for these batches, in shards keyed by first feature index."""
    width = max(len(mean) for _, mean, _ in scalings.values())
    weights = {
        fit_id: _to_dense_weights(model, width) for fit_id, model in models.items()
    }
    gradient_sums = {fit_id: np.zeros_like(weights[fit_id][:-1]) for fit_id in models}
    losses = dict.fromkeys(models, 0.0)
    for block in _iter_blocks(batches):
        target_index = block.targets, np.arange(len(block.targets))
        for fit_id in (
            fit_id for fit_id, model in models.items() if model.held_out != block.fold
        ):
            margins = _compute_margins(block, weights[fit_id])
            margins -= margins.max(axis=0)
            exp_margins = np.exp(margins)
            normalizers = exp_margins.sum(axis=0)
            losses[fit_id] += np.sum(np.log(normalizers) - margins[target_index])
            residuals = exp_margins / normalizers
            residuals[target_index] -= 1
            for class_gradient, residual in zip(gradient_sums[fit_id], residuals):
                class_gradient[0] += residual.sum()
                np.add.at(
                    class_gradient, block.features, residual[block.rows] * block.values
                )
    for fit_id, model in models.items():
        n_rows, mean, scale = scalings[model.held_out]
        gradient = (
            (gradient_sums[fit_id] - gradient_sums[fit_id][:, :1] * mean)
            * (scale / n_rows)
        ).T
        for shard in range(0, width, shard_size):
            yield fit_id, shard, proposal, losses[fit_id] / n_rows, gradient[
                shard : shard + shard_size
            ].tobytes()


def sum_shard(
    batches: Iterable[pa.RecordBatch],
    first: int,
    live: np.ndarray,
    l1: float,
    n_classes: int,
) -> tuple:
    """Sum one shard's partial gradients for the latest and earlier proposals, and return the optimizer's inputs.

    These are the latest gradient of the active (``live``) features, all gradients of newly activated features, and,
    for the inactive features, a QR decomposition's R factor, whose columns preserve their gradients' inner products.
    """
    gradient_sums, loss = {}, 0.0
    for row in (row for batch in batches for row in batch.to_pylist()):
        gradient_sums[row["proposal"]] = gradient_sums.get(
            row["proposal"], 0
        ) + np.frombuffer(row["gradient"])
        loss += row["loss"]
    stored = np.stack(
        [
            gradient_sums[proposal].reshape(-1, n_classes - 1)
            for proposal in sorted(gradient_sums)
        ]
    )
    gradients = np.concatenate([stored, -stored.sum(axis=2, keepdims=True)], axis=2)
    active = live[(first <= live) & (live < first + gradients.shape[1])] - first
    newly_active = np.setdiff1d(
        np.flatnonzero((np.abs(gradients[-1]) > l1).any(axis=1)), active
    )
    active_outputs = [
        gradients[-1, active],
        first + newly_active,
        gradients[:, newly_active],
    ]
    gradients[:, active] = gradients[:, newly_active] = 0
    r_factor = np.linalg.qr(gradients.reshape(len(gradient_sums), -1).T, mode="r").T
    return (
        max(gradient_sums),
        loss,
        *(array.tobytes() for array in (stored[-1], *active_outputs, r_factor)),
    )


def confusion_cells(
    batches: Iterable[pa.RecordBatch], models: Mapping[int, Model], width: int
) -> Iterator[tuple]:
    """Yield partial confusion matrix counts for each model on its held-out fold."""
    weights = {
        fit_id: _to_dense_weights(model, width) for fit_id, model in models.items()
    }
    for block in _iter_blocks(batches):
        for fit_id in (
            fit_id for fit_id, model in models.items() if model.held_out == block.fold
        ):
            counts = np.zeros((len(weights[fit_id]),) * 2, np.int64)
            np.add.at(
                counts,
                (
                    block.targets,
                    _compute_margins(block, weights[fit_id]).argmax(axis=0),
                ),
                1,
            )
            yield from ((fit_id, *cell, n) for cell, n in np.ndenumerate(counts))


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[_SparseBlock]:
    for batch in batches:
        for fold in batch["fold"].unique():
            fold_batch = batch.filter(pc.equal(batch["fold"], fold))
            yield _SparseBlock(
                fold.as_py(),
                fold_batch["target"].to_numpy(),
                fold_batch["indices"].value_parent_indices().to_numpy(),
                fold_batch["indices"].flatten().to_numpy().astype(np.intp) + 1,
                fold_batch["values"].flatten().to_numpy(),
            )


def _to_dense_weights(model: Model, width: int) -> np.ndarray:
    weights = np.zeros((len(model.intercepts), width))
    weights[:, model.features], weights[:, 0] = model.weights.T, model.intercepts
    return weights


def _compute_margins(block: _SparseBlock, weights: np.ndarray) -> np.ndarray:
    dot_products = [
        np.bincount(block.rows, row[block.features] * block.values, len(block.targets))
        for row in weights
    ]
    return np.stack(dot_products) + weights[:, :1]


register_module_by_value(__name__)
