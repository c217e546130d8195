"""OWL-QN (Andrew and Gao, 2007) for a single elastic-net fit, restricted to the active features.

A weight stays zero until its gradient exceeds the L1 penalty, which makes its feature *active*. Inactive features
affect a step only through inner products of gradients, so their gradients are compressed to short vectors that
preserve those products. The constants and line search match MLlib's, so that both produce the same weights.
"""

import numpy as np

HISTORY_SIZE = 10
RELATIVE_TOLERANCE, MIN_TOLERANCE = 1e-6, 1e-8
MAX_LINE_SEARCH_STEPS = 20
ARMIJO, WOLFE = 1e-4, 0.9
FIRST_SHRINK, SHRINK, GROW = 0.1, 0.5, 2.1
MIN_STEP, MAX_STEP = 1e-10, 1e10


class OwlqnOptimizer:
    """Ask-and-tell optimizer: the caller reports the loss and gradient at ``weights`` until ``done`` is set.

    Weights and gradients have one column per class, and a row of intercepts followed by one row per active feature.
    ``kept`` holds the indices of the earlier proposals whose gradients are still needed for the L-BFGS history.
    """

    def __init__(
        self, intercepts: np.ndarray, l1: float, l2: float, iterations: int
    ) -> None:
        self.l1 = l1
        self.l2 = l2
        self.iterations = iterations
        self.weights = intercepts[None]
        self.done = not iterations
        self.kept: list[int] = []
        self._points = self._gradients = np.zeros((0, *self.weights.shape))
        self._direction = np.zeros_like(self.weights)
        self._n_proposals = self._n_searches = self._n_trials = 0
        self._step = self._smooth_value = self._value = self._slope = 0.0

    def widen(self, gradient_history: np.ndarray) -> None:
        """Add newly active features, given their gradients at the proposals in ``kept``."""
        pad_width = ((0, gradient_history.shape[1]), (0, 0))
        self.weights, self._direction = np.pad(self.weights, pad_width), np.pad(
            self._direction, pad_width
        )
        self._points = np.pad(self._points, ((0, 0), *pad_width))
        self._gradients = np.concatenate([self._gradients, gradient_history], axis=1)

    def advance(
        self, loss: float, gradient: np.ndarray, compressed_gradients: np.ndarray
    ) -> None:
        """Propose the next weights. ``compressed_gradients`` has a row per ``kept`` proposal and one for this one."""
        penalized_weights = self._is_penalized() * self.weights
        gradient = gradient + self.l2 * penalized_weights
        smooth_value = loss + self.l2 / 2 * np.sum(penalized_weights**2)
        value = smooth_value + self.l1 * np.abs(penalized_weights).sum()
        pseudo_gradient = self._pseudo_gradient(gradient)
        step_factor = (
            self._step_factor(value, np.sum(pseudo_gradient * self._direction))
            if self.kept
            else 1
        )
        self._n_trials += 1
        if step_factor == 1 or self._n_trials == MAX_LINE_SEARCH_STEPS:
            self._smooth_value, self._value = smooth_value, value
            self._keep(gradient)
            self._begin_search(pseudo_gradient, compressed_gradients[-len(self.kept) :])
        elif MIN_STEP <= self._step * step_factor <= MAX_STEP:
            self._propose(self._step * step_factor)
        else:
            self.weights, self.done = self._points[-1], True
        self._n_proposals += 1

    def _is_penalized(self) -> np.ndarray:
        return np.arange(len(self.weights))[:, None] > 0

    def _pseudo_gradient(self, gradient: np.ndarray) -> np.ndarray:
        l1 = self.l1 * self._is_penalized()
        return gradient + np.where(
            self.weights == 0, -np.clip(gradient, -l1, l1), l1 * np.sign(self.weights)
        )

    def _step_factor(self, value: float, slope: float) -> float:
        shrink_factor = FIRST_SHRINK if self._n_searches == 1 else SHRINK
        # For the first trial of a line search, MLlib tests the starting objective value without the L1 penalty.
        if (
            value if self._n_trials else self._smooth_value
        ) > self._value + self._step * self._slope * ARMIJO:
            return shrink_factor
        if slope < WOLFE * self._slope:
            return GROW
        return shrink_factor if slope > -WOLFE * self._slope else 1

    def _keep(self, gradient: np.ndarray) -> None:
        curvature_ok = (
            self.kept
            and np.sum(
                (self.weights - self._points[-1]) * (gradient - self._gradients[-1])
            )
            > 0
        )
        history_slice = slice(-HISTORY_SIZE, None) if curvature_ok else slice(0)
        self.kept = [*self.kept[history_slice], self._n_proposals]
        self._points = np.concatenate([self._points[history_slice], self.weights[None]])
        self._gradients = np.concatenate(
            [self._gradients[history_slice], gradient[None]]
        )

    def _begin_search(
        self, pseudo_gradient: np.ndarray, compressed_gradients: np.ndarray
    ) -> None:
        tolerance = max(RELATIVE_TOLERANCE * self._value, MIN_TOLERANCE)
        self.done = (
            self._n_searches == self.iterations
            or np.linalg.norm(pseudo_gradient) <= tolerance
        )
        if self.done:
            return
        gradients = np.hstack(
            [self._gradients.reshape(len(self.kept), -1), compressed_gradients]
        )
        points = np.hstack(
            [
                self._points.reshape(len(self.kept), -1),
                np.zeros_like(compressed_gradients),
            ]
        )
        steepest_descent = np.pad(
            -pseudo_gradient.ravel(), (0, compressed_gradients.shape[1])
        )
        direction = _apply_inverse_hessian(
            steepest_descent, np.diff(points, axis=0), np.diff(gradients, axis=0)
        )
        direction = direction[: pseudo_gradient.size].reshape(pseudo_gradient.shape)
        self._direction = np.where(direction * pseudo_gradient < 0, direction, 0)
        self._slope = np.sum(pseudo_gradient * self._direction)
        self._propose(1.0 if self._n_searches else 0.5 / np.linalg.norm(gradients[-1]))
        self._n_searches, self._n_trials = self._n_searches + 1, 0

    def _propose(self, step_size: float) -> None:
        """Step along the search direction, zeroing any weight that would change sign (orthant projection)."""
        candidate = self._points[-1] + step_size * self._direction
        self._step, self.weights = step_size, np.where(
            candidate * self._points[-1] < 0, 0, candidate
        )


def _apply_inverse_hessian(
    vector: np.ndarray, weight_deltas: np.ndarray, gradient_deltas: np.ndarray
) -> np.ndarray:
    """Multiply ``vector`` by the approximate inverse Hessian, using the L-BFGS two-loop recursion."""
    curvatures = np.sum(weight_deltas * gradient_deltas, axis=1)
    alphas = np.zeros(len(weight_deltas))
    for i in reversed(range(len(weight_deltas))):
        alphas[i] = np.sum(weight_deltas[i] * vector) / curvatures[i]
        vector = vector - alphas[i] * gradient_deltas[i]
    if len(weight_deltas):
        vector = vector * (curvatures[-1] / np.sum(gradient_deltas[-1] ** 2))
    for i in range(len(weight_deltas)):
        vector = (
            vector
            + (alphas[i] - np.sum(gradient_deltas[i] * vector) / curvatures[i])
            * weight_deltas[i]
        )
    return vector
