"""Sparse linear systems on the comparison graph, where an edge links two compared models.

Time and memory scale with the number of edges, which does not grow with the number of evaluations.
"""

import logging
from dataclasses import dataclass

import numpy as np
import pandas as pd

log = logging.getLogger(__name__)

TOLERANCE = 1e-15


@dataclass(frozen=True)
class Links:
    """Edge list of the comparison graph, with endpoints `a` and `b` as indices into `names`."""

    names: np.ndarray
    a: np.ndarray
    b: np.ndarray

    @classmethod
    def between(cls, model_a: pd.Series, model_b: pd.Series) -> "Links":
        """Build the edge list from pairs of model names."""
        codes, names = pd.factorize(np.concatenate([model_a, model_b]), sort=True)
        return cls(names, *np.split(codes, 2))

    def per_model(self, a_values: np.ndarray, b_values: np.ndarray) -> np.ndarray:
        """Sum the values at edge endpoints by model."""
        num_models = len(self.names)
        return np.bincount(self.a, a_values, num_models) + np.bincount(
            self.b, b_values, num_models
        )

    def solve(
        self, weights: np.ndarray, anchors: np.ndarray, target: np.ndarray
    ) -> np.ndarray:
        """Solve (Laplacian of `weights` + diagonal of `anchors`) x = `target`.

        Positive `anchors` make the matrix positive definite, as conjugate gradients require.
        """
        diagonal = anchors + self.per_model(weights, weights)
        solution = np.zeros_like(target)
        residual = target.copy()
        direction = residual / diagonal
        error = residual @ direction
        error_threshold = error * TOLERANCE**2
        for _ in range(100 + 10 * len(target)):
            if error <= error_threshold:
                return solution
            edge_flow = weights * (direction[self.a] - direction[self.b])
            product = anchors * direction + self.per_model(edge_flow, -edge_flow)
            step_size = error / (direction @ product)
            solution += step_size * direction
            residual -= step_size * product
            previous_error = error
            error = residual @ (residual / diagonal)
            direction = residual / diagonal + direction * (error / previous_error)
        log.warning(
            "conjugate gradients stopped at an error of %g, not %g",
            error,
            error_threshold,
        )
        return solution
