"""A second-order factorization machine for binary classification.

See Rendle, "Factorization Machines" (2010).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallyweir.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
)

_BATCH_SIZE = 256
_INIT_SCALE = 0.05

# Adam's moment decay rates (beta1, beta2), and the epsilon that prevents division by zero.
_MOMENTUM, _MEMORY, _TINY = 0.9, 0.999, 1e-8


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in CSR format: the columns and values of row ``i`` start at ``offsets[i]``."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def dense(self, rows: np.ndarray, num_columns: int) -> np.ndarray:
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        indices = concat_ranges(self.offsets[rows], lengths)
        matrix = np.zeros((len(rows), num_columns), np.float32)
        matrix[
            offsets_to_row_indices(lengths_to_offsets(lengths)), self.columns[indices]
        ] = self.values[indices]
        return matrix


@dataclass(frozen=True)
class FactorizationMachine:
    """Models log odds as a bias plus linear terms and factorized pairwise feature interactions."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Predict the probability of class 1, in time linear in each row's number of features."""
        scaled = self.factors[rows.columns] * rows.values[:, None]
        feature_terms = (
            self.weights[rows.columns] * rows.values - (scaled**2).sum(axis=1) / 2
        )
        pair_terms = (row_sums(scaled, rows.offsets) ** 2).sum(axis=1) / 2
        return _sigmoid(self.bias + row_sums(feature_terms, rows.offsets) + pair_terms)

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        scales: np.ndarray,
        rank: int = 8,
        steps: int = 600,
        learning_rate: float = 0.1,
        weight_l2: float = 3e-5,
        factor_l2: float = 3e-4,
    ) -> FactorizationMachine:
        """Minimize the logistic loss with Adam on class-balanced mini-batches.

        ``scales`` is the expected magnitude of each feature's parameters. The random seed is fixed,
        so the same rows in the same order produce the same model.
        """
        rng = np.random.default_rng(0)
        scales, num_features = scales.astype(np.float32), len(scales)
        class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]

        # One row per feature plus a final bias row. Column 0 holds weights; the rest hold factors.
        params = rng.normal(0, _INIT_SCALE, (num_features + 1, 1 + rank)).astype(
            np.float32
        )
        params[:, 0] = params[-1] = 0
        weights, factors = params[:-1, 0], params[:-1, 1:]
        gradient, first_moment, second_moment = (
            np.zeros_like(params) for _ in range(3)
        )

        for step in range(1, steps + 1):
            batch = np.concatenate(
                [rng.choice(indices, _BATCH_SIZE // 2) for indices in class_indices]
            )
            x = rows.dense(batch, num_features) * scales
            x_squared, factor_sums = x * x, x @ factors
            interactions = (
                (factor_sums**2).sum(axis=1) - x_squared @ (factors**2).sum(axis=1)
            ) / 2
            predicted = _sigmoid(params[-1, 0] + x @ weights + interactions)
            errors = ((predicted - labels[batch]) / len(batch)).astype(np.float32)

            gradient[-1, 0] = errors.sum()
            gradient[:-1, 0] = errors @ x + weight_l2 * weights
            gradient[:-1, 1:] = x.T @ (errors[:, None] * factor_sums)
            gradient[:-1, 1:] += (factor_l2 - errors @ x_squared)[:, None] * factors
            first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - _MEMORY) * (gradient**2 - second_moment)
            step_size = (
                learning_rate
                * (1 - step / steps)
                * (1 - _MEMORY**step) ** 0.5
                / (1 - _MOMENTUM**step)
            )
            params -= step_size * first_moment / (np.sqrt(second_moment) + _TINY)
        return cls(float(params[-1, 0]), weights * scales, factors * scales[:, None])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
