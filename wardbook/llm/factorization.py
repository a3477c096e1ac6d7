"""A second-order factorisation machine over the sparse examples within a single task.

See Rendle, "Factorization Machines" (2010).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from wardbook.llm.workers import lengths_to_offsets, offsets_to_parent_indices

_INIT_SCALE = 0.01
_LEARNING_RATE = 0.15
_L2_PENALTY = 1e-3
_BATCH_SIZE = 32

# Initial AdaGrad accumulator value. Prevents a single small gradient from causing a large update.
_ADAGRAD_EPSILON = 1e-3


@dataclass(frozen=True)
class SparseRows:
    """Sparse rows in CSR format: ``offsets`` delimit each row's ``features`` and ``values``. Rows must be non-empty."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, indices: np.ndarray) -> SparseRows:
        """Return the rows at the given indices."""
        offsets = lengths_to_offsets(self.offsets[indices + 1] - self.offsets[indices])
        entry_indices = np.arange(offsets[-1]) + np.repeat(
            self.offsets[indices] - offsets[:-1], np.diff(offsets)
        )
        return SparseRows(
            offsets, self.features[entry_indices], self.values[entry_indices]
        )

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` by row, given one term per stored entry."""
        return np.add.reduceat(terms, self.offsets[:-1], dtype=np.float64)


def initialize_parameters(n_features: int, rank: int) -> np.ndarray:
    """Initialize each feature with a linear weight of 0 and ``rank`` small random latent factors."""
    parameters = (
        np.random.default_rng(0)
        .normal(0, _INIT_SCALE, (n_features, 1 + rank))
        .astype(np.float32)
    )
    parameters[:, 0] = 0
    return parameters


def compute_logits(parameters: np.ndarray, rows: SparseRows) -> np.ndarray:
    """Compute each row's logit: the linear term plus all pairwise feature interactions.

    The pairwise term equals (square of the sum - sum of the squares) / 2, so it takes linear time.
    """
    return _forward(parameters, rows)[0]


def predict_probabilities(parameters: np.ndarray, rows: SparseRows) -> np.ndarray:
    """Apply the sigmoid function to the output of ``compute_logits``."""
    return _sigmoid(compute_logits(parameters, rows))


def compute_gradient(
    parameters: np.ndarray, rows: SparseRows, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features present in ``rows`` and the gradient of the mean log loss with respect to their parameters."""
    logits, terms, sums = _forward(parameters, rows)
    row_indices = offsets_to_parent_indices(rows.offsets)
    gradients = sums.astype(np.float32)[row_indices] - terms
    gradients[:, 0] = 1
    gradients *= (
        ((_sigmoid(logits) - labels) / len(labels))[row_indices] * rows.values
    )[:, None]
    order = np.argsort(rows.features)
    starts = np.flatnonzero(np.diff(rows.features[order], prepend=-1))
    return rows.features[order[starts]], np.add.reduceat(gradients[order], starts)


def train_adagrad(
    parameters: np.ndarray,
    rows: SparseRows,
    labels: np.ndarray,
    min_steps: int,
    seed: int,
) -> np.ndarray:
    """Run full AdaGrad epochs over the shuffled rows until ``min_steps`` is reached, and return the new parameters."""
    rng = np.random.default_rng(seed)
    parameters = parameters.copy()
    accumulator = np.full_like(parameters, _ADAGRAD_EPSILON)
    steps_per_epoch = -(-len(labels) // _BATCH_SIZE)
    for _ in range(-(-min_steps // steps_per_epoch)):
        for batch_indices in np.array_split(
            rng.permutation(len(labels)), steps_per_epoch
        ):
            features, gradients = compute_gradient(
                parameters, rows.take(batch_indices), labels[batch_indices]
            )
            gradients += _L2_PENALTY * parameters[features]
            accumulator[features] += gradients**2
            parameters[features] -= (
                _LEARNING_RATE * gradients / np.sqrt(accumulator[features])
            )
    return parameters


def _forward(
    parameters: np.ndarray, rows: SparseRows
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    terms = parameters.take(rows.features, axis=0) * rows.values[:, None]
    sums, factors = rows.sums(terms), terms[:, 1:]
    interactions = (sums[:, 1:] ** 2).sum(axis=1) - rows.sums(
        np.einsum("ij,ij->i", factors, factors)
    )
    return sums[:, 0] + interactions / 2, terms, sums


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
