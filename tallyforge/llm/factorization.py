"""A second-order factorization machine for binary classification on sparse features (Rendle, 2010).

Spark ML's implementation supports only L2 regularization, so with vocabulary-sized features it would overfit a few
hundred labelled texts. This one uses L1 and group lasso penalties to shrink uninformative terms to exactly zero.
"""

from dataclasses import dataclass

import numpy as np

from tallyforge.llm.texts import lengths_to_offsets, spans_to_indices

NUM_FACTORS = 4
NUM_STEPS = 600
# Train the linear weights first, so that pairwise interactions explain only what individual terms cannot.
ADDITIVE_STEPS = 200
BATCH_SIZE = 256
LEARNING_RATE = 0.3
# Penalties are divided by the square root of the row count, matching how gradient noise scales.
WEIGHT_PENALTY = 0.001
FACTOR_PENALTY = 0.02


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix: row `r` is the slice `bounds[r]:bounds[r + 1]` of `columns` and `values`."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Return the rows at the given indices, in that order."""
        lengths = self.bounds[row_indices + 1] - self.bounds[row_indices]
        entry_indices = spans_to_indices(self.bounds[row_indices], lengths)
        return SparseRows(
            lengths_to_offsets(lengths),
            self.columns[entry_indices],
            self.values[entry_indices],
        )

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum values by row, given one value per stored entry."""
        return np.add.reduceat(np.append(entry_values, 0.0), self.bounds[:-1]) * (
            np.diff(self.bounds) > 0
        )

    def per_cell(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each row's value once for each of its stored entries."""
        return np.repeat(row_values, np.diff(self.bounds))


@dataclass
class FactorizationMachine:
    """Models log-odds as a bias, linear terms, and pairwise interactions weighted by dot products of latent factors."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def predict(self, rows: SparseRows) -> np.ndarray:
        """Return the positive-class probability for each row."""
        return self._forward(rows)[0]

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the probabilities and, per factor, each entry's multiplier: the sum of the other terms in its row."""
        log_odds = self.bias + rows.row_sums(self.weights[rows.columns] * rows.values)
        leave_one_out_sums = []
        for factor in self.factors:
            factor_terms = factor[rows.columns] * rows.values
            leave_one_out_sums.append(
                rows.per_cell(rows.row_sums(factor_terms)) - factor_terms
            )
            log_odds += rows.row_sums(factor_terms * leave_one_out_sums[-1]) / 2
        return (1 + np.tanh(log_odds / 2)) / 2, leave_one_out_sums

    def gradients(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the gradients of the mean log loss with respect to the bias, weights and factors."""
        probabilities, leave_one_out_sums = self._forward(rows)
        errors = (probabilities - labels) / len(labels)
        entry_grads = rows.per_cell(errors) * rows.values
        feature_grads = np.array(
            [
                np.bincount(rows.columns, entry_grads * multiplier, len(self.weights))
                for multiplier in [1.0, *leave_one_out_sums]
            ]
        )
        return errors.sum(), feature_grads[0], feature_grads[1:]


def fit_factorization_machine(
    rows: SparseRows,
    labels: np.ndarray,
    num_features: int,
    num_factors: int = NUM_FACTORS,
    seed: int = 0,
) -> FactorizationMachine:
    """Minimize log loss using proximal AdaGrad, with an L1 penalty on the weights and group lasso on the factors."""
    rng = np.random.default_rng(seed)
    num_rows = len(labels)
    prior_log_odds = np.log((labels.sum() + 0.1) / (num_rows - labels.sum() + 1))
    model = FactorizationMachine(
        float(prior_log_odds),
        np.zeros(num_features),
        rng.normal(0, 0.05, (num_factors, num_features)),
    )
    weight_sq_grad_sum = np.full(num_features, 1e-6)
    factor_sq_grad_sum = np.full(num_features, 1e-3)
    for step in range(NUM_STEPS if num_rows else 0):
        batch_indices = rng.choice(num_rows, min(num_rows, BATCH_SIZE), replace=False)
        bias_grad, weight_grads, factor_grads = model.gradients(
            rows.take(batch_indices), labels[batch_indices]
        )
        model.bias -= bias_grad
        weight_sq_grad_sum += weight_grads**2
        model.weights = _proximal_adagrad_step(
            model.weights[None],
            weight_grads,
            weight_sq_grad_sum,
            WEIGHT_PENALTY / num_rows**0.5,
        )[0]
        if step >= ADDITIVE_STEPS:
            # Factors at zero have no gradient, so ramp up the penalty to avoid zeroing them before they can learn.
            penalty = (
                FACTOR_PENALTY
                / num_rows**0.5
                * (step - ADDITIVE_STEPS)
                / (NUM_STEPS - ADDITIVE_STEPS)
            )
            factor_sq_grad_sum += (factor_grads**2).sum(axis=0)
            model.factors = _proximal_adagrad_step(
                model.factors, factor_grads, factor_sq_grad_sum, penalty
            )
    return model


def _proximal_adagrad_step(
    params: np.ndarray, grads: np.ndarray, sq_grad_sum: np.ndarray, penalty: float
) -> np.ndarray:
    """Take a gradient step with per-column learning rates, then soft-threshold each column's L2 norm."""
    learning_rates = LEARNING_RATE / np.sqrt(sq_grad_sum)
    updated = params - learning_rates * grads
    norms = np.linalg.norm(updated, axis=0)
    return (
        updated
        * np.maximum(norms - learning_rates * penalty, 0)
        / np.maximum(norms, 1e-12)
    )
