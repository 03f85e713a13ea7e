"""A batched linear-chain conditional random field (CRF).

Sequences are concatenated. ``edges[i]`` is the kind of edge from item ``i - 1`` to item ``i``, and
each kind has its own transition matrix. A ``START`` edge begins a new sequence: its weights are
fixed at zero, which keeps sequences independent. ``scores`` has one row per item and one column
per label.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

START = 0

_SEGMENT_LENGTH = 128
_TOLERANCE = 1e-10
_LBFGS_HISTORY_SIZE = 8


@dataclass(frozen=True)
class Features:
    """Sparse features, grouped into shared feature sets.

    Feature ``ids[j]`` belongs to set ``sets[j]``, and item ``i`` uses set ``items[i]``. Items with
    identical features, such as occurrences of the same word, share a set.
    """

    ids: np.ndarray
    sets: np.ndarray
    n_sets: int
    items: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        set_scores = [
            np.bincount(self.sets, row.take(self.ids), self.n_sets) for row in weights
        ]
        return np.stack(set_scores, axis=1, dtype=float).take(self.items, axis=0)

    def totals(self, values: np.ndarray, n_features: int) -> np.ndarray:
        """Sum ``values`` per label and feature over the items that have that feature."""
        set_sums = (np.bincount(self.items, column, self.n_sets) for column in values.T)
        return np.stack(
            [np.bincount(self.ids, sums[self.sets], n_features) for sums in set_sums]
        )


@dataclass(frozen=True)
class Crf:
    """A CRF with ``weights[label, feature]`` and ``transitions[edge_kind, prev_label, label]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: Features, edges: np.ndarray) -> np.ndarray:
        """Compute each item's marginal label probabilities using forward-backward."""
        potentials = _compute_potentials(features.scores(self.weights))
        forward, backward = _forward_backward(
            potentials, edges, np.exp(self.transitions)
        )
        return _normalise_rows(forward * potentials * backward)

    def best_labels(self, features: Features, edges: np.ndarray) -> np.ndarray:
        """Return the most probable labelling of each sequence using Viterbi decoding."""
        potentials = _compute_potentials(features.scores(self.weights))
        edge_potentials = np.exp(self.transitions)
        if not len(edges):
            return np.zeros(0, np.int64)

        def score_paths(beliefs: np.ndarray, kinds: np.ndarray) -> np.ndarray:
            return beliefs[:, :, None] * edge_potentials[kinds]

        messages = _compute_messages(
            potentials, edges, lambda *args: score_paths(*args).max(axis=1)
        )
        best_scores = messages * potentials
        labels = [int(best_scores[-1].argmax())]
        for back_pointers in (
            score_paths(best_scores[:-1], edges[1:]).argmax(axis=1)[::-1].tolist()
        ):
            labels.append(back_pointers[labels[-1]])
        return np.array(labels[::-1])


def fit_crf(
    features: Features,
    edges: np.ndarray,
    labels: np.ndarray,
    *,
    n_features: int,
    n_labels: int,
    n_edge_kinds: int,
    l2: float,
    iterations: int,
) -> Crf:
    """Fit a CRF by maximising the log-likelihood of ``labels`` minus ``l2 / 2 * ||weights||^2``."""
    active_features, compact_ids = np.unique(features.ids, return_inverse=True)
    features = Features(compact_ids, features.sets, features.n_sets, features.items)
    one_hot = np.eye(n_labels)[labels]
    edge_indices = [
        np.flatnonzero(edges[1:] == kind) for kind in range(START + 1, n_edge_kinds)
    ]
    observed_counts = np.stack(
        [one_hot[prev].T @ one_hot[prev + 1] for prev in edge_indices]
    )
    n_weights = n_labels * len(active_features)

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        learned_transitions = params[n_weights:].reshape(observed_counts.shape)
        return params[:n_weights].reshape(n_labels, -1), np.insert(
            learned_transitions, START, 0, axis=0
        )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, transitions = unpack_params(params)
        scores = features.scores(weights)
        edge_potentials = np.exp(transitions)
        potentials = _compute_potentials(scores)
        forward, backward = _forward_backward(potentials, edges, edge_potentials)
        alpha, beta = forward * potentials, potentials * backward
        log_partition = np.log(_row_sums(alpha)).sum() + scores.max(axis=1).sum()
        true_path_score = (scores * one_hot).sum() + (
            transitions[1:] * observed_counts
        ).sum()

        alpha, beta = _normalise_rows(alpha), beta / _row_sums(forward * beta)
        expected_counts = edge_potentials[1:] * np.stack(
            [alpha[prev].T @ beta[prev + 1] for prev in edge_indices]
        )
        gradient_parts = (
            features.totals(forward * beta - one_hot, len(active_features)),
            expected_counts - observed_counts,
        )
        gradient = np.concatenate(gradient_parts, axis=None) + l2 * params
        return (
            log_partition - true_path_score + l2 / 2 * np.square(params).sum(),
            gradient,
        )

    initial_params = np.zeros(n_weights + observed_counts.size)
    learned_weights, transitions = unpack_params(
        _minimise(loss_and_gradient, initial_params, iterations)
    )
    weights = np.zeros((n_labels, n_features), np.float32)
    weights[:, active_features] = learned_weights
    return Crf(weights, transitions)


def _forward_backward(
    potentials: np.ndarray, edges: np.ndarray, edge_potentials: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    def make_sum_product_step(matrices: np.ndarray) -> Callable:
        stacked = np.hstack(list(matrices))

        def step(beliefs: np.ndarray, kinds: np.ndarray) -> np.ndarray:
            per_kind = (beliefs @ stacked).reshape(-1, beliefs.shape[1])
            return per_kind.take(np.arange(len(kinds)) * len(matrices) + kinds, axis=0)

        return step

    reversed_inputs = potentials[::-1].copy(), np.roll(edges[::-1], 1)
    backward = _compute_messages(
        *reversed_inputs, make_sum_product_step(edge_potentials.transpose(0, 2, 1))
    )[::-1]
    return (
        _compute_messages(potentials, edges, make_sum_product_step(edge_potentials)),
        backward,
    )


def _compute_messages(
    potentials: np.ndarray, edges: np.ndarray, step: Callable
) -> np.ndarray:
    """Compute the forward message into each item, up to a scaling factor.

    All segments are processed in parallel, each but the first starting from an initial guess. Each
    advances until its messages converge to those already stored, which happens quickly because the
    influence of the initial state decays along the chain. The result matches a sequential pass but
    needs far fewer NumPy calls on long sequences (Maleki, Musuvathi and Mytkowicz, "Parallelizing
    dynamic programming through rank convergence", 2014).
    """
    messages = np.zeros_like(potentials)
    positions = np.arange(0, len(edges), _SEGMENT_LENGTH)
    messages[positions] = 1
    while len(positions := positions[positions < len(edges) - 1]):
        beliefs = _normalise_rows(
            messages.take(positions, axis=0) * potentials.take(positions, axis=0)
        )
        positions += 1
        new_messages = step(beliefs, edges[positions])
        relative_change = _row_sums(
            np.abs(messages.take(positions, axis=0) / new_messages - 1)
        )
        messages[positions] = new_messages
        positions = positions[relative_change[:, 0] > _TOLERANCE]
    return messages


def _compute_potentials(scores: np.ndarray) -> np.ndarray:
    return np.exp(scores - np.ascontiguousarray(scores.T).max(axis=0)[:, None])


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    # ``einsum`` is much faster than ``sum`` along such a short axis.
    return np.einsum("ij->i", matrix)[:, None]


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / _row_sums(matrix)


def _minimise(
    loss_and_gradient: Callable, params: np.ndarray, iterations: int
) -> np.ndarray:
    """Minimise a strictly convex loss using L-BFGS with backtracking line search."""
    loss, gradient = loss_and_gradient(params)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(iterations):
        step = -_apply_inverse_hessian(gradient, history)
        if -_dot(step, gradient) <= 1e-7 * max(loss, 1):
            break
        # Limit the step size so the exponentials do not overflow at the trial point.
        step /= max(1, np.abs(step).max() / 5)
        while (trial := loss_and_gradient(params + step))[0] > loss + 1e-4 * _dot(
            step, gradient
        ):
            step /= 2
        history = [*history[1 - _LBFGS_HISTORY_SIZE :], (step, trial[1] - gradient)]
        params, (loss, gradient) = params + step, trial
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: list) -> np.ndarray:
    if not history:
        return gradient / max(1, np.sqrt(_dot(gradient, gradient)))
    direction, alphas = gradient.copy(), []
    for step, gradient_diff in reversed(history):
        alphas.append(_dot(step, direction) / _dot(step, gradient_diff))
        direction -= alphas[-1] * gradient_diff
    step, gradient_diff = history[-1]
    direction *= _dot(step, gradient_diff) / _dot(gradient_diff, gradient_diff)
    for (step, gradient_diff), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - _dot(gradient_diff, direction) / _dot(step, gradient_diff)
        ) * step
    return direction


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    # Unlike BLAS, ``einsum`` sums in a deterministic order regardless of thread count.
    return float(np.einsum("i,i->", a, b))
