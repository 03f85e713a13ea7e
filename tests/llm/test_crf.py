"""Tests that CRF inference matches brute-force enumeration and training converges."""

from itertools import product

import numpy as np
import pytest

from assaylake.llm.crf import START, Crf, Features, fit_crf


def make_one_hot_features(n_items):
    return Features(np.arange(n_items), np.arange(n_items), n_items, np.arange(n_items))


def make_random_crf(seed, n_items, n_labels=3):
    rng = np.random.default_rng(seed)
    transitions = rng.normal(0, 2, (3, n_labels, n_labels))
    transitions[START] = 0
    edges = np.append(START, rng.choice(3, n_items - 1, p=[0.2, 0.4, 0.4]))
    return Crf(rng.normal(0, 1, (n_labels, n_items)), transitions), edges


@pytest.mark.parametrize("n_items", range(1, 8))
def test_marginals_and_best_path_match_brute_force(n_items):
    crf, edges = make_random_crf(n_items, n_items)
    paths = np.array(list(product(range(3), repeat=n_items)))
    transition_scores = crf.transitions[edges[1:], paths[:, :-1], paths[:, 1:]].sum(
        axis=1
    )
    weights = np.exp(
        crf.weights[paths, np.arange(n_items)].sum(axis=1) + transition_scores
    )
    marginals = np.einsum("p,pik->ik", weights / weights.sum(), np.eye(3)[paths])

    features = make_one_hot_features(n_items)
    assert crf.marginals(features, edges) == pytest.approx(marginals)
    assert crf.best_labels(features, edges).tolist() == paths[weights.argmax()].tolist()


def test_evidence_propagates_across_long_chain():
    n_items, self_transition_score = 1000, 9.0
    weights = np.zeros((2, n_items))
    weights[1, 0] = 30
    crf = Crf(weights, np.array([np.zeros((2, 2)), self_transition_score * np.eye(2)]))
    features = make_one_hot_features(n_items)
    edges = np.append(START, np.ones(n_items - 1, int))

    correlation = np.tanh(self_transition_score / 2) ** np.arange(n_items)
    assert crf.marginals(features, edges)[:, 1] == pytest.approx((1 + correlation) / 2)
    assert crf.best_labels(features, edges).all()


def test_training_learns_transitions_and_converges_to_zero_gradient():
    # Labels alternate, and only the first item of each sequence has an informative feature.
    labels = np.tile([0, 1, 0, 1, 1, 0, 1, 0], 20)
    edges = np.tile([START, 1, 1, 1], 40)
    features = Features(
        np.arange(3), np.arange(3), 3, np.where(edges == START, labels, 2)
    )
    dimensions = {"n_features": 4, "n_labels": 2, "n_edge_kinds": 2}
    crf = fit_crf(features, edges, labels, **dimensions, l2=0.5, iterations=100)

    assert crf.best_labels(features, edges).tolist() == labels.tolist()
    loss_gradient = features.totals(
        crf.marginals(features, edges) - np.eye(2)[labels], 4
    )
    assert loss_gradient + 0.5 * crf.weights == pytest.approx(0, abs=0.01)
