"""Fit sentence scores to document labels using a logistic sentence model with noisy-OR pooling."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Baseline document hazard, independent of its sentences. Absorbs labels that no term explains.
LEAK = 1e-3

# Total term weight at which a sentence has roughly a 50% probability of being toxic.
EVEN_ODDS = 6.0

START_WEIGHT = 0.5
FIRST_STEP, MAX_STEP = 0.1, 1.0
SPEED_UP, SLOW_DOWN = 1.2, 0.5

# Gradients are rounded to multiples of this, so their sum does not depend on summation order.
SLOPE_UNIT = 2.0**-24


class SentenceBags(NamedTuple):
    """Labelled documents, represented as bags of the sentences that contain at least one term.

    Occurrence i is term `terms[i]` in sentence `sentences[i]`. Sentence s belongs to document
    `documents[s]`.
    """

    terms: np.ndarray
    sentences: np.ndarray
    documents: np.ndarray
    is_toxic: np.ndarray


def compute_hazard(evidence: np.ndarray) -> np.ndarray:
    """Return the hazard -log(1 - p) of each sentence, given its total term weight.

    Hazards are additive under a noisy-OR. p is a logistic curve adjusted to start at 0, so no number
    of harmless sentences can make a text toxic.
    """
    return np.logaddexp(0.0, evidence - EVEN_ODDS) - np.logaddexp(0.0, -EVEN_ODDS)


def hazard_to_probability(hazards: np.ndarray) -> np.ndarray:
    """Convert hazards to toxicity probabilities."""
    return -np.expm1(-hazards)


def fit(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    n_terms: int,
    penalty: float,
    steps: int,
) -> np.ndarray:
    """Fit term weights that minimise the loss plus an L1 `penalty`, given the loss's `gradient_fn`.

    Weights are non-negative, so harmless words cannot offset toxic ones. The penalty attributes a
    document's label to terms that also explain other documents. Each gradient costs a pass over the
    bags, so the optimiser is Rprop (resilient propagation; Igel and Hüsken, 2000), which needs
    few iterations: each weight has its own step size, which grows until its gradient changes sign.
    """
    weights = np.full(n_terms, START_WEIGHT)
    step_sizes = np.full(n_terms, FIRST_STEP)
    prev_sign = np.zeros(n_terms)
    for _ in range(steps):
        grad_sign = np.sign(gradient_fn(weights) + penalty)
        grad_sign[(weights == 0) & (grad_sign > 0)] = 0
        if not grad_sign.any():
            break
        same_sign = grad_sign * prev_sign > 0
        sign_flipped = grad_sign * prev_sign < 0
        step_sizes = np.minimum(
            step_sizes * np.select([same_sign, sign_flipped], [SPEED_UP, SLOW_DOWN], 1),
            MAX_STEP,
        )
        prev_sign = np.where(sign_flipped, 0, grad_sign)
        weights = np.maximum(weights - step_sizes * prev_sign, 0.0)
    return weights


def compute_loss_gradient(bags: SentenceBags, weights: np.ndarray) -> np.ndarray:
    """Return the gradient of the documents' total log loss with respect to the weights."""
    evidence = np.bincount(bags.sentences, weights[bags.terms], len(bags.documents))
    doc_hazards = LEAK + np.bincount(
        bags.documents, compute_hazard(evidence), len(bags.is_toxic)
    )
    hazard_grad = 1 - bags.is_toxic / hazard_to_probability(doc_hazards)
    evidence_grad = hazard_grad[bags.documents] / (1 + np.exp(EVEN_ODDS - evidence))
    evidence_grad = np.round(evidence_grad / SLOPE_UNIT) * SLOPE_UNIT
    return np.bincount(bags.terms, evidence_grad[bags.sentences], len(weights))
