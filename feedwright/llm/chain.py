"""A linear-chain conditional random field (CRF) with two labels, untagged and tagged.

The score of a label sequence is the sum of `scores` over its tagged tokens, plus `coupling` for each adjacent tagged
pair. Any two-label transition matrix can be expressed in this form. Documents are concatenated into a single chain:
`has_prev` is false at the first token of each document, which decouples it from the preceding token.
"""

from collections import deque
from collections.abc import Callable
from math import isqrt
from typing import NamedTuple

import numpy as np

from feedwright.execution import register_pickle_by_value

register_pickle_by_value(__name__)

_MAX_SCORE = 100.0


class Posterior(NamedTuple):
    tagged: np.ndarray
    tagged_pairs: float
    log_partition: float


def forward_backward(
    scores: np.ndarray, coupling: float, has_prev: np.ndarray
) -> Posterior:
    """Compute exact per-token marginals, the expected number of tagged pairs, and the log partition function."""
    weights = np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))
    transitions = np.where(
        has_prev, np.exp(np.clip(coupling, -_MAX_SCORE, _MAX_SCORE)), 1.0
    )
    forward = _forward_odds(weights, transitions)
    backward = _forward_odds(weights[::-1], np.roll(transitions[::-1], 1))[::-1]
    odds = forward * backward / weights
    pair_weights = transitions[1:] * forward[:-1] * backward[1:]
    pair_probs = pair_weights / (1 + forward[:-1] + backward[1:] + pair_weights)
    return Posterior(
        odds / (1 + odds), pair_probs.sum(where=has_prev[1:]), np.log1p(forward).sum()
    )


def fit_crf(
    tokens: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    has_prev: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, float, float]:
    """Fit feature weights, bias and coupling by L2-regularized maximum likelihood. `tokens[i]` has `features[i]`."""
    num_features = features.max(initial=-1) + 1
    observed_pairs = np.count_nonzero(labels[1:] & labels[:-1] & has_prev[1:])
    # Scale each parameter by its own spread so that common and rare features converge at similar rates.
    scales = (
        1
        + np.append(
            np.bincount(features, labels[tokens], num_features),
            [labels.sum(), observed_pairs],
        )
    ) ** -0.25
    penalties = penalty * np.append(np.ones(num_features), [0.01, 1])

    def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        params = params * scales
        scores = np.bincount(tokens, params[features], len(labels)) + params[-2]
        if max(scores.max(initial=0), params[-1]) > _MAX_SCORE:
            return np.inf, params
        posterior = forward_backward(scores, params[-1], has_prev)
        residuals = posterior.tagged - labels
        feature_grad = np.bincount(features, residuals[tokens], num_features)
        grad = np.append(
            feature_grad, [residuals.sum(), posterior.tagged_pairs - observed_pairs]
        )
        loss = (
            posterior.log_partition - scores[labels].sum() - params[-1] * observed_pairs
        )
        return (
            loss + (penalties * params) @ params / 2,
            (grad + penalties * params) * scales,
        )

    initial_params = np.append(
        np.zeros(num_features), [np.log((labels.sum() + 0.5) / (len(labels) + 50)), 0]
    )
    fitted_params = (
        minimise(loss_and_grad, initial_params / scales, tolerance=0.02) * scales
    )
    return fitted_params[:-2], fitted_params[-2], fitted_params[-1]


def _forward_odds(weights: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Run the forward pass, returning the odds that each token is tagged given the chain up to that token.

    The chain is split into blocks and vectorized across them. The first pass computes each block's transfer
    matrix, which gives the exact initial odds of every block, and the second pass starts from those odds.
    """
    block_size = isqrt(len(weights) // 8) + 1
    padding = (0, -len(weights) % block_size)
    steps = list(
        zip(
            *(
                np.pad(values, padding).reshape(-1, block_size).T.copy()
                for values in (weights, transitions)
            )
        )
    )

    untagged, tagged = np.eye(2)[:, :, None]
    for weight, transition in steps:
        untagged, tagged = untagged + tagged, weight * (untagged + transition * tagged)
        scale = 1 / (untagged[0] + tagged[0])
        untagged = untagged * scale
        tagged = tagged * scale
    initial_odds = [0.0]
    for denom, denom_slope, numer, numer_slope in zip(
        *untagged.tolist(), *tagged.tolist()
    ):
        initial_odds.append(
            (numer + numer_slope * initial_odds[-1])
            / (denom + denom_slope * initial_odds[-1])
        )

    odds = [np.array(initial_odds[:-1])]
    for weight, transition in steps:
        odds.append(weight * (1 + transition * odds[-1]) / (1 + odds[-1]))
    return np.array(odds[1:]).T.ravel()[: len(weights)]


def minimise(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Run backtracking L-BFGS on a strictly convex loss until its five-step relative decrease is within `tolerance`."""
    loss, grad = loss_fn(x)
    history = deque(maxlen=10)
    recent_losses = deque([np.inf] * 5, maxlen=5)
    while recent_losses[0] - loss > tolerance * loss and np.abs(grad).max() > 1e-6:
        recent_losses.append(loss)
        direction, alphas = -grad, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = (
            history[-1] if history else (grad / np.linalg.norm(grad), grad)
        )
        direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for step, grad_diff in history:
            direction = (
                direction
                + (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
            )

        while (trial := loss_fn(x + direction))[0] > loss + 1e-4 * (grad @ direction):
            direction /= 2
        if direction @ (trial[1] - grad) <= 0:
            break
        history.append((direction, trial[1] - grad))
        x, (loss, grad) = x + direction, trial
    return x
