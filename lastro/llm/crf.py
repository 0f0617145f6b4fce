"""A linear-chain conditional random field (CRF) with binary labels: good (true) and bad (false).

The score of a label sequence is the sum of the emissions at its good positions, plus the transition weight
`stickiness` for each adjacent pair with the same label. An emission is linear in the features of the previous,
current and next positions. With two labels, each forward or backward message is a single log-odds value.
Computation is vectorized across chains.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from lastro.llm.arrays import lengths_to_offsets


@dataclass(frozen=True)
class ChainModel:
    """A linear-chain CRF. `weights` has one row each for the features of the previous, current and next position."""

    weights: np.ndarray
    stickiness: float

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the marginal probability that each position is good, given its whole chain."""
        emissions = self.emissions(features, lengths)
        forward, backward = self._messages(emissions, lengths)
        return _sigmoid(forward + backward - emissions)

    def emissions(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the emission score of the good label at each position."""
        prev_scores, scores, next_scores = self.weights @ features.T
        has_next = _transition_mask(lengths)
        scores[1:] += prev_scores[:-1] * has_next
        scores[:-1] += next_scores[1:] * has_next
        return scores

    def loss(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood of the labels and its gradient (`weights` first, then `stickiness`)."""
        emissions = self.emissions(features, lengths)
        has_next = _transition_mask(lengths)
        forward, backward = self._messages(emissions, lengths)
        observed_same = np.sum((labels[1:] == labels[:-1]) & has_next)
        log_partition = np.logaddexp(
            forward, self.stickiness * np.append(has_next, False)
        ).sum()

        residuals = _sigmoid(forward + backward - emissions) - labels
        d_scores = np.stack(
            [
                np.append(residuals[1:] * has_next, 0),
                residuals,
                np.append(0, residuals[:-1] * has_next),
            ]
        )
        left = forward[:-1][has_next]
        right = backward[1:][has_next]
        expected_same = _sigmoid(
            self.stickiness + np.logaddexp(0, left + right) - np.logaddexp(left, right)
        ).sum()
        gradient = np.append(d_scores @ features, expected_same - observed_same)
        return (
            log_partition - emissions @ labels - self.stickiness * observed_same,
            gradient,
        )

    def _messages(
        self, emissions: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return (
            self._sweep(emissions, lengths),
            self._sweep(emissions[::-1], lengths[::-1])[::-1],
        )

    def _sweep(self, emissions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute forward messages: the log-odds of each position given the chain prefix ending at it."""
        log_odds = emissions.copy()
        offsets = lengths_to_offsets(lengths)
        positions, ends = offsets[:-1] + 1, offsets[1:]
        while (active := positions < ends).any():
            positions, ends = positions[active], ends[active]
            previous = log_odds[positions - 1]
            log_odds[positions] += np.logaddexp(
                previous + self.stickiness, 0
            ) - np.logaddexp(previous, self.stickiness)
            positions = positions + 1
        return log_odds


def fit_chain_model(
    features: np.ndarray, lengths: np.ndarray, labels: np.ndarray, penalty: float
) -> ChainModel:
    """Fit a CRF by maximum likelihood with an L2 `penalty`. Empty input gives a model whose marginals are all 0.5."""
    num_features = features.shape[1]
    # Optimize over whitened features, which converges in far fewer iterations.
    whitening = np.linalg.inv(
        np.linalg.cholesky(
            (features.T @ features + 10 * np.eye(num_features)) / (len(labels) + 10)
        )
    )

    def build_model(point: np.ndarray) -> ChainModel:
        return ChainModel(point[:-1].reshape(3, num_features) @ whitening, point[-1])

    def objective(point: np.ndarray) -> tuple[float, np.ndarray]:
        model = build_model(point)
        parameters = np.append(model.weights, model.stickiness)
        loss, gradient = model.loss(features, lengths, labels)
        loss = loss + penalty * parameters @ parameters / 2
        gradient = gradient + penalty * parameters
        return loss / len(labels), np.append(
            gradient[:-1].reshape(3, num_features) @ whitening.T, gradient[-1]
        ) / len(labels)

    initial_point = np.zeros(3 * num_features + 1)
    return build_model(
        _minimize_bfgs(objective, initial_point) if len(labels) else initial_point
    )


def _minimize_bfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Minimize a strictly convex objective using BFGS with backtracking, until the predicted decrease is negligible."""
    (value, gradient), identity = objective(point), np.eye(len(point))
    inverse_hessian = identity
    while -gradient @ (step := -inverse_hessian @ gradient) > 1e-7:
        while (trial := objective(point + step))[0] > value + 1e-4 * gradient @ step:
            step = step / 2
        gradient_delta = trial[1] - gradient
        point, (value, gradient) = point + step, trial
        if (curvature := gradient_delta @ step) <= 0:
            break
        projection = identity - np.outer(step, gradient_delta) / curvature
        inverse_hessian = (
            projection @ inverse_hessian @ projection.T
            + np.outer(step, step) / curvature
        )
    return point


def _transition_mask(lengths: np.ndarray) -> np.ndarray:
    """Return, for each position except the last, whether the next position is in the same chain."""
    is_start = np.zeros(lengths.sum() + 1, bool)
    is_start[lengths_to_offsets(lengths)] = True
    return ~is_start[1:-1]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
