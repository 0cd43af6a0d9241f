"""A binary linear-chain conditional random field (CRF) with the labels bad (0) and good (1).

Chains are concatenated into one array, and the forward and backward passes are vectorised across them, one timestep
at a time. With two labels, each message is a scalar: the log odds of the good label.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from stormlane.llm.arrays import segment_positions
from stormlane.session import register_pickle_by_value

register_pickle_by_value(__name__)

UNKNOWN_LABEL = -1
# Log odds large enough to make the other label's probability effectively zero.
_CLAMP_SCORE = 200.0
_MAX_ITERATIONS = 1000


@dataclass(frozen=True)
class ChainCrf:
    """A CRF that scores ``features @ weights`` per good item, plus ``transitions[a, b]`` per adjacent label pair."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of being good, for chains with the given lengths."""
        return _forward_backward(
            features @ self.weights, self.transitions, _indices_by_timestep(lengths)
        )[1]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        lengths: np.ndarray,
        l2_penalty: float = 1.0,
    ) -> ChainCrf:
        """Maximise the L2-regularised log-likelihood of the known labels, marginalising out ``UNKNOWN_LABEL`` items."""
        timesteps = _indices_by_timestep(lengths)
        clamps = np.select([labels == 1, labels == 0], [_CLAMP_SCORE, -_CLAMP_SCORE])
        # Features of adjacent items are highly correlated. Optimising in a whitened basis converges much faster.
        eigenvalues, eigenvectors = np.linalg.eigh(
            features.T @ features / 100 + l2_penalty * np.eye(features.shape[1])
        )
        basis = np.zeros((len(eigenvalues) + 4,) * 2)
        basis[:-4, :-4], basis[-4:, -4:] = eigenvectors / np.sqrt(eigenvalues), np.eye(
            4
        ) / np.sqrt(len(labels) / 100 + l2_penalty)

        def compute_loss_and_gradient(x: np.ndarray) -> tuple[float, np.ndarray]:
            parameters = basis @ x
            scores = features @ parameters[:-4]
            transitions = parameters[-4:].reshape(2, 2)
            unclamped, clamped = (
                _forward_backward(scores + shift, transitions, timesteps)
                for shift in (0, clamps)
            )
            log_partition_diff, score_grad, transition_grad = (
                a - b for a, b in zip(unclamped, clamped)
            )
            loss = (
                log_partition_diff
                + clamps[clamps > 0].sum()
                + l2_penalty * parameters @ parameters / 2
            )
            return loss, basis.T @ (
                np.concatenate([score_grad @ features, transition_grad.ravel()])
                + l2_penalty * parameters
            )

        parameters = basis @ _minimise_bfgs(
            compute_loss_and_gradient, np.zeros(len(basis))
        )
        return cls(parameters[:-4], parameters[-4:].reshape(2, 2))


def _indices_by_timestep(lengths: np.ndarray) -> list[np.ndarray]:
    """Group item indices by their position in the chain, starting from the second position."""
    positions = segment_positions(lengths)
    return np.split(
        np.argsort(positions, kind="stable"), np.cumsum(np.bincount(positions))
    )[1:-1]


def _forward_backward(
    scores: np.ndarray, transitions: np.ndarray, timesteps: list[np.ndarray]
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the total log partition function, each item's probability of being good, and expected transition counts."""
    (bad_to_bad, bad_to_good), (good_to_bad, good_to_good) = transitions
    forward = scores.astype(float)
    backward = np.zeros(len(scores))
    is_last = np.ones(len(scores), bool)
    log_partition = 0.0
    for indices in timesteps:
        log_normaliser = np.logaddexp(bad_to_bad, forward[indices - 1] + good_to_bad)
        forward[indices] += (
            np.logaddexp(bad_to_good, forward[indices - 1] + good_to_good)
            - log_normaliser
        )
        log_partition += log_normaliser.sum()
        is_last[indices - 1] = False
    for indices in reversed(timesteps):
        message = scores[indices] + backward[indices]
        backward[indices - 1] = np.logaddexp(
            good_to_bad, message + good_to_good
        ) - np.logaddexp(bad_to_bad, message + bad_to_good)

    p_good = _sigmoid(forward + backward)
    non_final = np.flatnonzero(~is_last)
    n_good_good = p_good[non_final + 1] @ _sigmoid(
        forward[non_final] + good_to_good - bad_to_good
    )
    n_good_bad = p_good[non_final].sum() - n_good_good
    n_bad_good = p_good[non_final + 1].sum() - n_good_good
    transition_counts = np.array(
        [
            [len(non_final) - n_good_bad - n_bad_good - n_good_good, n_bad_good],
            [n_good_bad, n_good_good],
        ]
    )
    return (
        log_partition + np.logaddexp(0, forward[is_last]).sum(),
        p_good,
        transition_counts,
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _minimise_bfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray
) -> np.ndarray:
    """Run BFGS with a backtracking line search until the relative improvement in the loss falls below 1e-5."""
    loss, gradient = objective(x)
    inv_hessian = np.eye(len(x)) / max(1.0, np.abs(gradient).max() / 10)
    for _ in range(_MAX_ITERATIONS):
        step = -inv_hessian @ gradient
        while (trial := objective(x + step))[
            0
        ] > loss + 1e-4 * gradient @ step and np.abs(step).max() > 1e-12:
            step /= 2
        improvement = loss - trial[0]
        gradient_diff = trial[1] - gradient
        x, (loss, gradient) = x + step, trial
        if improvement < 1e-5 * max(1.0, loss):
            return x
        if (curvature := step @ gradient_diff) > 0:
            inv_hessian *= max(
                1.0, curvature / (gradient_diff @ inv_hessian @ gradient_diff)
            )
            projection = np.eye(len(x)) - np.outer(step, gradient_diff) / curvature
            inv_hessian = (
                projection @ inv_hessian @ projection.T
                + np.outer(step, step) / curvature
            )
    warnings.warn(
        f"The fit did not converge in {_MAX_ITERATIONS} steps.",
        RuntimeWarning,
        stacklevel=2,
    )
    return x
