"""Fit linear models from means and covariances.

These moments are sufficient statistics for a linear fit and its error, and they can be merged across groups.
One Spark aggregation therefore serves any number of models, whereas an estimator makes several passes per model.
"""

from __future__ import annotations

import itertools
import logging
import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from stormlane.functions.columns import reusable
from stormlane.functions.statistics import varies

log = logging.getLogger(__name__)

_MAX_ITERATIONS = 100_000
_CONVERGENCE_TOLERANCE = 1e-10


@reusable
def moments_of(inputs: Sequence[str], label: str) -> Column:
    """Build the aggregate expression consumed by ``Moments.of``. The columns must not contain nulls.

    Spark updates covariances around running means, which is numerically stable for a large mean and small variance.
    """
    values = [F.col(name).cast("double") for name in (*inputs, label)]
    pairs = itertools.combinations_with_replacement(values, 2)
    return F.struct(
        F.count("*").alias("rows"),
        F.array(*map(F.avg, values)).alias("means"),
        F.array(*itertools.starmap(F.covar_pop, pairs)).alias("covariances"),
        F.array(*map(varies, values)).alias("varies"),
    )


@dataclass(frozen=True)
class Moments:
    """Row count, means and covariances of the features and the label, with the label last."""

    rows: int
    means: np.ndarray
    covariances: np.ndarray
    overflows: np.ndarray

    @classmethod
    def of(cls, aggregate: Mapping) -> Moments:
        """Parse a ``moments_of`` result. Features whose moments overflow are logged and treated as constant."""
        means = np.array(aggregate["means"])
        upper = np.zeros((len(means), len(means)))
        upper[np.triu_indices(len(means))] = aggregate["covariances"]
        is_finite = np.isfinite(means) & np.isfinite(upper.diagonal())
        if not is_finite.all():
            log.warning(
                "The inputs at %s overflow and are left out of the model.",
                np.flatnonzero(~is_finite),
            )
        # Mask constant columns, which floating-point error would otherwise leave with a tiny variance.
        is_usable = is_finite & aggregate["varies"]
        upper = np.where(np.outer(is_usable, is_usable), upper, 0)
        return cls(
            aggregate["rows"],
            np.where(is_finite, means, 0),
            upper + np.triu(upper, 1).T,
            ~is_finite,
        )

    @property
    def spreads(self) -> np.ndarray:
        return np.sqrt(np.diag(self.covariances).clip(0))

    def merged(self, other: Moments, same_level: bool = True) -> Moments:
        """Merge the moments of two groups. If ``same_level`` is false, pool only the within-group covariances."""
        row_count = self.rows + other.rows
        fraction = other.rows / row_count
        delta = np.where(
            np.isclose(other.means, self.means, rtol=1e-9, atol=0),
            0,
            other.means - self.means,
        )
        within_cov = (1 - fraction) * self.covariances + fraction * other.covariances
        between_cov = (
            fraction * (1 - fraction) * np.outer(delta, delta) if same_level else 0
        )
        return Moments(
            row_count,
            self.means + fraction * delta,
            within_cov + between_cov,
            self.overflows | other.overflows,
        )

    def fit(
        self,
        reg_param: float = 0.0,
        l1_ratio: float = 0.0,
        never_negative: Collection[int] = (),
    ) -> tuple[float, np.ndarray]:
        """Fit an elastic net with MLlib's objective and return the intercept and weights in original feature units.

        The penalty applies to standardized features. Constant features get a weight of 0.
        """
        scale = np.where(self.spreads > 0, self.spreads, np.inf)
        correlations = self.covariances / np.outer(scale, scale)
        l1 = reg_param * l1_ratio / scale[-1]
        l2 = reg_param * (1 - l1_ratio) / scale[-1]
        hessian = correlations[:-1, :-1] + l2 * np.eye(len(scale) - 1)
        weights = (
            _descend(hessian, correlations[:-1, -1], l1, never_negative)
            * self.spreads[-1]
            / scale[:-1]
        )
        return float(self.means[-1] - weights @ self.means[:-1]), weights

    def rmse(self, intercept: float, weights: np.ndarray) -> float:
        """Return the root mean squared error of a linear model on the rows these moments summarize."""
        residual_coefs = np.append(weights, -1.0)
        if residual_coefs[self.overflows].any():
            return math.inf
        return float(
            np.sqrt(
                max(residual_coefs @ self.covariances @ residual_coefs, 0.0)
                + (intercept + residual_coefs @ self.means) ** 2
            )
        )


def _descend(
    hessian: np.ndarray,
    linear_term: np.ndarray,
    l1: float,
    never_negative: Collection[int],
) -> np.ndarray:
    """Minimize ``w @ hessian @ w / 2 - linear_term @ w + l1 * sum(abs(w))`` by coordinate descent."""
    weights = np.zeros(len(linear_term))
    for _ in range(_MAX_ITERATIONS):
        prev_weights = weights.copy()
        for i in np.flatnonzero(hessian.diagonal()):
            residual_corr = (
                linear_term[i] - hessian[i] @ weights + hessian[i, i] * weights[i]
            )
            residual_corr = (
                max(residual_corr, 0.0) if i in never_negative else residual_corr
            )
            weights[i] = (
                np.sign(residual_corr)
                * max(abs(residual_corr) - l1, 0.0)
                / hessian[i, i]
            )
        if np.abs(weights - prev_weights).max() < _CONVERGENCE_TOLERANCE:
            return weights
        # Convergence is slow for correlated features. Once the signs are correct, solve the active set directly.
        active, signs = weights != 0, np.sign(weights)
        solution = np.linalg.lstsq(
            hessian[np.ix_(active, active)],
            (linear_term - l1 * signs)[active],
            rcond=None,
        )[0]
        if np.array_equal(np.sign(solution), signs[active]):
            weights[active] = solution
    log.warning(
        "The fit did not converge in %d sweeps; its last weights are used.",
        _MAX_ITERATIONS,
    )
    return weights
