"""Gradient-boosted trees that are fitted on a small sample and scored as one SQL expression.

The trees are oblivious: all nodes at a level share the same split, so the split outcomes form the bits of the leaf index.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from stormlane.functions.columns import sum_columns
from stormlane.llm.expressions import nested_literal

_TREE_DEPTH = 5
_LEARNING_RATE = 0.3
_L2_REGULARIZATION = 1.0
_SPLITS_PER_FEATURE = 24
_TREES_SCHEMA = (
    "array<struct<features: array<int>, cuts: array<double>, leaves: array<double>>>"
)


@dataclass(frozen=True)
class Tree:
    features: list[int]
    cuts: list[float]
    leaves: list[float]

    def values(self, X: np.ndarray) -> np.ndarray:
        return np.array(self.leaves)[
            (X[:, self.features] > self.cuts) @ 2 ** np.arange(_TREE_DEPTH)
        ]


@dataclass(frozen=True)
class BoostedTrees:
    """A binary classifier that predicts ``sigmoid(slope * (sum of tree outputs) + intercept)``."""

    trees: list[Tree]
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(cls, X: np.ndarray, y: np.ndarray, tree_count: int = 40) -> BoostedTrees:
        """Fit the ensemble by Newton boosting on the logistic loss."""
        examples, sample_weights = np.unique(
            np.column_stack([X, y]), axis=0, return_counts=True
        )
        X, y = examples[:, :-1], examples[:, -1]
        quantiles = np.linspace(0, 1, _SPLITS_PER_FEATURE, endpoint=False)
        candidate_splits = [
            (feature, float(threshold))
            for feature, values in enumerate(X.T)
            for threshold in np.unique(
                np.quantile(np.unique(values), quantiles, method="lower")
            )
        ]
        split_masks = np.column_stack(
            [X[:, feature] > threshold for feature, threshold in candidate_splits]
        ).astype(float)
        margins, trees = np.zeros(len(X)), []
        for _ in range(tree_count):
            probs = _sigmoid(margins)
            split_indices, leaf_values = _fit_tree(
                split_masks,
                sample_weights * (y - probs),
                sample_weights * probs * (1 - probs),
            )
            features, thresholds = zip(*(candidate_splits[i] for i in split_indices))
            trees.append(
                Tree(
                    list(features),
                    list(thresholds),
                    (_LEARNING_RATE * leaf_values).tolist(),
                )
            )
            margins += trees[-1].values(X)
        return cls(trees)

    def calibrated(self, X: np.ndarray, y: np.ndarray) -> BoostedTrees:
        """Return a Platt-scaled copy fitted on held-out data. Label smoothing keeps the slope finite on separable data."""
        positives, negatives = y.sum(), len(y) - y.sum()
        targets = np.where(y, (positives + 1) / (positives + 2), 1 / (negatives + 2))
        design_matrix = np.column_stack(
            [sum(tree.values(X) for tree in self.trees), np.ones(len(X))]
        )
        coefficients = np.zeros(2)
        for _ in range(100):
            probs = _sigmoid(design_matrix @ coefficients)
            hessian = (
                design_matrix.T * probs * (1 - probs)
            ) @ design_matrix + 1e-6 * np.eye(2)
            step = np.linalg.solve(hessian, design_matrix.T @ (targets - probs))
            coefficients += step
            if np.abs(step).max() < 1e-8:
                return BoostedTrees(self.trees, *coefficients.tolist())
        raise ArithmeticError("The calibration did not converge.")

    def probabilities(self, X: np.ndarray) -> np.ndarray:
        return _sigmoid(
            self.slope * sum(tree.values(X) for tree in self.trees) + self.intercept
        )

    def probability(self, features: Column) -> Column:
        """Return ``probabilities`` as a column expression. The ``features`` array is referenced repeatedly, so it should be cheap to evaluate."""

        def add_tree_output(margin: Column, tree: Column) -> Column:
            bits = (
                F.when(
                    features[tree["features"][level]] > tree["cuts"][level], 2**level
                ).otherwise(0)
                for level in range(_TREE_DEPTH)
            )
            return margin + tree["leaves"][sum_columns(bits)]

        margin = F.aggregate(
            nested_literal([asdict(tree) for tree in self.trees], _TREES_SCHEMA),
            F.lit(0.0),
            add_tree_output,
        )
        return 1 / (1 + F.exp(-(self.slope * margin + self.intercept)))


def _fit_tree(
    split_masks: np.ndarray, neg_gradients: np.ndarray, hessians: np.ndarray
) -> tuple[list[int], np.ndarray]:
    """Greedily select the highest-gain split at each level and return the split indices and leaf values."""
    split_indices = []
    leaf_indices = np.zeros(len(split_masks), int)
    for level in range(_TREE_DEPTH):
        node_masks = leaf_indices == np.arange(2**level)[:, None]
        gain = sum(
            ((node_masks * neg_gradients) @ branch_masks) ** 2
            / ((node_masks * hessians) @ branch_masks + _L2_REGULARIZATION)
            for branch_masks in (split_masks, 1 - split_masks)
        )
        split_indices.append(int(gain.sum(axis=0).round(9).argmax()))
        leaf_indices += split_masks[:, split_indices[-1]].astype(int) << level
    return split_indices, np.bincount(leaf_indices, neg_gradients, 2**_TREE_DEPTH) / (
        np.bincount(leaf_indices, hessians, 2**_TREE_DEPTH) + _L2_REGULARIZATION
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
