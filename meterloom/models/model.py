"""Common representation used to save and score all three kinds of voltage model."""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np

from meterloom.schema import FEATURES, TREES_TYPE

# Maps each model kind to its label in the metric report.
MODEL_LABELS = {
    "lr": "LinearRegression",
    "rf": "RandomForestRegressor",
    "gbt": "GBTRegressor",
}
MODEL_KINDS = tuple(MODEL_LABELS)

# Default hyperparameters for the two tree models.
TREE_COUNT = 20
MAX_DEPTH = 5
BINS = 32
LEARNING_RATE = 0.1

PARAMETER_SCHEMA = f"intercept double, coefficients array<double>, trees {TREES_TYPE}"


class ConvergenceError(RuntimeError):
    """Raised when a fit reaches its iteration limit without converging."""


class Node(NamedTuple):
    """A tree node: either a split (values <= threshold go left) or a leaf with only a value."""

    feature: int | None = None
    threshold: float | None = None
    left_child: int | None = None
    right_child: int | None = None
    leaf_value: float | None = None


class Tree(NamedTuple):
    """A weighted decision tree. Children are indices into ``nodes``, with the root at index 0."""

    weight: float
    nodes: tuple[Node, ...]

    def leaf_values(
        self, features: Sequence[np.ndarray], node_index: int = 0
    ) -> np.ndarray | float:
        """Return the leaf value for each combination of values in the (broadcastable) feature arrays."""
        node = self.nodes[node_index]
        if node.feature is None:
            return node.leaf_value
        left, right = (
            self.leaf_values(features, child)
            for child in (node.left_child, node.right_child)
        )
        return np.where(features[node.feature] <= node.threshold, left, right)


@dataclass(frozen=True)
class VoltageModel:
    """An additive model that predicts ``intercept + sum(coefficient * feature) + sum(tree weight * leaf value)``."""

    intercept: float = 0.0
    coefficients: tuple[float, ...] = ()
    trees: tuple[Tree, ...] = ()

    @classmethod
    def from_record(cls, record: Mapping) -> Self:
        """Build a model from a row or dict with the ``PARAMETER_SCHEMA`` columns."""
        trees = (
            Tree(
                tree["weight"],
                tuple(
                    Node(*(node[name] for name in Node._fields))
                    for node in tree["nodes"]
                ),
            )
            for tree in record["trees"]
        )
        return cls(record["intercept"], tuple(record["coefficients"]), tuple(trees))

    def parameters(self) -> tuple:
        """Return the model parameters in ``PARAMETER_SCHEMA`` column order."""
        return self.intercept, self.coefficients, self.trees

    def terms(self) -> tuple[float, ...]:
        """Return the intercept and one coefficient per feature, using zeros if the model has no coefficients."""
        return self.intercept, *(self.coefficients or (0.0,) * len(FEATURES))

    def predict(self, features: Sequence[np.ndarray]) -> np.ndarray:
        """Predict voltages for a batch given as one array per feature."""
        prediction = np.full(len(features[0]), self.intercept)
        for coefficient, values in zip(self.coefficients, features):
            prediction += coefficient * values
        return prediction + self._sum_of_trees(features)

    @cached_property
    def thresholds(self) -> list[np.ndarray]:
        """The distinct finite split thresholds of each feature across all trees, in ascending order."""
        nodes = [node for tree in self.trees for node in tree.nodes]
        return [
            np.unique(
                [
                    node.threshold
                    for node in nodes
                    if node.feature == feature and math.isfinite(node.threshold)
                ]
            )
            for feature in range(len(FEATURES))
        ]

    @property
    def grid_size(self) -> int:
        """The number of grid cells defined by the thresholds: at most 32,768 for trees trained with 32 bins."""
        return math.prod(len(values) + 1 for values in self.thresholds)

    @cached_property
    def grid(self) -> np.ndarray:
        """The weighted sum of tree predictions for each grid cell, with one axis per feature."""
        return self._sum_of_trees(
            np.ix_(*(np.append(values, np.inf) for values in self.thresholds))
        )

    def _sum_of_trees(self, features: Sequence[np.ndarray]) -> np.ndarray:
        total = np.zeros(np.broadcast_shapes(*(values.shape for values in features)))
        for tree in self.trees:
            total += tree.weight * tree.leaf_values(features)
        return total


def joint_thresholds(models: Iterable[VoltageModel]) -> list[np.ndarray]:
    """Return the sorted union of the models' split thresholds for each feature. Requires at least one model."""
    return [
        np.unique(np.concatenate(arrays))
        for arrays in zip(*(model.thresholds for model in models))
    ]
