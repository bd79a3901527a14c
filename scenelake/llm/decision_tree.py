"""A binary decision tree for small datasets, stored as plain tuples for serialisation to executors."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Split(NamedTuple):
    feature: int
    threshold: float
    at_most: "Split | bool"
    above: "Split | bool"


Tree = Split | bool


def fit_tree(
    features: np.ndarray,
    labels: np.ndarray,
    max_depth: int,
    min_leaf: int,
    forced_features: Sequence[int] = (),
) -> Tree:
    """Split on the binary ``forced_features`` first, then greedily by Gini impurity. Tied leaves predict True."""
    split = (
        (forced_features[0], 0.5)
        if forced_features
        else _find_best_split(features, labels, min_leaf)
    )
    if split is None or max_depth == 0:
        return bool(2 * labels.sum() >= len(labels))
    is_above = features[:, split[0]] > split[1]
    left, right = (
        fit_tree(
            features[mask], labels[mask], max_depth - 1, min_leaf, forced_features[1:]
        )
        for mask in (~is_above, is_above)
    )
    return left if left == right else Split(*split, left, right)


def predict(tree: Tree, features: Sequence[float]) -> bool:
    while isinstance(tree, Split):
        tree = tree.above if features[tree.feature] > tree.threshold else tree.at_most
    return tree


def _find_best_split(
    features: np.ndarray, labels: np.ndarray, min_leaf: int
) -> tuple[int, float] | None:
    best_split = None
    best_impurity = _gini_impurity(labels) - 1e-9
    for feature, values in enumerate(features.T):
        unique_values = np.unique(values)
        for threshold in (unique_values[1:] + unique_values[:-1]) / 2:
            is_above = values > threshold
            impurity = _gini_impurity(labels[is_above]) + _gini_impurity(
                labels[~is_above]
            )
            if (
                impurity < best_impurity
                and min_leaf <= is_above.sum() <= len(labels) - min_leaf
            ):
                best_split = (feature, float(threshold))
                best_impurity = impurity
    return best_split


def _gini_impurity(labels: np.ndarray) -> float:
    return labels.sum() * (~labels).sum() / max(len(labels), 1)
