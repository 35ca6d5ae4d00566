"""A binary decision tree, fitted to a small table and applied as a SQL expression."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np


class Split(NamedTuple):
    """Internal node that routes rows with ``feature <= threshold`` to ``below``. Leaves are booleans."""

    feature: str
    threshold: float
    below: "Split | bool"
    above: "Split | bool"


Tree = Split | bool


def fit_tree(
    feature_names: Sequence[str],
    features: np.ndarray,
    labels: np.ndarray,
    max_depth: int = 7,
) -> Tree:
    """Fit a tree by splitting greedily on information gain. Ties go to the first feature."""
    majority_label = bool(2 * labels.sum() > len(labels))
    if not max_depth or labels.all() or not labels.any():
        return majority_label
    candidate_splits = [
        (
            round(
                _impurity(labels[values <= threshold])
                + _impurity(labels[values > threshold]),
                9,
            ),
            column,
            threshold,
        )
        for column, values in enumerate(features.T)
        for threshold in np.convolve(np.unique(values), (0.5, 0.5))[1:-1]
    ]
    if not candidate_splits:
        return majority_label
    _, column, threshold = min(candidate_splits)
    is_below = features[:, column] <= threshold
    below, above = (
        fit_tree(feature_names, features[mask], labels[mask], max_depth - 1)
        for mask in (is_below, ~is_below)
    )
    return (
        below
        if below == above
        else Split(feature_names[column], float(threshold), below, above)
    )


def tree_to_sql(tree: Tree, feature_exprs: Mapping[str, str]) -> str:
    """Compile the tree to a SQL predicate, given a SQL expression for each feature."""
    if isinstance(tree, bool):
        return str(tree).lower()
    below_sql = tree_to_sql(tree.below, feature_exprs)
    above_sql = tree_to_sql(tree.above, feature_exprs)
    return f"IF({feature_exprs[tree.feature]} <= {tree.threshold!r}D, {below_sql}, {above_sql})"


def _impurity(labels: np.ndarray) -> float:
    counts = np.unique(labels, return_counts=True)[1]
    return float(-counts @ np.log(counts / len(labels)))
