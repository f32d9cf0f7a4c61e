"""Decision trees (CART), with each node stored as the conjunction of conditions on its decision path."""

import operator
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Node:
    """A tree node. `value` is the mean target of the examples that satisfy every condition in `path`."""

    path: tuple[Condition, ...]
    value: float
    is_leaf: bool


def holds(path: tuple[Condition, ...], features: Mapping):
    """Combine the conditions in `path` with AND, returning a mask for NumPy arrays or a Column for Spark columns."""
    predicates = (
        features[name] > threshold if above else features[name] <= threshold
        for name, above, threshold in path
    )
    return reduce(operator.and_, predicates, True)


def grow_tree(
    features: Mapping[str, np.ndarray],
    targets: np.ndarray,
    depth: int,
    min_rows: int,
    path: tuple[Condition, ...] = (),
) -> Iterator[Node]:
    """Yield all nodes of a tree whose splits minimize squared error (equivalent to Gini impurity for 0/1 targets)."""
    splits = [
        (*_find_best_split(values, targets, min_rows), name)
        for name, values in features.items()
        if depth
    ]
    gain, threshold, name = max(splits, key=operator.itemgetter(0), default=(0, 0, ""))
    yield Node(path, float(targets.sum() / max(len(targets), 1)), is_leaf=not gain)
    if gain:
        for condition in (
            Condition(name, False, threshold),
            Condition(name, True, threshold),
        ):
            mask = holds((condition,), features)
            child_features = {
                feature: values[mask] for feature, values in features.items()
            }
            yield from grow_tree(
                child_features, targets[mask], depth - 1, min_rows, (*path, condition)
            )


def predict(tree: list[Node], features: Mapping[str, np.ndarray]) -> np.ndarray:
    """Return the leaf value for each row."""
    zeros = np.zeros(len(next(iter(features.values()))))
    return sum(
        (node.value * holds(node.path, features) for node in tree if node.is_leaf),
        zeros,
    )


def _find_best_split(
    values: np.ndarray, targets: np.ndarray, min_rows: int
) -> tuple[float, float]:
    """Return the best split's reduction in squared error and its threshold, midway between two adjacent values."""
    order = np.argsort(values)
    sorted_values = values[order]
    left_counts = np.flatnonzero(sorted_values[1:] > sorted_values[:-1]) + 1
    left_counts = left_counts[
        (left_counts >= min_rows) & (len(values) - left_counts >= min_rows)
    ]
    if not len(left_counts):
        return 0.0, 0.0
    residual_sums = np.cumsum(targets[order] - targets.mean())[left_counts - 1]
    gains = (
        residual_sums**2 * len(values) / (left_counts * (len(values) - left_counts))
    ).round(9)
    best_idx = left_counts[np.argmax(gains)]
    return (
        float(gains.max()),
        float(sorted_values[best_idx - 1] + sorted_values[best_idx]) / 2,
    )
