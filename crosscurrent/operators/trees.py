"""Vectorized inference for fitted gradient-boosted trees, which MLlib scores one row at a time."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col, exp

# Either a leaf index (numbered left to right) or a split: (feature, threshold, left, right).
Node = int | tuple[int, float, "Node", "Node"]

# The root node and each leaf's weighted contribution to the margin.
Tree = tuple[Node, np.ndarray]

_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


def parse_trees(ensemble: GBTClassificationModel) -> list[Tree]:
    """Parse the trees of ``ensemble``. MLlib exposes them only as text, but at full precision.

    Raises ``ValueError`` if any node is neither a leaf nor a threshold split.
    """
    matches = _NODE_PATTERN.findall(ensemble.toDebugString)
    if len(matches) != ensemble.totalNumNodes:
        raise ValueError(
            f"Could read {len(matches)} of the model's {ensemble.totalNumNodes} nodes"
        )
    nodes = iter(matches)

    def parse_node(leaves: list[float]) -> Node:
        feature, threshold, prediction = next(nodes)
        if not prediction:
            return (
                int(feature),
                float(threshold),
                parse_node(leaves),
                parse_node(leaves),
            )
        leaves.append(float(prediction))
        return len(leaves) - 1

    def parse_tree(weight: float) -> Tree:
        leaves: list[float] = []
        root = parse_node(leaves)
        return root, np.array(leaves) * weight

    return [parse_tree(weight) for weight in ensemble.treeWeights]


def boosted_probability(trees: Sequence[Tree], features: Sequence[str]) -> Column:
    """Return the class 1 probability. Nulls and NaNs take the right branch, as NaNs do in MLlib."""
    leaf_dtype = np.min_scalar_type(max(len(leaves) for _, leaves in trees))

    def find_leaf(
        node: Node, goes_right: Callable[[int, float], np.ndarray]
    ) -> np.ndarray | int:
        if isinstance(node, int):
            return node
        feature, threshold, *children = node
        left, right = (find_leaf(child, goes_right) for child in children)
        return left + goes_right(feature, threshold) * (right - left)

    @arrow_udf("double")
    def margin(*columns: pa.Array) -> pa.Array:
        values = [column.to_numpy(zero_copy_only=False) for column in columns]

        # The trees share a few thresholds per feature, so cache each comparison for the batch.
        @cache
        def goes_right(feature: int, threshold: float) -> np.ndarray:
            return (~(values[feature] <= threshold)).astype(leaf_dtype)

        margins = np.zeros(len(values[0]))
        for root, leaves in trees:
            margins += leaves.take(find_leaf(root, goes_right))
        return pa.array(margins)

    return 1 / (1 + exp(-2 * margin(*(col(name).cast("double") for name in features))))
