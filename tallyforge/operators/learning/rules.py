"""Rule extraction from decision trees."""

import re
from typing import NamedTuple

from pyspark.ml.classification import DecisionTreeClassificationModel

_TREE_LINE_PATTERN = re.compile(
    r"^( +)(?:(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)|Predict: \S+)$", re.MULTILINE
)


class Bound(NamedTuple):
    """A split condition: the feature at index `position` is > `threshold` if `above`, otherwise <= `threshold`."""

    position: int
    above: bool
    threshold: float


def leaf_bounds(tree: DecisionTreeClassificationModel) -> list[list[Bound]]:
    """Return the tightest bounds on the numeric features for each leaf, from left to right."""
    leaves, path = [], {}
    for indent, feature_index, comparison, threshold in _TREE_LINE_PATTERN.findall(
        tree.toDebugString
    ):
        path = {depth: bound for depth, bound in path.items() if depth < len(indent)}
        if feature_index:
            path[len(indent)] = Bound(
                int(feature_index), comparison == ">", float(threshold)
            )
        else:
            # Keep the deepest split for each feature and direction, since it is always the tightest.
            leaves.append(
                list(
                    {
                        (bound.position, bound.above): bound for bound in path.values()
                    }.values()
                )
            )
    if 2 * len(leaves) != tree.numNodes + 1:
        raise RuntimeError(
            f"read {len(leaves)} leaves of a tree of {tree.numNodes} nodes; has its text form changed?"
        )
    return leaves
