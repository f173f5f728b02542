"""Plain data structures for a fitted forest, with conversion to and from a node table.

A forest's size is bounded by its tree count and depth, regardless of the training data size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

NODE_COLUMNS = (
    "tree_no int, node_no int, split_kind string, slot int, threshold double, "
    "left_codes array<int>, left_no int, right_no int, node_mean double, node_weight double"
)


class NodeRow(NamedTuple):
    """One row of a node table. The root is node 0; unused fields hold -1, 0 or an empty list."""

    tree_no: int
    node_no: int
    split_kind: str
    slot: int
    threshold: float
    left_codes: Sequence[int]
    left_no: int
    right_no: int
    node_mean: float
    node_weight: float = 0.0


@dataclass(frozen=True)
class Node:
    """A decision tree node and the subtree rooted at it.

    ``mean`` and ``weight`` describe the training rows that reached the node. At a ``threshold``
    split a row goes left if its feature at index ``slot`` is at most the threshold; at a
    ``category`` split, if that feature is in ``left_codes``.
    """

    mean: float
    weight: float = 0.0
    kind: str = "leaf"
    slot: int = -1
    threshold: float = 0.0
    left_codes: tuple[int, ...] = ()
    children: tuple[Node, ...] = ()

    def __iter__(self) -> Iterator[Node]:
        """Yield this node and its descendants in preorder."""
        yield self
        for child in self.children:
            yield from child

    @property
    def depth(self) -> int:
        """The number of splits on the longest path to a leaf."""
        return max((1 + child.depth for child in self.children), default=0)

    @property
    def error_fall(self) -> float:
        """The gain of this node's split: the reduction in the sum of squared errors."""
        return sum(
            child.weight * (child.mean - self.mean) ** 2 for child in self.children
        )

    def cut(self, max_depth: int) -> Node:
        """Return this tree truncated so that nodes at ``max_depth`` become leaves."""
        if max_depth == 0 or not self.children:
            return Node(self.mean, self.weight)
        return replace(
            self, children=tuple(child.cut(max_depth - 1) for child in self.children)
        )

    def moved(self, index_map: Sequence[int]) -> Node:
        """Return this tree with each feature index ``n`` remapped to ``index_map[n]``."""
        if not self.children:
            return self
        children = tuple(child.moved(index_map) for child in self.children)
        return replace(self, slot=index_map[self.slot], children=children)


@dataclass(frozen=True)
class Forest:
    """An ensemble of regression trees. A row's prediction is the mean of the leaves it reaches."""

    trees: tuple[Node, ...]

    @classmethod
    def from_rows(cls, rows: Iterable[Sequence]) -> Forest:
        """Build the forest from rows with the fields of :class:`NodeRow`, in any order."""
        node_rows = {
            (row.tree_no, row.node_no): row
            for row in (NodeRow(*values) for values in rows)
        }

        def build_node(tree_no: int, node_no: int) -> Node:
            row = node_rows[tree_no, node_no]
            if row.split_kind == "leaf":
                return Node(row.node_mean, row.node_weight)
            return Node(
                row.node_mean,
                row.node_weight,
                row.split_kind,
                row.slot,
                row.threshold,
                tuple(sorted(row.left_codes)),
                (build_node(tree_no, row.left_no), build_node(tree_no, row.right_no)),
            )

        return cls(
            tuple(
                build_node(tree_no, 0)
                for tree_no in sorted({key[0] for key in node_rows})
            )
        )

    def rows(self) -> list[NodeRow]:
        """Return the node table, with each tree's nodes numbered in preorder."""
        return [
            row
            for i, tree in enumerate(self.trees)
            for row in _flatten_tree(i, 0, tree)
        ]

    def __add__(self, other: Forest) -> Forest:
        return Forest(self.trees + other.trees)

    @cached_property
    def splits(self) -> list[Node]:
        """The internal (non-leaf) nodes of all trees."""
        return [node for tree in self.trees for node in tree if node.children]

    @property
    def slots(self) -> list[int]:
        """The sorted feature indices used by at least one split."""
        return sorted({node.slot for node in self.splits})

    @property
    def depth(self) -> int:
        """The depth of the deepest tree."""
        return max(tree.depth for tree in self.trees)

    def thresholds(self, feature_index: int) -> list[float] | None:
        """Return a feature's sorted, distinct split thresholds, or ``None`` if it is categorical."""
        feature_splits = [node for node in self.splits if node.slot == feature_index]
        if any(node.kind == "category" for node in feature_splits):
            return None
        return sorted({node.threshold for node in feature_splits})

    def cut(self, num_trees: int, max_depth: int) -> Forest:
        """Return a forest of the first ``num_trees`` trees, truncated to ``max_depth``.

        Trees are grown independently and top-down, so the result is itself a valid random forest
        of the smaller size.
        """
        return Forest(tuple(tree.cut(max_depth) for tree in self.trees[:num_trees]))

    def moved(self, index_map: Sequence[int]) -> Forest:
        """Return this forest with each feature index ``n`` remapped to ``index_map[n]``."""
        return Forest(tuple(tree.moved(index_map) for tree in self.trees))

    def importances(self, feature_indices: Iterable[int]) -> dict[int, float]:
        """Return each feature's share of a tree's gain, averaged over trees with positive gain.

        Gain is the reduction in squared error. Sorted by descending importance, then feature index.
        """
        importances = dict.fromkeys(feature_indices, 0.0)
        tree_gains = [
            (tree, sum(node.error_fall for node in tree)) for tree in self.trees
        ]
        trees_with_gain = [(tree, gain) for tree, gain in tree_gains if gain > 0]
        for tree, gain in trees_with_gain:
            for node in tree:
                if node.children:
                    importances[node.slot] += (
                        node.error_fall / gain / len(trees_with_gain)
                    )
        return dict(sorted(importances.items(), key=lambda item: (-item[1], item[0])))


def _flatten_tree(tree_no: int, node_no: int, node: Node) -> list[NodeRow]:
    descendants: list[NodeRow] = []
    child_nos = [-1, -1]
    for i, child in enumerate(node.children):
        child_nos[i] = node_no + 1 + len(descendants)
        descendants += _flatten_tree(tree_no, child_nos[i], child)
    split = (node.kind, node.slot, node.threshold, list(node.left_codes))
    return [
        NodeRow(tree_no, node_no, *split, *child_nos, node.mean, node.weight),
        *descendants,
    ]
