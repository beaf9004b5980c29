"""Decision trees as Spark column expressions.

A tree is a set of node rows ``(tree_id, path, feature, threshold, prediction)``: ``path`` is
``''`` at the root and gains ``L`` or ``R`` per level, a row goes left when
``features[feature] <= threshold``, and a node with a null feature is a leaf.

Scoring compiles each tree into one nested ``CASE WHEN`` over the feature array. The result is
an ordinary Catalyst expression: it runs inside whole-stage code generation, needs no shuffle
and no Python worker, and the model travels to executors inside the plan, the way Spark ML
ships its own trees. Only the model is ever collected, never examples; large models are scored in
chunks of trees.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Node rows that are sent to the executors at a time.
DEFAULT_MAX_NODES = 200_000


@dataclass(frozen=True)
class Node:
    feature: int | None
    threshold: float | None
    prediction: int | None


@dataclass
class Tree:
    """One tree, keyed by path."""

    tree_id: int
    nodes: dict[str, Node] = field(default_factory=dict)

    @property
    def root_is_leaf(self) -> bool:
        root = self.nodes.get("")
        return root is None or root.feature is None

    def leaf_predictions(self, prefix: str = "") -> set[int]:
        return {n.prediction for p, n in self.nodes.items()
                if p.startswith(prefix) and n.feature is None and n.prediction is not None}

    def expr(self, features: Column, start: str = "") -> Column:
        """Prediction of the subtree rooted at ``start`` (the whole tree for ``''``)."""
        return _route(self.nodes, start, features)

    def predict(self, values: list[float], start: str = "") -> int | None:
        """Plain-Python routing of one feature vector, for checks on small inputs."""
        path = start
        while True:
            node = self.nodes.get(path)
            if node is None:
                return None
            if node.feature is None:
                return node.prediction
            path += "L" if node.threshold is not None and values[node.feature] <= node.threshold else "R"


def _route(nodes: dict[str, Node], path: str, features: Column) -> Column:
    node = nodes.get(path)
    if node is None:
        return F.lit(None).cast("int")
    if node.feature is None:
        return F.lit(node.prediction).cast("int")
    test = F.get(features, F.lit(int(node.feature))) <= F.lit(node.threshold).cast("double")
    return F.when(test, _route(nodes, path + "L", features)).otherwise(
        _route(nodes, path + "R", features))


def tree_chunks(trees: Sequence[Tree], max_nodes: int = DEFAULT_MAX_NODES) -> list[list[Tree]]:
    """The trees in order, in runs of at most ``max_nodes`` nodes; a larger tree stands alone."""
    chunks: list[list[Tree]] = []
    room = 0
    for tree in trees:
        if not chunks or len(tree.nodes) > room:
            chunks.append([])
            room = max_nodes
        chunks[-1].append(tree)
        room -= len(tree.nodes)
    return chunks


def collect_trees(nodes: DataFrame) -> dict[int, Tree]:
    """Load a node table to the driver as trees keyed by tree_id."""
    trees: dict[int, Tree] = {}
    for r in nodes.select("tree_id", "path", "feature", "threshold", "prediction").collect():
        t = trees.setdefault(int(r["tree_id"]), Tree(int(r["tree_id"])))
        t.nodes[r["path"]] = Node(r["feature"], r["threshold"], r["prediction"])
    return trees
