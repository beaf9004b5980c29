"""Vectorised routing of many trees over Arrow batches.

Trees are packed into flat NumPy node arrays (feature, threshold, left, right, prediction) and
shipped to executors as one broadcast variable whose size is bounded by the model's node
count. Inside a task each Arrow batch becomes an ``(n, width)`` matrix and every tree is routed
level by level with array indexing, so the per-row cost is a handful of vector operations per
tree level. Tasks reduce their batch to the output asked for (predictions, votes or partial
counters) and Spark shuffles only those small partials.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from evoforest.functions.trees import Tree

LEAF = -1
MISSING = -1  # prediction code of a path that leads to a missing node
BLOCK_ROWS = 64  # rows routed at once, so that their places in all trees stay in the processor's cache


@dataclass
class PackedTrees:
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int

    @property
    def n_trees(self) -> int:
        return len(self.roots)


def packed_paths(tree: Tree, start: str = "") -> list[str]:
    """The nodes of a tree in the order in which ``pack`` numbers them."""
    return sorted((p for p in tree.nodes if p.startswith(start)), key=len)


def pack(trees: Sequence[Tree], starts: Sequence[str] | None = None) -> PackedTrees:
    """Pack trees (or their subtrees rooted at ``starts``) into flat node arrays.

    Index 0 is a sentinel leaf standing for any missing node; it predicts ``MISSING``.
    """
    feature = [LEAF]
    threshold = [np.nan]
    value = [MISSING]
    left = [0]
    right = [0]
    roots = []
    depth = 0
    for k, tree in enumerate(trees):
        start = "" if starts is None else starts[k]
        paths = packed_paths(tree, start)
        index = {}
        for p in paths:
            index[p] = len(feature)
            node = tree.nodes[p]
            leaf = node.feature is None
            # A test without a threshold, or of no feature, is never met: NaN sends every row right.
            sound = not leaf and node.feature >= 0 and node.threshold is not None
            feature.append(LEAF if leaf else max(0, int(node.feature)))
            threshold.append(float(node.threshold) if sound else np.nan)
            value.append(MISSING if node.prediction is None else int(node.prediction))
            left.append(0)
            right.append(0)
            depth = max(depth, len(p) - len(start))
        for p, i in index.items():
            if feature[i] != LEAF:
                left[i] = index.get(p + "L", 0)
                right[i] = index.get(p + "R", 0)
        roots.append(index.get(start, 0))
    return PackedTrees(np.asarray(feature, np.int32), np.asarray(threshold, np.float64),
                       np.asarray(left, np.int32), np.asarray(right, np.int32),
                       np.asarray(value, np.int32), np.asarray(roots, np.int32), depth)


def _wide_enough(packed: PackedTrees, x: np.ndarray) -> np.ndarray:
    """The rows with missing values in place of features that are tested but not there."""
    lacking = int(packed.feature.max()) + 1 - x.shape[1]
    return x if lacking <= 0 else np.pad(x, ((0, 0), (0, lacking)), constant_values=np.nan)


def route(packed: PackedTrees, x: np.ndarray) -> np.ndarray:
    """Predictions ``(n, n_trees)`` of every tree for the rows of ``x``."""
    return packed.value[leaves(packed, x)]


def leaves(packed: PackedTrees, x: np.ndarray) -> np.ndarray:
    """Number of the node ``(n, n_trees)`` in which each row of ``x`` ends, per tree."""
    n = x.shape[0]
    if packed.n_trees == 0 or n == 0:
        return np.zeros((n, packed.n_trees), np.int32)
    x = np.ascontiguousarray(_wide_enough(packed, x))
    # Both ways out of a leaf lead back to it, so all rows take the same steps.
    own, inner = np.arange(len(packed.feature)), packed.feature != LEAF
    feature = np.where(inner, packed.feature, 0).astype(np.intp)
    ways = np.stack([np.where(inner, packed.right, own), np.where(inner, packed.left, own)], axis=1).astype(np.intp).ravel()
    out = np.empty((n, packed.n_trees), np.int32)
    for begin in range(0, n, BLOCK_ROWS):
        part = x[begin:begin + BLOCK_ROWS]
        values, starts = part.ravel(), np.arange(len(part))[:, None] * x.shape[1]
        idx = np.broadcast_to(packed.roots, (len(part), packed.n_trees)).astype(np.intp)
        for _ in range(packed.depth):
            tested = feature.take(idx)
            tested += starts
            go_left = values.take(tested) <= packed.threshold.take(idx)
            idx *= 2
            idx += go_left
            idx = ways.take(idx)
        out[begin:begin + BLOCK_ROWS] = idx
    return out


def root_left(packed: PackedTrees, x: np.ndarray) -> np.ndarray:
    """Whether each tree's root test sends each row left ``(n, n_trees)``.

    A single-leaf tree sends every row "left", to itself: with its left subtree taken to be
    the leaf, a leaf tree fits the same (root, left, right) form as any other tree.
    """
    f, x = packed.feature[packed.roots], _wide_enough(packed, x)
    inner = f != LEAF
    xv = x[:, np.where(inner, f, 0)]
    return (xv <= packed.threshold[packed.roots][None, :]) | ~inner[None, :]


def side_starts(trees: Sequence[Tree], side: str) -> list[str]:
    """Start paths of each tree's ``side`` subtree; a single leaf is its own left subtree."""
    return ["" if (t.root_is_leaf and side == "L") else side for t in trees]


def add_votes(scores: np.ndarray, preds: np.ndarray, weights: np.ndarray) -> None:
    """Add each tree's weight to the score of the class it predicts, per row."""
    n, classes = scores.shape
    # Predictions of no known class add to a last column that is left out.
    starts, sums = np.arange(n) * (classes + 1), np.zeros(n * (classes + 1), scores.dtype)
    for own, weight in zip(np.ascontiguousarray(preds.T), weights):
        sums[np.where((own >= 0) & (own < classes), own, classes) + starts] += weight
    scores += sums.reshape(n, classes + 1)[:, :classes]


def vote(preds: np.ndarray, weights: np.ndarray, num_classes: int) -> tuple[np.ndarray, np.ndarray]:
    """Winning class and its score per row; ties go to the lowest class id."""
    scores = np.zeros((len(preds), num_classes), np.int64)
    add_votes(scores, preds, weights)
    win = scores.argmax(axis=1)
    return win.astype(np.int32), scores[np.arange(len(preds)), win]
