"""Isolation forest (Liu, Ting and Zhou, 2008): outliers are isolated by fewer random splits.

Each tree is built in a task from its own small sample. Scoring cost grows with the table, so it
avoids tree traversal: each leaf is a bounding box, a per-feature lookup table gives the bitset of
leaves containing a value, and intersecting those bitsets yields exactly one leaf per tree.
"""

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from claimlens.detectors.training import Point, Settings, TrainingSet, apply_point_udf

TREE_SAMPLE_SIZE = 256

# Bitset tables grow quadratically with the number of trees; this keeps them around a megabyte.
TREES_PER_INDEX = 50
WORD_BITS = 64


@dataclass(frozen=True)
class IsolationForest:
    """A forest stored as its leaves, each covering points in the range (``lower``, ``upper``].

    ``path`` is each leaf's path length, normalized by the expected path length.
    """

    tree: np.ndarray
    lower: np.ndarray
    upper: np.ndarray
    path: np.ndarray

    @classmethod
    def fit(cls, training: TrainingSet, settings: Settings) -> "IsolationForest":
        """Fit ``settings.trees`` trees on the log-transformed, unscaled features."""
        trees = training.fit_on_samples(
            _build_tree, settings.trees, TREE_SAMPLE_SIZE, settings.seed
        )
        tree_ids = np.repeat(
            np.arange(len(trees)), [len(paths) for _, _, paths in trees]
        )
        return cls(tree_ids, *map(np.concatenate, zip(*trees)))

    def score(self, rows: DataFrame, point: Point, output: str) -> DataFrame:
        """Add an anomaly score between 0 and 1; scores up to about 0.5 are normal."""
        group_ids = self.tree // TREES_PER_INDEX
        indexes = [
            self._index(group_ids == group_id) for group_id in np.unique(group_ids)
        ]
        score_fn = partial(_score, indexes, self.tree[-1] + 1)
        return rows.withColumn(output, apply_point_udf(score_fn, point))

    def _index(self, leaf_mask: np.ndarray) -> "_LeafIndex":
        # Align each tree to a word boundary so that a point sets at most one bit per word.
        _, first_leaf, _, n_leaves = np.unique_all(self.tree[leaf_mask])
        n_words = -(-n_leaves // WORD_BITS)
        first_bit = (n_words.cumsum() - n_words) * WORD_BITS
        bit_idx = np.arange(n_leaves.sum()) + np.repeat(
            first_bit - first_leaf, n_leaves
        )
        lower, upper = np.full(
            (2, self.lower.shape[1], n_words.sum() * WORD_BITS), np.inf
        )
        lower[:, bit_idx], upper[:, bit_idx] = (
            self.lower[leaf_mask].T,
            self.upper[leaf_mask].T,
        )

        splits = [np.unique(bounds) for bounds in upper]
        leaf_bitsets = [
            np.packbits(
                (low < edges[:, None]) & (edges[:, None] <= high), 1, "little"
            ).view("<u8")
            for edges, low, high in zip(splits, lower, upper)
        ]
        paths = np.zeros((n_words.sum(), WORD_BITS + 1))
        paths[np.divmod(bit_idx, WORD_BITS)] = self.path[leaf_mask]
        return _LeafIndex(splits, leaf_bitsets, paths)


class _LeafIndex(NamedTuple):
    """Each feature's sorted ``splits``, with a bitset of leaves per interval in ``admitted``.

    ``paths`` is indexed by word and bit, with a trailing zero column for words with no bit set.
    """

    splits: list[np.ndarray]
    admitted: list[np.ndarray]
    paths: np.ndarray


def expected_path_length(n_rows: int) -> float:
    """Return the mean number of random splits needed to isolate one of ``n_rows`` rows."""
    if n_rows <= 2:
        return max(n_rows - 1.0, 0.0)
    return 2 * (math.log(n_rows - 1) + np.euler_gamma) - 2 * (n_rows - 1) / n_rows


def _build_tree(sample: np.ndarray, random: np.random.Generator) -> list[np.ndarray]:
    """Build a tree and return its leaves' lower and upper bounds and normalized path lengths."""
    max_depth = math.ceil(math.log2(len(sample)))
    expected_path = expected_path_length(len(sample))
    unbounded = np.full(sample.shape[1], np.inf)
    leaves = []
    stack = [(sample, 0, -unbounded, unbounded)]
    while stack:
        points, depth, lower, upper = stack.pop()
        can_split = depth < max_depth and len(points) > 1
        candidate_features = (
            np.flatnonzero((points != points[0]).any(axis=0)) if can_split else []
        )
        if len(candidate_features) == 0:
            path_length = depth + expected_path_length(len(points))
            leaves.append(
                (lower, upper, path_length / expected_path if expected_path else 1.0)
            )
            continue
        feature = candidate_features[random.integers(len(candidate_features))]
        values = points[:, feature]
        left_upper = upper.copy()
        right_lower = lower.copy()
        left_upper[feature] = right_lower[feature] = random.uniform(
            values.min(), values.max()
        )
        right_mask = values > right_lower[feature]
        stack.append((points[~right_mask], depth + 1, lower, left_upper))
        stack.append((points[right_mask], depth + 1, right_lower, upper))
    return [np.array(column) for column in zip(*leaves)]


def _score(indexes: list[_LeafIndex], n_trees: int, points: np.ndarray) -> np.ndarray:
    path_sum = np.zeros(len(points))
    for splits, leaf_bitsets, paths in indexes:
        words = np.full((len(points), len(paths)), ~np.uint64(0))
        for edges, bitsets, values in zip(splits, leaf_bitsets, points.T):
            words &= bitsets.take(edges.searchsorted(values), axis=0)
        bit_idx = np.bitwise_count(words - np.uint64(1))
        path_sum += paths.take(bit_idx + np.arange(len(paths)) * paths.shape[1]).sum(
            axis=1
        )
    return np.exp2(-path_sum / n_trees)
