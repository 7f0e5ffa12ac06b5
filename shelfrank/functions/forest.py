"""Bitmask representation of a tree ensemble for batch scoring without tree traversal.

Each leaf covers one range of bins per feature. For every feature and bin, a 64-bit mask marks the leaves of a tree
that cover that bin. The bitwise AND of a row's masks has exactly one bit set, which identifies the row's leaf.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfrank.functions.arrays import chunk_slices, to_numpy
from shelfrank.schemas import FEATURES

LEAF = "leaf"

_LEAVES_PER_MASK = 64
_TREES_PER_TABLE = 128
_MASKS_PER_BATCH = 2**15
_FEW_KINDS = 2**24


class Node(NamedTuple):
    """A tree node. A split sends rows left if ``feature <= threshold``; a leaf adds ``value`` to their score."""

    feature: str
    threshold: float
    left_child: int
    right_child: int
    value: float


# Nodes keyed by node id; the root has id 0.
Tree = dict[int, Node]


def feature_columns(batch: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    return [to_numpy(batch[name]) for name in FEATURES]


def bin_features(
    features: Sequence[np.ndarray], bin_edges: Sequence[np.ndarray]
) -> np.ndarray:
    """Return each value's bin index (the number of edges strictly below it), with one row per feature."""
    return np.stack(
        [
            np.searchsorted(edges, values)
            for values, edges in zip(features, bin_edges, strict=True)
        ]
    )


class LeafTable(NamedTuple):
    """Lookup table of bitmasks by (feature, bin, word), leaf values by (word, bit), and end-of-tree flags by word."""

    masks: list[np.ndarray]
    values: np.ndarray
    tree_ends: np.ndarray

    @classmethod
    def of(cls, tree: Tree, bin_edges: Sequence[np.ndarray]) -> "LeafTable":
        lower_bounds, upper_bounds, leaf_values = map(
            np.array, zip(*_iter_leaf_bounds(tree), strict=True)
        )
        words = list(chunk_slices(len(leaf_values), _LEAVES_PER_MASK))
        bits = np.uint64(1) << (np.arange(len(leaf_values)) % _LEAVES_PER_MASK).astype(
            np.uint64
        )
        masks = []
        for feature, edges in enumerate(bin_edges):
            upper_edges = np.append(edges, np.inf)[:, None]
            leaf_bits = (
                (lower_bounds[:, feature] < upper_edges)
                & (upper_edges <= upper_bounds[:, feature])
            ) * bits
            masks.append(
                np.column_stack([leaf_bits[:, word].sum(axis=1) for word in words])
            )
        # Trees with more than 64 leaves span multiple words. An all-zero mask indexes the trailing zero sentinel.
        values = np.zeros((len(words), _LEAVES_PER_MASK + 1))
        values[np.divmod(np.arange(len(leaf_values)), _LEAVES_PER_MASK)] = leaf_values
        return cls(masks, values, np.arange(len(words)) == len(words) - 1)

    @classmethod
    def joined(cls, tables: Sequence["LeafTable"]) -> "LeafTable":
        masks, values, tree_ends = zip(*tables, strict=True)
        return cls(
            [np.hstack(parts) for parts in zip(*masks, strict=True)],
            np.vstack(values),
            np.hstack(tree_ends),
        )

    def scores_after(
        self, bins: np.ndarray, base_scores: np.ndarray, tree_slice: slice
    ) -> np.ndarray:
        """Return cumulative scores after each selected tree, adding leaf values to ``base_scores`` in tree order."""
        end_words = np.flatnonzero(self.tree_ends)[tree_slice]
        word_offsets = np.arange(len(self.values)) * self.values.shape[1]
        scores = np.empty((len(end_words), len(base_scores)))
        for batch in chunk_slices(
            len(base_scores), max(_MASKS_PER_BATCH // len(self.values), 1)
        ):
            leaf_mask = self.masks[0].take(bins[0, batch], axis=0)
            for masks, feature_bins in zip(self.masks[1:], bins[1:], strict=True):
                leaf_mask &= masks.take(feature_bins[batch], axis=0)
            leaf_values = self.values.take(
                np.bitwise_count(leaf_mask - np.uint64(1)) + word_offsets
            )
            leaf_values[:, 0] += base_scores[batch]
            scores[:, batch] = leaf_values.cumsum(axis=1)[:, end_words].T
        return scores

    def scores(self, bins: np.ndarray, base_scores: np.ndarray) -> np.ndarray:
        return self.scores_after(bins, base_scores, slice(-1, None))[0]

    def add_leaf_values(self, bins: np.ndarray, scores: np.ndarray) -> None:
        """Add the predictions of a single-tree table to ``scores`` in place, skipping unused features."""
        for word, word_values in enumerate(self.values):
            leaf_mask = self.masks[0][:, word].take(bins[0], mode="clip")
            for masks, feature_bins in zip(self.masks[1:], bins[1:], strict=True):
                if (masks[0] != masks[-1]).any():
                    leaf_mask &= masks[:, word].take(feature_bins, mode="clip")
            leaf_mask -= np.uint64(1)
            scores += word_values.take(np.bitwise_count(leaf_mask), mode="clip")


def _iter_leaf_bounds(tree: Tree) -> Iterator[tuple[list[float], list[float], float]]:
    """Yield each leaf's per-feature lower bounds (exclusive), upper bounds (inclusive) and value."""
    stack = [(0, [-np.inf] * len(FEATURES), [np.inf] * len(FEATURES))]
    visited = set()
    while stack:
        node_id, lower_bounds, upper_bounds = stack.pop()
        if node_id not in tree or node_id in visited:
            raise ValueError(f"tree node {node_id} is missing or has two parents")
        visited.add(node_id)
        node = tree[node_id]
        if node.feature == LEAF:
            yield lower_bounds, upper_bounds, node.value
            continue
        feature = FEATURES.index(node.feature)
        left_upper = upper_bounds.copy()
        right_lower = lower_bounds.copy()
        left_upper[feature] = min(upper_bounds[feature], node.threshold)
        right_lower[feature] = max(lower_bounds[feature], node.threshold)
        stack += [
            (node.left_child, lower_bounds, left_upper),
            (node.right_child, right_lower, upper_bounds),
        ]


class Forest:
    """A tree ensemble compiled for scoring. Rows that reach the same leaves get identical scores."""

    def __init__(self, trees: Sequence[Tree]):
        unknown_features = {
            node.feature for tree in trees for node in tree.values()
        } - {LEAF, *FEATURES}
        if unknown_features:
            raise ValueError(
                f"the ensemble uses unknown features {sorted(unknown_features)}"
            )
        self.n_trees = len(trees)
        self._edges = _get_split_thresholds(trees)
        self._tables = []
        for batch in chunk_slices(len(trees), _TREES_PER_TABLE):
            bin_edges = _get_split_thresholds(trees[batch])
            self._tables.append(
                (
                    bin_edges,
                    LeafTable.joined(
                        [LeafTable.of(tree, bin_edges) for tree in trees[batch]]
                    ),
                )
            )

    def scores(self, features: Sequence[np.ndarray]) -> np.ndarray:
        unique_features, inverse = self._kinds(features)
        scores = np.zeros(len(unique_features[0]))
        for bin_edges, table in self._tables:
            scores = table.scores(bin_features(unique_features, bin_edges), scores)
        return scores[inverse]

    def scores_by_round(self, features: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield the cumulative scores after each boosting round."""
        unique_features, inverse = self._kinds(features)
        staged_scores = np.zeros((1, len(unique_features[0])))
        for bin_edges, table in self._tables:
            staged_scores = table.scores_after(
                bin_features(unique_features, bin_edges), staged_scores[-1], slice(None)
            )
            yield from (scores[inverse] for scores in staged_scores)

    def _kinds(
        self, features: Sequence[np.ndarray]
    ) -> tuple[Sequence[np.ndarray], np.ndarray | slice]:
        """Deduplicate rows by bin combination, returning the representative rows' features and an inverse index.

        Deduplication is skipped if there are too many possible bin combinations.
        """
        shape = [len(edges) + 1 for edges in self._edges]
        if math.prod(shape) > _FEW_KINDS:
            return features, slice(None)
        bin_keys = np.ravel_multi_index(bin_features(features, self._edges), shape)
        _, unique_idx, inverse = np.unique(
            bin_keys, return_index=True, return_inverse=True
        )
        return [values[unique_idx] for values in features], inverse


def _get_split_thresholds(trees: Sequence[Tree]) -> list[np.ndarray]:
    splits = {
        (node.feature, node.threshold) for tree in trees for node in tree.values()
    }
    return [
        np.unique([threshold for feature, threshold in splits if feature == name])
        for name in FEATURES
    ]
