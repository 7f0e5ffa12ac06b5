"""Ranks, NDCG and LambdaRank gradients for a block of short candidate lists, computed within a task.

The gradients follow Burges, "From RankNet to LambdaRank to LambdaMART" (2010).
"""

import numpy as np
import pyarrow as pa

from shelfrank.functions.arrays import (
    positions_in_segments,
    segment_offsets,
    segment_sums,
    to_numpy,
)
from shelfrank.functions.lambda_sweeps import row_points, stretch_lambdas

NDCG_K = 10
_PAIRS_PER_BATCH = 2**17
# Above this many pairs per row, the sweep algorithm is cheaper than enumerating a list's pairs.
_MAX_PAIRS_PER_ROW = 100
# For many lists of up to this length, vectorised pairwise comparison is faster than sorting each list.
_MAX_COUNTED_ROWS = 64


def rank_discounts(n_ranks: int) -> np.ndarray:
    """Return the DCG discount for each 0-based rank."""
    return 1 / np.log2(np.arange(n_ranks) + 2)


def arrange(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Sort rows by list length, user and item. Return the sorted table and the list lengths in the same order."""
    user_ids = to_numpy(table["user_id"])
    _, user_indices, sizes = np.unique(
        user_ids, return_inverse=True, return_counts=True
    )
    return table.take(
        np.lexsort((to_numpy(table["item_id"]), user_ids, sizes[user_indices]))
    ), np.sort(sizes)


def top_k_indices(
    groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the top ``k`` rows per group, ordered by group and rank.

    Groups are numbered from 0. Ties are broken by ascending id.
    """
    order = np.argsort(-scores)
    # Downcast because NumPy uses radix sort for narrow integer types.
    order = order[
        np.argsort(
            groups.astype(np.min_scalar_type(groups.max(initial=0)))[order],
            kind="stable",
        )
    ]
    is_boundary = np.ones(len(order) + 1, bool)
    is_boundary[1:-1] = (np.diff(groups[order]) != 0) | (np.diff(scores[order]) != 0)
    tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
    order[tied] = order[tied][
        np.lexsort((ids[order[tied]], np.cumsum(is_boundary[tied])))
    ]
    return order[positions_in_segments(np.bincount(groups)) < k]


def batch_top_k_mask(batch: pa.RecordBatch, scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of each user's top ``k`` rows in this batch. Only these can be in the user's overall top ``k``."""
    user_indices = to_numpy(
        batch["user_id"].dictionary_encode(null_encoding="encode").indices
    )
    item_ids = to_numpy(
        batch["item_id"].cast(pa.int64()).fill_null(np.iinfo(np.int64).min)
    )
    mask = np.zeros(len(scores), bool)
    mask[top_k_indices(user_indices, scores, item_ids, k)] = True
    return mask


def _rank_by_counting(scores: np.ndarray) -> np.ndarray:
    """Rank a matrix with one list per column by counting the entries that outrank each entry."""
    ranks = np.zeros(scores.shape, np.uint8)
    for offset in range(1, len(scores)):
        is_higher = (scores[offset:] > scores[:-offset]).view(np.uint8)
        ranks[:-offset] += is_higher
        ranks[offset:] += 1 - is_higher
    return ranks


class RankedLists:
    """Candidate lists concatenated in ``arrange`` order, so lists of equal length can be reshaped into a matrix."""

    def __init__(self, sizes: np.ndarray, labels: np.ndarray):
        self.sizes, self.positive = sizes, labels > 0
        self.owners = np.repeat(np.arange(len(sizes)), sizes)
        self.n_positive = np.bincount(
            self.owners.compress(self.positive), minlength=len(sizes)
        )
        self._discounts = rank_discounts(sizes.max(initial=1))

    def ranks(self, scores: np.ndarray) -> np.ndarray:
        """Return 0-based ranks within each list by descending score, breaking ties by ascending item id."""
        ranks, start = np.empty(len(scores), np.int64), 0
        for size, n_lists in zip(
            *np.unique(self.sizes, return_counts=True), strict=True
        ):
            span = slice(start, start + size * n_lists)
            list_scores, list_ranks = (
                values[span].reshape(n_lists, size) for values in (scores, ranks)
            )
            if size <= _MAX_COUNTED_ROWS <= n_lists:
                list_ranks[:] = _rank_by_counting(list_scores.T.copy()).T
            else:
                np.put_along_axis(
                    list_ranks,
                    np.argsort(-list_scores, axis=1, kind="stable"),
                    np.arange(size),
                    axis=1,
                )
            start = span.stop
        return ranks

    def _ideal(self, n_positive: np.ndarray) -> np.ndarray:
        return np.cumsum(self._discounts)[np.maximum(n_positive, 1) - 1]

    def ndcg(
        self, ranks: np.ndarray, k: int = NDCG_K, n_positive: np.ndarray | None = None
    ) -> np.ndarray:
        """Return NDCG@k per list, or 1 for a list with no positives.

        Pass ``n_positive`` if some positives are missing from the rows.
        """
        n_positive = self.n_positive if n_positive is None else n_positive
        hits = np.flatnonzero(self.positive & (ranks < k))
        dcg = np.bincount(
            self.owners[hits], self._discounts[ranks[hits]], len(self.sizes)
        )
        return np.where(
            n_positive > 0, dcg / self._ideal(np.minimum(n_positive, k)), 1.0
        )

    def lambdas(
        self, scores: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient and hessian per row, summed over the positive-negative pairs in its list."""
        weights = self._discounts[ranks] / self._ideal(self.n_positive)[self.owners]
        use_sweep = (
            self.n_positive * (self.sizes - self.n_positive)
            > _MAX_PAIRS_PER_ROW * self.sizes
        )
        gradient, hessian = self._from_pairs(
            scores, weights, self.positive & ~use_sweep[self.owners]
        )
        for start, size in zip(
            segment_offsets(self.sizes)[use_sweep], self.sizes[use_sweep], strict=True
        ):
            rows = start + np.argsort(ranks[start : start + size])
            labels = self.positive[rows].astype(np.int8)
            gradient[rows], hessian[rows] = stretch_lambdas(
                row_points(scores[rows], weights[rows], labels), labels
            )
        return gradient, hessian

    def _from_pairs(
        self, scores: np.ndarray, weights: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Accumulate pairwise gradients and hessians in batches for the positives selected by ``mask``."""
        gradient = np.zeros(len(scores))
        hessian = np.zeros(len(scores))
        positives = np.flatnonzero(mask)
        negatives = np.flatnonzero(~self.positive)
        n_negative = self.sizes - self.n_positive
        neg_offsets = segment_offsets(n_negative)
        batch_ids = np.cumsum(n_negative[self.owners[positives]]) // _PAIRS_PER_BATCH
        for batch in np.split(positives, np.flatnonzero(np.diff(batch_ids)) + 1):
            list_ids = self.owners[batch]
            n_pairs = n_negative[list_ids]
            pos = np.repeat(batch, n_pairs)
            neg = negatives[
                np.repeat(neg_offsets[list_ids] - segment_offsets(n_pairs), n_pairs)
                + np.arange(len(pos))
            ]
            with np.errstate(over="ignore"):
                misorder_prob = 1 / (1 + np.exp(scores[pos] - scores[neg]))
            pair_lambda = misorder_prob * np.abs(weights[pos] - weights[neg])
            pair_hess = pair_lambda * (1 - misorder_prob)
            gradient[batch], hessian[batch] = 0.0 - segment_sums(
                pair_lambda, n_pairs
            ), segment_sums(pair_hess, n_pairs)
            np.add.at(gradient, neg, pair_lambda)
            np.add.at(hessian, neg, pair_hess)
        return gradient, hessian
