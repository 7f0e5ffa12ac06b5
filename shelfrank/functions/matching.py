"""Per-task top-k vector search: match a batch of queries against one shard of items.

Items are screened with single-precision matrix products. Candidates that reach the k-th best score, allowing for
rounding error, are rescored pairwise in double precision, so the result is exact and independent of batching.

If the shard is clustered into cones, each query first scores its most promising cones to set a score threshold. It
prunes cones whose upper bound is below that threshold, and truncates the others at the first item whose norm is too
small to reach it. Queries that gain little from pruning fall back to a full scan, in tiles that fit in the CPU cache.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from shelfrank.functions.arrays import (
    positions_in_segments,
    row_norms,
    segment_offsets,
    chunk_slices,
)
from shelfrank.functions.cones import (
    RING_WIDTH,
    Cones,
    fit_cone_axes,
    find_nearest_axes,
    rounding_margin,
)
from shelfrank.functions.ranked_lists import top_k_indices

COSINE, DOT = "cosine", "dot"
COSINE_DECIMALS = 6

_SCORES_PER_PRODUCT = 2**22
_PROBED_SCORES_PER_STEP = 2**20
_QUERIES_PER_TILE, _ITEMS_PER_TILE = 256, 512
# A tiled scan falls back to an untiled one when more than this many scores are within rounding error of the k-th best.
_MAX_NEAR_TIES = 2**18
_VECTORS_PER_STEP = 4_096
_COORDINATES_PER_MOVE = 8
_PAIRS_PER_SORT = 8_192
_PAIRS_PER_RESCORE = 2_048
# A full scan is faster for queries that probe more than this fraction of the items.
_MAX_PROBED_SHARE = 0.4
# Stride for sampling queries to estimate whether pruning is worthwhile for the rest.
_PILOT_SPACING = 128
_MAX_PILOT_SHARE = 0.05
# For dot products, this many of the largest-norm items per requested match are also scored to set the threshold.
_LONGEST_PER_MATCH = 8


class Probes(NamedTuple):
    """Shard segments to score for each query, sorted by query. Segments with the same start have the same size."""

    queries: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray


class Shard(NamedTuple):
    """Items sorted by cell and id, with their input row indices. ``screen`` holds the vectors scaled to norm <= 1.

    If the cells are ``cones``, items within each cell are sorted by descending norm.
    """

    origins: np.ndarray
    ids: np.ndarray
    cells: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    screen: np.ndarray
    cones: Cones | None = None


class Matches(NamedTuple):
    """Search results sorted by query and rank. Queries and items are identified by input row index."""

    queries: np.ndarray
    items: np.ndarray
    scores: np.ndarray

    @property
    def ranks(self) -> np.ndarray:
        return positions_in_segments(np.bincount(self.queries)).astype(np.int32) + 1


def _compute_norms(vectors: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            row_norms(vectors[batch])
            for batch in chunk_slices(len(vectors), _VECTORS_PER_STEP)
        ]
    )


def _safe_norms(vectors: np.ndarray) -> np.ndarray:
    norms = _compute_norms(vectors)
    return np.where(norms > 0, norms, 1.0)


def build_screening_vectors(
    vectors: np.ndarray, norms: np.ndarray, metric: str
) -> np.ndarray:
    divisors = norms[:, None] if metric == COSINE else norms.max(keepdims=True)
    return np.divide(vectors, divisors, out=np.empty(vectors.shape, np.float32))


def build_shard(
    ids: np.ndarray, cells: np.ndarray, vectors: np.ndarray, k: int, metric: str
) -> Shard:
    order = np.lexsort((ids, cells))
    # Among duplicate vectors, only the k smallest ids can be retrieved. Prefilter duplicates by their first coordinate.
    _, group, group_sizes = np.unique(
        vectors[order, 0], return_inverse=True, return_counts=True
    )
    dup_idx = np.flatnonzero(group_sizes[group] > k)
    row_bytes = (
        np.ascontiguousarray(vectors[order[dup_idx]])
        .view(f"V{vectors.shape[1] * vectors.itemsize}")
        .ravel()
    )
    _, group, group_sizes = np.unique(
        row_bytes, return_inverse=True, return_counts=True
    )
    order = np.delete(
        order,
        dup_idx[
            np.argsort(group, kind="stable")[positions_in_segments(group_sizes) >= k]
        ],
    )

    vectors = vectors[order]
    norms = _safe_norms(vectors)
    return Shard(
        order,
        ids[order],
        cells[order],
        vectors,
        norms,
        build_screening_vectors(vectors, norms, metric),
    )


def cluster_into_cones(shard: Shard, overwrite: bool = False) -> Shard:
    """Cluster the shard's items into cones for pruning. If ``overwrite`` is set, reorder its arrays in place."""
    axes = fit_cone_axes(shard.vectors)
    batches = chunk_slices(len(shard.ids), _VECTORS_PER_STEP)
    assignments = (
        find_nearest_axes(
            build_screening_vectors(shard.vectors[batch], shard.norms[batch], COSINE),
            axes,
        )
        for batch in batches
    )
    nearest, cosines = map(np.concatenate, zip(*assignments, strict=True))
    buckets = np.floor(cosines / RING_WIDTH)
    scaled_norms = _compute_norms(shard.screen)
    order = np.lexsort((-shard.norms, buckets, nearest))
    is_cone_start = np.r_[
        True, (np.diff(nearest[order]) != 0) | (np.diff(buckets[order]) != 0)
    ]
    starts = np.flatnonzero(is_cone_start)
    bounds = np.minimum.reduceat(cosines[order], starts), np.maximum.reduceat(
        scaled_norms[order], starts
    )
    cones = Cones(
        axes, nearest[order[starts]], *(bound.astype(np.float32) for bound in bounds)
    )
    columns = (
        _reorder_in_place(column, order) if overwrite else column[order]
        for column in shard[:-1]
    )
    return Shard(*columns, cones)._replace(cells=np.cumsum(is_cone_start) - 1)


def _reorder_in_place(rows: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Reorder rows in place, copying only a few columns at a time to limit memory use."""
    matrix = rows.reshape(len(rows), -1, copy=False)
    for columns in chunk_slices(matrix.shape[1], _COORDINATES_PER_MOVE):
        matrix[:, columns] = matrix[order, columns]
    return rows


def select_cone_probes(
    shard: Shard, queries: np.ndarray, k: int, metric: str, min_scores: np.ndarray
) -> Probes:
    """Select the cone segments that may contain a unit query's top ``k`` items at or above its minimum score."""
    cones, sizes = shard.cones, np.bincount(shard.cells)
    (axis_cos, bounds), starts = cones.reach(queries), segment_offsets(sizes)
    n_seed_cones = min(3 * k * len(sizes) // len(shard.ids) + 4, len(sizes))
    seed_cones = np.argpartition(-axis_cos * cones.longest, n_seed_cones - 1, axis=1)[
        :, :n_seed_cones
    ].ravel()
    seed_probes = Probes(
        np.repeat(np.arange(len(queries)), n_seed_cones),
        starts[seed_cones],
        sizes[seed_cones],
    )
    kth_bounds = [
        _kth_largest_lower_bound(scores, k)
        for _, scores, _, _ in _iter_screening_scores(
            shard.screen, queries, seed_probes
        )
    ]
    min_scores = np.maximum(np.concatenate(kth_bounds), min_scores)
    margin = 2 * rounding_margin(queries.shape[1])
    if metric == COSINE:
        query_idx, cells = np.nonzero(bounds >= min_scores[:, None] - margin)
        return Probes(query_idx, starts[cells], sizes[cells])

    norms = shard.norms / shard.norms.max()
    bounds = np.maximum(bounds, 0)
    top_norm_idx = np.argpartition(-norms, min(_LONGEST_PER_MATCH * k, len(norms)) - 1)[
        : _LONGEST_PER_MATCH * k
    ]
    min_scores = (
        np.maximum(
            _kth_largest_lower_bound(queries @ shard.screen[top_norm_idx].T, k),
            min_scores,
        )
        - margin
    )
    query_idx, cells = np.nonzero(bounds * cones.longest >= min_scores[:, None])
    # Truncate each cone before the first item whose norm is too small for every query that probes it.
    min_norms = np.full(len(sizes), np.inf)
    np.minimum.at(
        min_norms,
        cells,
        np.maximum(min_scores, 0)[query_idx]
        / np.maximum(bounds[query_idx, cells], 1e-30),
    )
    sizes = np.add.reduceat(norms >= min_norms[shard.cells], starts, dtype=np.int64)
    return Probes(
        *(
            column[sizes[cells] > 0]
            for column in (query_idx, starts[cells], sizes[cells])
        )
    )


def find_top_k_matches(
    shard: Shard,
    queries: np.ndarray,
    k: int,
    metric: str,
    min_scores: np.ndarray | None = None,
    probes: Probes | None = None,
) -> Matches:
    """Return each query's top ``k`` items at or above its minimum score, searching only ``probes`` if given."""
    norms = _safe_norms(queries)
    min_scores = np.full(len(queries), -np.inf) if min_scores is None else min_scores
    scaled_min_scores = (
        min_scores if metric == COSINE else min_scores / (norms * shard.norms.max())
    )
    unit_queries = (queries / norms[:, None]).astype(np.float32)

    def rescore_top_k(rows: np.ndarray, items: np.ndarray) -> Matches:
        scores = np.empty(len(rows))
        for batch in chunk_slices(len(rows), _PAIRS_PER_RESCORE):
            scores[batch] = np.einsum(
                "ij,ij->i",
                queries[rows[batch]],
                shard.vectors[items[batch]],
                dtype=np.float64,
            )
        if metric == COSINE:
            scores = _round_half_up(scores / (norms[rows] * shard.norms[items]))
        top_idx = top_k_indices(rows, scores, shard.ids[items], k)
        top_idx = top_idx[scores[top_idx] >= min_scores[rows[top_idx]]]
        return Matches(
            rows[top_idx], shard.origins[items[top_idx]], scores[top_idx] + 0.0
        )

    if probes is None:
        candidates = _iter_pruned_candidates(
            shard, unit_queries, k, metric, scaled_min_scores
        )
    else:
        candidates = _iter_candidates(
            shard.screen, unit_queries, k, scaled_min_scores, probes
        )
    matches = Matches(
        *map(
            np.concatenate,
            zip(*(rescore_top_k(*pairs) for pairs in candidates), strict=True),
        )
    )
    query_order = np.argsort(matches.queries, kind="stable")
    return Matches(*(column[query_order] for column in matches))


def _probed_fractions(shard: Shard, probes: Probes, n_queries: int) -> np.ndarray:
    return np.bincount(probes.queries, probes.sizes, n_queries) / len(shard.ids)


def _should_prune(
    shard: Shard, queries: np.ndarray, k: int, metric: str, min_scores: np.ndarray
) -> bool:
    if len(queries) <= 2 * _PILOT_SPACING:
        return True
    sample_queries = queries[::_PILOT_SPACING]
    probes = select_cone_probes(
        shard, sample_queries, k, metric, min_scores[::_PILOT_SPACING]
    )
    return (
        _probed_fractions(shard, probes, len(sample_queries)).mean() <= _MAX_PILOT_SHARE
    )


def _iter_pruned_candidates(
    shard: Shard, queries: np.ndarray, k: int, metric: str, min_scores: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    is_zero = ~queries.any(axis=1)
    use_pruning = np.zeros(len(queries), bool)
    if shard.cones is not None and _should_prune(shard, queries, k, metric, min_scores):
        probes = select_cone_probes(shard, queries, k, metric, min_scores)
        fractions = _probed_fractions(shard, probes, len(queries))
        use_pruning = (fractions <= _MAX_PROBED_SHARE) & ~is_zero
        # Score rows are padded to the longest row, so batch queries that probe a similar number of items.
        pending = np.flatnonzero(use_pruning)[np.argsort(-fractions[use_pruning])]
        while len(pending):
            batch_size = math.ceil(
                _PROBED_SCORES_PER_STEP / max(fractions[pending[0]] * len(shard.ids), 1)
            )
            batch = np.sort(pending[:batch_size])
            pending = pending[batch_size:]
            mask = np.isin(probes.queries, batch)
            batch_probes = Probes(
                np.searchsorted(batch, probes.queries[mask]),
                probes.starts[mask],
                probes.sizes[mask],
            )
            for rows, items in _iter_candidates(
                shard.screen, queries[batch], k, min_scores[batch], batch_probes
            ):
                yield batch[rows], items
    full_scan_idx = np.flatnonzero(~use_pruning & ~is_zero)
    for batch in (
        full_scan_idx[tile]
        for tile in chunk_slices(len(full_scan_idx), _QUERIES_PER_TILE)
    ):
        for rows, items in _iter_full_scan_candidates(
            shard.screen, queries[batch], k, min_scores[batch]
        ):
            yield batch[rows], items
    if is_zero.any():
        smallest_id_idx = np.argpartition(shard.ids, min(k, len(shard.ids)) - 1)[:k]
        yield np.repeat(np.flatnonzero(is_zero), len(smallest_id_idx)), np.tile(
            smallest_id_idx, is_zero.sum()
        )


def _iter_full_scan_candidates(
    items: np.ndarray, queries: np.ndarray, k: int, min_scores: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Like ``_iter_candidates``, but scan all items in tiles and raise the thresholds as better scores are found."""
    margin = rounding_margin(queries.shape[1])
    thresholds = (np.clip(min_scores, -1, 2) - margin).astype(np.float32)
    candidates = []
    n_new = 0
    for tile in chunk_slices(len(items), _ITEMS_PER_TILE):
        scores = queries @ items[tile].T
        flat_idx = _sparse_flatnonzero(scores >= thresholds[:, None])
        rows = flat_idx // scores.shape[1]
        candidates.append(
            (
                rows,
                tile.start + flat_idx - rows * scores.shape[1],
                scores.take(flat_idx),
            )
        )
        n_new += len(flat_idx)
        if n_new > 2 * k * len(queries) or tile.stop == len(items):
            rows, item_idx, scores = map(np.concatenate, zip(*candidates, strict=True))
            thresholds = np.maximum(
                thresholds, _kth_largest(rows, scores, k, len(queries)) - margin
            ).astype(np.float32)
            keep_idx = np.flatnonzero(scores >= thresholds[rows])
            if len(keep_idx) > k * len(queries) + _MAX_NEAR_TIES:
                yield from _iter_candidates(items, queries, k, min_scores, None)
                return
            candidates = [(rows[keep_idx], item_idx[keep_idx], scores[keep_idx])]
            n_new = 0
    yield candidates[0][:2]


def _sparse_flatnonzero(mask: np.ndarray) -> np.ndarray:
    """Compute ``np.flatnonzero`` for a sparse boolean mask, skipping false values eight at a time."""
    if mask.size % 8:
        return np.flatnonzero(mask)
    words = mask.ravel().view(np.uint64)
    word_idx = np.flatnonzero(words != 0)
    byte_idx = np.flatnonzero(words[word_idx].view(bool))
    return word_idx[byte_idx >> 3] << 3 | byte_idx & 7


def _kth_largest(
    rows: np.ndarray, scores: np.ndarray, k: int, n_rows: int
) -> np.ndarray:
    """Return each row's k-th largest score by sorting once on a composite (row, score) key. Scores are in [-1, 1]."""
    sizes = np.bincount(rows, minlength=n_rows)
    kth_scores = np.full(n_rows, -np.inf)
    valid_rows = np.flatnonzero(sizes >= k)
    kth_scores[valid_rows] = (
        4.0 * valid_rows
        - np.sort(4.0 * rows - scores)[segment_offsets(sizes)[valid_rows] + k - 1]
    )
    return kth_scores


def _iter_candidates(
    items: np.ndarray,
    queries: np.ndarray,
    k: int,
    min_scores: np.ndarray,
    probes: Probes | None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (query, item) indices that pass single-precision screening, never splitting a query.

    A query with many near-ties has a long candidate list and is yielded in its own batch.
    """
    for batch, scores, offsets, starts in _iter_screening_scores(
        items, queries, probes
    ):
        thresholds = np.maximum(
            np.maximum(_kth_largest_lower_bound(scores, k), min_scores[batch]), -1
        ) - rounding_margin(queries.shape[1])
        is_candidate = scores >= thresholds.astype(np.float32)[:, None]
        width = scores.shape[1]
        # A zero query scores all items equally, and ties are broken by smallest id.
        is_candidate[~queries[batch].any(axis=1), k:] = False
        candidate_idx = _sparse_flatnonzero(is_candidate)
        query_starts = np.searchsorted(candidate_idx, np.arange(len(scores)) * width)
        for flat_idx in np.split(
            candidate_idx,
            query_starts[1:][np.diff(query_starts // _PAIRS_PER_SORT) > 0],
        ):
            segment_idx = np.searchsorted(offsets, flat_idx, side="right") - 1
            yield batch.start + flat_idx // width, starts[
                segment_idx
            ] + flat_idx - offsets[segment_idx]


def _iter_screening_scores(
    items: np.ndarray, queries: np.ndarray, probes: Probes | None
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each query batch's slice, score matrix, and segment offsets into the flattened scores and the items."""
    width = (
        len(items)
        if probes is None
        else int(np.bincount(probes.queries, probes.sizes).max(initial=1))
    )
    for batch in chunk_slices(len(queries), max(_SCORES_PER_PRODUCT // width, 1)):
        if probes is None:
            scores = queries[batch] @ items.T
            yield batch, scores, np.arange(len(scores)) * width, np.zeros(
                len(scores), np.int64
            )
        else:
            span = slice(*np.searchsorted(probes.queries, [batch.start, batch.stop]))
            batch_probes = Probes(
                probes.queries[span] - batch.start,
                probes.starts[span],
                probes.sizes[span],
            )
            yield batch, *_score_probes(
                items, queries[batch], batch_probes, width
            ), batch_probes.starts


def _score_probes(
    items: np.ndarray, queries: np.ndarray, probes: Probes, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one row of concatenated segment scores per query, and each segment's flat offset in it."""
    prefix_sums = segment_offsets(probes.sizes)
    offsets = (
        probes.queries * width
        + prefix_sums
        - prefix_sums[np.searchsorted(probes.queries, probes.queries)]
    )
    scores = np.full(len(queries) * width, -np.inf, np.float32)
    cell_order = np.argsort(probes.starts, kind="stable")
    for probe_idx in filter(
        len,
        np.split(cell_order, np.flatnonzero(np.diff(probes.starts[cell_order])) + 1),
    ):
        start = probes.starts[probe_idx[0]]
        size = probes.sizes[probe_idx[0]]
        # Equivalent to ``sliding_window_view`` without its validation, which costs more than a small matrix product.
        windows = np.ndarray(
            (len(scores) - size + 1, size),
            scores.dtype,
            scores,
            strides=2 * scores.strides,
        )
        windows[offsets[probe_idx]] = (
            queries[probes.queries[probe_idx]] @ items[start : start + size].T
        )
    return scores.reshape(len(queries), width), offsets


def _kth_largest_lower_bound(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a lower bound on each row's k-th largest score, using the k-th largest of its group maxima."""
    n_rows, width = scores.shape
    if width <= k:
        return np.full(n_rows, -np.inf)
    group_size = max(width // max(4 * k, 1_024), 1)
    n_groups = width // group_size
    maxima = (
        scores[:, : group_size * n_groups]
        .reshape(n_rows, group_size, n_groups)
        .max(axis=1)
    )
    return np.partition(maxima, n_groups - k, axis=1)[:, n_groups - k]


def _round_half_up(values: np.ndarray) -> np.ndarray:
    scale = 10.0**COSINE_DECIMALS
    return np.trunc(values * scale + np.copysign(0.5, values)) / scale
