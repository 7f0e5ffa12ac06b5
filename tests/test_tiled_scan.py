import tracemalloc

import numpy as np
import pytest

from shelfrank.functions import matching
from shelfrank.functions.matching import (
    COSINE,
    DOT,
    find_top_k_matches,
    build_shard,
    cluster_into_cones,
)
from tests.helpers import assert_rows_equal
from tests.test_search import brute_force_search, make_clustered_vectors


def results_to_rows(matches):
    return zip(*(column.tolist() for column in (*matches, matches.ranks)), strict=True)


def test_full_scan_has_bounded_peak_memory():
    rng = np.random.default_rng(0)
    users, items = (
        rng.normal(size=(count, 16)).astype(np.float32) for count in (1_024, 40_000)
    )
    shard = build_shard(np.arange(len(items)), np.zeros(len(items)), items, 20, COSINE)
    tracemalloc.start()
    matches = find_top_k_matches(shard, users, 20, COSINE)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 16 * 2**20
    assert_rows_equal(
        [row for row in results_to_rows(matches) if row[0] < 30],
        brute_force_search(users[:30], items, 20),
    )


@pytest.mark.parametrize("metric", [COSINE, DOT])
@pytest.mark.parametrize("n_tastes", [40, 3_000])
def test_large_batch_is_exact_regardless_of_pruning_effectiveness(metric, n_tastes):
    users = make_clustered_vectors(300, 1, n_tastes)
    items = make_clustered_vectors(1_500, 2, n_tastes)
    shard = cluster_into_cones(
        build_shard(np.arange(len(items)), np.zeros(len(items)), items, 9, metric)
    )
    assert_rows_equal(
        results_to_rows(find_top_k_matches(shard, users, 9, metric)),
        brute_force_search(users, items, 9, metric),
    )


def test_ties_break_by_lowest_id_when_near_tie_limit_is_exceeded(monkeypatch):
    monkeypatch.setattr(matching, "_MAX_NEAR_TIES", 100)
    users = np.float32([[1, 2], [3, 1]])
    items = np.arange(2_000, 0, -1, dtype=np.float32)[:, None] * np.float32([1, 2])
    shard = build_shard(np.arange(len(items)), np.zeros(len(items)), items, 5, COSINE)
    assert_rows_equal(
        results_to_rows(find_top_k_matches(shard, users, 5, COSINE)),
        brute_force_search(users, items, 5),
    )
