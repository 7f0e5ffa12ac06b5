import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import explode

from shelfrank import limits
from shelfrank.functions.arrays import normalize_rows
from shelfrank.functions.matching import (
    COSINE,
    DOT,
    find_top_k_matches,
    build_shard,
    cluster_into_cones,
    select_cone_probes,
)
from shelfrank.operators import clustering, search
from shelfrank.operators.clustering import fit_clusters
from shelfrank.operators.embeddings import Embeddings
from shelfrank.operators.search import nearest_items, similar_items
from shelfrank.plans.retrieval import approx_candidates
from shelfrank.sources.models import load_embeddings
from shelfrank.sources.parquet import table_path
from tests.helpers import assert_rows_equal, inject_failure


def brute_force_search(users, items, k, metric=COSINE):
    """Score every pair and return each user's top k as (user, item, score, rank), using row indices as ids."""
    users = np.asarray(users, float)
    items = np.asarray(items, float)
    if metric == COSINE:
        scores = np.round(normalize_rows(users) @ normalize_rows(items).T, 6)
    else:
        scores = (users[:, None] * items).sum(axis=2)
    top_k = np.argsort(-scores, axis=1, kind="stable")[:, :k].tolist()
    return [
        (u, i, float(scores[u, i]), rank)
        for u, row in enumerate(top_k)
        for rank, i in enumerate(row, start=1)
    ]


def make_edge_case_vectors(count, seed):
    """Generate clustered vectors, a third of them identical, including zero, tiny and huge vectors."""
    rng = np.random.default_rng(seed)
    vectors = np.random.default_rng(0).normal(size=(9, 16))[rng.integers(9, size=count)]
    vectors += 0.4 * rng.normal(size=vectors.shape)
    vectors[::3], vectors[1] = vectors[0], 0
    vectors[[2, 4, 5]] *= [[1e-20], [1e15], [-1]]
    return vectors.astype(np.float32)


@pytest.fixture(scope="module")
def model_of(table):
    def make_embeddings(users, items):
        return Embeddings(
            make_vector_df("user_id", users), make_vector_df("item_id", items)
        )

    def make_vector_df(id_col, vectors):
        return table(
            enumerate(np.asarray(vectors).tolist()), f"{id_col} long, vec array<float>"
        )

    return make_embeddings


@pytest.mark.parametrize("metric", [COSINE, DOT])
@pytest.mark.parametrize("k", [1, 50, 6_000])
@pytest.mark.parametrize("pruned", [False, True])
def test_float32_prefiltering_and_pruning_match_brute_force(metric, k, pruned):
    users = make_edge_case_vectors(12, 1)
    items = make_edge_case_vectors(5_000, 2)
    items[3_000:3_400] = items[7] * (
        1 + 1e-6 * np.random.default_rng(3).normal(size=(400, 16))
    )
    shard = build_shard(np.arange(5_000), np.zeros(5_000), items, k, metric)
    matches = find_top_k_matches(
        cluster_into_cones(shard) if pruned else shard, users, k, metric
    )
    columns = (column.tolist() for column in (*matches, matches.ranks))
    assert_rows_equal(
        zip(*columns, strict=True), brute_force_search(users, items, k, metric)
    )


@pytest.mark.parametrize("metric", [COSINE, DOT])
def test_broadcast_and_sharded_search_are_exact(model_of, either_size, metric):
    users = make_edge_case_vectors(150, 1)
    items = make_edge_case_vectors(200, 2)
    assert_rows_equal(
        nearest_items(model_of(users, items), 7, metric),
        brute_force_search(users, items, 7, metric),
    )


def make_clustered_vectors(count, seed, n_tastes=12):
    rng = np.random.default_rng(seed)
    centroids = np.random.default_rng(0).normal(size=(n_tastes, 32))
    return (
        centroids[rng.integers(n_tastes, size=count)]
        + 0.2 * rng.normal(size=(count, 32))
    ).astype(np.float32)


def pruned_search(users, items, k, metric):
    """Search with cone pruning and return the result rows and the fraction of user-item pairs left to scan."""
    shard = cluster_into_cones(
        build_shard(np.arange(len(items)), np.zeros(len(items)), items, k, metric)
    )
    matches = find_top_k_matches(shard, users, k, metric)
    probes = select_cone_probes(
        shard,
        normalize_rows(users).astype(np.float32),
        k,
        metric,
        np.full(len(users), -np.inf),
    )
    rows = zip(*(column.tolist() for column in (*matches, matches.ranks)), strict=True)
    return list(rows), probes.sizes.sum() / len(users) / len(items)


@given(
    st.integers(0, 10**6),
    st.integers(1, 4),
    st.integers(1, 12),
    st.sampled_from([COSINE, DOT]),
)
@settings(deadline=None)
def test_pruning_preserves_ties_zero_vectors_and_negative_scores(
    seed, dimensions, k, metric
):
    rng = np.random.default_rng(seed)
    users = rng.integers(-3, 3, (20, dimensions))
    items = rng.integers(-1, 4, (rng.integers(1, 300), dimensions))
    actual, _ = pruned_search(
        users.astype(np.float32), items.astype(np.float32), k, metric
    )
    assert actual == brute_force_search(users, items, k, metric)


@pytest.mark.parametrize("metric", [COSINE, DOT])
def test_pruning_skips_items_in_distant_clusters(metric):
    users = make_clustered_vectors(100, 1)
    items = make_clustered_vectors(4_000, 2)
    actual, scanned_fraction = pruned_search(users, items, 20, metric)
    assert_rows_equal(actual, brute_force_search(users, items, 20, metric))
    assert scanned_fraction < 0.12


def test_pruning_skips_low_norm_items_in_unclustered_data():
    rng = np.random.default_rng(0)
    users = rng.normal(size=(100, 32))
    items = rng.normal(size=(4_000, 32)) * rng.lognormal(size=(4_000, 1))
    actual, scanned_fraction = pruned_search(
        users.astype(np.float32), items.astype(np.float32), 5, DOT
    )
    assert_rows_equal(
        actual,
        brute_force_search(users.astype(np.float32), items.astype(np.float32), 5, DOT),
    )
    assert scanned_fraction < 0.4


@pytest.mark.parametrize("metric", [COSINE, DOT])
def test_users_are_routed_only_to_relevant_shards(
    model_of, configured, monkeypatch, metric
):
    users = make_clustered_vectors(200, 1, n_tastes=6)
    items = make_clustered_vectors(600, 2, n_tastes=6)
    probe_counts = []

    def count_shard_probes(queries_df, _items, shards_col, _config):
        probe_counts.append(queries_df.select(explode(shards_col)).count())

    inject_failure(monkeypatch, search, "_visit", count_shard_probes)
    with configured({limits.SHARD_BYTES.key: 40 * 128}):
        assert_rows_equal(
            nearest_items(model_of(users, items), 5, metric),
            brute_force_search(users, items, 5, metric),
        )
    assert probe_counts[0] == len(users) and sum(probe_counts) < 0.5 * 15 * len(users)


def test_broadcast_cone_search_is_exact_and_few_users_skip_cluster_sharding(
    model_of, as_if_large, monkeypatch
):
    users = make_edge_case_vectors(150, 1)
    items = make_edge_case_vectors(200, 2)
    monkeypatch.setattr(search, "MIN_GROUPED_ITEMS", 1)
    assert_rows_equal(
        nearest_items(model_of(users, items), 7), brute_force_search(users, items, 7)
    )
    inject_failure(monkeypatch, search, "shard_by_cluster")
    with as_if_large():
        assert_rows_equal(
            nearest_items(model_of(users[:9], items), 7),
            brute_force_search(users[:9], items, 7),
        )


def test_similar_items_excludes_self_matches_with_duplicate_vectors(model_of):
    neighbours_df = similar_items(model_of([], [[1, 1]] * 5).items, 2).select(
        "item_id", "neighbor_id"
    )
    assert_rows_equal(
        neighbours_df,
        [
            (0, 1),
            (0, 2),
            (1, 0),
            (1, 2),
            (2, 0),
            (2, 1),
            (3, 0),
            (3, 1),
            (4, 0),
            (4, 1),
        ],
    )


def assert_nearly_exact(candidates_df, users, items, k):
    """Assert correct scores, rank order and recall@k of at least 0.9. ``users`` and ``items`` map ids to vectors."""
    item_indices = {item_id: idx for idx, item_id in enumerate(items)}
    cosines = np.round(
        normalize_rows(np.array([*users.values()]))
        @ normalize_rows(np.array([*items.values()])).T,
        6,
    )
    candidates_by_user = candidates_df.toPandas().sort_values("rank").groupby("user_id")
    n_hits = 0
    for user_id, scores in zip(users, cosines, strict=True):
        rows = candidates_by_user.get_group(user_id)
        assert rows["rank"].tolist() == list(range(1, k + 1)) and rows.item_id.is_unique
        assert rows.equals(
            rows.sort_values(["score", "item_id"], ascending=[False, True])
        )
        np.testing.assert_allclose(
            rows.score, scores[rows.item_id.map(item_indices)], atol=1e-12
        )
        n_hits += (rows.score >= np.sort(scores)[-k]).sum()
    assert n_hits >= 0.9 * k * len(users)


def test_approx_candidates_have_high_recall_and_are_deterministic(spark, medium_dir):
    users, items = (dict(df.collect()) for df in load_embeddings(spark, medium_dir))
    candidates_df = approx_candidates(spark, medium_dir)
    assert_nearly_exact(candidates_df, users, items, min(300, len(items)))
    assert candidates_df.exceptAll(approx_candidates(spark, medium_dir)).isEmpty()


def test_clusters_do_not_depend_on_partitioning(model_of, configured):
    items_df = model_of([], make_edge_case_vectors(200, 4)).items
    expected = fit_clusters(items_df)
    with configured({limits.BLOCK_ROWS.key: 30}):
        np.testing.assert_array_equal(
            fit_clusters(items_df.repartition(3)).means, expected.means
        )


def test_fit_clusters_raises_on_non_convergence_or_too_many_clusters(
    model_of, monkeypatch
):
    items_df = model_of([], make_edge_case_vectors(200, 4)).items
    with pytest.raises(RuntimeError, match="still change cluster"):
        fit_clusters(items_df, max_moved=0, max_passes=1)
    monkeypatch.setattr(clustering, "MAX_CLUSTERS", 10)
    with pytest.raises(ValueError, match="at most 10 clusters"):
        fit_clusters(items_df, 11)
