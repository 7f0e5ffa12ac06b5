"""Test that searches that shuffle items to tasks still load only one index partition at a time."""

import pytest
from pyspark.sql.functions import expr

from shelfrank import limits
from shelfrank.functions.matching import COSINE, DOT
from shelfrank.operators import search
from shelfrank.plans import features_sql, retrieval_sql
from shelfrank.plans.registry import QUERIES
from shelfrank.sources import scratch
from shelfrank.sources.models import load_embeddings
from tests.helpers import assert_matches_sql, assert_rows_equal
from tests.test_item_pieces import make_embeddings
from tests.test_search import make_edge_case_vectors, brute_force_search

QUERIES_AND_SHARDS = [
    ("refresh_candidates", 2),
    ("recall_per_user", 1),
    ("build_candidates", 1),
    ("evaluate_recall", 1),
    ("similar_items", 2),
    ("labeled_candidates_from_vectors", 1),
]


@pytest.fixture
def in_shards(configured, monkeypatch):
    """Make shared storage inaccessible to Python, set size limits, and fail on any oversized index partition."""
    monkeypatch.setattr(scratch, "qualified", lambda *_: "viewfs://cluster/shared")
    original_build_shard = search.build_shard

    def apply_size_limits(shard_bytes, partition_bytes):
        def build_shard_with_size_check(ids, cells, vectors, *args):
            if 4 * vectors.size > partition_bytes:
                raise ValueError(f"{len(vectors)} vectors are more than a piece")
            return original_build_shard(ids, cells, vectors, *args)

        monkeypatch.setattr(search, "build_shard", build_shard_with_size_check)
        return configured(
            {
                limits.SHARD_BYTES.key: shard_bytes,
                limits.PIECE_BYTES.key: partition_bytes,
            }
        )

    return apply_size_limits


@pytest.mark.parametrize(
    ("metric", "n_users", "min_grouped"),
    [(COSINE, 150, 1), (DOT, 60, 1), (DOT, 60, 99)],
)
def test_partitioned_shard_search_matches_brute_force(
    table, in_shards, monkeypatch, metric, n_users, min_grouped
):
    for name, value in {
        "MIN_GROUPED_ITEMS": min_grouped,
        "_MATCHES_PER_PASS": 300,
        "_QUERIES_PER_BATCH": 32,
    }.items():
        monkeypatch.setattr(search, name, value)
    users = make_edge_case_vectors(n_users, 1)
    items = make_edge_case_vectors(200, 2)
    model = make_embeddings(table, users, items)
    model = model._replace(
        items=model.items.withColumn("note", expr("nullif(item_id % 3, 0)"))
    )
    with in_shards(100 * 64, 30 * 64):
        actual = search.nearest_items(model, 7, metric, carry=["note"])
        assert_rows_equal(
            actual,
            [
                (*row, row[1] % 3 or None)
                for row in brute_force_search(users, items, 7, metric)
            ],
        )


@pytest.mark.parametrize(("name", "n_shards"), QUERIES_AND_SHARDS)
def test_queries_load_one_index_partition_at_a_time_and_match_reference_sql(
    spark, odd_dir, in_shards, name, n_shards
):
    sql_by_name = vars(features_sql) | vars(retrieval_sql)
    n_items, vector_bytes = (
        load_embeddings(spark, odd_dir)
        .items.selectExpr("count(*)", "max(4 * size(vec))")
        .first()
    )
    shard_bytes = limits.ceil_div(n_items, n_shards) * vector_bytes
    with in_shards(shard_bytes, shard_bytes // 3):
        assert_matches_sql(
            QUERIES[name](spark, odd_dir), sql_by_name[f"{name.upper()}_SQL"], odd_dir
        )
