"""Tests for chunked search over an item catalogue too large for a single task."""

import pytest
from pyspark.sql.functions import expr

from shelfrank import limits
from shelfrank.functions.matching import COSINE, DOT
from shelfrank.operators import search
from shelfrank.operators.embeddings import Embeddings
from shelfrank.plans import features_sql, ranking_sql, retrieval_sql
from shelfrank.plans.registry import QUERIES
from shelfrank.sources import scratch
from shelfrank.sources.models import load_embeddings
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    shuffled_columns,
    inject_failure,
)
from tests.test_search import make_edge_case_vectors, brute_force_search

SEARCH_QUERIES = [
    "recall_curve",
    "refresh_candidates",
    "recall_by_epoch",
    "recall_per_user",
    "build_candidates",
    "evaluate_recall",
    "recommend_from_saved_models",
    "similar_items",
    "labeled_candidates_from_vectors",
]


@pytest.fixture
def in_pieces(configured, monkeypatch):
    """Return a context manager factory that sets the chunk size in bytes. Fail on broadcast or shuffle-based search."""
    for name in ("_search_broadcast", "_visit"):
        inject_failure(monkeypatch, search, name)
    return lambda n_bytes: configured({limits.PIECE_BYTES.key: n_bytes})


def make_embeddings(table, users, items, element_type="float"):
    vectors_by_key = {"user_id": users, "item_id": items}
    return Embeddings(
        *(
            table(enumerate(vectors.tolist()), f"{key} long, vec array<{element_type}>")
            for key, vectors in vectors_by_key.items()
        )
    )


@pytest.mark.parametrize(
    ("metric", "kind", "min_grouped"),
    [(COSINE, "float", 1), (DOT, "double", 1), (DOT, "float", 99)],
)
def test_chunked_search_matches_brute_force_without_shuffling_results(
    table, in_pieces, monkeypatch, metric, kind, min_grouped
):
    for name, value in {
        "MIN_GROUPED_ITEMS": min_grouped,
        "_MATCHES_PER_PASS": 500,
        "_QUERIES_PER_BATCH": 32,
    }.items():
        monkeypatch.setattr(search, name, value)
    users = make_edge_case_vectors(150, 1)
    items = make_edge_case_vectors(200, 2)
    model = make_embeddings(table, users, items, kind)
    model = model._replace(
        items=model.items.withColumn("note", expr("nullif(item_id % 3, 0)"))
    )
    with in_pieces(2_560):
        result_df = search.nearest_items(model, 7, metric, carry=["note"])
    assert_rows_equal(
        result_df,
        [
            (*row, row[1] % 3 or None)
            for row in brute_force_search(users, items, 7, metric)
        ],
    )
    assert not {"item_id", "score"} & shuffled_columns(result_df)


def test_chunked_search_is_disabled_when_only_spark_can_read_scratch_dir(
    spark, monkeypatch
):
    size = search.SearchSize.given(spark, 10, 500_000, 256)
    assert size.suits_pieces(spark)
    monkeypatch.setattr(scratch, "qualified", lambda *_: "viewfs://cluster/shared")
    assert not size.suits_pieces(spark)


@pytest.mark.parametrize("name", SEARCH_QUERIES)
def test_chunked_search_queries_match_reference_sql(spark, odd_dir, in_pieces, name):
    statements = vars(features_sql) | vars(ranking_sql) | vars(retrieval_sql)
    n_bytes = (
        load_embeddings(spark, odd_dir)
        .items.selectExpr("sum(4 * size(vec))")
        .first()[0]
    )
    with in_pieces(n_bytes // 3):
        assert_matches_sql(
            QUERIES[name](spark, odd_dir), statements[f"{name.upper()}_SQL"], odd_dir
        )
