"""Test tree scoring, gradients, metrics and prompts against Python references and hand-computed cases."""

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.functions.forest import Forest, Node
from shelfrank.functions.ranked_lists import RankedLists, rank_discounts
from shelfrank.plans.ranking import candidate_prompts, score_candidates
from shelfrank.schemas import FEATURES
from shelfrank.sources.models import load_trees, save_ranker
from tests.odd_tables import random_tree

LABELLED_SCHEMA = "user_id long, item_id long, score double, label byte"


def make_random_trees(sizes, **options):
    rng = random.Random(5)
    return [
        {
            node_id: Node(*fields)
            for node_id, *fields in random_tree(rng, size, **options)
        }
        for size in sizes
    ]


def predict_tree(tree, row):
    node = tree[0]
    while node.feature != "leaf":
        node = tree[
            (
                node.left_child
                if row[FEATURES.index(node.feature)] <= node.threshold
                else node.right_child
            )
        ]
    return node.value


@pytest.mark.parametrize("n_thresholds", [3, 40])
def test_compiled_forest_scores_match_tree_traversal(n_thresholds):
    thresholds = [i / 4 - 1 for i in range(n_thresholds)]
    trees = make_random_trees([1, 63, 64, 65, 200, *[3] * 130], thresholds=thresholds)
    rows = np.random.default_rng(1).choice(
        [-9, *thresholds, 0.1, 99], size=(300, len(FEATURES))
    )
    expected = np.cumsum(
        [[predict_tree(tree, row) for row in rows] for tree in trees], axis=0
    )
    np.testing.assert_array_equal(list(Forest(trees).scores_by_round(rows.T)), expected)
    np.testing.assert_array_equal(Forest(trees).scores(rows.T), expected[-1])


@pytest.mark.parametrize(
    ("root", "complaint"),
    [
        (Node("price", 1, 1, 2, 0), "unknown features"),
        (Node("score", 1, 1, 5, 0), "missing"),
        (Node("score", 1, 1, 0, 0), "two parents"),
    ],
)
def test_forest_rejects_malformed_trees(root, complaint):
    leaf = Node("leaf", 0, -1, -1, 1)
    with pytest.raises(ValueError, match=complaint):
        Forest([{0: root, 1: leaf, 2: leaf}])


def test_ensemble_save_load_round_trip(spark, out_dir):
    trees = make_random_trees([1, 9, *[2] * 11], thresholds=[0.1, 1 / 3, -1e300])
    save_ranker(spark, trees, out_dir)
    assert load_trees(spark, out_dir) == trees


def lambdas_by_pairs(scores, labels):
    """Compute LambdaRank gradients and hessians pair by pair for a single list already sorted by rank."""
    gradient = np.zeros(len(scores))
    hessian = np.zeros(len(scores))
    discounts = rank_discounts(len(scores))
    for pos_idx in np.flatnonzero(labels):
        for neg_idx in np.flatnonzero(labels == 0):
            rho = 1 / (1 + math.exp(min(scores[pos_idx] - scores[neg_idx], 700)))
            delta_ndcg = (
                abs(discounts[pos_idx] - discounts[neg_idx])
                / discounts[: labels.sum()].sum()
            )
            gradient[[pos_idx, neg_idx]] += [-rho * delta_ndcg, rho * delta_ndcg]
            hessian[[pos_idx, neg_idx]] += rho * (1 - rho) * delta_ndcg
    return gradient, hessian


SCORES = st.floats(-3, 3) | st.sampled_from([0.0, 0.5, 40.0, -800.0, 1e30])


def test_lambdas_match_pairwise_reference_for_mixed_short_and_long_lists():
    rng = np.random.default_rng(2)
    sizes = np.array([5, 5, 600])
    scores = [np.sort(rng.normal(size=size).round(1))[::-1] for size in sizes]
    labels = [rng.integers(2, size=size) for size in sizes]
    ranked_lists = RankedLists(sizes, np.concatenate(labels))
    all_scores = np.concatenate(scores)
    expected = np.hstack(list(map(lambdas_by_pairs, scores, labels)))
    np.testing.assert_allclose(
        ranked_lists.lambdas(all_scores, ranked_lists.ranks(all_scores)),
        expected,
        rtol=1e-10,
    )
