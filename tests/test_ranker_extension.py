import math
from pathlib import Path

import numpy as np
import pytest
from shelfrank.functions.forest import LEAF, Forest, Node
from shelfrank.plans import ranking
from shelfrank.schemas import FEATURES
from shelfrank.sources.metrics import read_recorded_report
from shelfrank.sources.models import load_numbered_trees
from tests.helpers import mean_ndcg

LABELLED_SCHEMA = f"user_id long, item_id long, {', '.join(f'{name} double' for name in FEATURES)}, label byte"
SINGLE_LEAF_TREE = {0: Node(LEAF, 0.0, -1, -1, 0.25)}


def reference_bin_edges(values):
    return np.unique(
        np.sort(values)[[math.ceil(len(values) * k / 255) - 1 for k in range(1, 255)]]
    )


def reference_lambdas(pdf):
    """Return (gradient, hessian, count of 1) per row, computed from each user's positive-negative pairs."""
    lambdas = np.array([[0.0, 0.0, 1.0]] * len(pdf))
    for _, group in pdf.sort_values(
        ["gbm_score", "item_id"], ascending=[False, True]
    ).groupby("user_id"):
        scores = group.gbm_score.to_numpy()
        is_pos = group.label.to_numpy() == 1
        discounts = 1 / np.log2(np.arange(len(group)) + 2)
        rho = 1 / (1 + np.exp(scores[is_pos, None] - scores[~is_pos]))
        pair_grad = (
            rho
            * np.abs(discounts[is_pos, None] - discounts[~is_pos])
            / (discounts[: is_pos.sum()].sum() or 1)
        )
        lambdas[group.index[is_pos], :2] = np.column_stack(
            [-pair_grad.sum(axis=1), (pair_grad * (1 - rho)).sum(axis=1)]
        )
        lambdas[group.index[~is_pos], :2] = np.column_stack(
            [pair_grad.sum(axis=0), (pair_grad * (1 - rho)).sum(axis=0)]
        )
    return lambdas


def reference_split_gains(pdf, lambdas, bin_edges):
    """Return the gain of every valid split of a node, keyed by (feature, threshold)."""
    gains, total = {}, lambdas.sum(axis=0)
    for name, thresholds in bin_edges.items():
        for threshold, left in zip(
            thresholds,
            (pdf[name].to_numpy() <= thresholds[:, None]) @ lambdas,
            strict=True,
        ):
            right = total - left
            if min(left[2], right[2]) >= 20 and min(left[1], right[1]) >= 0.001:
                gains[name, threshold] = (
                    left[0] ** 2 / left[1]
                    + right[0] ** 2 / right[1]
                    - total[0] ** 2 / total[1]
                )
    return gains


def assert_grown_best_first(spark, nodes, labelled_dir, out_dir, max_leaves=63):
    """Replay each new tree and assert that every split has the highest gain among the candidates at that step."""
    pdf = (
        spark.read.parquet(labelled_dir)
        .toPandas()
        .fillna(0)
        .astype(dict.fromkeys(FEATURES, float))
    )
    bin_edges = {name: reference_bin_edges(pdf[name]) for name in FEATURES}
    trees = load_numbered_trees(spark, out_dir)
    row_counts = {(node.tree, node.node): node.n_rows for node in nodes}
    columns = pdf[list(FEATURES)].to_numpy().T
    assert all(trees[node.tree][node.node] == node[2:-1] for node in nodes)
    for new_round in read_recorded_report(spark, out_dir, "new_rounds"):
        tree, prior_trees = trees[new_round["tree"]], [
            tree for tree_id, tree in trees.items() if tree_id < new_round["tree"]
        ]
        pdf["gbm_score"] = Forest(prior_trees).scores(columns)
        lambdas = reference_lambdas(pdf)
        node_rows = {0: pdf}
        leaf_gains = {0: reference_split_gains(pdf, lambdas, bin_edges)}
        for left_id in range(1, len(tree), 2):
            ((node_id, node),) = (
                (node_id, node)
                for node_id, node in tree.items()
                if node.left_child == left_id
            )
            max_gain = max(
                gain for gains in leaf_gains.values() for gain in gains.values()
            )
            assert (
                leaf_gains.pop(node_id)[node.feature, node.threshold]
                == pytest.approx(max_gain, rel=1e-8)
                and max_gain > 1e-9
            )
            goes_left = node_rows[node_id][node.feature] <= node.threshold
            for child_id, subset in (
                (left_id, node_rows[node_id][goes_left]),
                (node.right_child, node_rows[node_id][~goes_left]),
            ):
                node_rows[child_id], leaf_gains[child_id] = (
                    subset,
                    reference_split_gains(subset, lambdas[subset.index], bin_edges),
                )
                gradient, hessian, _ = lambdas[subset.index].sum(axis=0)
                assert tree[child_id].value == pytest.approx(
                    -0.05 * gradient / hessian, rel=1e-9
                )
        assert len(leaf_gains) == max_leaves or all(
            g <= 1e-9 for gains in leaf_gains.values() for g in gains.values()
        )
        assert (
            all(tree[leaf_id][:4] == (LEAF, 0, -1, -1) for leaf_id in leaf_gains)
            and tree[0].value == 0
        )
        assert [
            row_counts[new_round["tree"], node_id] for node_id in range(len(tree))
        ] == [*map(len, node_rows.values())]
        pdf["gbm_score"] = Forest([*prior_trees, tree]).scores(columns)
        assert new_round["train_ndcg"] == pytest.approx(
            mean_ndcg(pdf.to_dict("records"), "gbm_score", count_all=True)
        )


def test_extend_ranker_appends_ten_best_first_trees_and_preserves_existing_trees(
    spark, small_dir, out_dir
):
    nodes = ranking.extend_ranker(spark, small_dir, out_dir).collect()
    base_trees = load_numbered_trees(spark, small_dir)
    assert_grown_best_first(spark, nodes, f"{out_dir}/labelled", out_dir)
    saved = load_numbered_trees(spark, out_dir)
    assert [*saved] == [*range(len(base_trees) + 10)] and all(
        saved[tree_id] == tree for tree_id, tree in base_trees.items()
    )

    depths = {0: 0}
    for node_id, node in sorted(saved[len(base_trees)].items()):
        depths |= dict.fromkeys(
            {node.left_child, node.right_child} - {-1}, depths[node_id] + 1
        )
    assert max(depths.values()) > 6
